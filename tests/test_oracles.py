"""Each job against its SQL statement, run by DuckDB over the same Parquet tables."""

import pytest

from tests.helpers import duck, scale_dir
from transitlab.plans import cleaning_jobs as cj
from transitlab.plans import profile_jobs as pj


# These statements name the columns that are constant over the decided rows of the
# scale tables; the odd-rows tables add values to some of them.
NAMES_CONSTANT_COLUMNS = {cj.drop_constant_catalogue_columns, cj.fill_catalogue_nulls, cj.clean_catalogue_parquet}


def test_first_rows_by_rowid(spark):
    data_dir = scale_dir("sf0.01")
    got = [r["rowid"] for r in pj.first_rows_by_rowid(spark, data_dir).collect()]
    want = [r[0] for r in duck(data_dir).sql(pj.FIRST_ROWS_BY_ROWID_SQL).fetchall()]
    assert got == want
