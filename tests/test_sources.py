"""Text and Parquet round trips, comment lines, and loading by format name."""

import os

import pytest

from tests.helpers import assert_same_rows, rows_of_spark, scale_dir
from transitlab.plans.model_jobs import load_cleaned_by_format
from transitlab.session import new_run_dir
from transitlab.sources.csv import infer_schema, read_csv, write_csv
from transitlab.sources.formats import load_by_format
from transitlab.sources.parquet import read_table


def test_text_round_trip_keeps_awkward_values(spark):
    df = spark.createDataFrame(
        [("#a", 1, "p,q"), (" p ", 2, 'say "hi"'), ("", 3, None), (None, 4, "x#y")], "s string, n int, t string"
    )
    path = f"{new_run_dir(spark, 'test-text')}/t"
    write_csv(df, path)
    back = sorted(read_csv(spark, path).collect(), key=lambda r: r.n)
    assert [(r.s, r.n, r.t) for r in back] == [("#a", 1, "p,q"), (" p ", 2, 'say "hi"'), (None, 3, None), (None, 4, "x#y")]
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, overwrite=True, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_comment_lines_and_inference(spark, tmp_path):
    path = tmp_path / "in.csv"
    # Made-up rows for the test, with comments before the header and between rows.
    path.write_text('# note\n#another\na,b,c,d\n1,"p,q",2015-01-02,\n# between\n2,x#y,2016-02-03,\n')
    rows = read_csv(spark, str(path)).collect()
    assert [(r.a, r.b) for r in rows] == [(1, "p,q"), (2, "x#y")]
    types = {r.column: r.data_type for r in infer_schema(spark, str(path)).collect()}
    assert types == {"a": "int", "b": "string", "c": "date", "d": "string"}


def test_load_by_format(spark):
    data_dir = scale_dir("sf0.01")
    cleaned = read_table(spark, data_dir, "koi_cleaned")
    text_dir = new_run_dir(spark, "test-format")
    write_csv(cleaned, f"{text_dir}/koi_cleaned.csv")
    from_text = load_cleaned_by_format(spark, text_dir, "csv")
    assert from_text.columns == cleaned.columns
    assert_same_rows(rows_of_spark(from_text), rows_of_spark(cleaned))
    assert load_cleaned_by_format(spark, data_dir, "parquet").count() == cleaned.count()
    for bad in ("CSV", "json", ""):
        with pytest.raises(ValueError, match="csv.*parquet"):
            load_by_format(spark, bad, data_dir)
