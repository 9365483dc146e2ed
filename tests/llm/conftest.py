import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def make(spark):
    """Build a table of documents from made-up rows; its last columns clash with the operators' own names."""

    def build(rows, schema="doc_id bigint, text string, source string, lang string"):
        width = len(schema.split(","))
        rows = [tuple(r) + (None,) * (width - len(r)) for r in rows]
        names = "id bigint, component string, slot string, shard string, text2 string"
        return spark.createDataFrame([r + (7, "x", "x", "x", "x") for r in rows], f"{schema}, {names}")

    return build


def as_tuples(df, *columns):
    return [tuple(r) if isinstance(r, Row) else r for r in (df.select(*columns) if columns else df).collect()]
