"""Comma-separated text with a header row and ``#`` comment lines.

A quote inside a quoted field is doubled, and the writer keeps leading and
trailing spaces so that text survives a round trip. Text with line breaks is
refused unless the caller asks for it: such files can't be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.functions.columns import col, short_type


def _reader(spark: SparkSession, sep: str, comment: str, header: bool):
    return (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("comment", comment)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    comment: str = "#",
    header: bool = True,
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read comma-separated text, skipping comment lines.

    ``multi_line`` reads quoted text that holds line breaks; each file is then
    one task.

    Without ``schema`` the column types are inferred, which costs one extra pass
    over the files; give a schema for large inputs read more than once.
    """
    reader = _reader(spark, sep, comment, header).option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def infer_schema(spark: SparkSession, path: str, sep: str = ",", comment: str = "#") -> DataFrame:
    """The inferred type of every column: ``(position, column, data_type)``.

    Inference reads every value once (an eager pass); the result has one row per
    column.
    """
    schema = read_csv(spark, path, sep=sep, comment=comment).schema
    rows = [(i, f.name, short_type(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, data_type string")


def _one_line(name: str):
    broken = F.raise_error(F.lit(f"column {name} holds a line break; write it with allow_line_breaks=True"))
    return F.when(col(name).rlike(r"[\r\n]"), broken.cast("string")).otherwise(col(name)).alias(name)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    overwrite: bool = False,
    sep: str = ",",
    allow_line_breaks: bool = False,
) -> None:
    """Write ``df`` as comma-separated text with a header row.

    ``overwrite`` replaces whatever is at ``path``; without it an existing path
    is an error. ``single_file`` gathers all rows into one part file, which is
    one writer task: use it only for outputs that one machine can write. When
    the first column is text, every value is quoted so that a value starting
    with ``#`` is not read back as a comment line. A line break in a text value
    is an error, unless ``allow_line_breaks``: it then needs ``multi_line`` to
    be read back.
    """
    first_is_text = bool(df.schema.fields) and isinstance(df.schema.fields[0].dataType, T.StringType)
    if not allow_line_breaks:
        df = df.select(*[_one_line(f.name) if isinstance(f.dataType, T.StringType) else col(f.name) for f in df.schema.fields])
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", first_is_text)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
