"""Column naming and value-normalisation helpers.

Catalogue headers may contain characters such as dots that Spark would read as
struct access, so every reference to a column by name goes through ``col``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Back-quote a column name so that dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by exact name."""
    return F.col(quote(name))


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def is_fractional(data_type: T.DataType) -> bool:
    return isinstance(data_type, FRACTIONAL_TYPES)


def short_type(data_type: T.DataType) -> str:
    """Spark's short type name, e.g. ``bigint``, ``double``, ``string``, ``date``."""
    return data_type.simpleString()


def field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def canonical_text(name: str, data_type: T.DataType) -> Column:
    """The value of a column as text that is equal exactly when the values are.

    Null stays null, every NaN gives the same text and -0.0 gives the text of
    0.0, so counting distinct texts counts distinct values with those rules.
    Text columns are returned unchanged: case and spaces stay significant.
    """
    c = col(name)
    if isinstance(data_type, T.StringType):
        return c
    if is_fractional(data_type):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    elif isinstance(data_type, T.BinaryType):
        return F.hex(c)
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")
