"""Row-wise expressions used by cleaning, features and scoring.

All of them are built-in Spark expressions, so they run inside generated code
with no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlab.functions.columns import col

# Catalogue disposition values: the undecided class removed before training and
# the class the classifier detects.
CANDIDATE = "CANDIDATE"
FALSE_POSITIVE = "FALSE POSITIVE"

# Default test weights of the scoring queries: margin = -3 + 12 * koi_ror.
DEFAULT_INTERCEPT = -3.0
DEFAULT_WEIGHTS = {"koi_ror": 12.0}


def not_equal_keep_null(name: str, value) -> Column:
    """True where the column differs from ``value`` or is null (IS DISTINCT FROM)."""
    return ~col(name).eqNullSafe(F.lit(value))


def binary_label(name: str, positive: str = FALSE_POSITIVE) -> Column:
    """1.0 where the text equals ``positive`` exactly, 0.0 otherwise, null included."""
    return F.when(col(name) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def add_as_double(a: str, b: str) -> Column:
    """``a + b`` in double precision; null in gives null, NaN gives NaN."""
    return col(a).cast("double") + col(b).cast("double")


def hash_split_value(key: str, seed: int) -> Column:
    """A number in [0, 1) fixed by the key and seed alone.

    The first eight hex digits of ``md5("<seed>:<key>")`` read as an integer,
    over 2^32. It does not depend on partitioning or row order, so all rows of
    one key land on the same side of a split.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def linear_margin(weights: Mapping[str, float], intercept: float, fill_missing: bool = False) -> Column:
    """``intercept + sum(weight * column)``; with ``fill_missing`` null and NaN count as 0."""
    total = F.lit(float(intercept))
    for name, w in weights.items():
        x = col(name).cast("double")
        if fill_missing:
            x = F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))
        total = total + F.lit(float(w)) * x
    return total


def logistic(margin: Column) -> Column:
    """The probability ``1 / (1 + exp(-margin))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def positive_class(margin: Column) -> Column:
    """1.0 when the margin is positive (probability above one half), else 0.0."""
    return F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))
