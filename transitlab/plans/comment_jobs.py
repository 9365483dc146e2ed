"""Jobs on the vetting flags in the catalogue's comments."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.functions.expressions import FALSE_POSITIVE
from transitlab.plans.catalogue import KEY, LABEL, RAW_CATALOGUE
from transitlab.sources.parquet import read_table, staged

CONFIRMED = "CONFIRMED"


def comment_flags(comment: Column) -> Column:
    """The flags in a comment, sorted: its parts that are made of capitals, digits and underscores.

    Parts are separated by white space or by three or more hyphens. A null comment has no flags.
    """
    parts = F.split(F.coalesce(comment, F.lit("")), r"(?U:\s)+|-{3,}")
    return F.array_sort(F.array_distinct(F.filter(parts, lambda part: part.rlike(r"\A[0-9_]*[A-Z][A-Z0-9_]*\z"))))


def flag_combinations(rows: DataFrame, key: str, label: str, min_share: float) -> DataFrame:
    """Sets of flags that are frequent in false positives: ``flags``, ``n_false_positives``, ``n_confirmed``.

    ``rows`` has the key, the label and an array of ``flags``. Keys are counted once, however many of their rows have all
    flags of a set. A set is listed if at least ``min_share`` of all keys with a false positive have
    it. Repeated keys could only make a set look more frequent, so the search over rows misses none.
    """
    rows = staged(rows.where(col(label).isin(FALSE_POSITIVE, CONFIRMED)).distinct(), "flagged-rows")
    positive = rows.where(col(label) == FALSE_POSITIVE)
    least = max(1, math.ceil(min_share * positive.select(key).distinct().count() - 1e-9))
    flagged = positive.where(F.size("flags") > 0).select("flags")
    n = max(1, flagged.count())
    found = FPGrowth(itemsCol="flags", minSupport=min(1.0, (least - 0.5) / n)).fit(flagged).freqItemsets
    sets = staged(found.select(F.array_sort("items").alias("_set"), F.array_min("items").alias("_first")), "frequent-flags")

    # a row can only have all flags of sets whose first flag it has
    pairs = rows.select(key, label, "flags", F.explode("flags").alias("_first")).join(sets, "_first")
    pairs = pairs.where(F.size(F.array_except("_set", "flags")) == 0)
    counts = pairs.groupBy(F.array_join("_set", "---").alias("flags")).agg(
        *[F.count_distinct(F.when(col(label) == value, col(key))).alias(name) for name, value in (("n_false_positives", FALSE_POSITIVE), ("n_confirmed", CONFIRMED))]
    )
    return counts.where(F.col("n_false_positives") >= least)


def comment_flag_combinations(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Which vetting flags occur together in false positives, and how often on confirmed objects."""
    catalogue = read_table(spark, data_dir, RAW_CATALOGUE)
    return flag_combinations(catalogue.select(KEY, LABEL, comment_flags(col("koi_comment")).alias("flags")), KEY, LABEL, min_share)
