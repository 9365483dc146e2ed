"""What differs between two versions of a table whose keys may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.functions.columns import canonical_text, col, field_types
from transitlab.sources.parquet import staged


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys with rows that only one version has: key, ``change``, ``n_removed``, ``n_added``, ``changed_columns``.

    Equal rows of the two tables are paired off one to one, so repeats count. Null equals null and
    NaN equals NaN. ``change`` is "added", "removed" or, where both versions have the key, "changed".
    ``changed_columns`` names the columns whose values over all of the key's rows differ. Both tables
    have the same columns. Rows are compared by digests, and columns only for the keys that differ.
    """
    types = field_types(before)
    names = before.columns

    def signed(df: DataFrame, sign: int) -> DataFrame:
        texts = [F.coalesce(F.concat(F.lit("="), canonical_text(c, types[c])), F.lit("")) for c in names]
        return df.select(col(key).alias("_key"), F.lit(sign).alias("_sign"), F.array(*[F.xxhash64(t, F.lit(i)) for i, t in enumerate(texts)]).alias("_values"))

    both = signed(before, -1).unionByName(signed(after, 1))
    unpaired = both.groupBy("_key", F.xxhash64("_values").alias("_row")).agg(F.sum("_sign").alias("n"), F.sum(F.abs("_sign")).alias("all"))
    keys = unpaired.groupBy("_key").agg(
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_removed"),
        F.sum(F.greatest("n", F.lit(0))).alias("n_added"),
        F.sum("n").alias("_more"),
        F.sum("all").alias("_all"),
    )
    keys = staged(keys.where("n_removed > 0 OR n_added > 0"), "changed-keys")

    # equal sums of digests mean equal values, repeats counted and order ignored
    rows = both.join(keys.select(F.col("_key").alias("_of")), F.col("_key").eqNullSafe(F.col("_of")), "left_semi")
    sums = rows.groupBy("_key").agg(F.array(*[F.sum(F.col("_values")[i].cast("decimal(38,0)") * F.col("_sign")) for i in range(len(names))]).alias("_sums"))
    sums = sums.select(F.col("_key").alias("_of"), "_sums")
    differ = F.filter(F.transform(F.lit(names), lambda name, i: F.when(F.col("_sums")[i] != 0, name)), lambda name: name.isNotNull())
    change = F.when(F.col("_more") == F.col("_all"), "added").when(F.col("_more") == -F.col("_all"), "removed").otherwise("changed")
    found = keys.join(sums, F.col("_key").eqNullSafe(F.col("_of")))
    return found.select(F.col("_key").alias(key), change.alias("change"), "n_removed", "n_added", differ.alias("changed_columns"))
