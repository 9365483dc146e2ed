"""Scoring with given weights and the quality measures of a binary classifier.

The exact area under the ROC curve is the share of (positive, negative) pairs
that the score ranks correctly, ties counting one half. It is computed without
gathering scores anywhere:

1. rows are reduced to one row per distinct score (and group) with counts of
   positives and negatives, using a map-side partial aggregation;
2. these rows are sorted by group and score, which Spark spreads over tasks by
   ranges of similar size;
3. each batch of sorted rows is summed up: its positives and negatives, and the
   pairs won inside it; that leaves one row for thousands of scores;
4. every positive of a batch also wins against the negatives of all lower
   batches; the sum over all batches divided by P*N is the area.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlab.functions.columns import col
from transitlab.functions.expressions import linear_margin, logistic, positive_class


def score_with_weights(
    df: DataFrame,
    weights: Mapping[str, float],
    intercept: float,
    keep: Sequence[str] = (),
    fill_missing: bool = False,
) -> DataFrame:
    """Per row: ``keep`` columns, ``margin``, ``probability`` and ``prediction`` (1.0 when margin > 0)."""
    margin = linear_margin(weights, intercept, fill_missing=fill_missing)
    scored = df.select(*[col(k).alias(k) for k in keep], margin.alias("margin"))
    return scored.withColumns(
        {"probability": logistic(F.col("margin")), "prediction": positive_class(F.col("margin"))}
    )


def score_buckets(counts: DataFrame, score: str, n: int) -> list[float]:
    """Up to ``n - 1`` increasing score boundaries splitting ``counts`` into runs of similar size.

    Taken once from approximate quantiles (one job, ``n`` numbers reach the
    driver), so every later use of the boundaries sees the same buckets.
    """
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    cuts = counts.approxQuantile(score, probs, 1.0 / (4 * n))
    return sorted({float(c) for c in cuts if c is not None and not math.isnan(c) and not math.isinf(c)})


def _sums_of_sorted(names: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch of sorted scores and group in it: the group, its first score, the pairs won inside, positives and negatives."""

    def sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            begins = np.arange(part.num_rows) == 0
            for name in names:
                values = part.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
                begins[1:] |= values[1:] != values[:-1]
            at = np.flatnonzero(begins)
            positives, negatives = part.column("_pos").to_numpy(), part.column("_neg").to_numpy()
            below = np.cumsum(negatives) - negatives
            below -= np.repeat(below[at], np.diff(np.append(at, part.num_rows)))  # only those of the same group
            won = np.add.reduceat(positives * (below + negatives * 0.5), at)
            first = part.select([*names, "_s"]).take(pa.array(at))
            totals = [pa.array(won), pa.array(np.add.reduceat(positives, at)), pa.array(np.add.reduceat(negatives, at))]
            yield pa.RecordBatch.from_arrays([*first.columns, *totals], [*names, "_s", "_inside", "_pos", "_neg"])

    return sums


def area_under_roc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve of ``score`` against a 0/1 ``label``.

    One row per group (one row in all when ``group_cols`` is empty): the group
    columns and ``auc``, null when a class is absent. Rows with a null score
    are left out; NaN ranks above every number. ``group_cols`` should have few
    distinct values, e.g. one per model of a grid. The scores are sorted in
    ``num_buckets`` ranges, by default as many as Spark's shuffles have partitions.
    """
    g = [col(c).alias(c) for c in group_cols]
    names = list(group_cols)
    spark = df.sparkSession
    counts = (
        df.filter(col(score).isNotNull())
        .groupBy(*g, col(score).cast("double").alias("_s"))
        .agg(
            F.sum(F.when(col(label) == 1, 1).otherwise(0)).alias("_pos"),
            F.sum(F.when(col(label) == 0, 1).otherwise(0)).alias("_neg"),
        )
    )
    order = [*[col(c) for c in names], F.col("_s")]
    ranges = counts.repartitionByRange(*([num_buckets] if num_buckets else []), *order).sortWithinPartitions(*order)
    fields = T.StructType([*counts.select(*[col(c) for c in names], "_s").schema.fields, T.StructField("_inside", T.DoubleType())])
    sums = ranges.mapInArrow(_sums_of_sorted(names), fields.add("_pos", "long").add("_neg", "long"))
    # the pairs won inside a batch, then those won against lower ones
    earlier = Window.partitionBy(*names).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_neg").over(earlier), F.lit(0))
    pairs = sums.select(*names, (F.col("_inside") + F.col("_pos") * offset).alias("_won"), "_pos", "_neg")
    totals = pairs.groupBy(*names).agg(
        F.sum("_won").alias("_won"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_won") / (F.col("_p").cast("double") * F.col("_n")))
    result = totals.select(*names, auc.alias("auc"))
    if names:
        return result
    # A global aggregate over no rows still gives one row (with a null area).
    return spark.createDataFrame([(None,)], "auc double").unionByName(result).agg(F.max("auc").alias("auc"))


def approx_area_under_roc(df: DataFrame, score: str, label: str, num_bins: int = 1000) -> DataFrame:
    """Area under the ROC curve from at most ``num_bins`` score thresholds (Spark's binned evaluator).

    The binned curve groups neighbouring scores, so pairs inside a bin count as
    ties; with 1,000 bins the error is a small fraction of a per cent. Null when
    a class is absent.
    """
    spark = df.sparkSession
    counts = df.agg(
        F.sum(F.when(col(label) == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(col(label) == 0, 1).otherwise(0)).alias("n"),
    ).first()
    if not counts["p"] or not counts["n"]:
        return spark.createDataFrame([(None,)], "auc double")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=num_bins
    )
    value = evaluator.evaluate(df.select(col(score).cast("double").alias(score), col(label).cast("double").alias(label)))
    return spark.createDataFrame([(float(value),)], "auc double")


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy(col(label).alias("label"), col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label (null for no rows)."""
    hit = F.when(col(label) == col(prediction), F.lit(1.0)).otherwise(F.lit(0.0))
    return df.agg(F.avg(hit).alias("accuracy"))


def evaluation_metrics(scored: DataFrame, label: str = "label", score: str = "margin", prediction: str = "prediction") -> DataFrame:
    """``(metric, value)`` rows: n_test, auc, accuracy, tp, fp, tn, fn over ``scored``."""
    y, p = col(label), col(prediction)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).alias("tn"),
        F.sum(F.when((y == 1) & (p == 0), 1).otherwise(0)).alias("fn"),
    )
    auc = area_under_roc(scored, score, label)
    both = counts.crossJoin(auc)
    acc = F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n"))
    rows = F.array(
        F.struct(F.lit("n_test").alias("metric"), F.col("n").cast("double").alias("value")),
        F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), acc.cast("double").alias("value")),
        F.struct(F.lit("tp").alias("metric"), F.col("tp").cast("double").alias("value")),
        F.struct(F.lit("fp").alias("metric"), F.col("fp").cast("double").alias("value")),
        F.struct(F.lit("tn").alias("metric"), F.col("tn").cast("double").alias("value")),
        F.struct(F.lit("fn").alias("metric"), F.col("fn").cast("double").alias("value")),
    )
    return both.select(F.inline(rows))
