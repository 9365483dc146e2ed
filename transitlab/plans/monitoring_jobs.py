"""Jobs that watch the catalogue, its vetting decisions and the model's inputs over time."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.columns import col, field_types, is_numeric
from transitlab.functions.expressions import CANDIDATE, binary_label
from transitlab.operators.cleaning import exclude_value
from transitlab.operators.evaluation import area_under_roc
from transitlab.operators.features import fit_scaler
from transitlab.operators.profiling import exact_quantiles
from transitlab.operators.timelines import with_previous
from transitlab.operators.vetting import decisions_at
from transitlab.plans.catalogue import ARRIVALS, CLEANED, KEY, LABEL, RAW_CATALOGUE, VETTING
from transitlab.plans.model_jobs import model_inputs
from transitlab.session import new_run_dir
from transitlab.sources.parquet import read_parquet, read_table, write_parquet

LABELS = ("CONFIRMED", "FALSE POSITIVE", CANDIDATE)
DAY = 86_400.0

VETTING_DELAYS_SQL = """
WITH d AS (SELECT koi_disp_prov, koi_disposition,
                  (epoch_us(received_at::TIMESTAMP) - epoch_us(koi_vet_date::TIMESTAMP)) / 86400e6 AS days FROM koi_vetting)
SELECT koi_disp_prov, koi_disposition, count(*) AS count, min(days) AS min_days, avg(days) AS mean_days,
       quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.99) AS p99_days, max(days) AS max_days
FROM d GROUP BY 1, 2
"""

VETTING_REVERSALS_SQL = """
WITH d AS (SELECT rowid, received_at, CASE WHEN count(DISTINCT coalesce('=' || koi_disposition, '')) = 1 THEN min(koi_disposition) END AS v
           FROM koi_vetting GROUP BY 1, 2),
     p AS (SELECT v, lead(v) OVER w AS n, received_at, lead(received_at) OVER w AS later FROM d
           WINDOW w AS (PARTITION BY rowid ORDER BY received_at))
SELECT v AS previous_disposition, n AS next_disposition, count(*) AS count,
       avg((epoch_us(later::TIMESTAMP) - epoch_us(received_at::TIMESTAMP)) / 86400e6) AS mean_days
FROM p WHERE later IS NOT NULL GROUP BY 1, 2
"""


def _micros(column: str):
    return F.unix_micros(col(column).cast("timestamp"))


def profile_vetting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each vetting date to the decision's arrival, by delivery and disposition.

    The upper percentiles tell how long a stream of decisions must wait for late ones.
    Percentiles are exact: delays that occur.
    """
    vetted = F.unix_date(col("koi_vet_date").cast("date")).cast("bigint") * int(DAY * 1e6)
    groups = ["koi_disp_prov", LABEL]
    rows = read_table(spark, data_dir, VETTING).select(*groups, (_micros("received_at") - vetted).alias("delay"))
    summary = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("count"), *[f("delay").alias(f"_{f.__name__}") for f in (F.min, F.avg, F.max)])
    # bins of one hour
    quantiles = exact_quantiles(rows, groups, "delay", {"_median": 0.5, "_p99": 0.99}, 3_600_000_000)
    quantiles = quantiles.withColumnsRenamed({c: f"_of_{c}" for c in groups})
    same = [col(c).eqNullSafe(col(f"_of_{c}")) for c in groups]
    names = {"_min": "min_days", "_avg": "mean_days", "_median": "median_days", "_p99": "p99_days", "_max": "max_days"}
    days = [(F.col(c) / (DAY * 1e6)).alias(name) for c, name in names.items()]
    return summary.join(quantiles, same[0] & same[1], "left").select(*groups, "count", *days)


def vetting_reversal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each disposition was followed by each other one for the same object.

    Decisions of one instant count as one, without a disposition if they disagree.
    """
    decisions = decisions_at(read_table(spark, data_dir, VETTING), KEY, LABEL, "received_at")
    decisions = decisions.select(KEY, col(LABEL).alias("value"), _micros("received_at").alias("at"))
    pairs = with_previous(decisions, KEY, ["at"], F.struct("value", "at")).where("previous IS NOT NULL")
    counted = pairs.groupBy(F.col("previous.value").alias("previous_disposition"), F.col("value").alias("next_disposition"))
    days = (F.col("at") - F.col("previous.at")) / (DAY * 1e6)
    return counted.agg(F.count(F.lit(1)).alias("count"), F.avg(days).alias("mean_days"))


def _moments(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Mean and sample deviation of every column: one row each, from one pass."""
    one = df.agg(*[f(col(c)).alias(f"{n}{i}") for i, c in enumerate(columns) for n, f in (("m", F.avg), ("s", F.stddev_samp))])
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(f"m{i}").alias(f"{prefix}_mean"), F.col(f"s{i}").alias(f"{prefix}_stddev"))
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature's mean and deviation in new arrivals beside those in the training table.

    ``mean_shift`` is the difference of the means in training deviations. Arrivals are
    prepared as for scoring, and each counts once however often it was sent.
    """
    cleaned = read_table(spark, data_dir, CLEANED)
    features = [c for c in cleaned.columns if c not in (KEY, LABEL)]
    arrivals = model_inputs(read_table(spark, data_dir, ARRIVALS).dropDuplicates([KEY]), [KEY], features)
    both = _moments(cleaned, features, "training").join(_moments(arrivals, features, "arrivals").drop("feature"), "position")
    shift = F.try_divide(F.col("arrivals_mean") - F.col("training_mean"), F.col("training_stddev"))
    return both.orderBy("position").select(
        "feature", "training_mean", "training_stddev", "arrivals_mean", "arrivals_stddev", shift.alias("mean_shift")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation of every pair of features, null where one of them is constant.

    One pass sums the products of all pairs; the driver gets a matrix of the features alone. The
    features are standardised first, since very small deviations would pass for none.
    """
    cleaned = read_table(spark, data_dir, CLEANED)
    features = [c for c in cleaned.columns if c not in (KEY, LABEL)]
    vectors = VectorAssembler(inputCols=features, outputCol="v").transform(cleaned.select(*[col(c) for c in features])).select("v")
    pairs = [(a, b) for a in range(len(features)) for b in range(a + 1, len(features))]
    enough = len(vectors.take(2)) == 2
    matrix = Correlation.corr(fit_scaler(vectors, "v", "scaled").transform(vectors), "scaled").first()[0].toArray() if enough else None
    values = [None if matrix is None or matrix[a, b] != matrix[a, b] else float(matrix[a, b]) for a, b in pairs]
    rows = [(features[a], features[b], value) for (a, b), value in zip(pairs, values)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def label_separation_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area under the ROC curve of every numeric column alone; near 0 or 1, it gives the label away.

    Without rows of both classes there is no area, and every column's is null.
    """
    decided = exclude_value(read_table(spark, data_dir, RAW_CATALOGUE), LABEL, CANDIDATE)
    types = field_types(decided)
    names = [c for c in decided.columns if c != KEY and is_numeric(types[c])]

    def filled(name: str):
        value = F.nanvl(F.coalesce(col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.when(value == 0, 0.0).otherwise(value)

    values = F.array(*[F.struct(F.lit(c).alias("column"), filled(c).alias("value")) for c in names])
    rows = decided.select(binary_label(LABEL).alias("label"), F.inline(values))
    areas = area_under_roc(rows, "value", "label", group_cols=["column"])
    return spark.createDataFrame([(c,) for c in names], "column string").join(areas, "column", "left")


def repair_labels(catalogue: DataFrame) -> DataFrame:
    """``catalogue`` with dispositions in any spelling restored to their labels.

    Spaces around and repeated within the text, and the case of A to Z, are ignored; what then is
    no label becomes null. Adds ``previous``, the text as given, and ``repaired``.
    """
    plain = F.trim(F.regexp_replace(col(LABEL), r"(?U)\s+", " "))
    plain = F.translate(plain, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    label = F.when(plain.isin(*LABELS), plain)
    repaired = label.isNotNull() & (label != col(LABEL))
    given = catalogue.drop("previous", "repaired").withColumn("previous", col(LABEL))
    return given.withColumns({LABEL: label, "repaired": F.coalesce(repaired, F.lit(False))})


def repair_catalogue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue with repaired labels, and aside the rows whose text is no label."""
    run_dir = new_run_dir(spark, "repaired-labels")
    write_parquet(repair_labels(read_table(spark, data_dir, RAW_CATALOGUE)), f"{run_dir}/catalogue")
    repaired = read_parquet(spark, f"{run_dir}/catalogue")
    write_parquet(repaired.where(col(LABEL).isNull() & F.col("previous").isNotNull()), f"{run_dir}/quarantine")
    return repaired.select(KEY, "kepoi_name", "previous", LABEL, "repaired")
