"""Streaming versions of the arrival cleaning and scoring and of the vetting state.

Each ``*_stream`` function turns a streaming DataFrame into the job's result
stream; each ``start_*`` function starts it against a checkpoint folder and a
sink folder. ``trigger_available_now`` processes what the source holds and
stops, which lets a scheduler run the job in batches; without it the query
runs continuously, polling every ``interval``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlab.functions.columns import col
from transitlab.functions.expressions import DEFAULT_INTERCEPT, DEFAULT_WEIGHTS
from transitlab.operators.cleaning import add_error_bounds, fill_numeric_nulls
from transitlab.operators.evaluation import score_with_weights
from transitlab.operators.training import pipeline_margin, pipeline_probability
from transitlab.operators.vetting import latest_decision_aggregates, resolve_latest
from transitlab.plans.catalogue import ARRIVAL_IDS, KEY, LABEL, RADIUS_RATIO
from transitlab.plans.model_jobs import model_inputs
from transitlab.streaming.results import result_writer


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Each batch saves its changes instead of all files of the state, and writes a key without looking it up to count it.
STATE_SETTINGS = {"changelogCheckpointing.enabled": "true", "trackTotalNumberOfRows": "false"}


def read_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store, whose state needn't fit in memory, unless the caller chose one."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{name}", value)


def _start(writer, trigger_available_now: bool, interval: str):
    if trigger_available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def clean_arrivals_stream(arrivals: DataFrame) -> DataFrame:
    """Drop re-sent copies (one row per key, however late), fill numeric gaps with 0, add the bounds.

    De-duplication keeps every key seen in the state store, since a copy may
    arrive at any time.
    """
    ids = [c for c in ARRIVAL_IDS if c != "kepoi_name"]
    features = [c for c in arrivals.columns if c not in set(ARRIVAL_IDS)]
    unique = arrivals.dropDuplicates([KEY])
    filled = fill_numeric_nulls(unique.select(*[col(c) for c in ids], *[col(c) for c in features]))
    value, upper, lower = RADIUS_RATIO
    return add_error_bounds(filled, value, upper, lower, f"{value}_max", f"{value}_min")


def score_arrivals_stream(
    arrivals: DataFrame, weights: Mapping[str, float] | None = None, intercept: float = DEFAULT_INTERCEPT
) -> DataFrame:
    """One score per distinct arrival with given weights (missing inputs count as 0)."""
    cleaned = clean_arrivals_stream(arrivals)
    return score_with_weights(cleaned, weights or DEFAULT_WEIGHTS, intercept, keep=[KEY, "kepid", "arrived_at"])


def score_arrivals_with_model_stream(arrivals: DataFrame, model: PipelineModel) -> DataFrame:
    """One score per distinct arrival by a saved model, which standardises as it did in training."""
    features = next(s.getInputCols() for s in model.stages if isinstance(s, VectorAssembler))
    keep = [KEY, "kepid", "arrived_at"]
    scored = model.transform(model_inputs(arrivals.dropDuplicates([KEY]), keep, features))
    margin, probability = pipeline_margin(scored), pipeline_probability(scored)
    return scored.select(*[col(c) for c in keep], margin.alias("margin"), probability.alias("probability"), "prediction")


def start_append(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger_available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Append a stream to Parquet at ``sink_dir``; each micro-batch is committed exactly once."""
    _keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger_available_now, interval).start(sink_dir)


def start_running_result(
    stream: DataFrame, result_dir: str, checkpoint_dir: str, trigger_available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Write an aggregated stream's whole result to a new folder under ``result_dir`` after each batch."""
    _keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(result_writer(result_dir))
    return _start(writer, trigger_available_now, interval).start()


def vetting_disposition_counts_stream(vetting: DataFrame) -> DataFrame:
    """Running count of decisions per exact disposition text, null a group."""
    return vetting.groupBy(col(LABEL).alias(LABEL)).agg(F.count(F.lit(1)).alias("count"))


def latest_vetting_stream(vetting: DataFrame) -> DataFrame:
    """Running latest decision per row: disposition, time and conflict flag.

    A decision arriving late with an earlier time changes nothing; the state is
    two small structs and a count per key.
    """
    agg = vetting.groupBy(col(KEY).alias(KEY)).agg(*latest_decision_aggregates("received_at", LABEL))
    return resolve_latest(agg, KEY, LABEL, "received_at").drop("n_decisions")


def star_arrival_counts_stream(arrivals: DataFrame) -> DataFrame:
    """Running distinct arrivals per star, first observation and last arrival.

    Re-sent copies are dropped first (by key), so they count once; the
    per-star aggregate then combines map-side, so a star owning a tenth of the
    arrivals is no hot spot.
    """
    unique = arrivals.dropDuplicates([KEY])
    return unique.groupBy(col("kepid").alias("kepid")).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.min("observed_at").alias("first_observed"),
        F.max("arrived_at").alias("last_arrived"),
    )


def arrivals_per_day_stream(arrivals: DataFrame, closes_after_days: int = 7) -> DataFrame:
    """Running count of distinct arrivals per UTC day of observation: ``n_on_time`` and ``n_late``.

    A day closes so many days after its end; whatever arrives at that instant or later is late. Only an
    arrival's own two times decide, so neither the order of the files nor a restart matters.
    """
    day_micros = 86_400_000_000
    day = F.floor(F.unix_micros("observed_at") / day_micros)
    late = F.unix_micros("arrived_at") >= (day + 1 + closes_after_days) * day_micros
    unique = arrivals.dropDuplicates([KEY])
    return unique.groupBy(F.date_from_unix_date(day.cast("int")).alias("observed_day")).agg(
        F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late")
    )
