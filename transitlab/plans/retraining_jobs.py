"""Jobs that hold the saved classifier against later vetting decisions, and replace it if it falls behind."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.functions.expressions import CANDIDATE, FALSE_POSITIVE, binary_label
from transitlab.operators.evaluation import area_under_roc
from transitlab.operators.training import load_model, pipeline_probability, save_model
from transitlab.operators.vetting import apply_decisions, latest_decisions
from transitlab.plans.catalogue import CLEANED, KEY, LABEL, RAW_CATALOGUE, VETTING
from transitlab.plans.cleaning import clean_to_columns
from transitlab.plans.model_jobs import model_inputs
from transitlab.plans.training import prepare, score_pipeline, train
from transitlab.session import new_run_dir
from transitlab.sources.parquet import read_parquet, read_table, write_parquet

CONFIRMED = "CONFIRMED"


def compare_models(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """One row per model over the same labelled ``rows``: ``model``, ``n_test``, ``test_auc``, ``test_accuracy``."""
    scored = reduce(
        DataFrame.unionByName,
        [score_pipeline(model, rows, ["label"]).withColumn("model", F.lit(name)) for name, model in models.items()],
    )
    right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    counts = scored.groupBy("model").agg(F.count("*").alias("n_test"), right.alias("test_accuracy"))
    areas = area_under_roc(scored, "margin", "label", group_cols=["model"]).withColumnRenamed("auc", "test_auc")
    return counts.join(areas, "model").select("model", "n_test", "test_auc", "test_accuracy")


@dataclass
class Contest:
    """A saved model, one retrained on newer labels, and the latter's test rows."""

    saved: str
    challenger: PipelineModel
    test_rows: DataFrame

    def models(self) -> dict[str, PipelineModel]:
        return {"champion": load_model(self.saved), "challenger": self.challenger}


def retrain(spark: SparkSession, data_dir: str, run_dir: str, reg_params: Sequence[float] | None = None) -> Contest:
    """Train and save the champion on the cleaned table, and the challenger on labels that vetting has updated."""
    saved = f"{run_dir}/model"
    cleaned = read_table(spark, data_dir, CLEANED)
    train(cleaned, reg_params=reg_params, model_path=saved)

    latest = latest_decisions(read_table(spark, data_dir, VETTING), KEY, LABEL, "received_at")
    relabelled = apply_decisions(read_table(spark, data_dir, RAW_CATALOGUE), latest, KEY, LABEL)
    write_parquet(clean_to_columns(relabelled, cleaned.columns), f"{run_dir}/relabelled")
    relabelled = read_parquet(spark, f"{run_dir}/relabelled")
    challenger = train(relabelled, reg_params=reg_params).model
    data = prepare(relabelled)
    return Contest(saved, challenger, data.base.filter(data.is_test()))


def retrain_and_promote_model(spark: SparkSession, data_dir: str, reg_params: Sequence[float] | None = None) -> DataFrame:
    """Retrain on labels that vetting has updated; the new model replaces the saved one only if it ranks better.

    The champion is trained on the cleaned table and saved. The challenger is trained on the
    catalogue with the latest vetting decisions, cleaned to the same columns. Both score the
    challenger's test rows. On equal areas under the ROC curve the champion stays, and its saved
    files are left alone.
    """
    run_dir = new_run_dir(spark, "retrain")
    contest = retrain(spark, data_dir, run_dir, reg_params)
    write_parquet(compare_models(contest.models(), contest.test_rows), f"{run_dir}/comparison")
    compared = read_parquet(spark, f"{run_dir}/comparison")
    areas = {r["model"]: r["test_auc"] for r in compared.collect()}
    better = areas.get("challenger") is not None and (areas["champion"] is None or areas["challenger"] > areas["champion"])
    if better:
        save_model(contest.challenger, contest.saved, overwrite=True)
    return compared.withColumn("promoted", F.col("model") == F.lit("challenger" if better else "champion"))


def settled_verdicts(vetting: DataFrame) -> DataFrame:
    """Keys whose latest decisions agree on confirmed or false positive: key, ``verdict``, ``year`` (UTC)."""
    latest = latest_decisions(vetting, KEY, LABEL, "received_at")
    settled = latest.filter(~F.col("conflicting") & col(LABEL).isin(CONFIRMED, FALSE_POSITIVE))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    return settled.select(col(KEY), col(LABEL).alias("verdict"), F.year(day).alias("year"))


def backtest_model(model: PipelineModel, features: list[str], catalogue: DataFrame, vetting: DataFrame) -> DataFrame:
    """How well a model foresaw the verdicts on undecided catalogue rows, by the year in which they came.

    Returns ``year``, ``n_decided``, ``n_false_positive``, ``accuracy`` and ``auc``, which is null
    where a year has verdicts of one kind only. Missing model inputs count as 0.
    """
    undecided = catalogue.filter(col(LABEL) == F.lit(CANDIDATE))
    decided = model_inputs(undecided, [KEY], features).join(settled_verdicts(vetting), KEY)
    scored = model.transform(decided.withColumn("label", binary_label("verdict")))
    scored = scored.select("year", "label", pipeline_probability(scored).alias("probability"))
    right = (F.col("probability") > 0.5) == (F.col("label") == 1)
    counts = scored.groupBy("year").agg(
        F.count("*").alias("n_decided"),
        F.sum("label").cast("bigint").alias("n_false_positive"),
        F.avg(right.cast("double")).alias("accuracy"),
    )
    return counts.join(area_under_roc(scored, "probability", "label", group_cols=["year"]), "year")


def backtest_model_on_vetting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, load it, and hold it against the later verdicts on undecided rows."""
    path = f"{new_run_dir(spark, 'backtest')}/model"
    run = train(read_table(spark, data_dir, CLEANED), model_path=path)
    return backtest_model(load_model(path), run.features, read_table(spark, data_dir, RAW_CATALOGUE), read_table(spark, data_dir, VETTING))
