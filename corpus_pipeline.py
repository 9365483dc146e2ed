"""From raw documents to shuffled training shards.

``STAGES`` lists (name, function) in order. Each function takes (spark, docs, data_dir) and returns
the documents it keeps; ``data_dir`` holds the ``labels`` and ``benchmark`` tables. The last one
returns them with their places in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlab.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from transitlab.llm.tables import written
from transitlab.session import new_run_dir
from transitlab.sources.parquet import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources so that every source has its target share."""
    return mixing.mix_sources(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards."""
    return sharding.write_shards(docs, new_run_dir(spark, "corpus-shards"), shards=40)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
