"""Each operator applied to its whole table: functions of (spark, data_dir).

``data_dir`` holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.llm import (
    chat,
    decontamination,
    html_extraction,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    sharding,
    subwords,
    toxicity,
)
from transitlab.session import new_run_dir
from transitlab.sources.parquet import read_table

SHARDS = 40


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards; where each went, and would go with one shard more."""
    docs = read_table(spark, data_dir, "documents")
    placed = sharding.write_shards(docs, new_run_dir(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: how often the fixed phrases stand there, and all labels."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents")).select("doc_id", "license_scan.*")
    starts = F.col("places.start").cast("array<bigint>")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    read = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return read.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    values = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    return found.select(
        F.col("id").alias("doc_id"),
        *[of(kind) for kind in personal_data.KINDS],
        F.sha2(personal_data.listed(values).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
        of(personal_data.TERM),
    )


def find_leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.find_benchmark_passages(docs, items)
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in mixed order, small sources more often than their size alone would have it."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    groups = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document, with cutoffs fitted on the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality_rules.quality_verdicts(docs, labels).withColumnRenamed("id", "doc_id")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probabilities of every document, by models fitted on the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity.score_toxicity(docs, labels).withColumnRenamed("id", "doc_id")


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations")).withColumnRenamed("conversation", "conv_id")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of every document, as digests, and the text that they decode to.

    ``tokenizer_dir`` holds the SentencePiece model; by default it is the folder in TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = subwords.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model, decoded_col="decoded")
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
