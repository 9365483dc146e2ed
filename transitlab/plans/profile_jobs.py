"""Profiling jobs over the raw catalogue, the cleaned table and the arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.expressions import CANDIDATE
from transitlab.operators.cleaning import exclude_value
from transitlab.operators.profiling import (
    approx_cardinality,
    column_cardinality,
    describe_columns,
    describe_numeric,
    distinct_count,
    key_duplicate_report,
    missing_value_report,
    profile_columns,
    table_shape,
    value_counts,
)
from transitlab.operators.projection import select_by_position as project_positions
from transitlab.operators.projection import preview, select_columns
from transitlab.plans.catalogue import ARRIVAL_IDS, ARRIVALS, CLEANED, DROPPED_COLUMNS, KEY, LABEL, RAW_CATALOGUE
from transitlab.plans.cleaning import filtered_catalogue
from transitlab.sources.parquet import read_table


# SQL statements (DuckDB dialect) of what the jobs below return, over views named
# after the tables; the tests compare each job with its statement.
TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
         WHERE table_name = 'koi_cumulative') AS n_columns
FROM koi_cumulative
"""

DISPOSITION_COUNTS_SQL = """
SELECT koi_disposition, count(*) AS count FROM koi_cumulative GROUP BY koi_disposition
"""

DISPOSITION_COUNTS_BY_STAR_SQL = """
SELECT kepid, koi_disposition, count(*) AS count FROM koi_cumulative GROUP BY kepid, koi_disposition
"""

DISPOSITION_COUNTS_BY_DELIVERY_SQL = """
SELECT koi_tce_delivname, koi_disposition, count(*) AS count
FROM koi_cumulative GROUP BY koi_tce_delivname, koi_disposition
"""

DISTINCT_COUNT_WITH_NULL_SQL = """
SELECT count(DISTINCT koi_eccen_err1) + CASE WHEN count(*) > count(koi_eccen_err1) THEN 1 ELSE 0 END AS n_distinct
FROM koi_cumulative WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE'
"""

DESCRIBE_DECIDED_COLUMNS_SQL = """
WITH decided AS (SELECT * FROM koi_cumulative WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE')
SELECT 'koi_disposition' AS "column", count(koi_disposition) AS count,
       avg(TRY_CAST(koi_disposition AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(koi_disposition AS DOUBLE)) AS stddev,
       min(koi_disposition) AS min, max(koi_disposition) AS max
FROM decided
UNION ALL
SELECT 'koi_eccen', count(koi_eccen), avg(koi_eccen), stddev_samp(koi_eccen),
       CAST(min(koi_eccen) AS VARCHAR), CAST(max(koi_eccen) AS VARCHAR)
FROM decided
"""

ROWID_DUPLICATE_REPORT_SQL = """
WITH versions AS (SELECT DISTINCT * FROM koi_cumulative),
     repeated AS (SELECT rowid, count(*) AS n_rows FROM koi_cumulative GROUP BY rowid HAVING count(*) >= 2)
SELECT r.rowid, r.n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM repeated r JOIN versions v ON v.rowid = r.rowid
GROUP BY r.rowid, r.n_rows
"""

FIRST_ROWS_BY_ROWID_SQL = """
SELECT rowid, kepid, kepoi_name, koi_disposition, koi_score FROM koi_cumulative ORDER BY rowid LIMIT 5
"""

COLUMNS_10_TO_19_SQL = """
SELECT koi_score, koi_fpflag_nt, koi_fpflag_ss, koi_fpflag_co, koi_fpflag_ec, koi_disp_prov, koi_comment,
       koi_period, koi_period_err1, koi_period_err2
FROM koi_cumulative
"""


def table_shape_of_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats counted) and columns of the raw catalogue."""
    return table_shape(read_table(spark, data_dir, RAW_CATALOGUE))


def disposition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact disposition text, null being a group."""
    return value_counts(read_table(spark, data_dir, RAW_CATALOGUE), LABEL)


def disposition_counts_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (star, disposition): how objects of each class spread over stars.

    One star may own a large share of the rows; the partial aggregation sums its
    rows inside each task, so no task receives that star's rows one by one.
    """
    return value_counts(read_table(spark, data_dir, RAW_CATALOGUE), "kepid", LABEL)


def disposition_counts_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (processing delivery, disposition)."""
    return value_counts(read_table(spark, data_dir, RAW_CATALOGUE), "koi_tce_delivname", LABEL)


def distinct_count_with_null(spark: SparkSession, data_dir: str, column: str = "koi_eccen_err1") -> DataFrame:
    """Distinct values of one column over decided rows, null counting as a value."""
    decided = exclude_value(read_table(spark, data_dir, RAW_CATALOGUE), LABEL, CANDIDATE)
    return distinct_count(decided, column)


def cleaned_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every column of the cleaned table, with a constant flag."""
    return column_cardinality(read_table(spark, data_dir, CLEANED)).orderBy("position").drop("position")


def describe_decided_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = (LABEL, "koi_eccen")
) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of chosen columns over decided rows."""
    decided = exclude_value(read_table(spark, data_dir, RAW_CATALOGUE), LABEL, CANDIDATE)
    return describe_columns(decided, list(columns))


def describe_cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the cleaned table but the key."""
    return describe_numeric(read_table(spark, data_dir, CLEANED), exclude=[KEY])


def profile_raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, nulls and distinct values of every raw catalogue column, flagging constants."""
    return profile_columns(read_table(spark, data_dir, RAW_CATALOGUE))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every raw catalogue column, in one pass."""
    return approx_cardinality(read_table(spark, data_dir, RAW_CATALOGUE))


def rowid_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids on two or more catalogue rows, and whether their copies differ."""
    return key_duplicate_report(read_table(spark, data_dir, RAW_CATALOGUE), KEY)


def constant_columns_after_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of the columns left after removing candidates and the listed columns.

    ``dropped`` marks the columns the cleaning job removes as constant.
    """
    kept = filtered_catalogue(read_table(spark, data_dir, RAW_CATALOGUE), LABEL, CANDIDATE, DROPPED_COLUMNS)
    return column_cardinality(kept).orderBy("position").select("column", "n_distinct", F.col("is_constant").alias("dropped"))


def first_rows_by_rowid(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` catalogue rows with the smallest row ids, ascending (a top-n, not a full sort)."""
    df = read_table(spark, data_dir, RAW_CATALOGUE)
    shown = select_columns(df, [KEY, "kepid", "kepoi_name", LABEL, "koi_score"])
    return preview(shown, n, order_by=[KEY])


def columns_10_to_19(spark: SparkSession, data_dir: str, start: int = 9, stop: int = 19) -> DataFrame:
    """The raw catalogue's columns at positions ``start`` to ``stop - 1``."""
    return project_positions(read_table(spark, data_dir, RAW_CATALOGUE), start, stop)


def feature_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which arrival columns can be fed to the model as they are (numeric, no null, no NaN)."""
    arrivals = read_table(spark, data_dir, ARRIVALS)
    candidates = [c for c in arrivals.columns if c not in set(ARRIVAL_IDS)]
    return missing_value_report(arrivals, candidates)
