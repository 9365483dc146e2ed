"""Jobs for each step of the cleaning job, and the cleaning job over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlab.functions.expressions import CANDIDATE
from transitlab.operators.cleaning import (
    add_error_bounds,
    drop_constant_columns,
    exclude_value,
    fill_numeric_nulls,
    join_on_key,
    split_features_labels,
)
from transitlab.operators.profiling import value_shares
from transitlab.operators.projection import drop_columns, select_columns
from transitlab.plans.catalogue import CLEANED, DROPPED_COLUMNS, KEY, LABEL, RADIUS_RATIO, RAW_CATALOGUE
from transitlab.plans.cleaning import clean, filtered_catalogue
from transitlab.session import new_run_dir
from transitlab.sources.csv import read_csv, write_csv
from transitlab.sources.parquet import read_table

PROTECTED = (KEY, LABEL, *RADIUS_RATIO)


# SQL statements (DuckDB dialect) of what the jobs below return, over views named
# after the tables; the tests compare each job with its statement.
EXCLUDE_CANDIDATES_SQL = """
SELECT * FROM koi_cumulative WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE'
"""

DROP_LISTED_COLUMNS_SQL = """
SELECT * EXCLUDE ("index", kepid, koi_eccen_err1, koi_fpflag_nt, koi_fpflag_ss, koi_fpflag_co, koi_fpflag_ec, koi_sparprov, koi_trans_mod, koi_datalink_dvr, koi_datalink_dvs, koi_tce_delivname, koi_parm_prov, koi_limbdark_mod, koi_fittype, koi_disp_prov, koi_comment, kepoi_name, kepler_name, koi_vet_date, koi_pdisposition)
FROM koi_cumulative
"""

# On these tables koi_vet_stat, koi_longp and koi_ldm_coeff4 hold one value over the decided rows.
DROP_CONSTANT_COLUMNS_SQL = """
SELECT * EXCLUDE ("index", kepid, koi_eccen_err1, koi_fpflag_nt, koi_fpflag_ss, koi_fpflag_co, koi_fpflag_ec, koi_sparprov, koi_trans_mod, koi_datalink_dvr, koi_datalink_dvs, koi_tce_delivname, koi_parm_prov, koi_limbdark_mod, koi_fittype, koi_disp_prov, koi_comment, kepoi_name, kepler_name, koi_vet_date, koi_pdisposition,
                  koi_vet_stat, koi_longp, koi_ldm_coeff4)
FROM koi_cumulative WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE'
"""

FILL_NUMERIC_NULLS_SQL = """
SELECT * REPLACE (
  CASE WHEN koi_score IS NULL OR isnan(koi_score) THEN 0.0 ELSE koi_score END AS koi_score,
  CASE WHEN koi_period IS NULL OR isnan(koi_period) THEN 0.0 ELSE koi_period END AS koi_period,
  CASE WHEN koi_period_err1 IS NULL OR isnan(koi_period_err1) THEN 0.0 ELSE koi_period_err1 END AS koi_period_err1,
  CASE WHEN koi_period_err2 IS NULL OR isnan(koi_period_err2) THEN 0.0 ELSE koi_period_err2 END AS koi_period_err2,
  CASE WHEN koi_time0bk IS NULL OR isnan(koi_time0bk) THEN 0.0 ELSE koi_time0bk END AS koi_time0bk,
  CASE WHEN koi_time0bk_err1 IS NULL OR isnan(koi_time0bk_err1) THEN 0.0 ELSE koi_time0bk_err1 END AS koi_time0bk_err1,
  CASE WHEN koi_time0bk_err2 IS NULL OR isnan(koi_time0bk_err2) THEN 0.0 ELSE koi_time0bk_err2 END AS koi_time0bk_err2,
  CASE WHEN koi_impact IS NULL OR isnan(koi_impact) THEN 0.0 ELSE koi_impact END AS koi_impact,
  CASE WHEN koi_duration IS NULL OR isnan(koi_duration) THEN 0.0 ELSE koi_duration END AS koi_duration,
  CASE WHEN koi_depth IS NULL OR isnan(koi_depth) THEN 0.0 ELSE koi_depth END AS koi_depth,
  CASE WHEN koi_ror IS NULL OR isnan(koi_ror) THEN 0.0 ELSE koi_ror END AS koi_ror,
  CASE WHEN koi_ror_err1 IS NULL OR isnan(koi_ror_err1) THEN 0.0 ELSE koi_ror_err1 END AS koi_ror_err1,
  CASE WHEN koi_ror_err2 IS NULL OR isnan(koi_ror_err2) THEN 0.0 ELSE koi_ror_err2 END AS koi_ror_err2,
  CASE WHEN koi_eccen IS NULL OR isnan(koi_eccen) THEN 0.0 ELSE koi_eccen END AS koi_eccen,
  CASE WHEN koi_prad IS NULL OR isnan(koi_prad) THEN 0.0 ELSE koi_prad END AS koi_prad,
  CASE WHEN koi_teq IS NULL OR isnan(koi_teq) THEN 0.0 ELSE koi_teq END AS koi_teq,
  CASE WHEN koi_insol IS NULL OR isnan(koi_insol) THEN 0.0 ELSE koi_insol END AS koi_insol,
  CASE WHEN koi_model_snr IS NULL OR isnan(koi_model_snr) THEN 0.0 ELSE koi_model_snr END AS koi_model_snr,
  CASE WHEN koi_steff IS NULL OR isnan(koi_steff) THEN 0.0 ELSE koi_steff END AS koi_steff,
  CASE WHEN koi_slogg IS NULL OR isnan(koi_slogg) THEN 0.0 ELSE koi_slogg END AS koi_slogg,
  CASE WHEN koi_srad IS NULL OR isnan(koi_srad) THEN 0.0 ELSE koi_srad END AS koi_srad,
  CASE WHEN koi_smass IS NULL OR isnan(koi_smass) THEN 0.0 ELSE koi_smass END AS koi_smass,
  CASE WHEN ra IS NULL OR isnan(ra) THEN 0.0 ELSE ra END AS ra,
  CASE WHEN dec IS NULL OR isnan(dec) THEN 0.0 ELSE dec END AS dec,
  CASE WHEN koi_kepmag IS NULL OR isnan(koi_kepmag) THEN 0.0 ELSE koi_kepmag END AS koi_kepmag,
  coalesce(koi_tce_plnt_num, 0) AS koi_tce_plnt_num)
FROM (""" + DROP_CONSTANT_COLUMNS_SQL + """)
"""

RADIUS_RATIO_BOUNDS_SQL = """
SELECT rowid, koi_ror, koi_ror_err1, koi_ror_err2,
       koi_ror + koi_ror_err1 AS koi_ror_max, koi_ror + koi_ror_err2 AS koi_ror_min
FROM koi_cumulative
"""

CLASS_BALANCE_AFTER_CLEANING_SQL = """
WITH decided AS (SELECT rowid, koi_disposition FROM koi_cumulative
                 WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE'),
     joined AS (SELECT l.koi_disposition FROM decided f JOIN decided l ON f.rowid = l.rowid)
SELECT koi_disposition, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM joined GROUP BY koi_disposition
"""

CLEANED_LABELS_SQL = """
SELECT rowid, koi_disposition FROM koi_cleaned
"""

JOIN_CLEANED_FEATURES_LABELS_SQL = """
SELECT f.* EXCLUDE (koi_disposition), l.koi_disposition
FROM koi_cleaned f JOIN (SELECT rowid, koi_disposition FROM koi_cleaned) l ON f.rowid = l.rowid
"""

CLEAN_CATALOGUE_SQL = """
WITH filled AS (""" + FILL_NUMERIC_NULLS_SQL + """)
SELECT f.* EXCLUDE (koi_disposition), l.koi_disposition,
       f.koi_ror + f.koi_ror_err1 AS koi_ror_max, f.koi_ror + f.koi_ror_err2 AS koi_ror_min
FROM filled f JOIN (SELECT rowid, koi_disposition FROM filled) l ON f.rowid = l.rowid
"""


def exclude_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose disposition is not exactly ``CANDIDATE``; null rows stay."""
    return exclude_value(read_table(spark, data_dir, RAW_CATALOGUE), LABEL, CANDIDATE)


def drop_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without the 21 identifier, leaking and inessential columns."""
    return drop_columns(read_table(spark, data_dir, RAW_CATALOGUE), DROPPED_COLUMNS)


def drop_constant_catalogue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided rows without the listed columns and without one-valued columns (null counting)."""
    kept = filtered_catalogue(read_table(spark, data_dir, RAW_CATALOGUE))
    return drop_constant_columns(kept, protect=PROTECTED)


def fill_catalogue_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned decided rows with numeric null and NaN replaced by 0."""
    return fill_numeric_nulls(drop_constant_catalogue_columns(spark, data_dir))


def cleaned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels half of the cleaned table split into features and labels."""
    _, labels = split_features_labels(read_table(spark, data_dir, CLEANED), KEY, LABEL)
    return labels


def join_cleaned_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features joined back to labels on the key: a key on k rows gives k*k rows."""
    features, labels = split_features_labels(read_table(spark, data_dir, CLEANED), KEY, LABEL)
    return join_on_key(features, labels, KEY)


def radius_ratio_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row's radius ratio, its errors and the bounds value + error."""
    value, upper, lower = RADIUS_RATIO
    rows = select_columns(read_table(spark, data_dir, RAW_CATALOGUE), [KEY, value, upper, lower])
    return add_error_bounds(rows, value, upper, lower, f"{value}_max", f"{value}_min")


def class_balance_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per disposition, and their share, after candidate removal and the label join.

    Only the key and label take part: the label join multiplies a key on k kept
    rows into k*k rows whatever the other columns hold.
    """
    decided = exclude_value(read_table(spark, data_dir, RAW_CATALOGUE), LABEL, CANDIDATE)
    keys, labels = select_columns(decided, [KEY]), select_columns(decided, [KEY, LABEL])
    return value_shares(join_on_key(keys, labels, KEY), LABEL)


def clean_catalogue_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning transform applied to the raw catalogue's Parquet table (lazy after pruning)."""
    return clean(read_table(spark, data_dir, RAW_CATALOGUE))


def write_cleaned_csv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write the cleaned table as comma-separated text and read it back.

    The text goes to a fresh folder of this run. Read back with a header and
    inferred types.
    """
    cleaned = read_table(spark, data_dir, CLEANED)
    out = f"{new_run_dir(spark, 'cleaned-csv')}/cleaned"
    write_csv(cleaned, out, single_file=single_file, overwrite=True)
    return read_csv(spark, out)
