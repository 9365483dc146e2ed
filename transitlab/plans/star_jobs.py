"""Jobs that relate new and undecided objects to what is known about others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.functions.columns import col
from transitlab.functions.expressions import CANDIDATE, FALSE_POSITIVE
from transitlab.operators.neighbours import nearest_neighbours
from transitlab.operators.sky import nearest_positions
from transitlab.operators.timelines import as_of_join
from transitlab.operators.vetting import decisions_at
from transitlab.plans.catalogue import ARRIVALS, CLEANED, KEY, LABEL, RAW_CATALOGUE, VETTING
from transitlab.plans.model_jobs import model_inputs
from transitlab.sources.parquet import read_table

CONFIRMED = "CONFIRMED"

NEAREST_CATALOGUE_STAR_SQL = """
WITH a AS (SELECT DISTINCT rowid, ra, dec FROM koi_arrivals), s AS (SELECT DISTINCT kepid, ra, dec FROM koi_cumulative),
     d AS (SELECT rowid, kepid, degrees(2 * asin(sqrt(pow(sin(radians(a.dec - s.dec) / 2), 2)
                  + cos(radians(a.dec)) * cos(radians(s.dec)) * pow(sin(radians(a.ra - s.ra) / 2), 2)))) AS apart
           FROM a JOIN s ON abs(a.dec - s.dec) <= 0.1001),
     b AS (SELECT rowid, arg_min(kepid, (apart, kepid)) AS nearest_kepid, min(apart) AS separation_deg FROM d WHERE apart <= 0.1 GROUP BY rowid)
SELECT a.rowid, nearest_kepid, separation_deg FROM a LEFT JOIN b ON a.rowid = b.rowid
"""

STAR_VERDICT_AT_ARRIVAL_SQL = """
WITH a AS (SELECT DISTINCT rowid, kepid, arrived_at FROM koi_arrivals),
     s AS (SELECT DISTINCT rowid, kepid FROM koi_cumulative),
     v AS (SELECT s.kepid, v.received_at, count(DISTINCT coalesce('=' || v.koi_disposition, '')) > 1 AS several, min(v.koi_disposition) AS d
           FROM koi_vetting v JOIN s ON v.rowid = s.rowid GROUP BY 1, 2)
SELECT a.rowid, a.kepid, a.arrived_at, CASE WHEN NOT v.several THEN v.d END AS koi_disposition, v.received_at,
       coalesce(v.several, false) AS conflicting
FROM a ASOF LEFT JOIN v ON a.kepid = v.kepid AND a.arrived_at >= v.received_at
"""


def nearest_catalogue_star(spark: SparkSession, data_dir: str, limit_deg: float = 0.1) -> DataFrame:
    """The catalogue star that lies nearest to each arrival on the sky, if one is within ``limit_deg``.

    An arrival near a known star that isn't its own may be that star's light.
    """
    arrivals = read_table(spark, data_dir, ARRIVALS).select(KEY, "ra", "dec").dropDuplicates([KEY])
    stars = read_table(spark, data_dir, RAW_CATALOGUE).select(col("kepid").alias("place"), "ra", "dec")
    nearest = nearest_positions(arrivals.withColumnRenamed(KEY, "point"), stars, limit_deg)
    nearest = nearest.withColumnsRenamed({"point": KEY, "place": "nearest_kepid"})
    return arrivals.select(KEY).join(nearest, KEY, "left")


def star_verdict_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """What vetting had last said about any object of the same star when each candidate arrived."""
    arrivals = read_table(spark, data_dir, ARRIVALS).select(KEY, "kepid", "arrived_at").dropDuplicates([KEY])
    stars = read_table(spark, data_dir, RAW_CATALOGUE).select(KEY, "kepid").distinct()
    verdicts = decisions_at(read_table(spark, data_dir, VETTING).join(stars, KEY), "kepid", LABEL, "received_at")
    found = as_of_join(arrivals, verdicts, "kepid", "arrived_at", "received_at")
    return found.select(KEY, "kepid", "arrived_at", LABEL, "received_at", "conflicting").fillna({"conflicting": False})


def unusual_candidates(spark: SparkSession, data_dir: str, cells: int = 12) -> DataFrame:
    """How far each undecided candidate is from the most similar decided object, which is named.

    The farther, the less the classifier has to go by. Features are those of the training table, with
    missing values as 0, in units of their deviation over the decided rows.
    """
    features = [c for c in read_table(spark, data_dir, CLEANED).columns if c not in (KEY, LABEL)]
    catalogue = read_table(spark, data_dir, RAW_CATALOGUE)
    prepared = model_inputs(catalogue.where(col(LABEL).isin(CANDIDATE, CONFIRMED, FALSE_POSITIVE)), [KEY, LABEL], features)
    decided = prepared.where(col(LABEL) != CANDIDATE)
    deviations = decided.agg(*[F.stddev_samp(col(c)).alias(c) for c in features]).first()
    values = F.array(*[col(c).cast("double") / deviations[c] for c in features if deviations[c]]).alias("values")
    candidates = prepared.where(col(LABEL) == CANDIDATE).select(col(KEY).alias("key"), values)
    found = nearest_neighbours(candidates, decided.select(col(KEY).alias("key"), values), cells)
    found = found.select(F.col("key").alias(KEY), F.col("nearest").alias("nearest_rowid"), "distance")
    return candidates.select(F.col("key").alias(KEY)).distinct().join(found, KEY, "left")
