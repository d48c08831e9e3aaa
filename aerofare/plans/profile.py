"""Profiles of the raw fare table, as a data team runs them before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare import schemas
from aerofare.operators import cleaning, profiling
from aerofare.plans.prepare import DEDUP_FARES_SQL, PARSED_FARES_SQL, accepted, stored_itineraries
from aerofare.plans.questions import describe
from aerofare.sources import tables


def preview_fares(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The first thirty raw rows in file order, every column unchanged."""
    return profiling.preview(tables.read_fares(spark, root), n)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_profile(tables.read_fares(spark, root))


def describe_price(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of raw prices."""
    return describe(tables.read_fares(spark, root))


def info_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each Additional_Info value; one value dominating is why it is dropped."""
    return profiling.value_counts(tables.read_fares(spark, root), "Additional_Info")


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows over the raw sheet columns, and over the parsed deduplication columns."""
    raw = tables.read_fares(spark, root)
    # Accepted rows minus their distinct rows, from the deduplication's copy counts.
    dedup = accepted(stored_itineraries(spark, root))
    parsed = dedup.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint")).scalar()
    return spark.range(1).select(
        profiling.repeat_count(raw, schemas.RAW_FARE_COLUMNS).alias("raw_repeats"),
        parsed.alias("parsed_repeats"),
    )


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(tables.read_fares(spark, root))


def price_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Sample skewness of deduplicated fares before and after the log transform."""
    dedup = accepted(stored_itineraries(spark, root))
    price = dedup.filter(F.col("Price").isNotNull()).select(
        F.col("Price").cast("double").alias("v"), F.log1p(F.col("Price").cast("double")).alias("lv"))
    return price.agg(
        F.count(F.lit(1)).alias("n"),
        profiling.sample_skewness(F.col("v")).alias("skew_price"),
        profiling.sample_skewness(F.col("lv")).alias("skew_log"),
    )


def missingness_map(spark: SparkSession, root: str, block: int = 1000) -> DataFrame:
    return profiling.missingness_map(tables.read_fares(spark, root), block)


def itinerary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Fares whose times, duration, route and stop count contradict each other, to be mended in their workbook."""
    return cleaning.itinerary_conflicts(tables.read_fares(spark, root))


# --- the same queries in SQL (DuckDB dialect), used by the tests -----------------------------------------------------------

PREVIEW_FARES_SQL = "SELECT * FROM fares ORDER BY row_id LIMIT 30"

DESCRIBE_PRICE_SQL = """
SELECT count(Price) AS count, avg(Price) AS mean, stddev_samp(Price) AS std,
       CAST(min(Price) AS DOUBLE) AS min, quantile_cont(Price, 0.25) AS p25,
       quantile_cont(Price, 0.5) AS p50, quantile_cont(Price, 0.75) AS p75,
       CAST(max(Price) AS DOUBLE) AS max
FROM fares
"""

INFO_VALUE_COUNTS_SQL = """
SELECT Additional_Info, count(*) AS rows,
       count(*) / (SELECT count(Additional_Info) FROM fares) AS share
FROM fares WHERE Additional_Info IS NOT NULL GROUP BY Additional_Info
"""

DUPLICATE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM fares) - (SELECT count(*) FROM (
          SELECT DISTINCT Airline, Date_of_Journey, Source, Destination, Route, Dep_Time,
                 Arrival_Time, Duration, Total_Stops, Additional_Info, Price FROM fares))
         AS raw_repeats,
       (SELECT sum(copies) FROM ({DEDUP_FARES_SQL})) - (SELECT count(*) FROM ({DEDUP_FARES_SQL}))
         AS parsed_repeats
"""

NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fares)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""

TABLE_PROFILE_SQL = """
WITH c AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM fares) ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT c.column_name, CAST(i.ordinal_position AS INTEGER) AS position,
       CASE i.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(i.data_type) END AS data_type,
       c.non_null, (SELECT count(*) FROM fares) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'fares')
            AS INTEGER) AS column_count
FROM c JOIN information_schema.columns i ON i.table_name = 'fares' AND i.column_name = c.column_name
"""

PRICE_SKEWNESS_SQL = f"""
SELECT count(*) AS n,
  CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skew_price,
  CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(lv) = 0 THEN 0.0 ELSE skewness(lv) END AS skew_log
FROM (SELECT CAST(Price AS DOUBLE) AS v, ln(1 + Price) AS lv FROM ({DEDUP_FARES_SQL})
      WHERE Price IS NOT NULL)
"""

MISSINGNESS_MAP_SQL = """
WITH n AS (SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 1000 AS block FROM fares),
u AS (
  UNPIVOT (SELECT block, count(*) AS rows, count(*) - count(COLUMNS(* EXCLUDE (block)))
           FROM n GROUP BY block)
  ON COLUMNS(* EXCLUDE (block, rows)) INTO NAME column_name VALUE nulls
)
SELECT CAST(block AS BIGINT) AS block, column_name, rows, nulls / rows AS null_rate FROM u
"""

ITINERARY_CONFLICTS_SQL = f"""
WITH landed AS (
  SELECT p.*, f.workbook, f.sheet_row, f.Route,
         p.journey_date + to_minutes(60 * p.Dep_hour + p.Dep_minute + p.Duration_mins) AS landing,
         regexp_extract(f.Arrival_Time, '^[^ ]* (.*)$', 1, 's') AS written
  FROM ({PARSED_FARES_SQL}) p JOIN fares f USING (row_id) WHERE p.reject_reason IS NULL
), found AS (
  SELECT row_id, workbook, sheet_row, list_filter([
    CASE WHEN hour(landing) <> Arrival_hour OR minute(landing) <> Arrival_minute THEN 'arrival_time' END,
    CASE WHEN regexp_full_match(written, '\\s*') THEN
           CASE WHEN CAST(landing AS DATE) <> journey_date THEN 'arrival_date' END
         WHEN NOT regexp_full_match(lower(written),
           '\\s*0?' || day(landing) || ' ' || lower(strftime(landing, '%b')) || '\\s*') THEN 'arrival_date' END,
    CASE WHEN len(list_filter(string_split(Route, '→'), lambda x: trim(x) <> '')) <> Total_Stops + 2
         THEN 'stops' END], lambda x: x IS NOT NULL) AS conflicts
  FROM landed
)
SELECT * FROM found WHERE len(conflicts) > 0
"""
