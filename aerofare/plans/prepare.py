"""Fare preparation: the cleaning job and the queries about its stages.

``prepare_fares`` chains the cleaning operators in the order that fixes the result: parse,
quarantine rejects, deduplicate (after the raw Route and Additional_Info columns are gone, so
rows that differ only there collapse), impute the stop count with the mode of the deduplicated
rows, log-transform the price, learn the interquartile fences on log price and trim, then derive
features under the training rules. The mode and fences are learned before any train/test split,
which flatters holdout metrics slightly; that order is kept on purpose so figures stay comparable.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aerofare.functions import features as fx
from aerofare.operators import cleaning, features
from aerofare.session import scratch_path
from aerofare.sources import snapshots, tables

PREPARED_COLUMNS = [
    "row_id", "Airline", "Source", "Destination", "Total_Stops", "Price", "Dep_hour",
    "Dep_minute", "Arrival_hour", "Arrival_minute", "Duration_mins", "Month_of_Journey",
    "Days_of_Journey", "Day_of_Week", "Quarter", "is_weekend", "Path", "Dep_Session",
    "Is_Long_Flight", "is_peak_season",
]


class UnreadableFareError(ValueError):
    """A strict preparation has met a fare that does not parse; ``row`` says where and what."""

    def __init__(self, row: Row):
        field = cleaning.RAW_FIELDS[row["reason"]]
        super().__init__(f"{field} of fare row {row['row_id']} ({row['workbook']}, sheet row {row['sheet_row']}) "
                         f"does not parse: {row['value']!r}")
        self.row = row


@dataclass
class PreparedFares:
    """What a preparation derives from the stored itineraries."""

    itineraries: DataFrame
    deduplicated: DataFrame
    mode_stops: DataFrame
    fences: DataFrame
    prepared: DataFrame


def accepted(itineraries: DataFrame) -> DataFrame:
    return itineraries.filter(~F.col("rejected")).drop("rejected")


def prepare(itineraries: DataFrame, rules: fx.FeatureRules = fx.TRAINING_RULES,
            accuracy: int | None = None, keep: Sequence[str] = ()) -> PreparedFares:
    """Learn the stop mode and the fences from ``cleaning.itineraries`` and apply them.

    The itineraries are read several times, so they should be a stored table. ``keep`` names columns of
    theirs that the prepared fares carry besides their own.
    """
    dedup = accepted(itineraries)
    # Imputing stops does not change prices, so the quartiles can be taken before imputation.
    mode = cleaning.mode_value(dedup, "Total_Stops", "mode_stops")
    logged = cleaning.log_price(dedup)
    fences = cleaning.quartile_fences(logged, "Price", accuracy=accuracy)
    lower, upper = cleaning.fence_values(fences)
    trimmed = logged.filter(F.col("Price").between(lower, upper)).withColumn(
        "Total_Stops", F.coalesce("Total_Stops", mode.scalar()))
    prepared = features.derive_fare_features(trimmed, rules).select(*PREPARED_COLUMNS, *keep)
    return PreparedFares(itineraries, dedup, mode, fences, prepared)


def prepare_fares_frame(raw: DataFrame) -> DataFrame:
    """The prepared fare table of a raw fare table, whose itineraries are stored on the way."""
    folder = scratch_path(raw.sparkSession, "itineraries")
    cleaning.itineraries(cleaning.parse_fares(raw)).write.parquet(folder)
    return prepare(raw.sparkSession.read.parquet(folder)).prepared


# Bump when the preparation changes, so existing snapshots are not reused.
PREPARATION_VERSION = "prepared-fares/2"


def stored_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed itineraries of the ``fares`` table under ``root``.

    Parsing and deduplication are the heavy part of preparation. Their result is materialised once
    per state of the input table (see ``sources.snapshots``); all that follows reads it.
    """
    return snapshots.materialized(
        spark, "itineraries", [tables.table_path(root, "fares")], PREPARATION_VERSION,
        lambda: cleaning.itineraries(cleaning.parse_fares(tables.read_fares(spark, root))))


def prepared_fares(spark: SparkSession, root: str) -> DataFrame:
    """Prepared fares of the ``fares`` table under ``root``.

    Materialised once per state of the input table (see ``sources.snapshots``), so the many
    questions, statistics and training jobs over prepared fares do not each re-run the cleaning.
    """
    return snapshots.materialized(
        spark, "prepared-fares", [tables.table_path(root, "fares")], PREPARATION_VERSION,
        lambda: prepare(stored_itineraries(spark, root)).prepared)


def stage_counts(p: PreparedFares) -> DataFrame:
    """One row of counts after each preparation stage, from one pass over the itineraries."""
    lower, upper = cleaning.fence_values(p.fences)
    x = F.log1p(F.col("Price").cast("double"))
    rejected, kept = F.col("rejected"), ~F.col("rejected")
    zero = F.lit(0).cast("bigint")
    counts = p.itineraries.agg(
        F.coalesce(F.sum("copies"), zero).alias("raw_rows"),
        F.coalesce(F.sum(F.when(rejected, F.col("copies"))), zero).alias("rejected"),
        F.count_if(kept).alias("after_dedup"),
        F.count_if(kept & F.col("Total_Stops").isNull()).alias("stops_filled"),
        F.count_if(kept & F.col("Price").isNull()).alias("null_price"),
        F.count_if(kept & ((x < lower) | (x > upper))).alias("outliers"),
        F.count_if(kept & x.between(lower, upper)).alias("prepared_rows"),
    )
    return counts.select("raw_rows", "rejected", (F.col("raw_rows") - F.col("rejected")).alias("accepted"),
                         "after_dedup", "stops_filled", "null_price", "outliers", "prepared_rows")


def run_prepare_fares(spark: SparkSession, root: str, output: str, strict: bool = False) -> dict:
    """The preparation job: read raw fares, write the quarantine and the prepared table, report.

    Writes ``rejects/`` (raw values and reasons) and ``prepared/`` as Parquet under ``output``
    and ``report`` with the stage counts, the imputed stop count and the two price fences. The
    raw table is parsed once for the rejects and once for everything else. With ``strict`` the first
    field that does not parse ends the job with an ``UnreadableFareError`` before anything is written.
    """
    if strict:
        for row in cleaning.first_unreadable(tables.read_fares(spark, root)).collect():
            raise UnreadableFareError(row)
    itineraries = stored_itineraries(spark, root)
    p = prepare(itineraries)
    cleaning.fare_rejects(tables.read_fares(spark, root)).write.mode("overwrite").parquet(
        f"{output}/rejects")
    p.prepared.write.mode("overwrite").parquet(f"{output}/prepared")
    fences = p.fences.first()
    report = stage_counts(p).first().asDict() | {
        "mode_stops": p.mode_stops.first()["mode_stops"], "q1": fences.q1, "q3": fences.q3,
        "lower_fence": fences.lower, "upper_fence": fences.upper}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{output}/report")
    return report


# --- queries over a fare folder -------------------------------------------------------------


def parse_fares(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every raw fare row, with the reason a row is rejected (NULL if accepted)."""
    return cleaning.parse_fares(tables.read_fares(spark, root))


def fare_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantine table of unparseable raw rows and returns it as read back."""
    out = scratch_path(spark, "fare-rejects")
    cleaning.fare_rejects(tables.read_fares(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duration_table(tables.read_fares(spark, root))


def dedup_fares(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_fares(cleaning.parse_fares(tables.read_fares(spark, root)))


def _deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``dedup_fares`` from the stored itineraries."""
    return accepted(stored_itineraries(spark, root))


def impute_stops(spark: SparkSession, root: str) -> DataFrame:
    """The stop-count mode of deduplicated fares and how many missing counts it fills."""
    dedup = _deduplicated(spark, root)
    mode = cleaning.mode_value(dedup, "Total_Stops", "mode_stops")
    filled = dedup.agg(F.count_if(F.col("Total_Stops").isNull()).alias("filled_rows"))
    imputed = dedup.withColumn("Total_Stops", F.coalesce(F.col("Total_Stops"), mode.scalar()))
    null_after = imputed.agg(F.count_if(F.col("Total_Stops").isNull()))
    return spark.range(1).select(
        mode.scalar().alias("mode_stops"),
        filled.scalar().alias("filled_rows"),
        null_after.scalar().alias("null_after"),
    )


def _fence_report(dedup: DataFrame, accuracy: int | None = None) -> DataFrame:
    logged = cleaning.log_price(dedup)
    fences = cleaning.quartile_fences(logged, "Price", accuracy=accuracy)
    counts = logged.agg(F.struct(
        F.count_if(cleaning.outside_fences(F.col("Price"), fences)).alias("outliers"),
        F.count(F.lit(1)).alias("all_rows"),
    )).scalar()
    return fences.select(
        "q1", "q3", "lower", "upper",
        counts["outliers"].alias("outliers"),
        (100.0 * counts["outliers"] / counts["all_rows"]).alias("outlier_pct"),
    )


def price_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact interquartile fences on log price and the count of fares strictly outside them."""
    return _fence_report(_deduplicated(spark, root))


def approx_price_fences(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Interquartile fences from a bounded-error quantile sketch, for very large fare tables.

    With ``accuracy`` 10,000 the sketch's rank error is at most n/10,000, inside the 0.001*n the
    fences need; the sketch is merged map-side, so memory does not grow with the rows.
    """
    logged = cleaning.log_price(_deduplicated(spark, root))
    return cleaning.quartile_fences(logged, "Price", accuracy=accuracy)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated fares whose log price lies strictly outside the fences, and on which side."""
    dedup = _deduplicated(spark, root)
    logged = dedup.select("row_id", "Airline", "Price").withColumn(
        "log_price", F.log1p(F.col("Price").cast("double")))
    fences = cleaning.quartile_fences(logged, "log_price")
    lower, upper = cleaning.fence_values(fences)
    side = F.when(F.col("log_price") < lower, F.lit("low")).when(F.col("log_price") > upper,
                                                                  F.lit("high"))
    return logged.withColumn("side", side).filter(F.col("side").isNotNull())


def fare_features(spark: SparkSession, root: str) -> DataFrame:
    parsed = cleaning.parse_fares(tables.read_fares(spark, root))
    return features.fare_features(cleaning.accepted_fares(parsed))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which parsed columns (the journey year included) hold at most one distinct value."""
    dedup = _deduplicated(spark, root).withColumn("journey_year", F.year("journey_date"))
    cols = ["Airline", "journey_year", "Source", "Destination", "Total_Stops", "Price",
            "Dep_hour", "Dep_minute", "Arrival_hour", "Arrival_minute", "Duration_mins"]
    return cleaning.constant_columns(dedup, cols)


def prepare_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return stage_counts(prepare(stored_itineraries(spark, root)))


def prepare_fares(spark: SparkSession, root: str) -> DataFrame:
    """Runs the preparation job into a fresh folder and returns the written prepared table."""
    out = scratch_path(spark, "prepare-fares")
    run_prepare_fares(spark, root, out)
    return spark.read.parquet(f"{out}/prepared")


def strict_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of a strict preparation: where it stopped and why, or how many rows it wrote."""
    out = scratch_path(spark, "strict-preparation")
    try:
        run_prepare_fares(spark, root, out, strict=True)
    except UnreadableFareError as error:
        outcome = (True, *error.row, 0)
    else:
        outcome = (False, None, None, None, None, None, spark.read.parquet(f"{out}/prepared").count())
    return spark.createDataFrame([outcome], "stopped boolean, reason string, row_id bigint, workbook string, "
                                            "sheet_row int, value string, written_rows bigint")


# --- the same stages in SQL (DuckDB dialect) over the ``fares`` view, used by the tests ---
# Written independently of the DataFrame code above and used by the tests to check it.

PARSED_FARES_SQL = r"""
SELECT row_id, Airline, journey_date, Source, Destination, Total_Stops, Price,
       Dep_hour, Dep_minute, Arrival_hour, Arrival_minute, Duration_mins,
       CASE WHEN journey_date IS NULL THEN 'date'
            WHEN Dep_hour IS NULL THEN 'dep_time'
            WHEN Arrival_hour IS NULL THEN 'arrival_time'
            WHEN Duration_mins IS NULL THEN 'duration' END AS reject_reason
FROM (
  SELECT row_id, Airline, Source, Destination, Price,
    CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
           THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
         WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS journey_date,
    CASE Total_Stops WHEN 'non-stop' THEN 0.0 WHEN '1 stop' THEN 1.0 WHEN '2 stops' THEN 2.0
         WHEN '3 stops' THEN 3.0 WHEN '4 stops' THEN 4.0 END AS Total_Stops,
    CASE WHEN dep_ok THEN dh END AS Dep_hour, CASE WHEN dep_ok THEN dm END AS Dep_minute,
    CASE WHEN arr_ok THEN ah END AS Arrival_hour, CASE WHEN arr_ok THEN am END AS Arrival_minute,
    CASE WHEN Duration IS NOT NULL AND NOT dur_bad
         THEN 60 * coalesce(TRY_CAST(replace(htoks[-1], 'h', '') AS BIGINT), 0)
              + coalesce(TRY_CAST(replace(mtoks[-1], 'm', '') AS BIGINT), 0) END AS Duration_mins
  FROM (
    SELECT *,
      regexp_matches(Dep_Time, '^[0-9]{1,2}:[0-9]{1,2}$') AND dh BETWEEN 0 AND 23
        AND dm BETWEEN 0 AND 59 AS dep_ok,
      regexp_matches(arr_txt, '^[0-9]{1,2}:[0-9]{1,2}$') AND ah BETWEEN 0 AND 23
        AND am BETWEEN 0 AND 59 AS arr_ok,
      coalesce(list_bool_or(list_transform(htoks,
                 lambda x: TRY_CAST(replace(x, 'h', '') AS BIGINT) IS NULL)), false)
        OR coalesce(list_bool_or(list_transform(mtoks,
                 lambda x: TRY_CAST(replace(x, 'm', '') AS BIGINT) IS NULL)), false) AS dur_bad
    FROM (
      SELECT *,
        TRY_CAST(regexp_extract(Dep_Time, '^([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS dh,
        TRY_CAST(regexp_extract(Dep_Time, '^([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS dm,
        TRY_CAST(regexp_extract(arr_txt, '^([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS ah,
        TRY_CAST(regexp_extract(arr_txt, '^([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS am,
        list_filter(toks, lambda x: contains(x, 'h')) AS htoks,
        list_filter(toks, lambda x: NOT contains(x, 'h') AND contains(x, 'm')) AS mtoks
      FROM (
        SELECT *,
          regexp_replace(Date_of_Journey, '^\s+|\s+$', '', 'g') AS d,
          split_part(Arrival_Time, ' ', 1) AS arr_txt,
          string_split_regex(regexp_replace(Duration, '^\s+|\s+$', '', 'g'), '\s+') AS toks
        FROM fares
      )
    )
  )
)
"""

DEDUP_FARES_SQL = f"""
SELECT min(row_id) AS row_id, Airline, journey_date, Source, Destination, Total_Stops, Price,
       Dep_hour, Dep_minute, Arrival_hour, Arrival_minute, Duration_mins, count(*) AS copies
FROM ({PARSED_FARES_SQL}) WHERE reject_reason IS NULL
GROUP BY Airline, journey_date, Source, Destination, Total_Stops, Price,
         Dep_hour, Dep_minute, Arrival_hour, Arrival_minute, Duration_mins
"""

MODE_STOPS_SQL = f"""
SELECT Total_Stops AS mode_stops FROM ({DEDUP_FARES_SQL}) WHERE Total_Stops IS NOT NULL
GROUP BY Total_Stops ORDER BY count(*) DESC, Total_Stops ASC LIMIT 1
"""

LOGGED_FARES_SQL = f"""
SELECT row_id, Airline, journey_date, Source, Destination,
       coalesce(Total_Stops, ({MODE_STOPS_SQL})) AS Total_Stops, ln(1 + Price) AS Price,
       Dep_hour, Dep_minute, Arrival_hour, Arrival_minute, Duration_mins
FROM ({DEDUP_FARES_SQL})
"""

PRICE_FENCES_BASE_SQL = f"""
SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT quantile_cont(Price, 0.25) AS q1, quantile_cont(Price, 0.75) AS q3
      FROM ({LOGGED_FARES_SQL}))
"""

PREPARED_FARES_SQL = f"""
SELECT row_id, Airline, Source, Destination, Total_Stops, Price, Dep_hour, Dep_minute,
       Arrival_hour, Arrival_minute, Duration_mins,
       month(journey_date) AS Month_of_Journey, day(journey_date) AS Days_of_Journey,
       isodow(journey_date) - 1 AS Day_of_Week, quarter(journey_date) AS Quarter,
       CASE WHEN isodow(journey_date) - 1 >= 4 THEN 1 ELSE 0 END AS is_weekend,
       Source || '-' || Destination AS Path,
       CASE WHEN Dep_hour BETWEEN 4 AND 7 THEN 'Early Morning'
            WHEN Dep_hour BETWEEN 8 AND 11 THEN 'Morning'
            WHEN Dep_hour BETWEEN 12 AND 15 THEN 'Noon'
            WHEN Dep_hour BETWEEN 16 AND 19 THEN 'Evening'
            WHEN Dep_hour BETWEEN 20 AND 23 THEN 'Night' ELSE 'Late Night' END AS Dep_Session,
       CASE WHEN Duration_mins > 480 THEN 1 ELSE 0 END AS Is_Long_Flight,
       CASE WHEN month(journey_date) IN (3, 5, 6, 12) THEN 1 ELSE 0 END AS is_peak_season
FROM ({LOGGED_FARES_SQL}) l, ({PRICE_FENCES_BASE_SQL}) f
WHERE l.Price BETWEEN f.lower AND f.upper
"""

FARE_REJECTS_SQL = f"""
SELECT f.row_id, f.workbook, f.sheet_row, f.Date_of_Journey, f.Dep_Time, f.Arrival_Time,
       f.Duration, p.reject_reason
FROM fares f JOIN ({PARSED_FARES_SQL}) p ON f.row_id = p.row_id
WHERE p.reject_reason IS NOT NULL
"""

PRICE_FENCES_SQL = f"""
SELECT f.q1, f.q3, f.lower, f.upper,
       (SELECT count(*) FROM ({LOGGED_FARES_SQL}) WHERE Price < f.lower OR Price > f.upper)
         AS outliers,
       100.0 * (SELECT count(*) FROM ({LOGGED_FARES_SQL}) WHERE Price < f.lower OR Price > f.upper)
         / (SELECT count(*) FROM ({DEDUP_FARES_SQL})) AS outlier_pct
FROM ({PRICE_FENCES_BASE_SQL}) f
"""

PRICE_OUTLIERS_SQL = f"""
SELECT d.row_id, d.Airline, d.Price, ln(1 + d.Price) AS log_price,
       CASE WHEN ln(1 + d.Price) < f.lower THEN 'low' ELSE 'high' END AS side
FROM ({DEDUP_FARES_SQL}) d, ({PRICE_FENCES_BASE_SQL}) f
WHERE d.Price IS NOT NULL AND (ln(1 + d.Price) < f.lower OR ln(1 + d.Price) > f.upper)
"""

IMPUTE_STOPS_SQL = f"""
SELECT ({MODE_STOPS_SQL}) AS mode_stops,
       (SELECT count(*) FROM ({DEDUP_FARES_SQL}) WHERE Total_Stops IS NULL) AS filled_rows,
       CAST(0 AS BIGINT) AS null_after
"""

FARE_FEATURES_SQL = f"""
SELECT row_id, month(journey_date) AS Month_of_Journey, day(journey_date) AS Days_of_Journey,
       isodow(journey_date) - 1 AS Day_of_Week, quarter(journey_date) AS Quarter,
       CASE WHEN isodow(journey_date) - 1 >= 4 THEN 1 ELSE 0 END AS is_weekend,
       Source || '-' || Destination AS Path,
       CASE WHEN Dep_hour BETWEEN 4 AND 7 THEN 'Early Morning'
            WHEN Dep_hour BETWEEN 8 AND 11 THEN 'Morning'
            WHEN Dep_hour BETWEEN 12 AND 15 THEN 'Noon'
            WHEN Dep_hour BETWEEN 16 AND 19 THEN 'Evening'
            WHEN Dep_hour BETWEEN 20 AND 23 THEN 'Night' ELSE 'Late Night' END AS Dep_Session,
       CASE WHEN Duration_mins > 480 THEN 1 ELSE 0 END AS Is_Long_Flight,
       CASE WHEN month(journey_date) IN (3, 5, 6, 12) THEN 1 ELSE 0 END AS is_peak_season
FROM ({PARSED_FARES_SQL}) WHERE reject_reason IS NULL
"""

CONSTANT_COLUMNS_SQL = f"""
UNPIVOT (
  SELECT count(DISTINCT Airline) AS Airline, count(DISTINCT year(journey_date)) AS journey_year,
         count(DISTINCT Source) AS Source, count(DISTINCT Destination) AS Destination,
         count(DISTINCT Total_Stops) AS Total_Stops, count(DISTINCT Price) AS Price,
         count(DISTINCT Dep_hour) AS Dep_hour, count(DISTINCT Dep_minute) AS Dep_minute,
         count(DISTINCT Arrival_hour) AS Arrival_hour,
         count(DISTINCT Arrival_minute) AS Arrival_minute,
         count(DISTINCT Duration_mins) AS Duration_mins
  FROM ({DEDUP_FARES_SQL})
) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
"""
CONSTANT_COLUMNS_SQL = f"""
SELECT column_name, distinct_values, distinct_values <= 1 AS is_constant
FROM ({CONSTANT_COLUMNS_SQL})
"""

DURATION_MINUTES_SQL = r"""
SELECT Duration, rows,
  CASE WHEN NOT dur_bad THEN 60 * coalesce(TRY_CAST(replace(htoks[-1], 'h', '') AS BIGINT), 0)
            + coalesce(TRY_CAST(replace(mtoks[-1], 'm', '') AS BIGINT), 0) END AS minutes
FROM (
  SELECT *,
    coalesce(list_bool_or(list_transform(htoks,
               lambda x: TRY_CAST(replace(x, 'h', '') AS BIGINT) IS NULL)), false)
      OR coalesce(list_bool_or(list_transform(mtoks,
               lambda x: TRY_CAST(replace(x, 'm', '') AS BIGINT) IS NULL)), false) AS dur_bad
  FROM (
    SELECT Duration, rows, list_filter(toks, lambda x: contains(x, 'h')) AS htoks,
           list_filter(toks, lambda x: NOT contains(x, 'h') AND contains(x, 'm')) AS mtoks
    FROM (SELECT Duration, count(*) AS rows,
                 string_split_regex(regexp_replace(Duration, '^\s+|\s+$', '', 'g'), '\s+') AS toks
          FROM fares WHERE Duration IS NOT NULL GROUP BY Duration)
  )
)
"""

PREPARE_STAGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM fares) AS raw_rows,
       (SELECT count(*) FROM ({PARSED_FARES_SQL}) WHERE reject_reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM ({PARSED_FARES_SQL}) WHERE reject_reason IS NULL) AS accepted,
       (SELECT count(*) FROM ({DEDUP_FARES_SQL})) AS after_dedup,
       (SELECT count(*) FROM ({DEDUP_FARES_SQL}) WHERE Total_Stops IS NULL) AS stops_filled,
       (SELECT count(*) FROM ({DEDUP_FARES_SQL}) WHERE Price IS NULL) AS null_price,
       (SELECT outliers FROM ({PRICE_FENCES_SQL})) AS outliers,
       (SELECT count(*) FROM ({PREPARED_FARES_SQL})) AS prepared_rows
"""

STRICT_PREPARATION_SQL = f"""
WITH bad AS (
  SELECT p.reject_reason AS reason, f.row_id, f.workbook, f.sheet_row,
         CASE p.reject_reason WHEN 'date' THEN Date_of_Journey WHEN 'dep_time' THEN Dep_Time
                              WHEN 'arrival_time' THEN Arrival_Time ELSE f.Duration END AS value
  FROM fares f JOIN ({PARSED_FARES_SQL}) p ON f.row_id = p.row_id WHERE p.reject_reason IS NOT NULL
  ORDER BY list_position(['date', 'dep_time', 'arrival_time', 'duration'], p.reject_reason), f.row_id
  LIMIT 1)
SELECT bad.row_id IS NOT NULL AS stopped, bad.reason, bad.row_id, bad.workbook, bad.sheet_row, bad.value,
       CASE WHEN bad.row_id IS NULL THEN (SELECT count(*) FROM ({PREPARED_FARES_SQL})) ELSE 0 END AS written_rows
FROM (SELECT 1) LEFT JOIN bad ON true
"""
