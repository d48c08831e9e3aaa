"""Jobs over the price requests received by the scoring service and its prediction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerofare.operators import requests as R
from aerofare.functions.clock import utc_date
from aerofare.plans.prepare import PREPARED_FARES_SQL, prepared_fares
from aerofare.session import scratch_path
from aerofare.sources import history, snapshots, tables
from aerofare.sources.requests import first_deliveries, read_requests as decode


# Bump when decoding changes, so existing snapshots are not reused.
DECODING_VERSION = "decoded-requests/1"


def decoded_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each request's first delivery with its decoded fields, materialised per input state."""
    return snapshots.materialized(
        spark, "decoded-requests", [tables.table_path(root, "fare_requests")], DECODING_VERSION,
        lambda: decode(tables.read_fare_requests(spark, root)))


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.validate(decoded_requests(spark, root))


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    return validated_requests(spark, root).filter(F.col("valid"))


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The eight typed fields of each request's first delivery, unreadable bodies flagged."""
    return decoded_requests(spark, root)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each request; rejected ones are written to a quarantine folder."""
    checked = validated_requests(spark, root)
    quarantine = scratch_path(spark, "request-rejects")
    checked.filter(~F.col("valid")).write.parquet(quarantine)
    return checked.select("request_id", "valid", "reasons")


def adapt_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.adapt(valid_requests(spark, root))


def enforce_signature(spark: SparkSession, root: str) -> DataFrame:
    return R.enforce_signature(adapt_requests(spark, root))


def form_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return R.form_violations(valid_requests(spark, root), tables.read_form_choices(spark, root))


def feature_rule_drift(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_drift(valid_requests(spark, root))


def unseen_request_levels(spark: SparkSession, root: str) -> DataFrame:
    return R.unseen_levels(valid_requests(spark, root), prepared_fares(spark, root))


def request_quota(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Each caller's requests beyond ten per clock minute, a redelivery counted once."""
    envelope = tables.read_fare_requests(spark, root).drop("body")
    return R.request_quota(first_deliveries(envelope), limit)


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the history: records, priced records, mean, max and negative prices."""
    h = tables.read_price_history(spark, root)
    p = F.col("predicted_price")
    neg = F.count_if(p < 0)
    return h.groupBy(utc_date("search_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(p).alias("priced"), F.avg(p).alias("mean"),
        F.max(p).alias("max"), neg.alias("negatives"), (neg > 0).alias("any_negative"))


def recent_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` newest history records (ties on time broken by the larger id), newest first."""
    h = tables.read_price_history(spark, root)
    top = h.orderBy(F.col("search_time").desc(), F.col("id").desc()).limit(n)
    # The top-k is at most n rows, so numbering it in one partition is bounded by n.
    return top.select(
        F.row_number().over(
            Window.orderBy(F.col("search_time").desc(), F.col("id").desc())).alias("rank"),
        *history.HISTORY_COLUMNS)


def append_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history records to a fresh day-partitioned store, replays them, reads back."""
    target = scratch_path(spark, "history")
    batch = tables.read_price_history(spark, root)
    history.append_history(batch, target)
    history.append_history(batch, target)
    return history.read_history(spark, target)


# --- the same queries in SQL (DuckDB dialect), used by the tests -----------------------------------------------------------

_FIELD_TEXT = ("CASE WHEN json_type(b, '$.{f}') = 'VARCHAR' "
               "THEN json_extract_string(b, '$.{f}') END AS {f}")
_FIELD_INT = ("CAST(CASE WHEN json_type(b, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
              "AND CAST(json_extract(b, '$.{f}') AS DOUBLE) = "
              "floor(CAST(json_extract(b, '$.{f}') AS DOUBLE)) "
              "AND CAST(json_extract(b, '$.{f}') AS DOUBLE) BETWEEN -2147483648 AND 2147483647 "
              "THEN CAST(CAST(json_extract(b, '$.{f}') AS DOUBLE) AS INTEGER) "
              "WHEN json_type(b, '$.{f}') = 'VARCHAR' "
              "AND regexp_matches(json_extract_string(b, '$.{f}'), '^[+-]?[0-9]+$') "
              "THEN TRY_CAST(json_extract_string(b, '$.{f}') AS INTEGER) END AS INTEGER) AS {f}")
_FIELD_NUM = ("CASE WHEN json_type(b, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
              "THEN CAST(json_extract(b, '$.{f}') AS DOUBLE) "
              "WHEN json_type(b, '$.{f}') = 'VARCHAR' AND regexp_matches("
              "json_extract_string(b, '$.{f}'), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
              "THEN TRY_CAST(json_extract_string(b, '$.{f}') AS DOUBLE) END AS {f}")

READ_REQUESTS_SQL = f"""
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM fare_requests) WHERE rn = 1
), o AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM f
)
SELECT request_id, request_time, received_at, user_sub, client_ip,
  {_FIELD_TEXT.format(f='Airline')}, {_FIELD_TEXT.format(f='Source')},
  {_FIELD_TEXT.format(f='Destination')}, {_FIELD_TEXT.format(f='Departure_Date')},
  {_FIELD_INT.format(f='Dep_hour')}, {_FIELD_INT.format(f='Arrival_hour')},
  {_FIELD_NUM.format(f='Duration_mins')}, {_FIELD_INT.format(f='Total_Stops')},
  b IS NULL AS corrupt
FROM o
"""

_VALIDATED = f"""
WITH d AS ({READ_REQUESTS_SQL}),
v AS (
  SELECT *, CASE WHEN corrupt THEN ['corrupt'] ELSE list_filter([
      CASE WHEN Airline IS NULL THEN 'missing:Airline' END,
      CASE WHEN Source IS NULL THEN 'missing:Source' END,
      CASE WHEN Destination IS NULL THEN 'missing:Destination' END,
      CASE WHEN Departure_Date IS NULL THEN 'missing:Departure_Date' END,
      CASE WHEN Dep_hour IS NULL THEN 'missing:Dep_hour' END,
      CASE WHEN Arrival_hour IS NULL THEN 'missing:Arrival_hour' END,
      CASE WHEN Duration_mins IS NULL THEN 'missing:Duration_mins' END,
      CASE WHEN Total_Stops IS NULL THEN 'missing:Total_Stops' END,
      CASE WHEN Departure_Date IS NOT NULL AND NOT (
             regexp_matches(Departure_Date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
             AND try_strptime(Departure_Date, '%Y-%m-%d') IS NOT NULL) THEN 'date' END,
      CASE WHEN Dep_hour NOT BETWEEN 0 AND 23 THEN 'dep_hour' END,
      CASE WHEN Arrival_hour NOT BETWEEN 0 AND 23 THEN 'arrival_hour' END,
      CASE WHEN Duration_mins <= 0 THEN 'duration' END,
      CASE WHEN Total_Stops NOT BETWEEN 0 AND 4 THEN 'stops' END
    ], lambda x: x IS NOT NULL) END AS reasons
  FROM d
),
ok AS (SELECT *, CAST(strptime(Departure_Date, '%Y-%m-%d') AS DATE) AS dd FROM v WHERE len(reasons) = 0)
"""

VALIDATE_REQUESTS_SQL = _VALIDATED + "SELECT request_id, len(reasons) = 0 AS valid, reasons FROM v"

_SERVING_SESSION = """CASE WHEN Dep_hour BETWEEN 5 AND 11 THEN 'Morning'
  WHEN Dep_hour BETWEEN 12 AND 16 THEN 'Afternoon' WHEN Dep_hour BETWEEN 17 AND 20 THEN 'Evening'
  ELSE 'Night' END"""
_TRAINING_SESSION = """CASE WHEN Dep_hour BETWEEN 4 AND 7 THEN 'Early Morning'
  WHEN Dep_hour BETWEEN 8 AND 11 THEN 'Morning' WHEN Dep_hour BETWEEN 12 AND 15 THEN 'Noon'
  WHEN Dep_hour BETWEEN 16 AND 19 THEN 'Evening' WHEN Dep_hour BETWEEN 20 AND 23 THEN 'Night'
  ELSE 'Late Night' END"""

ADAPT_REQUESTS_SQL = _VALIDATED + f"""
SELECT request_id, Airline, Source, Destination, {_SERVING_SESSION} AS Dep_Session,
  CAST(Total_Stops AS DOUBLE) AS Total_Stops, Dep_hour, Arrival_hour,
  CAST(trunc(Duration_mins) AS BIGINT) AS Duration_mins,
  CAST(month(dd) AS INTEGER) AS Month_of_Journey, CAST(day(dd) AS INTEGER) AS Days_of_Journey,
  CAST(isodow(dd) - 1 AS INTEGER) AS Day_of_Week,
  CAST(CASE WHEN isodow(dd) - 1 >= 5 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
  CAST(CASE WHEN Duration_mins > 300 THEN 1 ELSE 0 END AS BIGINT) AS Is_Long_Flight,
  CAST(CASE WHEN month(dd) IN (3, 5, 6, 12) THEN 1 ELSE 0 END AS BIGINT) AS is_peak_season
FROM ok
"""
ENFORCE_SIGNATURE_SQL = ADAPT_REQUESTS_SQL

FORM_RULE_VIOLATIONS_SQL = _VALIDATED + """
, r AS (
  SELECT request_id, list_filter([
    CASE WHEN Source = Destination THEN 'same_city' END,
    CASE WHEN Duration_mins < 30 OR Duration_mins > 3000 THEN 'duration' END,
    CASE WHEN Airline NOT IN (SELECT label FROM form_choices WHERE kind = 'airline')
         THEN 'airline' END,
    CASE WHEN Source NOT IN (SELECT label FROM form_choices WHERE kind = 'city') THEN 'source' END,
    CASE WHEN Destination NOT IN (SELECT label FROM form_choices WHERE kind = 'city')
         THEN 'destination' END], lambda x: x IS NOT NULL) AS reasons
  FROM ok
)
SELECT request_id, reasons FROM r WHERE len(reasons) > 0
"""

FEATURE_RULE_DRIFT_SQL = _VALIDATED + f"""
, l AS (
  SELECT 'is_weekend' AS feature,
         CASE WHEN isodow(dd) - 1 >= 4 THEN '1' ELSE '0' END AS training_value,
         CASE WHEN isodow(dd) - 1 >= 5 THEN '1' ELSE '0' END AS serving_value FROM ok
  UNION ALL SELECT 'Is_Long_Flight', CASE WHEN Duration_mins > 480 THEN '1' ELSE '0' END,
         CASE WHEN Duration_mins > 300 THEN '1' ELSE '0' END FROM ok
  UNION ALL SELECT 'Dep_Session', {_TRAINING_SESSION}, {_SERVING_SESSION} FROM ok
)
SELECT feature, training_value, serving_value, count(*) AS requests,
       training_value <> serving_value AS differs
FROM l GROUP BY ALL
"""

UNSEEN_REQUEST_LEVELS_SQL = _VALIDATED + f"""
, p AS ({PREPARED_FARES_SQL}),
asked AS (
  SELECT request_id, 'Airline' AS column_name, Airline AS level FROM ok
  UNION ALL SELECT request_id, 'Source', Source FROM ok
  UNION ALL SELECT request_id, 'Destination', Destination FROM ok
),
known AS (
  SELECT DISTINCT 'Airline' AS column_name, Airline AS level FROM p
  UNION SELECT DISTINCT 'Source', Source FROM p
  UNION SELECT DISTINCT 'Destination', Destination FROM p
)
SELECT column_name, level, count(DISTINCT request_id) AS requests
FROM asked a WHERE level IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known k WHERE k.column_name = a.column_name AND k.level = a.level)
GROUP BY column_name, level
"""

REQUEST_QUOTA_SQL = """
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM fare_requests) WHERE rn = 1
), k AS (
  SELECT request_id, request_time,
    CASE WHEN user_sub IS NOT NULL THEN 'user:' || user_sub ELSE 'ip:' || client_ip END AS caller,
    date_trunc('minute', request_time) AS minute_start FROM f
)
SELECT request_id, caller, minute_start,
  CAST(row_number() OVER (PARTITION BY caller, minute_start ORDER BY request_time, request_id)
       AS INTEGER) AS seq,
  row_number() OVER (PARTITION BY caller, minute_start ORDER BY request_time, request_id) > 10
    AS over_quota
FROM k
"""

PREDICTION_SUMMARY_SQL = """
SELECT CAST(search_time AS DATE) AS day, count(*) AS rows, count(predicted_price) AS priced,
  avg(predicted_price) AS mean, max(predicted_price) AS max,
  count(*) FILTER (WHERE predicted_price < 0) AS negatives,
  count(*) FILTER (WHERE predicted_price < 0) > 0 AS any_negative
FROM price_history GROUP BY 1
"""

RECENT_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY search_time DESC, id DESC) AS INTEGER) AS rank,
       id, airline, source, destination, predicted_price, search_time
FROM price_history ORDER BY search_time DESC, id DESC LIMIT 5
"""

APPEND_HISTORY_SQL = """
SELECT id, airline, source, destination, predicted_price, search_time,
       CAST(search_time AS DATE) AS day
FROM price_history
"""


# --- monitoring of the request feed and the history -------------------------------------------


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per validation reason and UTC day of request_time, for watching the feed."""
    checked = validated_requests(spark, root).filter(~F.col("valid"))
    return checked.select(utc_date("request_time").alias("day"),
                          F.explode("reasons").alias("reason")).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("requests"))


def daily_airline_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and airline as stored: records, priced records, mean, min and max price."""
    h = tables.read_price_history(spark, root)
    p = F.col("predicted_price")
    return h.filter(F.col("airline").isNotNull()).groupBy(
        utc_date("search_time").alias("day"), "airline").agg(
        F.count(F.lit(1)).alias("rows"), F.count(p).alias("priced"), F.avg(p).alias("mean"),
        F.min(p).alias("min"), F.max(p).alias("max"))


REJECTION_REASON_COUNTS_SQL = _VALIDATED + """
SELECT CAST(request_time AS DATE) AS day, reason, count(*) AS requests
FROM (SELECT request_time, unnest(reasons) AS reason FROM v WHERE len(reasons) > 0)
GROUP BY ALL
"""

DAILY_AIRLINE_PREDICTIONS_SQL = """
SELECT CAST(search_time AS DATE) AS day, airline, count(*) AS rows,
       count(predicted_price) AS priced, avg(predicted_price) AS mean,
       min(predicted_price) AS min, max(predicted_price) AS max
FROM price_history WHERE airline IS NOT NULL GROUP BY ALL
"""


def caller_burst_minutes(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Caller-minutes over the quota: requests in the minute and how far past the limit."""
    marked = request_quota(spark, root, limit)
    bursts = marked.groupBy("caller", "minute_start").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("over_quota").alias("over_by"))
    return bursts.filter(F.col("over_by") > 0)


def history_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Recorded predictions per stored airline text against the training fares of that airline.

    mean_predicted is the mean non-null predicted price in the history; training_mean_fare the
    mean fare (expm1 of log price) of the prepared fares with exactly that airline text (NULL
    when the text never occurs in training, such as a case or spacing variant); ratio their
    quotient.
    """
    h = tables.read_price_history(spark, root).filter(F.col("airline").isNotNull())
    served = h.groupBy("airline").agg(
        F.count(F.lit(1)).alias("records"), F.avg("predicted_price").alias("mean_predicted"))
    trained = prepared_fares(spark, root).groupBy(F.col("Airline").alias("airline")).agg(
        F.avg(F.expm1("Price")).alias("training_mean_fare"))
    return served.join(trained, "airline", "left").withColumn(
        "ratio", F.try_divide(F.col("mean_predicted"), F.col("training_mean_fare")))


CALLER_BURST_MINUTES_SQL = f"""
SELECT caller, minute_start, count(*) AS requests, count(*) FILTER (WHERE over_quota) AS over_by
FROM ({REQUEST_QUOTA_SQL}) GROUP BY caller, minute_start
HAVING count(*) FILTER (WHERE over_quota) > 0
"""

HISTORY_PRICE_DRIFT_SQL = f"""
WITH p AS ({PREPARED_FARES_SQL}),
s AS (SELECT airline, count(*) AS records, avg(predicted_price) AS mean_predicted
      FROM price_history WHERE airline IS NOT NULL GROUP BY airline),
t AS (SELECT Airline AS airline, avg(exp(Price) - 1) AS training_mean_fare FROM p
      WHERE Airline IS NOT NULL GROUP BY Airline)
SELECT s.airline, s.records, s.mean_predicted, t.training_mean_fare,
       CASE WHEN t.training_mean_fare <> 0 THEN s.mean_predicted / t.training_mean_fare END AS ratio
FROM s LEFT JOIN t ON s.airline = t.airline
"""
