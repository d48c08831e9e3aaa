"""The twenty-one fare questions, each over the prepared fares (where price is log price).

Every function takes the folder that holds the ``fares`` table and returns the answer table.
``fare_questions`` answers all of them in one run from a single materialised prepared table and
writes each answer as its own Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.operators import analytics as A
from aerofare.operators.distributions import level_stats
from aerofare.operators.ordering import exact_quantiles
from aerofare.plans.prepare import PARSED_FARES_SQL, PREPARED_FARES_SQL, prepare, prepared_fares, stored_itineraries
from aerofare.session import scratch_path

STOP_VALUES = [0.0, 1.0, 2.0, 3.0, 4.0]
WEEKDAYS = list(range(7))


def describe(prepared: DataFrame, value: str = "Price", accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the non-null values.

    With ``accuracy`` the quartiles come from a mergeable sketch instead of exact interpolation.
    """
    x, shares = F.col(value), [0.25, 0.5, 0.75]
    q = (F.percentile_approx(x, shares, accuracy) if accuracy
         else exact_quantiles(prepared, value, shares).scalar())
    stats = prepared.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"),
        q.alias("_q"),
        F.max(x).cast("double").alias("max"),
    )
    return stats.select("count", "mean", "std", "min",
                        *[F.col("_q")[i].cast("double").alias(n)
                          for i, n in enumerate(["p25", "p50", "p75"])], "max")


# --- answers over a prepared fare frame -------------------------------------------------------


def answer_price_distribution(p: DataFrame) -> DataFrame:
    return describe(p)


def answer_airline_price_stats(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Airline"], stats=("rows", "mean", "median", "std"), rank_by="mean")


def answer_airline_mean_price(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Airline"], stats=("rows", "mean"), rank_by="mean")


def answer_airline_price_spread(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Airline"], stats=("rows", "std"), rank_by="std")


def answer_price_by_source(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Source"], stats=("rows", "mean"), rank_by="mean")


def answer_price_by_destination(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Destination"], stats=("rows", "mean"), rank_by="mean")


def answer_price_by_stops(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Total_Stops"], stats=("rows", "mean", "median", "std"))


def answer_price_by_departure_hour(p: DataFrame, limit: int = 5) -> DataFrame:
    return A.grouped_stats(p, ["Dep_hour"], stats=("rows", "mean"), limit_keys=limit)


def answer_price_by_session(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Dep_Session"], stats=("rows", "mean"), rank_by="mean")


def answer_price_by_arrival_hour(p: DataFrame, limit: int = 5) -> DataFrame:
    return A.grouped_stats(p, ["Arrival_hour"], stats=("rows", "mean"), limit_keys=limit)


def answer_duration_price_correlation(p: DataFrame) -> DataFrame:
    return A.correlation_matrix(p, ["Duration_mins", "Price"])


def answer_duration_price_pearson(p: DataFrame) -> DataFrame:
    return A.pearson(p, "Duration_mins", "Price")


def answer_price_by_flight_length(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Is_Long_Flight"])


def answer_price_by_weekday(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Day_of_Week"])


def answer_price_by_weekend(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["is_weekend"])


def answer_price_by_month(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["Month_of_Journey"])


def answer_price_by_season(p: DataFrame) -> DataFrame:
    return A.grouped_stats(p, ["is_peak_season"])


def answer_airline_stops_pivot(p: DataFrame) -> DataFrame:
    return A.pivot_mean(p, "Airline", "Total_Stops", STOP_VALUES,
                        [f"stops_{int(v)}" for v in STOP_VALUES])


def answer_hour_weekday_pivot(p: DataFrame, limit: int = 5) -> DataFrame:
    return A.pivot_mean(p, "Dep_hour", "Day_of_Week", WEEKDAYS, [f"dow_{d}" for d in WEEKDAYS],
                        limit_index=limit)


def answer_path_season_pivot(p: DataFrame) -> DataFrame:
    return A.pivot_mean(p, "Path", "is_peak_season", [0, 1], ["off_peak", "peak"])


def answer_airline_stops_profile(p: DataFrame, limit: int = 5) -> DataFrame:
    keys = ["Airline", "Total_Stops"]
    filtered = p.filter(F.col("Airline").isNotNull() & F.col("Total_Stops").isNotNull())
    return (
        filtered.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("Duration_mins").alias("mean_duration"),
             F.avg("Price").alias("mean_price"))
        .orderBy("Airline", "Total_Stops")
        .limit(limit)
    )


def answer_busiest_path(p: DataFrame) -> DataFrame:
    return A.most_frequent(p, "Path")


ANSWERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "price_distribution": answer_price_distribution,
    "airline_price_stats": answer_airline_price_stats,
    "airline_mean_price": answer_airline_mean_price,
    "airline_price_spread": answer_airline_price_spread,
    "price_by_source": answer_price_by_source,
    "price_by_destination": answer_price_by_destination,
    "price_by_stops": answer_price_by_stops,
    "price_by_departure_hour": answer_price_by_departure_hour,
    "price_by_session": answer_price_by_session,
    "price_by_arrival_hour": answer_price_by_arrival_hour,
    "duration_price_correlation": answer_duration_price_correlation,
    "duration_price_pearson": answer_duration_price_pearson,
    "price_by_flight_length": answer_price_by_flight_length,
    "price_by_weekday": answer_price_by_weekday,
    "price_by_weekend": answer_price_by_weekend,
    "price_by_month": answer_price_by_month,
    "price_by_season": answer_price_by_season,
    "airline_stops_pivot": answer_airline_stops_pivot,
    "hour_weekday_pivot": answer_hour_weekday_pivot,
    "path_season_pivot": answer_path_season_pivot,
    "airline_stops_profile": answer_airline_stops_profile,
}


# --- queries over a fare folder -------------------------------------------------------------


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_distribution(prepared_fares(spark, root))


def airline_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and spread of log fare per airline, highest mean first."""
    return answer_airline_price_stats(prepared_fares(spark, root))


def airline_mean_price(spark: SparkSession, root: str) -> DataFrame:
    return answer_airline_mean_price(prepared_fares(spark, root))


def airline_price_spread(spark: SparkSession, root: str) -> DataFrame:
    return answer_airline_price_spread(prepared_fares(spark, root))


def price_by_source(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_source(prepared_fares(spark, root))


def price_by_destination(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_destination(prepared_fares(spark, root))


def price_by_stops(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_stops(prepared_fares(spark, root))


def price_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_departure_hour(prepared_fares(spark, root))


def price_by_session(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_session(prepared_fares(spark, root))


def price_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_arrival_hour(prepared_fares(spark, root))


def duration_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    return answer_duration_price_correlation(prepared_fares(spark, root))


def duration_price_pearson(spark: SparkSession, root: str) -> DataFrame:
    return answer_duration_price_pearson(prepared_fares(spark, root))


def price_by_flight_length(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_flight_length(prepared_fares(spark, root))


def price_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_weekday(prepared_fares(spark, root))


def price_by_weekend(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_weekend(prepared_fares(spark, root))


def price_by_month(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_month(prepared_fares(spark, root))


def price_by_season(spark: SparkSession, root: str) -> DataFrame:
    return answer_price_by_season(prepared_fares(spark, root))


def airline_stops_pivot(spark: SparkSession, root: str) -> DataFrame:
    return answer_airline_stops_pivot(prepared_fares(spark, root))


def hour_weekday_pivot(spark: SparkSession, root: str) -> DataFrame:
    return answer_hour_weekday_pivot(prepared_fares(spark, root))


def path_season_pivot(spark: SparkSession, root: str) -> DataFrame:
    return answer_path_season_pivot(prepared_fares(spark, root))


def airline_stops_profile(spark: SparkSession, root: str) -> DataFrame:
    return answer_airline_stops_profile(prepared_fares(spark, root))


def busiest_path(spark: SparkSession, root: str) -> DataFrame:
    return answer_busiest_path(prepared_fares(spark, root))


def in_currency(prepared: DataFrame) -> DataFrame:
    """Prepared fares with the price in currency units, for answers that aren't in log price."""
    return prepared.withColumn("Price", F.expm1("Price"))


REPORT_COLUMNS = ["Airline", "Source", "Destination", "Total_Stops", "Dep_hour", "Dep_Session", "Arrival_hour",
                  "Is_Long_Flight", "Day_of_Week", "is_weekend", "Month_of_Journey", "is_peak_season"]


def currency_report(prepared: DataFrame) -> DataFrame:
    """Fares in currency units per level of every question's column, and over all fares.

    The figures are taken over the fares themselves: a mean of log prices turned back would be a
    geometric mean. Every level is reported, whole numbers without a decimal point.
    """
    fares = prepared.withColumns({"Total_Stops": F.col("Total_Stops").cast("int"), "fare": F.round(F.expm1("Price"))})
    return level_stats(fares, "fare", REPORT_COLUMNS).toDF(
        "dimension", "level", "fares", "mean_fare", "median_fare", "std_fare")


def fare_report_in_currency(spark: SparkSession, root: str) -> DataFrame:
    return currency_report(prepared_fares(spark, root))


def run_fare_questions(prepared: DataFrame, output: str, currency: bool = False) -> DataFrame:
    """Answer every question over one prepared table and write each answer under ``output``.

    The prepared table is read once per answer from wherever the caller materialised it (a
    written table, or a checkpoint), so the cleaning job is not re-run twenty-one times. Returns
    an index of (question, rows, path). With ``currency`` prices are taken out of the logarithm
    before they are aggregated.
    """
    spark = prepared.sparkSession
    prepared = in_currency(prepared) if currency else prepared
    index = []
    for name, answer in ANSWERS.items():
        path = f"{output}/{name}"
        answer(prepared).write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "question string, rows bigint, path string")


def fare_questions(spark: SparkSession, root: str) -> DataFrame:
    """Prepares fares once (written to a fresh folder), answers all questions, returns the index."""
    out = scratch_path(spark, "fare-questions")
    prepared_fares(spark, root).write.parquet(f"{out}/prepared")
    return run_fare_questions(spark.read.parquet(f"{out}/prepared"), f"{out}/answers")


# --- the same queries in SQL (DuckDB dialect), used by the tests -----------------------------------------------------------

_P = f"WITH prepared AS ({PREPARED_FARES_SQL})\n"


def _ranked_sql(key: str, stats_sql: str, rank_expr: str) -> str:
    return _P + f"""
SELECT *, CAST(row_number() OVER (ORDER BY {rank_expr}, {key} ASC) AS INTEGER) AS rank
FROM (SELECT {key}, {stats_sql} FROM prepared WHERE {key} IS NOT NULL GROUP BY {key})
"""


def _grouped_sql(key: str, limit: int | None = None) -> str:
    lim = f"ORDER BY {key} LIMIT {limit}" if limit else ""
    return _P + (f"SELECT {key}, count(*) AS rows, avg(Price) AS mean FROM prepared "
                 f"WHERE {key} IS NOT NULL GROUP BY {key} {lim}")


PRICE_DISTRIBUTION_SQL = _P + """
SELECT count(Price) AS count, avg(Price) AS mean, stddev_samp(Price) AS std,
       CAST(min(Price) AS DOUBLE) AS min, quantile_cont(Price, 0.25) AS p25,
       quantile_cont(Price, 0.5) AS p50, quantile_cont(Price, 0.75) AS p75,
       CAST(max(Price) AS DOUBLE) AS max
FROM prepared
"""
AIRLINE_PRICE_STATS_SQL = _ranked_sql(
    "Airline", "count(*) AS rows, avg(Price) AS mean, quantile_cont(Price, 0.5) AS median, "
    "stddev_samp(Price) AS std", "mean DESC")
AIRLINE_MEAN_PRICE_SQL = _ranked_sql("Airline", "count(*) AS rows, avg(Price) AS mean",
                                     "mean DESC")
AIRLINE_PRICE_SPREAD_SQL = _ranked_sql("Airline", "count(*) AS rows, stddev_samp(Price) AS std",
                                       "std DESC NULLS LAST")
PRICE_BY_SOURCE_SQL = _ranked_sql("Source", "count(*) AS rows, avg(Price) AS mean", "mean DESC")
PRICE_BY_DESTINATION_SQL = _ranked_sql("Destination", "count(*) AS rows, avg(Price) AS mean",
                                       "mean DESC")
PRICE_BY_SESSION_SQL = _ranked_sql("Dep_Session", "count(*) AS rows, avg(Price) AS mean",
                                   "mean DESC")
PRICE_BY_STOPS_SQL = _P + """
SELECT Total_Stops, count(*) AS rows, avg(Price) AS mean, quantile_cont(Price, 0.5) AS median,
       stddev_samp(Price) AS std
FROM prepared WHERE Total_Stops IS NOT NULL GROUP BY Total_Stops
"""
PRICE_BY_DEPARTURE_HOUR_SQL = _grouped_sql("Dep_hour", 5)
PRICE_BY_ARRIVAL_HOUR_SQL = _grouped_sql("Arrival_hour", 5)
PRICE_BY_FLIGHT_LENGTH_SQL = _grouped_sql("Is_Long_Flight")
PRICE_BY_WEEKDAY_SQL = _grouped_sql("Day_of_Week")
PRICE_BY_WEEKEND_SQL = _grouped_sql("is_weekend")
PRICE_BY_MONTH_SQL = _grouped_sql("Month_of_Journey")
PRICE_BY_SEASON_SQL = _grouped_sql("is_peak_season")

_PAIR = """(SELECT '{a}' AS var_a, '{b}' AS var_b,
   CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y)
        / (stddev_samp(x) * stddev_samp(y)) END AS r
 FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM prepared
       WHERE {a} IS NOT NULL AND {b} IS NOT NULL))"""
DURATION_PRICE_CORRELATION_SQL = _P + "\nUNION ALL\n".join(
    _PAIR.format(a=a, b=b) for a in ("Duration_mins", "Price") for b in ("Duration_mins", "Price"))
DURATION_PRICE_PEARSON_SQL = _P + """
SELECT count(*) AS pairs,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM (SELECT CAST(Duration_mins AS DOUBLE) AS x, Price AS y FROM prepared
      WHERE Duration_mins IS NOT NULL AND Price IS NOT NULL)
"""
AIRLINE_STOPS_PIVOT_SQL = _P + """
SELECT Airline,
  avg(Price) FILTER (WHERE Total_Stops = 0) AS stops_0,
  avg(Price) FILTER (WHERE Total_Stops = 1) AS stops_1,
  avg(Price) FILTER (WHERE Total_Stops = 2) AS stops_2,
  avg(Price) FILTER (WHERE Total_Stops = 3) AS stops_3,
  avg(Price) FILTER (WHERE Total_Stops = 4) AS stops_4
FROM prepared WHERE Airline IS NOT NULL AND Total_Stops IS NOT NULL GROUP BY Airline
"""
HOUR_WEEKDAY_PIVOT_SQL = _P + """
SELECT Dep_hour,
  avg(Price) FILTER (WHERE Day_of_Week = 0) AS dow_0,
  avg(Price) FILTER (WHERE Day_of_Week = 1) AS dow_1,
  avg(Price) FILTER (WHERE Day_of_Week = 2) AS dow_2,
  avg(Price) FILTER (WHERE Day_of_Week = 3) AS dow_3,
  avg(Price) FILTER (WHERE Day_of_Week = 4) AS dow_4,
  avg(Price) FILTER (WHERE Day_of_Week = 5) AS dow_5,
  avg(Price) FILTER (WHERE Day_of_Week = 6) AS dow_6
FROM prepared WHERE Dep_hour IS NOT NULL AND Day_of_Week IS NOT NULL
GROUP BY Dep_hour ORDER BY Dep_hour LIMIT 5
"""
PATH_SEASON_PIVOT_SQL = _P + """
SELECT Path,
  avg(Price) FILTER (WHERE is_peak_season = 0) AS off_peak,
  avg(Price) FILTER (WHERE is_peak_season = 1) AS peak
FROM prepared WHERE Path IS NOT NULL AND is_peak_season IS NOT NULL GROUP BY Path
"""
AIRLINE_STOPS_PROFILE_SQL = _P + """
SELECT Airline, Total_Stops, count(*) AS rows, avg(Duration_mins) AS mean_duration,
       avg(Price) AS mean_price
FROM prepared WHERE Airline IS NOT NULL AND Total_Stops IS NOT NULL
GROUP BY Airline, Total_Stops ORDER BY Airline, Total_Stops LIMIT 5
"""
BUSIEST_PATH_SQL = _P + """
SELECT Path, count(*) AS rows FROM prepared WHERE Path IS NOT NULL
GROUP BY Path ORDER BY rows DESC, Path ASC LIMIT 1
"""


# --- further questions ------------------------------------------------------------------------


def answer_route_price_stats(p: DataFrame) -> DataFrame:
    """Rows, mean, median and spread of log fare per route path, ranked by rows (busiest first)."""
    return A.grouped_stats(p, ["Path"], stats=("rows", "mean", "median", "std"), rank_by="rows")


def route_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Log-fare statistics per route path; shows how the dominant route pair weighs on the rest."""
    return answer_route_price_stats(prepared_fares(spark, root))


def answer_cheapest_fares(dated: DataFrame) -> DataFrame:
    """The cheapest fare of each route path and journey date, in currency units; ties go to the lowest row id.

    ``dated`` are prepared fares with their ``journey_date``. Fares without a path are left out.
    """
    best = F.min(F.struct("Price", "row_id", "Airline", "Dep_hour", "Dep_minute", "Total_Stops"))
    return dated.filter("Path IS NOT NULL").groupBy("Path", "journey_date").agg(best.alias("best")).select(
        "Path", "journey_date", F.round(F.expm1("best.Price")).cast("bigint").alias("fare"),
        *[F.col(f"best.{c}") for c in ("row_id", "Airline", "Dep_hour", "Dep_minute", "Total_Stops")])


def cheapest_fare_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Which fare is the cheapest on each route and day, for travellers who can choose the day."""
    return answer_cheapest_fares(prepare(stored_itineraries(spark, root), keep=["journey_date"]).prepared)


CHEAPEST_FARE_CALENDAR_SQL = _P + f"""
SELECT Path, journey_date, CAST(round(exp(Price) - 1) AS BIGINT) AS fare, row_id, Airline, Dep_hour, Dep_minute, Total_Stops
FROM prepared JOIN (SELECT row_id, journey_date FROM ({PARSED_FARES_SQL})) USING (row_id)
WHERE Path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Path, journey_date ORDER BY Price, row_id) = 1
"""

ROUTE_PRICE_STATS_SQL = _ranked_sql(
    "Path", "count(*) AS rows, avg(Price) AS mean, quantile_cont(Price, 0.5) AS median, "
    "stddev_samp(Price) AS std", "rows DESC")

FARE_REPORT_IN_CURRENCY_SQL = _P + " UNION ALL ".join(
    f"""SELECT '{c}' AS dimension, CAST({v} AS VARCHAR) AS level, count(*) AS fares,
       avg(round(exp(Price) - 1)) AS mean_fare, median(round(exp(Price) - 1)) AS median_fare,
       stddev_samp(round(exp(Price) - 1)) AS std_fare
FROM prepared WHERE {v} IS NOT NULL GROUP BY {v}"""
    for c, v in [("all", "'all'"), *((c, "CAST(Total_Stops AS INTEGER)" if c == "Total_Stops" else c)
                                     for c in REPORT_COLUMNS)])
