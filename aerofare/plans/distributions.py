"""Distribution statistics of prepared log fares: the numbers behind the project's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofare.operators import distributions as D
from aerofare.plans.prepare import PREPARED_FARES_SQL, prepared_fares

BOX_GROUPINGS = ["Airline", "Destination", "Is_Long_Flight", "is_weekend", "is_peak_season"]
INTERVAL_GROUPINGS = ["Total_Stops", "Dep_hour", "Dep_Session", "Arrival_hour", "Day_of_Week",
                      "Month_of_Journey"]


def price_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return D.histogram(prepared_fares(spark, root), "Price", bins)


def price_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return D.density_curve(prepared_fares(spark, root), "Price", points)


def airline_price_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Per-airline density curves (violin plot data), grid extended two bandwidths each side."""
    return D.grouped_density(prepared_fares(spark, root), "Price", "Airline", points)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.box_stats(prepared_fares(spark, root), "Price", BOX_GROUPINGS)


def mean_with_interval(spark: SparkSession, root: str) -> DataFrame:
    return D.mean_with_interval(prepared_fares(spark, root), "Price", INTERVAL_GROUPINGS)


def bootstrap_price_interval(spark: SparkSession, root: str, replicates: int = 200) -> DataFrame:
    """Percentile-bootstrap 95% interval of mean log fare for the same groupings as the normal one."""
    return D.bootstrap_interval(prepared_fares(spark, root), "Price", INTERVAL_GROUPINGS,
                                replicates=replicates)


def duration_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return D.linear_trend(prepared_fares(spark, root), "Duration_mins", "Price")


def scatter_bins(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return D.scatter_bins(prepared_fares(spark, root), "Duration_mins", "Price", "Total_Stops", bins)


def approx_airline_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    return D.approx_quantiles(prepared_fares(spark, root), "Price", "Airline", accuracy=accuracy)


# --- the same queries in SQL (DuckDB dialect), used by the tests -----------------------------------------------------------

_P = f"WITH prepared AS ({PREPARED_FARES_SQL})\n"

PRICE_HISTOGRAM_SQL = _P + """
, r AS (SELECT min(Price) AS a, max(Price) AS b, (max(Price) - min(Price)) / 50 AS w
        FROM prepared WHERE Price IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, r.a + (i - 1) * r.w AS lo, r.a + i * r.w AS hi, r.a, r.b
         FROM range(1, 51) t(i), r WHERE r.a IS NOT NULL)
SELECT bin, lo, hi,
  (SELECT count(*) FROM prepared p WHERE p.Price IS NOT NULL AND (
     CASE WHEN bins.a = bins.b THEN bins.bin = 1
          ELSE p.Price >= bins.lo AND (p.Price < bins.hi OR (bins.bin = 50 AND p.Price = bins.b))
     END)) AS rows
FROM bins
"""

PRICE_DENSITY_SQL = _P + """
, s AS (SELECT count(*) AS n, stddev_samp(Price) AS s, min(Price) AS a, max(Price) AS b
        FROM prepared WHERE Price IS NOT NULL),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND s > 0)
SELECT CAST(k AS INTEGER) AS point_index, h.a + k * (h.b - h.a) / 199 AS x,
       sum(exp(-pow(h.a + k * (h.b - h.a) / 199 - p.Price, 2) / (2 * h.h * h.h)))
         / (h.n * h.h * sqrt(2 * pi())) AS density
FROM range(0, 200) t(k), h, prepared p WHERE p.Price IS NOT NULL
GROUP BY k, h.a, h.b, h.n, h.h
"""

AIRLINE_PRICE_DENSITY_SQL = _P + """
, s AS (SELECT Airline, count(*) AS n, stddev_samp(Price) AS s, min(Price) AS a, max(Price) AS b
        FROM prepared WHERE Price IS NOT NULL AND Airline IS NOT NULL GROUP BY Airline),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND s > 0),
g AS (SELECT *, a - 2 * h AS lo, b + 2 * h AS hi FROM h)
SELECT g.Airline, CAST(k AS INTEGER) AS point_index, g.lo + k * (g.hi - g.lo) / 99 AS x,
       sum(exp(-pow(g.lo + k * (g.hi - g.lo) / 99 - p.Price, 2) / (2 * g.h * g.h)))
         / (g.n * g.h * sqrt(2 * pi())) AS density
FROM range(0, 100) t(k), g JOIN prepared p ON p.Airline = g.Airline
WHERE p.Price IS NOT NULL
GROUP BY g.Airline, k, g.lo, g.hi, g.n, g.h
"""

BOX_STATS_SQL = _P + """
, long AS (
  SELECT 'all' AS grouping, 'all' AS group_value, Price AS v FROM prepared
  UNION ALL SELECT 'Airline', Airline, Price FROM prepared
  UNION ALL SELECT 'Destination', Destination, Price FROM prepared
  UNION ALL SELECT 'Is_Long_Flight', CAST(Is_Long_Flight AS VARCHAR), Price FROM prepared
  UNION ALL SELECT 'is_weekend', CAST(is_weekend AS VARCHAR), Price FROM prepared
  UNION ALL SELECT 'is_peak_season', CAST(is_peak_season AS VARCHAR), Price FROM prepared
), q AS (
  SELECT grouping, group_value, count(*) AS rows, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long WHERE group_value IS NOT NULL AND v IS NOT NULL GROUP BY ALL
)
SELECT q.grouping, q.group_value, q.rows, q.q1, q.median, q.q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN long l ON l.grouping = q.grouping AND l.group_value = q.group_value
WHERE l.v IS NOT NULL
GROUP BY q.grouping, q.group_value, q.rows, q.q1, q.median, q.q3
"""

MEAN_WITH_INTERVAL_SQL = _P + """
, long AS (
  SELECT 'Total_Stops' AS grouping, printf('%.1f', Total_Stops) AS group_value, Price AS v
    FROM prepared
  UNION ALL SELECT 'Dep_hour', CAST(Dep_hour AS VARCHAR), Price FROM prepared
  UNION ALL SELECT 'Dep_Session', Dep_Session, Price FROM prepared
  UNION ALL SELECT 'Arrival_hour', CAST(Arrival_hour AS VARCHAR), Price FROM prepared
  UNION ALL SELECT 'Day_of_Week', CAST(Day_of_Week AS VARCHAR), Price FROM prepared
  UNION ALL SELECT 'Month_of_Journey', CAST(Month_of_Journey AS VARCHAR), Price FROM prepared
)
SELECT grouping, group_value, count(*) AS rows, avg(v) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(v) - 1.96 * stddev_samp(v) / sqrt(count(*)) END AS lo,
  CASE WHEN count(*) >= 2 THEN avg(v) + 1.96 * stddev_samp(v) / sqrt(count(*)) END AS hi
FROM long WHERE group_value IS NOT NULL AND v IS NOT NULL GROUP BY grouping, group_value
"""

DURATION_PRICE_TREND_SQL = _P + """
, d AS (SELECT CAST(Duration_mins AS DOUBLE) AS x, Price AS y FROM prepared
        WHERE Duration_mins IS NOT NULL AND Price IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
             sum((x - (SELECT avg(x) FROM d)) * (x - (SELECT avg(x) FROM d))) AS sxx FROM d),
f AS (SELECT n, mx, my, sxx,
        CASE WHEN sxx > 0 THEN (SELECT sum((x - m.mx) * (y - m.my)) FROM d) / sxx END AS slope
      FROM m),
g AS (SELECT *, my - slope * mx AS intercept FROM f),
r AS (SELECT g.*, (SELECT sum(pow(y - (g.intercept + g.slope * x), 2)) FROM d) AS ssr FROM g)
SELECT n, slope, intercept,
  CASE WHEN n >= 3 AND slope IS NOT NULL THEN sqrt(ssr / (n - 2)) END AS residual_std,
  CASE WHEN n >= 3 AND slope IS NOT NULL THEN sqrt(ssr / (n - 2)) / sqrt(sxx) END AS slope_se
FROM r
"""

SCATTER_BINS_SQL = _P + """
, d AS (SELECT Total_Stops, CAST(Duration_mins AS DOUBLE) AS x, Price AS y FROM prepared
        WHERE Duration_mins IS NOT NULL AND Price IS NOT NULL AND Total_Stops IS NOT NULL),
r AS (SELECT min(x) AS ax, max(x) AS bx, min(y) AS ay, max(y) AS by_ FROM d),
xb AS (SELECT CAST(i AS INTEGER) AS i, ax + (i - 1) * (bx - ax) / 50 AS lo,
              ax + i * (bx - ax) / 50 AS hi, ax, bx FROM range(1, 51) t(i), r),
yb AS (SELECT CAST(i AS INTEGER) AS i, ay + (i - 1) * (by_ - ay) / 50 AS lo,
              ay + i * (by_ - ay) / 50 AS hi, ay, by_ FROM range(1, 51) t(i), r),
bx AS (SELECT d.*, xb.i AS x_bin FROM d JOIN xb ON
         CASE WHEN xb.ax = xb.bx THEN xb.i = 1
              ELSE d.x >= xb.lo AND (d.x < xb.hi OR (xb.i = 50 AND d.x = xb.bx)) END),
bxy AS (SELECT bx.*, yb.i AS y_bin FROM bx JOIN yb ON
          CASE WHEN yb.ay = yb.by_ THEN yb.i = 1
               ELSE bx.y >= yb.lo AND (bx.y < yb.hi OR (yb.i = 50 AND bx.y = yb.by_)) END)
SELECT Total_Stops, x_bin, y_bin, count(*) AS rows FROM bxy GROUP BY ALL
"""
