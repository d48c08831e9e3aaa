"""Cleaning operators: parse, quarantine, deduplicate, impute, log-transform and trim fares.

Each operator is a plain ``DataFrame -> DataFrame`` function. Scalars learned from the data (the
stop-count mode, the price fences) are one-row aggregates used as scalar subqueries: Spark runs
each once, as a partial-then-final aggregate, and substitutes the value into the row-wise plan.
Nothing is collected by hand and no join is needed to attach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare import schemas
from aerofare.functions import parsing
from aerofare.operators.ordering import exact_quantiles

REJECT_REASONS = ("date", "dep_time", "arrival_time", "duration")


def parse_fares(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the text date, clock times, duration and stop label of raw fares.

    One row per input row. Fields that fail to parse are NULL, and ``reject_reason`` names the
    first of date, departure time, arrival time and duration that failed (NULL input fails).
    Unknown stop labels become NULL stop counts; they are imputed later, not rejected. ``keep``
    names raw columns to carry along unchanged (the quarantine table keeps the raw text).

    The work is staged in three projections so each regular expression and each split runs once
    per row; the optimizer keeps the stages apart rather than repeat an expensive expression.
    """
    keep = keep or []
    clock = parsing.CLOCK_PATTERN
    arrival = parsing.leading_token("Arrival_Time")
    s1 = raw.select(
        "row_id", "Airline", "Source", "Destination", *keep,
        F.col("Price").cast("bigint").alias("Price"),
        parsing.stop_count("Total_Stops").alias("Total_Stops"),
        parsing.strip_white_space("Date_of_Journey").alias("_d"),
        F.when(F.col("Dep_Time").rlike(clock), F.split("Dep_Time", ":")).alias("_dep"),
        F.when(arrival.rlike(clock), F.split(arrival, ":")).alias("_arr"),
        F.split(parsing.strip_white_space("Duration"), r"\s+").alias("_tok"),
    )
    s2 = s1.select(
        "row_id", "Airline", "Source", "Destination", *keep, "Price", "Total_Stops",
        parsing.day_first_date_of_stripped(F.col("_d")).alias("journey_date"),
        F.col("_dep")[0].cast("int").alias("_dh"), F.col("_dep")[1].cast("int").alias("_dm"),
        F.col("_arr")[0].cast("int").alias("_ah"), F.col("_arr")[1].cast("int").alias("_am"),
        "_tok",
    )
    s3 = s2.select(
        "row_id", "Airline", "Source", "Destination", *keep, "Price", "Total_Stops",
        "journey_date", "_dh", "_dm", "_ah", "_am",
        parsing.minutes_of_tokens(F.col("_tok")).alias("Duration_mins"),
    )
    dep_ok = F.col("_dh").between(0, 23) & F.col("_dm").between(0, 59)
    arr_ok = F.col("_ah").between(0, 23) & F.col("_am").between(0, 59)
    parsed = s3.select(
        "row_id", "Airline", "journey_date", "Source", "Destination", "Total_Stops", "Price",
        F.when(dep_ok, F.col("_dh")).alias("Dep_hour"),
        F.when(dep_ok, F.col("_dm")).alias("Dep_minute"),
        F.when(arr_ok, F.col("_ah")).alias("Arrival_hour"),
        F.when(arr_ok, F.col("_am")).alias("Arrival_minute"),
        "Duration_mins", *keep,
    )
    reason = (
        F.when(F.col("journey_date").isNull(), F.lit("date"))
        .when(F.col("Dep_hour").isNull(), F.lit("dep_time"))
        .when(F.col("Arrival_hour").isNull(), F.lit("arrival_time"))
        .when(F.col("Duration_mins").isNull(), F.lit("duration"))
    )
    return parsed.withColumn("reject_reason", reason)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, without letting the predicate move below ``df``.

    A plain ``filter`` on a column that ``df`` derives with costly expressions (the parsers) is
    pushed down through the projections and, substituted, into the scan: the parse then runs once
    for the predicate and again for the output. Here each row becomes an array of zero or one
    element and is exploded, so the derived columns are computed once, where they are defined.
    """
    cols = df.columns
    one = F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in cols])))
    return df.select(F.explode(one).alias("_row")).select(
        *[F.col("_row").getField(c).alias(c) for c in cols])


def accepted_fares(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_fares`` without a reject reason, without that column."""
    return keep_rows(parsed, F.col("reject_reason").isNull()).drop("reject_reason")


REJECT_COLUMNS = ["row_id", "workbook", "sheet_row", "Date_of_Journey", "Dep_Time",
                  "Arrival_Time", "Duration", "reject_reason"]


def fare_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine rows: raw date, times and duration unchanged, with the reason they failed.

    The raw text rides along through the same parse, so the reasons are exactly those of
    ``parse_fares`` and no join back to the raw table is needed.
    """
    parsed = parse_fares(raw, keep=REJECT_COLUMNS[1:-1])
    return keep_rows(parsed, F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


#: The raw column behind each reject reason.
RAW_FIELDS = dict(zip(REJECT_REASONS, ["Date_of_Journey", "Dep_Time", "Arrival_Time", "Duration"]))


def first_unreadable(raw: DataFrame) -> DataFrame:
    """The row at which a strict preparation stops: one row, or none if every fare parses.

    Dates are checked in all rows first, then departure times, arrival times and durations. Returns
    the ``reason``, the ``row_id``, ``workbook`` and ``sheet_row`` of the lowest row id that has it, and
    ``value``, its raw text. This is one minimum over (reason, row id), so the order of the rows and
    their partitions play no part.
    """
    parsed = parse_fares(raw, keep=["workbook", "sheet_row", *RAW_FIELDS.values()])
    reason = F.col("reject_reason")
    place = F.array_position(F.array(*map(F.lit, REJECT_REASONS)), reason)
    value = F.coalesce(*[F.when(reason == r, F.col(c)) for r, c in RAW_FIELDS.items()])
    first = F.min(F.when(reason.isNotNull(), F.struct(
        place.alias("place"), "row_id", reason.alias("reason"), "workbook", "sheet_row", value.alias("value"))))
    return parsed.agg(first.alias("first")).filter("first IS NOT NULL").select(
        *[F.col(f"first.{c}") for c in ("reason", "row_id", "workbook", "sheet_row", "value")])


def itinerary_conflicts(raw: DataFrame) -> DataFrame:
    """Readable fares whose fields contradict each other: (row_id, workbook, sheet_row, conflicts).

    The departure plus the duration gives the landing. ``arrival_time``: it is at another hour or minute
    than the arrival time says. ``arrival_date``: it is on another day than the one written after the
    arrival time ('5 Mar'), or not on the journey date where none is written; text that is no such date
    is a conflict too. ``stops``: the route doesn't name two airports more than there are stops; a missing
    route or stop count is no conflict.
    """
    fares = accepted_fares(parse_fares(raw, keep=["workbook", "sheet_row", "Arrival_Time", "Route"]))
    minutes = F.col("Dep_hour") * 60 + F.col("Dep_minute") + F.col("Duration_mins")
    landing = F.date_add("journey_date", F.floor(minutes / 1440).try_cast("int"))
    written = parsing.strip_white_space(F.regexp_replace("Arrival_Time", "^[^ ]* ?", ""))
    landed = fares.select(
        "row_id", "workbook", "sheet_row", F.pmod(minutes, F.lit(1440)).alias("minute"), landing.alias("landing"),
        F.lower(F.regexp_replace(written, r"^0(?=\d )", "")).alias("written"),
        (F.col("Arrival_hour") * 60 + F.col("Arrival_minute")).alias("arrival"), "journey_date",
        F.size(F.filter(F.split("Route", "→"), lambda name: F.trim(name) != "")).alias("airports"),
        F.col("Route").isNotNull().alias("routed"), "Total_Stops")
    same_day = F.when(F.col("written") == "", F.col("landing") == F.col("journey_date")).otherwise(
        F.col("written") == F.lower(F.date_format("landing", "d MMM")))
    conflicts = F.array_compact(F.array(
        F.when(F.col("minute") != F.col("arrival"), "arrival_time"),
        F.when(~F.coalesce(same_day, F.lit(False)), "arrival_date"),
        F.when(F.col("routed") & (F.col("airports") != F.col("Total_Stops") + 2), "stops")))
    found = landed.select("row_id", "workbook", "sheet_row", conflicts.alias("conflicts"))
    return keep_rows(found, F.size("conflicts") > 0)


def duration_table(raw: DataFrame, col: str = "Duration") -> DataFrame:
    """Each distinct non-null duration text, how many rows carry it, and its minutes."""
    return (
        raw.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(col, "rows", parsing.duration_minutes(col).alias("minutes"))
    )


def deduplicate(df: DataFrame, keys: list[str] | None = None, order_col: str = "row_id",
                count_col: str | None = "copies") -> DataFrame:
    """Collapse rows equal in ``keys`` (NULL equals NULL) to the one with the smallest ``order_col``.

    A grouped ``min`` keeps this a partial-then-final hash aggregate: each map task collapses its
    own copies before the shuffle, so a key that repeats a great deal costs one row per task, not
    one row per copy. The result does not depend on row order or partitioning.
    """
    keys = keys or schemas.DEDUP_COLUMNS
    aggs = [F.min(order_col).alias(order_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(order_col, *keys, *([count_col] if count_col else []))


def itineraries(parsed: DataFrame) -> DataFrame:
    """Parsed fares with repeats collapsed: the first row, its ``copies``, and whether ``rejected``.

    Every parsed row is grouped, rejected ones included. That is exact, because a row is rejected
    exactly when one of the grouping columns journey_date, Dep_hour, Arrival_hour or Duration_mins
    is NULL, so a group is wholly accepted or wholly rejected.
    """
    keys = schemas.DEDUP_COLUMNS
    grouped = parsed.groupBy(*keys).agg(
        F.min("row_id").alias("row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    return grouped.select("row_id", *keys, "copies", "rejected")


def dedup_fares(parsed: DataFrame) -> DataFrame:
    """Accepted parsed fares with repeats collapsed, keeping the first row and counting copies.

    Filtering on an aggregate result keeps the optimizer from pushing the parse-derived predicate
    down into the scan, where it would run before the rows are spread over tasks and then run a
    second time for the projection.
    """
    return itineraries(parsed).filter(~F.col("rejected")).drop("rejected")


def mode_value(df: DataFrame, col: str, alias: str = "mode") -> DataFrame:
    """One row: the most frequent non-null value of ``col``, ties to the smallest value.

    Counted with a grouped count (map-side combined) and then reduced with ``max_by`` over a
    composite ordering key, so no group's values are ever held together.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    # Highest count first; among equal counts the smallest value wins.
    return counts.agg(
        F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias(alias)
    )


def log_price(df: DataFrame, col: str = "Price") -> DataFrame:
    """Replace the fare by ln(1 + fare)."""
    return df.withColumn(col, F.log1p(F.col(col).cast("double")))


def quartile_fences(df: DataFrame, col: str, k: float = 1.5,
                    accuracy: int | None = None) -> DataFrame:
    """One row: q1, q3 and the fences q1 - k*IQR and q3 + k*IQR of the non-null values of ``col``.

    Exact quartiles use linear interpolation between order statistics and are found when this is
    called. With ``accuracy`` set the bounded-error sketch is used instead (rank error about
    1/accuracy of the rows).
    """
    if accuracy:
        quartiles = df.agg(F.percentile_approx(col, [0.25, 0.75], accuracy).alias("quantiles"))
    else:
        quartiles = exact_quantiles(df, col, [0.25, 0.75])
    return (
        quartiles.select(F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
        .withColumn("lower", F.col("q1") - k * (F.col("q3") - F.col("q1")))
        .withColumn("upper", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    )


def fence_values(fences: DataFrame) -> tuple[Column, Column]:
    """The lower and upper fence of a one-row fences frame, as scalar-subquery columns."""
    return fences.select("lower").scalar(), fences.select("upper").scalar()


def outside_fences(x: Column, fences: DataFrame) -> Column:
    """True when ``x`` lies strictly outside the fences; NULL for a NULL value."""
    lower, upper = fence_values(fences)
    return (x < lower) | (x > upper)


def constant_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of distinct non-null values per column and whether it is at most one.

    All counts come from a single aggregate pass; the one-row result is then unpivoted.
    """
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    long = row.unpivot([], cols, "column_name", "distinct_values")
    return long.select(
        "column_name",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("distinct_values") <= 1).alias("is_constant"),
    )


def drop_constant_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop those of ``cols`` that hold at most one distinct non-null value.

    The decision needs one small aggregate (one row, one count per column); only the names of
    the constant columns reach the driver.
    """
    flags = constant_columns(df, cols).filter(F.col("is_constant")).select("column_name")
    constant = [r.column_name for r in flags.collect()]
    return df.drop(*constant)
