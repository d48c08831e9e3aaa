"""Feature derivation: calendar parts, weekend, route path, session, long-flight and season flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofare.functions import features as fx

FEATURE_COLUMNS = [
    "Month_of_Journey", "Days_of_Journey", "Day_of_Week", "Quarter", "is_weekend", "Path",
    "Dep_Session", "Is_Long_Flight", "is_peak_season",
]


def calendar_columns(date_col: str | Column) -> dict[str, Column]:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        "Month_of_Journey": F.month(d),
        "Days_of_Journey": F.dayofmonth(d),
        "Day_of_Week": fx.weekday_monday0(d),
        "Quarter": F.quarter(d),
    }


def derive_fare_features(df: DataFrame, rules: fx.FeatureRules = fx.TRAINING_RULES,
                         date_col: str = "journey_date") -> DataFrame:
    """Add the nine derived feature columns to parsed fares, in one projection."""
    cal = calendar_columns(date_col)
    cols = dict(cal)
    cols["is_weekend"] = fx.weekend_flag(cal["Day_of_Week"], rules)
    cols["Path"] = fx.route_path("Source", "Destination")
    cols["Dep_Session"] = fx.departure_session("Dep_hour", rules)
    cols["Is_Long_Flight"] = fx.long_flight_flag("Duration_mins", rules)
    cols["is_peak_season"] = fx.peak_season_flag(cal["Month_of_Journey"], rules)
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def fare_features(accepted: DataFrame, rules: fx.FeatureRules = fx.TRAINING_RULES) -> DataFrame:
    """One row per fare: row_id and the nine derived features."""
    return derive_fare_features(accepted, rules).select("row_id", *FEATURE_COLUMNS)
