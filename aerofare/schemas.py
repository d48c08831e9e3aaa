"""Declared schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven itinerary columns of a raw fare sheet, in sheet order.
RAW_FARE_COLUMNS = [
    "Airline", "Date_of_Journey", "Source", "Destination", "Route", "Dep_Time",
    "Arrival_Time", "Duration", "Total_Stops", "Additional_Info", "Price",
]

RAW_SHEET_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "Price" else T.StringType(), True)
     for c in RAW_FARE_COLUMNS]
)

# Raw fares as ingested: identity and provenance first, then the sheet columns.
RAW_FARE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("workbook", T.StringType(), False),
        T.StructField("sheet_row", T.IntegerType(), False),
    ]
    + list(RAW_SHEET_SCHEMA.fields)
)

# Columns that identify a repeated itinerary after parsing (Route and Additional_Info are gone).
DEDUP_COLUMNS = [
    "Airline", "journey_date", "Source", "Destination", "Total_Stops", "Price",
    "Dep_hour", "Dep_minute", "Arrival_hour", "Arrival_minute", "Duration_mins",
]

# The eight fields of a price request body.
REQUEST_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("Airline", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Destination", T.StringType()),
        T.StructField("Departure_Date", T.StringType()),
        T.StructField("Dep_hour", T.IntegerType()),
        T.StructField("Arrival_hour", T.IntegerType()),
        T.StructField("Duration_mins", T.DoubleType()),
        T.StructField("Total_Stops", T.IntegerType()),
    ]
)
REQUEST_FIELDS = [f.name for f in REQUEST_FIELDS_SCHEMA.fields]

REQUEST_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("request_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("user_sub", T.StringType()),
        T.StructField("client_ip", T.StringType(), False),
        T.StructField("body", T.StringType()),
    ]
)

# The model's fourteen inputs, in model order, with their types.
MODEL_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("Airline", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Destination", T.StringType()),
        T.StructField("Dep_Session", T.StringType()),
        T.StructField("Total_Stops", T.DoubleType()),
        T.StructField("Dep_hour", T.IntegerType()),
        T.StructField("Arrival_hour", T.IntegerType()),
        T.StructField("Duration_mins", T.LongType()),
        T.StructField("Month_of_Journey", T.IntegerType()),
        T.StructField("Days_of_Journey", T.IntegerType()),
        T.StructField("Day_of_Week", T.IntegerType()),
        T.StructField("is_weekend", T.LongType()),
        T.StructField("Is_Long_Flight", T.LongType()),
        T.StructField("is_peak_season", T.LongType()),
    ]
)
CATEGORICAL_INPUTS = ["Airline", "Source", "Destination", "Dep_Session"]
NUMERIC_INPUTS = [
    "Total_Stops", "Dep_hour", "Arrival_hour", "Duration_mins", "Month_of_Journey",
    "Days_of_Journey", "Day_of_Week", "is_weekend", "Is_Long_Flight", "is_peak_season",
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("airline", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("search_time", T.TimestampType(), False),
    ]
)

MODEL_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("row_id", T.LongType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("fold", T.IntegerType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)

FORM_CHOICE_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
    ]
)
