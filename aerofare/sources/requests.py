"""Decoding price-request bodies into the eight declared request fields.

Bodies are parsed once into Spark's semi-structured VARIANT type, which keeps each JSON value's
type. That is what lets the decoder tell a JSON string ``"3"`` from a number ``3`` or a JSON null
from a missing key, with built-in expressions only and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofare import schemas
from aerofare.session import path_exists

TEXT_FIELDS = ["Airline", "Source", "Destination", "Departure_Date"]
INTEGER_FIELDS = ["Dep_hour", "Arrival_hour", "Total_Stops"]
NUMBER_FIELDS = ["Duration_mins"]

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _field_type(v: Column, name: str) -> Column:
    """Type name of a top-level JSON field: STRING, BIGINT, DECIMAL(p,s), VOID (null), ...

    NULL when the key is absent.
    """
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _is_numeric(t: Column) -> Column:
    return F.regexp_extract(t, r"^([A-Z]+)", 1).isin(list(_NUMERIC_TYPES))


def text_field(v: Column, name: str) -> Column:
    """A JSON string, unchanged; any other JSON type gives NULL."""
    return F.when(_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def integer_field(v: Column, name: str) -> Column:
    """A JSON number with no fractional part, or a string holding an integer; else NULL."""
    t = _field_type(v, name)
    as_double = F.try_variant_get(v, f"$.{name}", "double")
    as_text = F.try_variant_get(v, f"$.{name}", "string")
    from_number = F.when(
        _is_numeric(t) & (as_double == F.floor(as_double)) & as_double.between(-2147483648, 2147483647),
        as_double.cast("int"),
    )
    from_text = F.when(t == "STRING", F.when(as_text.rlike(_INTEGER_TEXT), as_text.try_cast("int")))
    return F.coalesce(from_number, from_text)


def number_field(v: Column, name: str) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else NULL."""
    t = _field_type(v, name)
    as_double = F.try_variant_get(v, f"$.{name}", "double")
    as_text = F.try_variant_get(v, f"$.{name}", "string")
    return F.coalesce(
        F.when(_is_numeric(t), as_double),
        F.when((t == "STRING") & as_text.rlike(_NUMBER_TEXT), as_text.try_cast("double")),
    )


def decode_bodies(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Add the eight typed request fields and a ``corrupt`` flag decoded from ``body``.

    A body that is not a JSON object (NULL, truncated, an array, a bare value, or an object
    with more text after it) is corrupt and all
    fields are NULL. Keys are matched exactly; extra keys are ignored; a missing key or JSON null
    is NULL.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != body]
    text = F.col(body)
    parsed = df.select(
        *keep, F.try_parse_json(text).alias("_v"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_in_array"),
        F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).alias("_in_object"))
    v = F.col("_v")
    # The parser stops after the first value. Text that follows it breaks one of the two wrapped
    # forms, or gives the array a second element.
    alone = (F.col("_in_array").isNotNull() & F.col("_in_object").isNotNull()
             & F.try_variant_get("_in_array", "$[1]", "variant").isNull())
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<") & alone, F.lit(False))
    fields = []
    for f in schemas.REQUEST_FIELDS_SCHEMA.fields:
        if f.name in TEXT_FIELDS:
            e = text_field(v, f.name)
        elif f.name in INTEGER_FIELDS:
            e = integer_field(v, f.name)
        else:
            e = number_field(v, f.name)
        fields.append(F.when(is_object, e).cast(f.dataType).alias(f.name))
    return parsed.select(*keep, *fields, (~is_object).alias("corrupt"))


def read_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Requests from files of JSON lines, in the columns of the request table.

    A line is an object with the envelope fields and the request itself as the object ``body``,
    which stays text until it is decoded. A line that isn't such an object is kept whole as the
    body, under an id made from its text, so that validation reports it as corrupt.
    """
    names = schemas.REQUEST_ENVELOPE_SCHEMA.names
    fields = T.StructType([*schemas.REQUEST_ENVELOPE_SCHEMA.fields, T.StructField("_line", T.StringType())])
    lines = spark.read.schema(fields).option("columnNameOfCorruptRecord", "_line").json(folder)
    broken = F.col("_line").isNotNull()
    return lines.withColumns({
        "request_id": F.when(broken, F.shiftrightunsigned(F.xxhash64("_line"), 1)).otherwise(F.col("request_id")),
        "body": F.when(broken, F.concat(F.lit("unreadable: "), "_line")).otherwise(F.col("body")),
    }).select(names)


def read_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bare requests from text files, one JSON object a line: ``file``, ``line``, the fields, ``corrupt``.

    Lines have no identity: equal lines are separate requests, and each keeps the name of its file.
    Folders inside the folder are read too. Fails if the folder is missing.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"request folder not found: {folder}")
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    return decode_bodies(lines, "line", ["file", "line"])


def first_deliveries(requests: DataFrame, key: str = "request_id",
                     order: str = "received_at") -> DataFrame:
    """One row per ``key``: the delivery with the smallest ``order`` (a redelivery is dropped).

    A delivery without ``order`` counts as the last. A grouped ``min_by`` is combined map-side, so
    repeated deliveries collapse before the shuffle.
    """
    cols = [c for c in requests.columns if c != key]
    best = requests.groupBy(key).agg(F.min_by(
        F.struct(*cols), F.struct(F.col(order).isNull(), F.col(order))).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def read_requests(requests: DataFrame) -> DataFrame:
    """Decoded requests: envelope columns, the eight fields and ``corrupt``, one row per request."""
    envelope = ["request_id", "request_time", "received_at", "user_sub", "client_ip"]
    return decode_bodies(first_deliveries(requests), "body", envelope)
