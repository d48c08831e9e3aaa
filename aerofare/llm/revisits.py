"""Web archive revisits resolved to the response that they repeat.

A crawler that is told "not modified" stores a revisit record without a body. Its content is that
of the latest earlier full response for the same URL, with the few headers that a not-modified
answer may renew. The lookup is an as-of join: all records are sorted by URL and time over the
whole cluster, the last response is carried along inside each sorted run and from run to run, so
that one URL with very many captures is spread over as many tasks as any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofare.llm.graph import kept
from aerofare.llm.host_reputation import host_and_path

#: Headers that a not-modified answer may renew.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that lead to the same page.

    Scheme, ``www.``, default ports and fragments are dropped, the host is lower-cased, an empty
    path is ``/`` and query arguments are sorted.
    """
    host, path = host_and_path(url)
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: part != "")), "&")
    return F.when(host == "", url).otherwise(F.concat(
        host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query))
        .otherwise("")))


def lower_keys(headers: Column) -> Column:
    """A header map with lower-cased names; of names that then agree, the first stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda name: F.filter(entries, lambda e: F.lower(e["key"]) == name)[0]["value"]))


def latest_responses(records: DataFrame) -> DataFrame:
    """(record_id, origin_id) of every revisit; ``records`` has record_id, url, at and full."""
    order = ["url", "at", "full", "record_id"]
    runs = kept(records.repartitionByRange(*order).withColumn("run", F.spark_partition_id()))
    response = F.when(F.col("full"), F.col("record_id"))
    inside = Window.partitionBy("url", "run").orderBy(*order[1:]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy("url").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    ends = runs.groupBy("url", "run").agg(
        F.max(F.when(F.col("full"), F.struct("at", "record_id"))).alias("end"))
    # One row per URL and run that it reaches: as many as there are tasks, at most.
    carried = ends.select("url", "run", F.last("end", ignorenulls=True).over(across)["record_id"]
                          .alias("carried"))
    found = runs.withColumn("near", F.last(response, ignorenulls=True).over(inside))
    return found.where(~F.col("full")).join(carried, ["url", "run"]).select(
        "record_id", F.coalesce("near", "carried").alias("origin_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the body and headers of the latest earlier response for its URL.

    ``records`` has record_id (unique), url, captured_at, kind (``response`` or ``revisit``),
    headers (a map) and body. Returns one row per revisit: record_id, origin_id, ``outcome``,
    headers and body. The outcome is

    * ``resolved``: the ETags agree, or, where one lacks, the Last-Modified dates;
    * ``unchecked``: the two records share no validator, and the content is given all the same;
    * ``changed``: validators differ, so the content is unknown: no body, the revisit's headers;
    * ``missing``: there is no earlier response.

    A response of the same instant isn't earlier. Records with a null id, URL or time can't be
    placed: such revisits are ``missing``, such responses are never an origin.
    """
    full = F.col("kind") == "response"
    placed = records.where("record_id is not null and url is not null and captured_at is not null")
    found = latest_responses(placed.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("url"), F.col("captured_at").alias("at"),
        full.alias("full")))
    revisits = records.where("kind = 'revisit'").select(
        "record_id", lower_keys(F.col("headers")).alias("new")).join(found, "record_id", "left")
    origins = placed.where(full).select(
        F.col("record_id").alias("origin_id"), lower_keys(F.col("headers")).alias("old"), "body")
    etag, date = (F.col("old")[name] == F.col("new")[name] for name in ("etag", "last-modified"))
    outcome = F.when(F.col("old").isNull(), "missing").otherwise(
        F.when(F.coalesce(etag, date), "resolved").when(~F.coalesce(etag, date), "changed")
        .otherwise("unchecked"))
    renewed = F.map_filter("new", lambda name, _: name.isin(*RENEWED_HEADERS))
    merged = F.map_concat(
        F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    whole = F.col("outcome").isin("resolved", "unchecked")
    return revisits.join(origins, "origin_id", "left").withColumn("outcome", outcome).select(
        "record_id", "origin_id", "outcome", F.when(whole, merged).otherwise(F.col("new")).alias("headers"),
        F.when(whole, F.col("body")).alias("body"))
