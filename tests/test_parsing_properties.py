"""Tests of the text parsers on written-down values that are known beforehand."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerofare.functions import parsing


def python_day_first(text):
    if text is None:
        return None
    t = text.strip()
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
    if m:
        d, mo, y = map(int, m.groups())
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t)
        if not m:
            return None
        y, mo, d = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


#: A number of hours and minutes, and a way to write it down.
durations = st.tuples(st.integers(0, 99), st.integers(0, 59), st.sampled_from(
    ["{h}h {m}m", "{m}m {h}h", " {h}h  {m}m ", "{h}h", "{m}m"]))
dates = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 32), st.integers(0, 13), st.integers(1999, 2030)).map(
        lambda t: f"{t[0]}/{t[1]:02d}/{t[2]}"),
    st.tuples(st.integers(0, 32), st.integers(0, 13), st.integers(1999, 2030)).map(
        lambda t: f"{t[2]}-{t[1]:02d}-{t[0]:02d}"),
    st.sampled_from(["14.06.2025", " 1/03/2025", "", "31/02/2025", "29/02/2024", "1/3/25"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(durations, min_size=150, max_size=150), st.lists(dates, min_size=150, max_size=150))
def test_parsers_read_what_was_written(spark, written, day_texts):
    texts = [form.format(h=h, m=m) for h, m, form in written]
    df = spark.createDataFrame(list(zip(range(len(texts)), texts, day_texts)),
                               "i int, d string, j string")
    got = df.select("i", parsing.duration_minutes("d").alias("m"),
                    parsing.day_first_date("j").alias("day")).orderBy("i").collect()
    for r, (h, m, form), day in zip(got, written, day_texts):
        assert r.m == 60 * h * ("{h}" in form) + m * ("{m}" in form), form
        assert r.day == python_day_first(day), day


def test_odd_durations(spark):
    """Literal cases: numbers glued together or missing before a unit can't be read."""
    cases = {"2h 50m": 170, "19h": 1140, "5m": 5, "2h50m": None, "h": None, "2h m": None, None: None}
    df = spark.createDataFrame([(t,) for t in cases], "d string")
    got = {r.d: r.m for r in df.select("d", parsing.duration_minutes("d").alias("m")).collect()}
    assert got == cases


def test_clock_parts_bounds(spark):
    rows = [("00:00",), ("23:59",), ("24:00",), ("7:5",), ("12:60",), ("1230",), (None,), (" 7:05",)]
    df = spark.createDataFrame(rows, "t string")
    h, m = parsing.clock_parts("t")
    got = [(r.h, r.m) for r in df.select(h.alias("h"), m.alias("m")).collect()]
    assert got == [(0, 0), (23, 59), (None, None), (7, 5), (None, None), (None, None),
                   (None, None), (None, None)]


def test_dedup_does_not_depend_on_partitioning(spark, medium):
    from aerofare.operators import cleaning
    from aerofare.sources import tables

    raw = tables.read_fares(spark, medium)
    a = cleaning.dedup_fares(cleaning.parse_fares(raw))
    b = cleaning.dedup_fares(cleaning.parse_fares(raw.repartition(13, "Price").sortWithinPartitions(
        F.col("row_id").desc())))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
