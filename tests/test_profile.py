import pytest

from aerofare import schemas
from aerofare.plans import profile as R
from tests.oracle import assert_same

CASES = [
    ("preview_fares", ["row_id"]),
    ("table_profile", ["column_name"]),
    ("describe_price", None),
    ("info_value_counts", ["Additional_Info"]),
    ("duplicate_count", None),
    ("null_counts", ["column_name"]),
    ("price_skewness", None),
    ("missingness_map", ["block", "column_name"]),
    ("itinerary_conflicts", ["row_id"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_profile_matches_sql(spark, request, which, name, keys):
    root = request.getfixturevalue(which)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(getattr(R, name)(spark, root), root, sql, keys)


def test_skewness_corrections(spark):
    from pyspark.sql import functions as F

    from aerofare.operators.profiling import sample_skewness

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    got = df.agg(sample_skewness(F.col("x"))).first()[0]
    assert got == pytest.approx(2.2324, abs=1e-4)
    const = spark.createDataFrame([(5.0,)] * 4, "x double").agg(sample_skewness(F.col("x")))
    assert const.first()[0] == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double").agg(sample_skewness(F.col("x")))
    assert two.first()[0] is None


def test_missingness_blocks_follow_row_order(spark):
    from aerofare.operators.profiling import missingness_map

    # 2,500 rows in shuffled partitions: blocks of 1,000 by row_id, a NULL every tenth row.
    df = spark.range(2500).selectExpr("id * 3 AS row_id", "IF(id % 10 = 0, NULL, 'x') AS v")
    out = missingness_map(df.repartition(7), 1000).filter("column_name = 'v'").orderBy("block")
    rows = [(r.block, r.rows, r.null_rate) for r in out.collect()]
    assert rows == [(0, 1000, 0.1), (1, 1000, 0.1), (2, 500, 0.1)]


def test_conflicts_are_found_row_by_row(spark):
    from aerofare.operators.cleaning import itinerary_conflicts

    # Made-up fares: departure 22:30, landing 01:10 on 1 March unless a field says otherwise.
    cases = [
        ("01:10 01 mar ", "2h 40m", "BLM → EST", "non-stop", None),
        ("01:10 1 Mar", "2h 40m", "BLM → BLM → EST", "1 stop", None),
        ("01:10", "2h 40m", None, "non-stop", ["arrival_date"]),
        ("01:10  ", "26h 40m", "BLM → EST", None, ["arrival_date"]),
        ("01:11 2 Mar", "2h 40m", "BLM → EST", "2 stops", ["arrival_time", "arrival_date", "stops"]),
        ("01:10 soon", "2h 40m", "BLM → EST", "non-stop", ["arrival_date"]),
        ("23:00", "30m", "BLM → EST", "non-stop", None),
        ("late", "30m", "BLM", "non-stop", None),  # unreadable fares are rejects, not conflicts
    ]
    raw = spark.createDataFrame(
        [(i, "w.xlsx", i + 2, "IndiGo", "28/02/2026", "Belmora", "Estoria", route, "22:30", arrival, duration, stops,
          "No info", 4000) for i, (arrival, duration, route, stops, _) in enumerate(cases)], schemas.RAW_FARE_SCHEMA)
    found = {r.row_id: r.conflicts for r in itinerary_conflicts(raw).collect()}
    assert found == {i: c[-1] for i, c in enumerate(cases) if c[-1]}
