import bisect
import json
import math

import pytest
from pyspark.sql import functions as F

from aerofare.operators import cleaning
from aerofare.plans import prepare as P
from aerofare.session import path_exists, scratch_path
from aerofare.sources import tables
from tests.oracle import assert_same

CASES = [
    ("parse_fares", P.parse_fares, P.PARSED_FARES_SQL, ["row_id"]),
    ("dedup_fares", P.dedup_fares, P.DEDUP_FARES_SQL, ["row_id"]),
    ("impute_stops", P.impute_stops, P.IMPUTE_STOPS_SQL, None),
    ("price_fences", P.price_fences, P.PRICE_FENCES_SQL, None),
    ("price_outliers", P.price_outliers, P.PRICE_OUTLIERS_SQL, ["row_id"]),
    ("fare_features", P.fare_features, P.FARE_FEATURES_SQL, ["row_id"]),
    ("constant_columns", P.constant_columns, P.CONSTANT_COLUMNS_SQL, ["column_name"]),
    ("duration_minutes", P.duration_minutes, P.DURATION_MINUTES_SQL, ["Duration"]),
    ("prepare_stage_counts", P.prepare_stage_counts, P.PREPARE_STAGE_COUNTS_SQL, None),
    ("prepared", P.prepared_fares, P.PREPARED_FARES_SQL, ["row_id"]),
    ("fare_rejects", P.fare_rejects, P.FARE_REJECTS_SQL, ["row_id"]),
    ("strict_preparation", P.strict_preparation, P.STRICT_PREPARATION_SQL, None),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_matches_sql(spark, request, which, name, fn, sql, keys):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, keys)


def test_drop_constant_columns_drops_only_constant_ones(spark):
    from aerofare.operators.cleaning import drop_constant_columns

    df = spark.createDataFrame([(1, 2025, "a"), (2, 2025, "b"), (3, None, "c")],
                               "id int, year int, label string")
    assert drop_constant_columns(df, ["year", "label"]).columns == ["id", "label"]


def test_preparation_job_writes_its_quarantine_and_report(spark, odd):
    out = scratch_path(spark, "prepare-job")
    report = P.run_prepare_fares(spark, odd, out)
    assert json.loads(spark.read.text(f"{out}/report").first().value) == report
    rejects = spark.read.parquet(f"{out}/rejects")
    assert_same(rejects, odd, P.FARE_REJECTS_SQL, ["row_id"])
    assert rejects.count() == report["rejected"] > 0
    assert spark.read.parquet(f"{out}/prepared").count() == report["prepared_rows"] > 0
    fences = P.price_fences(spark, odd).first()
    assert (report["q1"], report["q3"]) == (fences.q1, fences.q3)
    assert report["mode_stops"] == P.impute_stops(spark, odd).first().mode_stops


def test_approximate_fences_stay_within_their_rank_bound(spark, medium):
    prices = sorted(math.log1p(r.Price) for r in P.dedup_fares(spark, medium).collect()
                    if r.Price is not None)
    found = P.approx_price_fences(spark, medium).first()
    for share, value in ((0.25, found.q1), (0.75, found.q3)):
        slack = 1 + 0.001 * len(prices)
        below, upto = bisect.bisect_left(prices, value - 1e-9), bisect.bisect_right(prices, value + 1e-9)
        assert below - slack <= share * len(prices) <= upto + slack


def test_strict_preparation_stops_at_rows_that_do_not_parse(spark, odd):
    out = scratch_path(spark, "strict-job")
    with pytest.raises(P.UnreadableFareError) as error:
        P.run_prepare_fares(spark, odd, out, strict=True)
    row = error.value.row
    assert str(row.row_id) in str(error.value) and repr(row.value) in str(error.value)
    assert not path_exists(spark, out)


def test_strict_preparation_checks_dates_first_whatever_the_order(spark, small):
    fares = tables.read_fares(spark, small).filter("row_id < 400")
    good = cleaning.parse_fares(fares).filter("reject_reason IS NULL").select("row_id")
    fares = fares.join(good, "row_id", "left_semi")
    assert cleaning.first_unreadable(fares).collect() == []
    low, middle, high = [r.row_id for r in good.orderBy("row_id").limit(3).collect()]
    # Made-up faults: the lowest row has a bad duration, two others have bad dates.
    broken = fares.withColumns({
        "Duration": F.when(F.col("row_id") == low, "2h50m").otherwise(F.col("Duration")),
        "Date_of_Journey": F.when(F.col("row_id") == middle, F.lit(None)).when(F.col("row_id") == high, "31/02/2025")
        .otherwise(F.col("Date_of_Journey"))})
    for order in ("row_id", "Price"):
        found = cleaning.first_unreadable(broken.orderBy(order)).collect()
        assert [(r.reason, r.row_id, r.value) for r in found] == [("date", middle, None)]
    late = cleaning.first_unreadable(broken.filter(f"row_id NOT IN ({middle}, {high})")).first()
    assert (late.reason, late.row_id, late.value) == ("duration", low, "2h50m")


def test_strict_preparation_writes_the_table_if_all_rows_parse(spark, small):
    root = scratch_path(spark, "good-fares")
    fares = tables.read_fares(spark, small)
    good = cleaning.parse_fares(fares).filter("reject_reason IS NULL").select("row_id")
    fares.join(good, "row_id", "left_semi").write.parquet(f"{root}/fares.parquet")
    outcome = P.strict_preparation(spark, root).first()
    assert (outcome.stopped, outcome.reason, outcome.written_rows) == (False, None, P.prepared_fares(spark, small).count())
