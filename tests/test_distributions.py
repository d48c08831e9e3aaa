import math

import pytest
from pyspark.sql import functions as F

from aerofare.operators import distributions as D
from aerofare.plans import distributions as V
from aerofare.plans.prepare import prepared_fares
from tests.oracle import assert_same

CASES = [
    ("price_histogram", ["bin"]),
    ("price_density", ["point_index"]),
    ("airline_price_density", ["Airline", "point_index"]),
    ("box_stats", ["grouping", "group_value"]),
    ("mean_with_interval", ["grouping", "group_value"]),
    ("duration_price_trend", None),
    ("scatter_bins", ["Total_Stops", "x_bin", "y_bin"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_distribution_matches_sql(spark, request, which, name, keys):
    root = request.getfixturevalue(which)
    sql = getattr(V, name.upper() + "_SQL")
    assert_same(getattr(V, name)(spark, root), root, sql, keys, rel=1e-5)


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "x double")
    rows = {r.bin: r.rows for r in D.histogram(df, "x", 5).collect()}
    assert rows == {1: 2, 2: 2, 3: 2, 4: 2, 5: 3}
    const = spark.createDataFrame([(2.0,)] * 3, "x double")
    out = D.histogram(const, "x", 4).orderBy("bin").collect()
    assert [r.rows for r in out] == [3, 0, 0, 0] and all(r.lo == r.hi == 2.0 for r in out)


def test_approx_quantiles_within_rank_error(spark, medium):
    prepared = prepared_fares(spark, medium)
    approx = {r.Airline: r for r in V.approx_airline_quantiles(spark, medium).collect()}
    values = prepared.select("Airline", "Price").toPandas()
    for airline, grp in values.groupby("Airline"):
        xs = sorted(grp.Price)
        n = len(xs)
        row = approx[airline]
        assert row.rows == n
        tol = max(1, 0.001 * n)
        for p, got in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            lo_rank = sum(1 for x in xs if x < got)
            hi_rank = sum(1 for x in xs if x <= got)
            assert lo_rank - tol <= p * n <= hi_rank + tol


def test_bootstrap_interval_brackets_the_mean(spark, small):
    out = V.bootstrap_price_interval(spark, small, replicates=50).collect()
    assert out
    for r in out:
        if r.rows >= 5:
            assert r.lo <= r.mean <= r.hi
    again = V.bootstrap_price_interval(spark, small, replicates=50)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out))
    assert not [r for r in out if r.lo is not None and r.lo > r.hi]


def test_bootstrap_agrees_with_normal_interval_on_large_groups(spark, medium):
    boot = {(r.grouping, r.group_value): r for r in
            V.bootstrap_price_interval(spark, medium, replicates=200).collect()}
    normal = {(r.grouping, r.group_value): r for r in V.mean_with_interval(spark, medium).collect()}
    assert set(boot) == set(normal)
    for key, n in normal.items():
        b = boot[key]
        assert b.rows == n.rows and b.mean == pytest.approx(n.mean, rel=1e-9)
        if n.rows >= 1000:
            width_b, width_n = b.hi - b.lo, n.hi - n.lo
            assert 0.7 < width_b / width_n < 1.3
            assert abs((b.hi + b.lo) / 2 - n.mean) < 0.3 * width_n


def test_bootstrap_treats_few_and_many_repeats_alike(spark):
    # Both groups hold 2,000 rows, half zeros and half ones: once as repeats of two values, once
    # spread over values that differ by next to nothing.
    rows = [("repeated", float(i % 2)) for i in range(2000)]
    rows += [("distinct", i % 2 + i * 1e-9) for i in range(2000)]
    out = {r.group_value: r for r in D.bootstrap_interval(
        spark.createDataFrame(rows, "g string, x double"), "x", ["g"], replicates=1000).collect()}
    normal = 2 * 1.96 * 0.5 / 2000 ** 0.5
    for r in out.values():
        assert r.rows == 2000 and r.mean == pytest.approx(0.5, abs=1e-5)
        assert r.hi - r.lo == pytest.approx(normal, rel=0.12)


def test_auto_bins_takes_the_narrower_rule(spark):
    import math

    # 1..1000: Sturges gives 11 bins of width 90.8; Freedman-Diaconis gives width 99.9, so 11.
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)], "x double")
    assert D.auto_bins(df, "x") == math.ceil(999 / min(999 / (math.log2(1000) + 1),
                                                      2 * 499.5 * 1000 ** (-1 / 3)))
    out = D.histogram(df, "x", "auto").collect()
    assert sum(r.rows for r in out) == 1000 and len(out) == D.auto_bins(df, "x")


def test_binned_densities_stay_within_their_bound(spark, small):
    prepared = prepared_fares(spark, small)
    bins = 150
    whole = prepared.agg(F.count("Price").alias("n"), F.stddev_samp("Price").alias("s"), (F.max("Price") - F.min("Price")).alias("range")).first()
    h = whole.s * whole.n ** -0.2
    exact = {r.point_index: r.density for r in D.density_curve(prepared, "Price").collect()}
    near = {r.point_index: r.density for r in D.density_curve(prepared, "Price", bins=bins).collect()}
    bound = (whole.range / bins) ** 2 / (8 * math.sqrt(2 * math.pi) * h ** 3)
    assert exact.keys() == near.keys() and 0 < max(abs(exact[k] - near[k]) for k in exact) <= bound
    exact = {(r.Airline, r.point_index): r for r in D.grouped_density(prepared, "Price", "Airline").collect()}
    near = {(r.Airline, r.point_index): r for r in D.grouped_density(prepared, "Price", "Airline", bins=bins).collect()}
    spreads = {r.Airline: r.s * r.n ** -0.2 for r in prepared.groupBy("Airline").agg(
        F.count("Price").alias("n"), F.stddev_samp("Price").alias("s")).collect() if r.s}
    assert exact.keys() == near.keys() and exact
    for (airline, k), r in exact.items():
        step = (exact[airline, 99].x - exact[airline, 0].x) / bins
        assert abs(r.density - near[airline, k].density) <= step ** 2 / (8 * math.sqrt(2 * math.pi) * spreads[airline] ** 3) + 1e-12
    constant = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert D.density_curve(constant, "v", bins=10).collect() == []
