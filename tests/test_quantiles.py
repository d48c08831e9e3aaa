"""Exact quantiles from running counts, against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerofare.operators.ordering import exact_quantiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    # One value holds a third of all rows, some are null, and one group has a single row.
    return spark.range(3000).select(
        F.when(F.col("id") == 0, 9).otherwise(F.col("id") % 4).alias("part"),
        F.when(F.col("id") % 3 == 0, 7.5).when(F.col("id") % 10 > 0, F.sqrt("id")).alias("x"))


def test_quantiles_equal_numpy(values):
    known = [r.x for r in values.collect() if r.x is not None]
    found = exact_quantiles(values, "x", SHARES).first().quantiles
    assert found == pytest.approx(np.quantile(known, SHARES).tolist(), abs=1e-9)


def test_grouped_quantiles_equal_numpy(values):
    rows = values.collect()
    found = {r.part: r.quantiles for r in exact_quantiles(values, "x", SHARES, ["part"]).collect()}
    assert set(found) == {0, 1, 2, 3, 9}
    for part, quantiles in found.items():
        known = [r.x for r in rows if r.part == part and r.x is not None]
        assert quantiles == pytest.approx(np.quantile(known, SHARES).tolist(), abs=1e-9)


def test_no_values_give_null(values):
    assert exact_quantiles(values.filter("x < 0"), "x", [0.5]).first().quantiles == [None]
