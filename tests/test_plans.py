"""Plan invariants: no Python in batch plans, no cross joins, pruned scans."""

import pytest

from aerofare.plans import distributions, questions
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "AggregateInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_bootstrap_draws_in_arrow_batches_without_cross_joins(spark, small):
    text = _plan_text(distributions.bootstrap_price_interval(spark, small))
    assert {n for n in PYTHON_NODES if n in text} == {"ArrowEvalPython"}
    assert not [n for n in CROSS_NODES if n in text]


def test_question_scan_reads_only_needed_columns(spark, small):
    df = questions.airline_price_stats(spark, small)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan" in line]
    assert scans and all("ReadSchema: struct<Airline:string,Price:double>" in s for s in scans)
