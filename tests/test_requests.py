import pytest
from aerofare.plans import requests as R
from tests.oracle import assert_same

CASES = [
    ("read_requests", ["request_id"]),
    ("validate_requests", ["request_id"]),
    ("adapt_requests", ["request_id"]),
    ("enforce_signature", ["request_id"]),
    ("form_rule_violations", ["request_id"]),
    ("feature_rule_drift", ["feature", "training_value", "serving_value"]),
    ("unseen_request_levels", ["column_name", "level"]),
    ("request_quota", ["request_id"]),
    ("prediction_summary", ["day"]),
    ("recent_history", ["rank"]),
    ("append_history", ["id"]),
    ("rejection_reason_counts", ["day", "reason"]),
    ("daily_airline_predictions", ["day", "airline"]),
    ("caller_burst_minutes", ["caller", "minute_start"]),
    ("history_price_drift", ["airline"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_request_jobs_match_sql(spark, request, which, name, keys):
    root = request.getfixturevalue(which)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(getattr(R, name)(spark, root), root, sql, keys)


def test_decoder_types(spark):
    from aerofare.sources.requests import decode_bodies

    # Bodies made up for the test: typed values, strings holding numbers, nulls, junk.
    bodies = [
        (1, '{"Airline": "A", "Dep_hour": 7, "Arrival_hour": "8", "Total_Stops": 1.0, '
            '"Duration_mins": "90.5", "Source": 5, "promo_code": "X"}'),
        (2, '{"Airline": null, "Dep_hour": 7.5, "Arrival_hour": "8.0", "Duration_mins": true}'),
        (3, '{"Airline": "A"'),
        (4, None),
        (5, '[1, 2]'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r.request_id: r for r in decode_bodies(df).collect()}
    assert (got[1].Airline, got[1].Dep_hour, got[1].Arrival_hour, got[1].Total_Stops) == ("A", 7, 8, 1)
    assert got[1].Duration_mins == 90.5 and got[1].Source is None and not got[1].corrupt
    assert (got[2].Airline, got[2].Dep_hour, got[2].Arrival_hour, got[2].Duration_mins) == (None,) * 4
    assert got[3].corrupt and got[4].corrupt and got[5].corrupt and got[3].Airline is None


def test_text_after_the_object_makes_a_body_corrupt(spark):
    """Made-up bodies: only the first two are one JSON object and nothing else."""
    from aerofare.sources.requests import decode_bodies

    bodies = ['{"Airline":"A"}', ' {"Airline":"A"}\n', '{"Airline":"A"} xyz', '{"Airline":"A"}{"b":1}',
              '{"Airline":"A"},{"b":1}', '{"Airline":"A"},null', '{"Airline":"A"}],[', '{"Airline":"A"}}']
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = [r.corrupt for r in decode_bodies(df).orderBy("i").collect()]
    assert got == [False, False] + [True] * 6


def test_json_line_files_keep_every_line(spark):
    from aerofare.session import scratch_path
    from aerofare.sources.requests import read_request_files, read_requests as decode_requests

    # Made up for the test: a good request, one with a number as text, and a cut-off line.
    lines = ['{"request_id": 1, "request_time": "2026-01-01T10:00:00Z", "received_at": "2026-01-01T10:00:01Z", '
             '"user_sub": "u1", "body": {"Airline": "IndiGo", "Total_Stops": "1", "Duration_mins": 95.5}}',
             '{"request_id": 2, "client_ip": "10.0.0.1", "body": {"Dep_hour": 7}}',
             '{"request_id": 3, "body": {"Airl']
    folder = scratch_path(spark, "request-lines")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(folder)
    found = {r.request_id: r for r in decode_requests(read_request_files(spark, folder)).collect()}
    assert len(found) == 3 and [r.corrupt for i, r in found.items() if i not in (1, 2)] == [True]
    assert (found[1].Airline, found[1].Total_Stops, found[1].Duration_mins) == ("IndiGo", 1, 95.5)
    assert found[2].Dep_hour == 7 and not found[2].corrupt
