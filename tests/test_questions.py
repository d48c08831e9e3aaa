import pytest

from aerofare.plans import questions as Q
from tests.oracle import assert_same

CASES = [
    ("price_distribution", None),
    ("airline_price_stats", ["Airline"]),
    ("airline_mean_price", ["Airline"]),
    ("airline_price_spread", ["Airline"]),
    ("price_by_source", ["Source"]),
    ("price_by_destination", ["Destination"]),
    ("price_by_stops", ["Total_Stops"]),
    ("price_by_departure_hour", ["Dep_hour"]),
    ("price_by_session", ["Dep_Session"]),
    ("price_by_arrival_hour", ["Arrival_hour"]),
    ("duration_price_correlation", ["var_a", "var_b"]),
    ("duration_price_pearson", None),
    ("price_by_flight_length", ["Is_Long_Flight"]),
    ("price_by_weekday", ["Day_of_Week"]),
    ("price_by_weekend", ["is_weekend"]),
    ("price_by_month", ["Month_of_Journey"]),
    ("price_by_season", ["is_peak_season"]),
    ("airline_stops_pivot", ["Airline"]),
    ("hour_weekday_pivot", ["Dep_hour"]),
    ("path_season_pivot", ["Path"]),
    ("airline_stops_profile", ["Airline", "Total_Stops"]),
    ("busiest_path", None),
    ("route_price_stats", ["Path"]),
    ("fare_report_in_currency", ["dimension", "level"]),
    ("cheapest_fare_calendar", ["Path", "journey_date"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_question_matches_sql(spark, request, which, name, keys):
    root = request.getfixturevalue(which)
    sql = getattr(Q, name.upper() + "_SQL")
    assert_same(getattr(Q, name)(spark, root), root, sql, keys)


def test_fare_questions_writes_every_answer(spark, small):
    index = Q.fare_questions(spark, small).collect()
    assert {r.question for r in index} == set(Q.ANSWERS)
    assert all(r.rows >= 1 for r in index)


def test_currency_answers_aggregate_fares_not_their_logarithms(spark):
    from aerofare.plans.questions import answer_airline_mean_price, in_currency

    fares = spark.sql("select 'IndiGo' Airline, log1p(price) Price from values (100D), (300D) as t(price)")
    assert abs(answer_airline_mean_price(in_currency(fares)).first()["mean"] - 200) < 1e-6
