import datetime as dt

from wayfare.operators.contacts import PLACEHOLDER, exposure_dates

SCHEMA = "passenger_id long, flight_id long, origin string, destination string, flight_date date"


def _reached(spark, seats, **settings):
    """``seats``: (passenger, flight, day of a made-up month)."""
    rows = [(p, f, "uk", "fr", d and dt.date(2020, 1, d)) for p, f, d in seats]
    found = exposure_dates(spark, spark.createDataFrame(rows, SCHEMA), **settings).collect()
    return {r["passenger_id"]: (r["exposure_date"].day, r["flight_id"]) for r in found}


def test_exposure_needs_an_earlier_day(spark):
    seats = [(1, 10, 5), (2, 10, 5), (2, 20, 5), (3, 20, 5), (2, 30, 6), (4, 30, 6), (4, 40, 3), (5, 40, 3)]
    assert _reached(spark, seats, source=1) == {2: (5, 10), 4: (6, 30)}


def test_placeholder_is_exposed_but_passes_nothing_on(spark):
    seats = [(1, 10, 1), (PLACEHOLDER, 10, 1), (PLACEHOLDER, 20, 2), (2, 20, 2)]
    assert _reached(spark, seats, source=1) == {PLACEHOLDER: (1, 10)}


def test_a_longer_chain_can_be_earlier(spark):
    # 3 meets the source on day 9, but is reached through 2 on day 2; 4 only then in time.
    seats = [(1, 90, 9), (3, 90, 9), (1, 10, 1), (2, 10, 1), (2, 20, 2), (3, 20, 2), (3, 30, 5), (4, 30, 5), (3, 15, 2), (2, 15, 2)]
    assert _reached(spark, seats, source=1) == {2: (1, 10), 3: (2, 15), 4: (5, 30)}


def test_disagreeing_missing_and_repeated_legs(spark):
    # Flight 10 has one leg dated earlier; flight 20 has no date; legs without ids are left out.
    seats = [(1, 10, 4), (2, 10, 2), (2, 10, 2), (2, 20, None), (3, 20, None), (2, 30, 3), (4, 30, 3), (None, 30, 3), (2, None, 9)]
    assert _reached(spark, seats) == {1: (2, 10), 4: (3, 30)}
    assert _reached(spark, []) == {}
