import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfare.operators import companions, pair_counts


def _counted(rows, repeats):
    flights = {}
    for flight, passenger in rows:
        if flight is not None and passenger is not None:
            flights.setdefault(flight, []).append(passenger)
    found = Counter()
    for seats in flights.values():
        found.update(tuple(sorted(p)) for p in combinations(seats if repeats else set(seats), 2) if p[0] != p[1])
    return found


@pytest.mark.parametrize("repeats", [True, False])
def test_matches_counting_pair_by_pair(spark, monkeypatch, repeats):
    monkeypatch.setattr(pair_counts, "_OFTEN", 2)
    rng = random.Random(3)
    ids = [None, -(1 << 63), (1 << 63) - 1, -1, 0, *range(5_000_000_000, 5_000_000_040)]
    rows = [(rng.choice([None, *range(60)]), rng.choice(ids)) for _ in range(1500)] + [(f, 7) for f in range(60)] * 2
    legs = spark.createDataFrame(rows, "flight_id long, passenger_id long")
    for more_than in (0, 3):
        got = {(a, b): n for a, b, n in pair_counts.count_pairs(legs, more_than, repeats).collect()}
        assert got == {p: n for p, n in _counted(rows, repeats).items() if n > more_than}


@pytest.mark.parametrize("repeats", [True, False])
@pytest.mark.parametrize("piece", [50, 1 << 21])
def test_comparing_flights_finds_the_same_pairs(spark, monkeypatch, repeats, piece):
    monkeypatch.setattr(pair_counts, "_OFTEN", 2)
    monkeypatch.setattr(pair_counts, "_PIECE", piece)
    rng = random.Random(6)
    ids = [-(1 << 63), (1 << 63) - 1, -1, 0, *range(5_000_000_000, 5_000_000_060)]
    rows = [(rng.choice([-(1 << 63), (1 << 63) - 1, *range(70)]), rng.choice(ids)) for _ in range(1200)] + [(f, 7) for f in range(60)] * 2
    rows += [(900, 1), (900, 2), (900, 2), (900, 3), (900, 3), (900, 4), (900, 4), (900, 4), (900, 4)]
    seats, most = pair_counts._seats(spark.createDataFrame(rows, "flight_id long, passenger_id long"))
    for more_than in (1, 3):
        got = [tuple(r) for r in pair_counts._pairs_by_flights(seats, most, more_than, repeats).collect()]
        assert sorted(got) == sorted((*p, n) for p, n in _counted(rows, repeats).items() if n > more_than)


@pytest.mark.parametrize("flights, passengers, compared", [(2, 300, True), (300, 2, False)])
def test_full_flights_do_not_list_all_their_pairs(spark, monkeypatch, flights, passengers, compared):
    used = []
    by_flights = pair_counts._pairs_by_flights
    monkeypatch.setattr(pair_counts, "_OFTEN", 1)
    monkeypatch.setattr(pair_counts, "_pairs_by_flights", lambda *args: used.append(args) or by_flights(*args))
    legs = spark.createDataFrame([(f, p) for f in range(flights) for p in range(passengers)], "flight_id long, passenger_id long")
    assert pair_counts.count_pairs(legs, 1).count() == passengers * (passengers - 1) // 2
    assert bool(used) == compared


def test_counts_each_part_by_the_higher_ids_leg(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "_OFTEN", 2)
    rng = random.Random(5)
    rows = [(rng.randrange(40), rng.randrange(30), rng.choice([None, 2017, 2018])) for _ in range(1500)]
    rows += [(100, p, None) for p in range(9)] + [(f, 7, 2018) for f in range(40)] * 2
    expected = Counter((part, a, b) for f, a, _ in rows for g, b, part in rows if f == g and a < b and part)
    legs = spark.createDataFrame(rows, "flight_id long, passenger_id long, year int")
    for more_than in (0, 3):
        got = {(part, a, b): n for a, b, n, part in pair_counts.count_pairs(legs, more_than, part=F.col("year")).collect()}
        assert got == {p: n for p, n in expected.items() if n > more_than}


@pytest.mark.parametrize("report", [companions.flown_together_per_year, companions.flown_together_half_open,
                                    companions.flown_together_between])
def test_reports_within_dates_join_no_pairs(spark, report):
    legs = spark.createDataFrame([(1, 2, dt.date(2017, 2, 1))], "flight_id long, passenger_id long, flight_date date")
    assert "Inner" not in report(legs)._jdf.queryExecution().optimizedPlan().toString()


def test_route_pairs_join_no_passengers(spark):
    legs = spark.createDataFrame([(1, 2, "uk", "fr", dt.date(2017, 2, 1))], "flight_id long, passenger_id long, origin string, destination string, flight_date date")
    plan = companions.route_pairs_per_month(legs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and not [line for line in plan.splitlines() if "Join Inner" in line and "passenger_id" in line]


def test_route_pairs_of_any_age(spark):
    def leg(flight, passenger, day, origin="uk"):
        return flight, passenger, origin, "fr", day and dt.date.fromisoformat(day)

    legs = spark.createDataFrame(
        [leg(1, p, "1969-12-31") for p in (1, 2, 3)] + [leg(2, p, "1970-01-01", " UK ") for p in (1, 2)]
        + [leg(3, 1, None), leg(3, 2, "1970-01-01"), leg(4, 1, "1970-02-01"), leg(4, 2, None)],
        "flight_id long, passenger_id long, origin string, destination string, flight_date date")
    assert sorted(map(tuple, companions.route_pairs_per_month(legs).collect())) == [("uk", "fr", 1969, 12, 3, 0), ("uk", "fr", 1970, 1, 1, 1)]


def test_each_passengers_companions(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "_OFTEN", 3)
    rng = random.Random(4)
    rows = [(rng.randrange(60), rng.randrange(40)) for _ in range(600)] + [(f, p) for f in range(60) for p in (7, 8)]
    legs = spark.createDataFrame(rows, "flight_id long, passenger_id long")
    lists = {}
    for (a, b), n in _counted(rows, True).items():
        lists.setdefault(a, []).append((-n, b))
        lists.setdefault(b, []).append((-n, a))
    assert {r[0]: r[1] for r in pair_counts.count_companions(legs).collect()} == {p: len(c) for p, c in lists.items()}
    best = {(r[0], r[1]): (r[2], -r[3]) for r in companions.top_companions(legs, 4).collect()}
    assert best == {(p, i): (c, n) for p, found in lists.items() for i, (n, c) in enumerate(sorted(found)[:4], 1)}


def test_moves_rows_by_passenger_not_by_pair():
    people = 2000
    flight = pa.RecordBatch.from_arrays([pa.array(np.ones(people, dtype=np.int64)), pa.array(np.arange(people))], ["flight_id", "passenger_id"])
    batches = list(pair_counts._list_companions(True)(iter([flight])))
    assert sum(b.num_rows for b in batches) < 10 * people
    assert sum(len(v) for b in batches for v in b.column("lower").to_pylist()) == 4 * people * (people - 1) // 2
