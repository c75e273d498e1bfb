"""Approximate reports hold their stated error bounds against exact counts."""

import os

import duckdb
import pytest

from wayfare.plans import jobs


def _exact(sql, tables_dir):
    legs = f"'{tables_dir}/flight_legs.parquet'"
    return duckdb.sql(sql.format(legs=legs)).fetchall()


def test_distinct_flyers_per_month_within_five_percent(spark, sf001):
    exact = dict(_exact("SELECT year(flight_date) * 100 + month(flight_date), count(DISTINCT passenger_id) "
                        "FROM {legs} WHERE passenger_id IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1",
                        sf001))
    got = {r.year * 100 + r.month: r.est_passengers
           for r in jobs.approx_distinct_flyers_per_month_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_leg_count_percentiles_rank_error(spark, odd):
    counts = sorted(c for (c,) in _exact(
        "SELECT count(*) FROM {legs} WHERE passenger_id IS NOT NULL GROUP BY passenger_id", odd))
    n = len(counts)
    row = jobs.approx_leg_count_percentiles_job(spark, odd).collect()[0]
    assert row.n_passengers == n and row.max_legs == counts[-1]
    for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = [i for i, c in enumerate(counts, 1) if c == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_flyers_bounds(spark, odd):
    exact = dict(_exact("SELECT passenger_id, count(*) FROM {legs} WHERE passenger_id IS NOT NULL "
                        "GROUP BY 1", odd))
    m = sum(exact.values())
    got = {r.passenger_id: r.est_legs for r in jobs.approx_heavy_flyers_job(spark, odd).collect()}
    assert all(p in got for p, c in exact.items() if c > 0.001 * m)
    assert all(exact[p] >= 0.0005 * m for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.0005 * m for p in got)
    assert 1000000000 in got


def test_distinct_companions_exact_when_small(spark, odd):
    exact = dict(_exact(
        "WITH l AS (SELECT DISTINCT flight_id, passenger_id FROM {legs} "
        "WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL) "
        "SELECT a.passenger_id, count(DISTINCT b.passenger_id) FROM l a JOIN l b "
        "ON a.flight_id = b.flight_id AND a.passenger_id <> b.passenger_id GROUP BY 1", odd))
    got = {r.passenger_id: r.est_companions
           for r in jobs.approx_distinct_companions_job(spark, odd).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert got[p] == n if n <= 100 else abs(got[p] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_sampled_pairs_are_mostly_right_and_mostly_found(spark, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    frequent = set(_exact(
        "WITH l AS (SELECT flight_id, passenger_id, count(*) AS n FROM {legs} GROUP BY 1, 2) "
        "SELECT a.passenger_id, b.passenger_id FROM l a JOIN l b "
        "ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id GROUP BY 1, 2 HAVING sum(a.n * b.n) > 3", tables_dir))
    got = {(r.passenger_1, r.passenger_2) for r in jobs.approx_flown_together_job(spark, tables_dir).collect()}
    assert len(got & frequent) >= 0.8 * len(got)
    assert len(got & frequent) >= 0.8 * len(frequent)
