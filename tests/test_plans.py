"""Physical plans: pushdown and pruning reach the scan, no cartesian
products, and no Python in the hot path of the core reports."""

import pytest

from wayfare.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["flights_per_month", "frequent_flyers", "frequent_known_flyers", "legs_before_home",
        "longest_run_abroad", "flown_together", "flown_together_between", "co_travel_pairs",
        "top_companions", "trips_from_home", "itinerary_breaks", "passenger_activity"]


@pytest.mark.parametrize("name", CORE)
def test_no_cartesian_or_python(spark, tiny, name):
    plan = _plan(getattr(jobs, name + "_job")(spark, tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_date_filter_reaches_the_scan(spark, tiny):
    plan = _plan(jobs.legs_between_job(spark, tiny))
    assert "PushedFilters: [IsNotNull(flight_date), GreaterThan(flight_date,2017-01-01), LessThan(flight_date,2017-03-31)]" in plan


def test_monthly_count_reads_only_the_date(spark, tiny):
    plan = _plan(jobs.flights_per_month_job(spark, tiny))
    assert "ReadSchema: struct<flight_date:date>" in plan


def test_range_pairs_filter_only_the_higher_side(spark, tiny):
    plan = _plan(jobs.flown_together_between_job(spark, tiny))
    assert plan.count("GreaterThan(flight_date,2017-01-01)") == 1


def test_activity_does_not_hold_legs_several_times(spark, tiny):
    assert "Expand" not in _plan(jobs.passenger_activity_job(spark, tiny))


def test_trips_sum_up_blocks_without_sorting_them_again(spark, tiny):
    assert "SortAggregate" not in _plan(jobs.trips_from_home_job(spark, tiny))


def test_profiles_find_homes_once(spark, tiny):
    assert "lag(" not in _plan(jobs.passenger_profiles_job(spark, tiny))
