"""Laws the reports obey whatever the data, on the tables with nulls and
repeats, plus small made-up cases for the decisions that the large tables
do not pin down."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.conftest import duck_query
from wayfare.operators import activity, companions, itinerary, quality
from wayfare.sources.tables import LEG_SCHEMA, read_flight_legs


def _legs(spark, rows):
    return spark.createDataFrame(rows, LEG_SCHEMA)


D = dt.date


def test_monthly_counts_sum_to_dated_legs(spark, odd):
    legs = read_flight_legs(spark, odd)
    total = legs.where(F.col("flight_date").isNotNull()).count()
    per_month = activity.flights_per_month(legs)
    assert per_month.agg(F.sum("n_flights")).collect()[0][0] == total
    distinct = dict(spark_rows(activity.distinct_flights_per_month(legs)))
    assert all(distinct[m] <= n for m, n in spark_rows(per_month))


def test_results_do_not_depend_on_partitioning(spark, odd):
    legs = read_flight_legs(spark, odd)
    for op in (companions.flown_together, itinerary.longest_run_abroad, itinerary.legs_before_home):
        assert spark_rows(op(legs)) == spark_rows(op(legs.repartition(13, "flight_id")))


def test_pair_rows_per_flight(spark, sf001):
    legs = quality.clean_legs(read_flight_legs(spark, sf001)).where(
        F.col("flight_id").isNotNull() & F.col("passenger_id").isNotNull())
    seats = legs.select("flight_id", "passenger_id").distinct()
    sizes = seats.groupBy("flight_id").count()
    expected = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).collect()[0][0]
    assert companions.co_travel_pairs(seats.join(legs.select("flight_id", "passenger_id",
                                                             "flight_date").dropDuplicates(
        ["flight_id", "passenger_id"]), ["flight_id", "passenger_id"])).count() == expected


def test_wide_range_equals_all_pairs(spark, sf001):
    legs = read_flight_legs(spark, sf001).where(F.col("flight_date").isNotNull())
    wide = companions.flown_together_between(legs, 3, "1900-01-01", "2999-12-31")
    assert spark_rows(wide.drop("from_date", "to_date")) == spark_rows(companions.flown_together(legs))


def test_invalid_bound_is_an_error(spark, tiny):
    with pytest.raises(ValueError):
        companions.flown_together_between(read_flight_legs(spark, tiny), 5, "2017-02-30", "2017-03-31")


def test_visits_home_take_no_rows_of_their_own(spark):
    legs = spark.createDataFrame([(1, n, *(("uk", "fr"), ("fr", "uk"))[n % 2]) for n in range(40)],
                                 "passenger_id long, flight_id long, origin string, destination string")
    stretches = itinerary._stretches(legs, ["flight_id"], F.lit("uk"))
    assert sorted(r["_n"] for r in stretches.collect()) == [0] + [1] * 20


def test_longest_run_cases(spark):
    # Made-up itineraries: the described example, a first stretch that is
    # not the longest, a revisit, a home arrival as the first leg, and a
    # passenger who never leaves home.
    rows = [
        (1, 1, "uk", "fr", D(2017, 1, 1)), (1, 2, "fr", "us", D(2017, 1, 2)),
        (1, 3, "us", "cn", D(2017, 1, 3)), (1, 4, "cn", "uk", D(2017, 1, 4)),
        (1, 5, "uk", "de", D(2017, 1, 5)), (1, 6, "de", "uk", D(2017, 1, 6)),
        (2, 7, "fr", "UK", D(2017, 1, 1)), (2, 8, "uk", "de", D(2017, 1, 2)),
        (2, 9, "de", "us", D(2017, 1, 3)), (2, 10, "us", "cn", D(2017, 1, 4)),
        (3, 11, "fr", "de", D(2017, 1, 1)), (3, 12, "de", "fr", D(2017, 1, 2)),
        (4, 13, "uk", "uk", D(2017, 1, 1)),
        (5, 14, "de", " uk ", D(2017, 1, 1)), (5, 15, None, "fr", D(2017, 1, 2)),
    ]
    legs = _legs(spark, rows)
    assert dict(spark_rows(itinerary.longest_run_abroad(legs))) == {1: 3, 2: 3, 3: 2, 4: 0, 5: 3}
    assert dict(spark_rows(itinerary.legs_before_home(legs))) == {1: 3, 2: 0, 3: 2, 5: 1}


def test_trips_cases(spark):
    # Made-up legs: a closed trip, legs outside trips, an open trip.
    rows = [
        (1, 1, "fr", "de", D(2017, 1, 1)), (1, 2, "uk", "fr", D(2017, 1, 2)),
        (1, 3, "fr", "fr", D(2017, 1, 3)), (1, 4, "fr", " UK", D(2017, 1, 4)),
        (1, 5, "uk", "uk", D(2017, 1, 5)), (1, 6, "uk", "es", D(2017, 1, 6)),
        (1, 7, "es", "it", D(2017, 1, 7)),
    ]
    got = spark_rows(itinerary.trips_from_home(_legs(spark, rows)).orderBy("trip_no"))
    assert got == [(1, 1, "2017-01-02", "2017-01-04", 3, 1), (1, 2, "2017-01-06", None, 2, 2)]


def test_repeats_multiply_pairs(spark):
    rows = [(1, 10, "uk", "fr", D(2017, 1, 1))] * 2 + [(2, 10, "uk", "fr", D(2017, 1, 1))] * 2
    legs = _legs(spark, rows)
    assert spark_rows(companions.shared_flight_counts(legs)) == [(1, 2, 4)]
    assert companions.flown_together_distinct(legs, 0).collect()[0].n_flights_together == 1


@pytest.fixture
def many_blocks(spark):
    """Keep Spark from joining small ranges, so that even few rows form several blocks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _one_day_of_one_passenger(spark):
    """Made-up legs, all of one passenger on one day, with nulls, repeats and codes to trim."""
    pick = random.Random(5)
    codes = ["uk", " UK", "fr", "de", "es", None]
    rows = [(7, pick.randrange(900), pick.choice(codes), pick.choice(codes), D(2017, 1, 1)) for _ in range(1500)]
    return _legs(spark, rows + rows[:200])


@pytest.mark.parametrize("report, sql", [
    (itinerary.trips_from_home, itinerary.TRIPS_FROM_HOME_SQL),
    (itinerary.itinerary_breaks, itinerary.ITINERARY_BREAKS_SQL),
    (itinerary.longest_run_abroad, itinerary.LONGEST_RUN_ABROAD_SQL),
    (itinerary.stretch_lengths_histogram, itinerary.STRETCH_LENGTHS_HISTOGRAM_SQL),
])
@pytest.mark.parametrize("one_day", [True, False])
def test_ordered_reports_do_not_depend_on_blocks(spark, odd, tmp_path, many_blocks, report, sql, one_day):
    legs = _one_day_of_one_passenger(spark) if one_day else read_flight_legs(spark, odd)
    legs.toPandas().to_parquet(tmp_path / "flight_legs.parquet")
    assert_same_rows(spark_rows(report(legs)), rows_of(duck_query(sql, str(tmp_path))))


def test_itineraries_sort_legs_without_a_comparison_expression(spark):
    # Made-up legs of one passenger, unknown dates and flights first.
    legs = spark.createDataFrame(
        [(1, 5, "uk", "fr", dt.date(2017, 1, 2)), (1, 4, "fr", "UK", dt.date(2017, 1, 3)), (1, 9, "uk", "it", None),
         (1, None, "it", "es", dt.date(2017, 1, 2)), (1, 5, "it", "de", dt.date(2017, 1, 2)), (1, 6, "uk", "uk", None)],
        "passenger_id long, flight_id long, origin string, destination string, flight_date date")
    got = itinerary.passenger_itineraries(legs)
    assert [tuple(r) for r in got.collect()] == [(1, ["it", "es", "de", "fr", "UK"], 5)]
    assert "lambda" not in got._jdf.queryExecution().optimizedPlan().toString()
