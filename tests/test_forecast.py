from pyspark.sql import functions as F

from wayfare.operators.forecast import expected_legs, forecast_errors
from wayfare.sources.tables import read_flight_legs


def test_better_than_repeating_the_year_before(spark, sf001):
    legs = read_flight_legs(spark, sf001)
    forecast = expected_legs(legs)
    errors = forecast_errors(forecast, legs).first()
    assert errors.n_passengers > 5000 and errors.squared_error <= 0.75 * errors.squared_error_of_repeating
    known = legs.where("passenger_id is not null and flight_date < '2019-01-01'")
    assert forecast.count() == known.select("passenger_id").distinct().count()
    assert forecast.where("expected_legs is null or expected_legs < 0").isEmpty()
    earlier = {r[0]: round(r[1], 9) for r in expected_legs(known).collect()}
    assert earlier == {r[0]: round(r[1], 9) for r in forecast.collect()}


def test_short_and_empty_history(spark):
    legs = spark.createDataFrame([(1, "2018-01-05"), (1, "2018-03-05"), (2, "2019-01-01"), (None, "2018-01-01"), (3, None)],
                                 "passenger_id long, day string").select("passenger_id", F.to_date("day").alias("flight_date"))
    assert [r[0] for r in expected_legs(legs).collect()] == [1]
    assert expected_legs(legs.limit(0)).isEmpty()
