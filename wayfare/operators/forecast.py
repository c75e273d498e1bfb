"""How many legs each passenger will fly next year.

The best simple guess is a passenger's own yearly mean, drawn towards that of
all passengers, for a busy year is partly chance. How far is learned from the
latest complete year: a straight line from the mean of the years before it to
the legs flown in it. Only passengers' totals are compared, and two numbers
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.contacts import PLACEHOLDER


def _legs_in(first: int, last: int):
    return F.count_if(F.year("flight_date").between(first, last))


def expected_legs(legs: DataFrame, year: int = 2019, history_years: int = 3, placeholder: int = PLACEHOLDER) -> DataFrame:
    """(passenger_id, expected_legs) for everyone with a leg before ``year``.

    Legs of that year or later are not looked at. The placeholder gets a forecast
    but teaches nothing: it stands for many people. With a single year of history
    the forecast is the passenger's own mean.
    """
    totals = (legs.where(F.col("passenger_id").isNotNull() & (F.year("flight_date") < year)).groupBy("passenger_id")
              .agg(_legs_in(year - history_years, year - 1).alias("recent"), _legs_in(year - 1, year - 1).alias("latest"),
                   F.count_if(F.year("flight_date") < year - 1).alias("earlier")))
    mean_before = (F.col("recent") - F.col("latest")) / max(history_years - 1, 1)
    learned = totals.where((F.col("earlier") > 0) & (F.col("passenger_id") != placeholder)).agg(
        F.regr_slope("latest", mean_before).alias("slope"), F.regr_intercept("latest", mean_before).alias("base")).first()
    slope, base = (1.0, 0.0) if learned.slope is None else (learned.slope, learned.base)
    expected = F.greatest(F.lit(0.0), F.lit(base) + F.lit(slope) * F.col("recent") / history_years)
    return totals.select("passenger_id", expected.alias("expected_legs"))


def forecast_errors(forecast: DataFrame, legs: DataFrame, year: int = 2019, placeholder: int = PLACEHOLDER) -> DataFrame:
    """One row: the passengers compared, the forecast's mean squared error on
    ``year``, and that of repeating each passenger's number of the year before."""
    flown = (legs.where(F.year("flight_date").isin(year - 1, year)).groupBy("passenger_id")
             .agg(_legs_in(year, year).alias("flown"), _legs_in(year - 1, year - 1).alias("before")))
    compared = forecast.where(F.col("passenger_id") != placeholder).join(flown, "passenger_id", "left").fillna(0, ["flown", "before"])
    return compared.agg(F.count("*").alias("n_passengers"),
                        F.avg(F.pow(F.col("expected_legs") - F.col("flown"), 2)).alias("squared_error"),
                        F.avg(F.pow(F.col("before") - F.col("flown"), 2)).alias("squared_error_of_repeating"))
