"""Contact tracing: who could have caught something from one passenger, and
when, through a chain of shared flights.

Exposure moves forward in time only: someone exposed on one day can pass it on
from the next day on. Each round takes the passengers whose first exposure
became earlier in the round before, finds the flights that they took later and
that have not spread it yet, and exposes everyone aboard. A flight thus passes
it on in one round only, however many carriers are aboard, and the rounds end
when no first exposure changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

# The id that stands for all unidentified travellers; it is not one person, so
# nobody catches anything from it.
PLACEHOLDER = 1_000_000_000


def most_frequent_flyer(legs: DataFrame, apart_from: int = PLACEHOLDER) -> int | None:
    """The passenger with most legs, the lowest id of several; None without legs."""
    first = (legs.where(F.col("passenger_id") != apart_from).groupBy("passenger_id").count()
             .orderBy(F.desc("count"), "passenger_id").first())
    return first and first["passenger_id"]


def dated_seats(legs: DataFrame) -> DataFrame:
    """Each passenger of each flight once, with the flight's earliest date;
    flights without a date are left out."""
    seats = (legs.where(F.col("flight_id").isNotNull() & F.col("passenger_id").isNotNull())
             .groupBy("flight_id", "passenger_id").agg(F.min("flight_date").alias("flight_date")))
    dates = seats.groupBy("flight_id").agg(F.min("flight_date").alias("flight_date")).where("flight_date is not null")
    return seats.select("flight_id", "passenger_id").join(dates, "flight_id")


def exposure_dates(spark: SparkSession, legs: DataFrame, source: int | None = None, placeholder: int = PLACEHOLDER) -> DataFrame:
    """Per passenger reached from ``source``, the earliest date of exposure and
    the flight it happened on, the lowest id of several.

    ``source`` defaults to the most frequent flyer. Everyone on a flight of the
    source is exposed on its date, and so is everyone on a flight with somebody
    exposed before that date. The placeholder can be exposed but passes nothing on.
    """
    source = most_frequent_flyer(legs, placeholder) if source is None else source
    seats = store_and_reload(spark, dated_seats(legs), scratch_path(spark, "dated-seats"))
    others = seats.where(F.col("passenger_id") != F.lit(source))
    carriers_seats = others.where(F.col("passenger_id") != placeholder)

    spreading = [store_and_reload(spark, seats.where(F.col("passenger_id") == F.lit(source)).select("flight_id"),
                                  scratch_path(spark, "spreading-flights"))]
    exposed: list[DataFrame] = []
    while True:
        reached = (others.join(spreading[-1], "flight_id").groupBy("passenger_id")
                   .agg(F.min(F.struct("flight_date", "flight_id")).alias("exposure")))
        earlier = F.lit(True)
        if exposed:
            known = _first_exposures(exposed).withColumnRenamed("exposure", "known")
            reached = reached.join(known, "passenger_id", "left").where("known is null or exposure < known")
            # A lower flight id on the same date changes the report, not who is reached.
            earlier = F.col("known").isNull() | (F.col("exposure.flight_date") < F.col("known.flight_date"))
        exposed.append(store_and_reload(spark, reached.select("passenger_id", "exposure", earlier.alias("is_earlier")),
                                        scratch_path(spark, "exposed-passengers")))
        carriers = exposed[-1].where("is_earlier").select("passenger_id", F.col("exposure.flight_date").alias("exposed_on"))
        flights = (carriers_seats.join(carriers, "passenger_id").where("flight_date > exposed_on").select("flight_id").distinct()
                   .join(reduce(DataFrame.union, spreading), "flight_id", "left_anti"))
        spreading.append(store_and_reload(spark, flights, scratch_path(spark, "spreading-flights")))
        if not spreading[-1].limit(1).count():
            break
    return _first_exposures(exposed).select(
        "passenger_id", F.col("exposure.flight_date").alias("exposure_date"), F.col("exposure.flight_id").alias("flight_id"))


def _first_exposures(rounds: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, rounds).groupBy("passenger_id").agg(F.min("exposure").alias("exposure"))


# Reference SQL (DuckDB dialect): flights that spread it lead to all later
# flights of those aboard.
EXPOSURE_DATES_SQL = f"""
WITH RECURSIVE source AS (
  SELECT passenger_id FROM flight_legs WHERE passenger_id <> {PLACEHOLDER}
  GROUP BY 1 ORDER BY count(*) DESC, passenger_id LIMIT 1),
dates AS (
  SELECT flight_id, min(flight_date) AS d FROM flight_legs
  WHERE flight_id IS NOT NULL AND passenger_id IS NOT NULL GROUP BY 1 HAVING min(flight_date) IS NOT NULL),
seats AS (SELECT DISTINCT flight_id, passenger_id, d FROM flight_legs JOIN dates USING (flight_id)
          WHERE passenger_id IS NOT NULL),
spreading AS (
  SELECT flight_id, d FROM seats JOIN source USING (passenger_id)
  UNION
  SELECT later.flight_id, later.d FROM spreading
  JOIN seats aboard ON aboard.flight_id = spreading.flight_id AND aboard.passenger_id <> {PLACEHOLDER}
  JOIN seats later ON later.passenger_id = aboard.passenger_id AND later.d > spreading.d)
SELECT passenger_id, min(d) AS exposure_date, arg_min(flight_id, (d, flight_id)) AS flight_id
FROM spreading JOIN seats USING (flight_id, d)
WHERE passenger_id NOT IN (SELECT passenger_id FROM source) GROUP BY 1
"""
