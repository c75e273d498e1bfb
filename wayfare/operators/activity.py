"""Traffic and activity reports: legs per month, frequent flyers, busy flights.

Each function takes the legs (and, where names are needed, the passengers)
as DataFrames and returns a lazy DataFrame. Counting is done with Spark's
partial aggregation, so every executor pre-counts its own rows before the
shuffle and a hot key (such as the placeholder passenger that stands for
unidentified travellers) costs one partial row per task, not one row per leg.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import normalize_code, parse_bound


def flights_per_month(legs: DataFrame, distinct: bool = False, per: str | None = None) -> DataFrame:
    """Legs per month of the year, all years merged, month ascending; with ``per``
    for each value of that column.

    A flight with 100 passengers adds 100 and repeated rows count again; with
    ``distinct=True`` each flight id counts once per month instead. A null
    date gives one null-month row whose count is 0, since only non-null
    months (or flight ids) are counted.
    """
    month = F.month("flight_date").cast("bigint").alias("month")
    dated_flight = F.when(F.col("month").isNotNull(), F.col("flight_id"))
    measure = (F.count_distinct(dated_flight) if distinct else F.count("month"))
    parts = [per] if per else []
    keyed = legs.select(*parts, month, "flight_id")
    return (keyed.groupBy(*parts, "month")
            .agg(measure.cast("bigint").alias("n_flights"))
            .orderBy(F.asc_nulls_first("month")))


def distinct_flights_per_month(legs: DataFrame) -> DataFrame:
    """Distinct flight ids per month of the year, all years merged."""
    return flights_per_month(legs, distinct=True)


def legs_per_passenger(legs: DataFrame) -> DataFrame:
    """Leg rows per non-null passenger id (repeats count)."""
    return (legs.where(F.col("passenger_id").isNotNull())
            .groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("n_flights")))


def _name_order():
    return [F.desc("n_flights"), F.asc("passenger_id"),
            F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name")]


def frequent_flyers(legs: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The k passenger ids with most legs, then their names.

    The cut is made on ids before names are attached: an id without a
    passenger row drops out and is not replaced, an id registered twice gives
    two rows. The top k is a bounded top-k (each task keeps its own k best),
    so only k rows are broadcast to the passenger scan.
    """
    return name_most_frequent(legs_per_passenger(legs), passengers, k)


def name_most_frequent(counts: DataFrame, passengers: DataFrame, k: int) -> DataFrame:
    """``frequent_flyers`` from legs counted per passenger."""
    top = counts.orderBy(F.desc("n_flights"), F.asc("passenger_id")).limit(k)
    named = F.broadcast(top).join(passengers, "passenger_id", "inner")
    return (named.select("passenger_id", "n_flights", "first_name", "last_name")
            .orderBy(*_name_order()))


def frequent_known_flyers(legs: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent flyers among ids that have a passenger row.

    Names are joined before the cut, so flyers without a row leave room for
    the next ones; the sort sits directly before the limit so the top k is
    exact whatever the join does to row order.
    """
    named = legs_per_passenger(legs).join(passengers, "passenger_id", "inner")
    return (named.select("passenger_id", "n_flights", "first_name", "last_name")
            .orderBy(*_name_order())
            .limit(k))


def flights_per_year_month(legs: DataFrame) -> DataFrame:
    """Legs, distinct flights and distinct passengers per calendar month."""
    dated = legs.where(F.col("flight_date").isNotNull())
    return (dated.groupBy(F.year("flight_date").cast("bigint").alias("year"),
                          F.month("flight_date").cast("bigint").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.count_distinct("flight_id").alias("n_flights"),
                 F.count_distinct("passenger_id").alias("n_passengers"))
            .orderBy("year", "month"))


def passenger_activity(legs: DataFrame) -> DataFrame:
    """One summary row per passenger id: legs, distinct flights and
    destinations, first and last flight date.

    Flights and destinations are counted apart: counting both distinct in one
    grouping would make each task hold every leg several times.
    """
    known = legs.where(F.col("passenger_id").isNotNull())
    flights = (known.groupBy("passenger_id", "flight_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("flight_date").alias("first"), F.max("flight_date").alias("last"))
               .groupBy("passenger_id")
               .agg(F.sum("n").alias("n_legs"), F.count("flight_id").alias("n_flights"),
                    F.min("first").alias("first_date"), F.max("last").alias("last_date")))
    destinations = known.groupBy("passenger_id").agg(F.count_distinct(normalize_code("destination")).alias("n_destinations"))
    return flights.join(destinations, "passenger_id").select(
        "passenger_id", "n_legs", "n_flights", "n_destinations", "first_date", "last_date")


def frequent_flyers_per_year(legs: DataFrame, k: int = 10) -> DataFrame:
    """Top k passenger ids by legs in each calendar year, ranked 1..k.

    Counting happens per (year, passenger) with partial aggregation; the
    ranking window then sees one row per passenger and year, and Spark's
    window group limit keeps only k rows per year before the final sort.
    """
    counts = (legs.where(F.col("flight_date").isNotNull() & F.col("passenger_id").isNotNull())
              .groupBy(F.year("flight_date").cast("bigint").alias("year"), "passenger_id")
              .agg(F.count(F.lit(1)).alias("n_legs")))
    w = Window.partitionBy("year").orderBy(F.desc("n_legs"), F.asc("passenger_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("year", "rank", "passenger_id", "n_legs"))


def busiest_flights(legs: DataFrame, k: int = 100) -> DataFrame:
    """The k flights with most legs, with their distinct passenger counts."""
    return (legs.where(F.col("flight_id").isNotNull())
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.count_distinct("passenger_id").alias("n_passengers"))
            .orderBy(F.desc("n_legs"), F.asc("flight_id"))
            .limit(k))


def flight_size_histogram(legs: DataFrame) -> DataFrame:
    """How many flights carry each number of legs."""
    sizes = (legs.where(F.col("flight_id").isNotNull())
             .groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_legs")))
    return (sizes.groupBy("n_legs").agg(F.count(F.lit(1)).alias("n_flights"))
            .orderBy("n_legs"))


def date_range_filter(col: str, start, end, include_start: bool = False):
    """Rows strictly between two calendar days; the start day counts when
    ``include_start`` is set. Bounds are ``yyyy-MM-dd`` text or dates."""
    lo, hi = F.lit(parse_bound(start)), F.lit(parse_bound(end))
    after = (F.col(col) >= lo) if include_start else (F.col(col) > lo)
    return after & (F.col(col) < hi)


def legs_between(legs: DataFrame, start: str | _dt.date = "2017-01-01",
                 end: str | _dt.date = "2017-03-31") -> DataFrame:
    """Legs flown strictly between two dates, both end days excluded.

    The comparison is on the bare date column, so Parquet row groups outside
    the range are skipped at the scan.
    """
    return legs.where(date_range_filter("flight_date", start, end))


def first_flight_cohorts(legs: DataFrame) -> DataFrame:
    """New flyers per calendar month of their first dated leg."""
    first = (legs.where(F.col("passenger_id").isNotNull() & F.col("flight_date").isNotNull())
             .groupBy("passenger_id").agg(F.min("flight_date").alias("first_date")))
    return (first.groupBy(F.year("first_date").cast("bigint").alias("year"),
                          F.month("first_date").cast("bigint").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_new_flyers"))
            .orderBy("year", "month"))


def country_arrivals_per_month(legs: DataFrame) -> DataFrame:
    """Arrivals and distinct passengers per normalized destination and month."""
    return (legs.where(F.col("destination").isNotNull() & F.col("flight_date").isNotNull())
            .groupBy(normalize_code("destination").alias("destination"),
                     F.year("flight_date").cast("bigint").alias("year"),
                     F.month("flight_date").cast("bigint").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_arrivals"),
                 F.count_distinct("passenger_id").alias("n_passengers")))


def route_leg_counts(legs: DataFrame) -> DataFrame:
    """Legs and distinct flights per normalized (origin, destination)."""
    return (legs.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .groupBy(normalize_code("origin").alias("origin"),
                     normalize_code("destination").alias("destination"))
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.count_distinct("flight_id").alias("n_flights"))
            .orderBy(F.desc("n_legs"), "origin", "destination"))


def international_legs(legs: DataFrame) -> DataFrame:
    """Legs whose origin and destination differ by exact, case-sensitive text."""
    return legs.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()
                      & (F.col("origin") != F.col("destination")))


# Reference SQL (DuckDB dialect, tables as views by name) stating what each
# report returns; the tests compare the Spark operators with it.

FLIGHTS_PER_MONTH_SQL = """
SELECT month(flight_date)::BIGINT AS month, count(month(flight_date))::BIGINT AS n_flights
FROM flight_legs GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DISTINCT_FLIGHTS_PER_MONTH_SQL = """
SELECT month(flight_date)::BIGINT AS month,
       count(DISTINCT CASE WHEN flight_date IS NOT NULL THEN flight_id END)::BIGINT AS n_flights
FROM flight_legs GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

FREQUENT_FLYERS_SQL = """
WITH counts AS (
  SELECT passenger_id, count(*) AS n_flights FROM flight_legs
  WHERE passenger_id IS NOT NULL GROUP BY 1
  ORDER BY n_flights DESC, passenger_id LIMIT 100)
SELECT c.passenger_id, c.n_flights::BIGINT AS n_flights, p.first_name, p.last_name
FROM counts c JOIN passengers p USING (passenger_id)
ORDER BY n_flights DESC, passenger_id, first_name NULLS FIRST, last_name NULLS FIRST
"""

FREQUENT_KNOWN_FLYERS_SQL = """
WITH counts AS (
  SELECT passenger_id, count(*) AS n_flights FROM flight_legs
  WHERE passenger_id IS NOT NULL GROUP BY 1)
SELECT c.passenger_id, c.n_flights::BIGINT AS n_flights, p.first_name, p.last_name
FROM counts c JOIN passengers p USING (passenger_id)
ORDER BY n_flights DESC, passenger_id, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 100
"""

FLIGHTS_PER_YEAR_MONTH_SQL = """
SELECT year(flight_date)::BIGINT AS year, month(flight_date)::BIGINT AS month,
       count(*)::BIGINT AS n_legs, count(DISTINCT flight_id)::BIGINT AS n_flights,
       count(DISTINCT passenger_id)::BIGINT AS n_passengers
FROM flight_legs WHERE flight_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

PASSENGER_ACTIVITY_SQL = r"""
SELECT passenger_id, count(*)::BIGINT AS n_legs, count(DISTINCT flight_id)::BIGINT AS n_flights,
       count(DISTINCT lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')))::BIGINT AS n_destinations,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM flight_legs WHERE passenger_id IS NOT NULL GROUP BY 1
"""

FREQUENT_FLYERS_PER_YEAR_SQL = """
WITH c AS (
  SELECT year(flight_date)::BIGINT AS year, passenger_id, count(*)::BIGINT AS n_legs
  FROM flight_legs WHERE flight_date IS NOT NULL AND passenger_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_legs DESC, passenger_id)::BIGINT AS rank FROM c)
SELECT year, rank, passenger_id, n_legs FROM r WHERE rank <= 10
"""

BUSIEST_FLIGHTS_SQL = """
SELECT flight_id, count(*)::BIGINT AS n_legs, count(DISTINCT passenger_id)::BIGINT AS n_passengers
FROM flight_legs WHERE flight_id IS NOT NULL GROUP BY 1
ORDER BY n_legs DESC, flight_id LIMIT 100
"""

FLIGHT_SIZE_HISTOGRAM_SQL = """
SELECT n_legs, count(*)::BIGINT AS n_flights FROM (
  SELECT flight_id, count(*)::BIGINT AS n_legs FROM flight_legs
  WHERE flight_id IS NOT NULL GROUP BY 1) GROUP BY 1 ORDER BY 1
"""

LEGS_BETWEEN_SQL = """
SELECT * FROM flight_legs
WHERE flight_date > DATE '2017-01-01' AND flight_date < DATE '2017-03-31'
"""

FIRST_FLIGHT_COHORTS_SQL = """
SELECT year(first_date)::BIGINT AS year, month(first_date)::BIGINT AS month,
       count(*)::BIGINT AS n_new_flyers
FROM (SELECT passenger_id, min(flight_date) AS first_date FROM flight_legs
      WHERE passenger_id IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1)
GROUP BY 1, 2 ORDER BY 1, 2
"""

COUNTRY_ARRIVALS_PER_MONTH_SQL = r"""
SELECT lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS destination,
       year(flight_date)::BIGINT AS year, month(flight_date)::BIGINT AS month,
       count(*)::BIGINT AS n_arrivals, count(DISTINCT passenger_id)::BIGINT AS n_passengers
FROM flight_legs WHERE destination IS NOT NULL AND flight_date IS NOT NULL
GROUP BY 1, 2, 3
"""

ROUTE_LEG_COUNTS_SQL = r"""
SELECT lower(regexp_replace(origin, '^\s+|\s+$', '', 'g')) AS origin,
       lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS destination,
       count(*)::BIGINT AS n_legs, count(DISTINCT flight_id)::BIGINT AS n_flights
FROM flight_legs WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2 ORDER BY n_legs DESC, origin, destination
"""

INTERNATIONAL_LEGS_SQL = """
SELECT * FROM flight_legs
WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination
"""
