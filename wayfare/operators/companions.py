"""Co-travel: passengers who share flights, and how often.

A *co-travel row* pairs two leg rows of one flight with non-null passenger
ids a < b. Repeated legs multiply: two passengers each listed twice on one
flight share four co-travel rows. Counts, over all legs or within a date range or
year, come from ``pair_counts``, which moves no pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.activity import date_range_filter
from wayfare.operators.pair_counts import best_companions, count_pairs, count_pairs_per_route_month
from wayfare.functions.columns import normalize_code, parse_bound
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

PAIR_COLUMNS = ["passenger_1", "passenger_2", "n_flights_together"]


def _seated(legs: DataFrame) -> DataFrame:
    return legs.where(F.col("flight_id").isNotNull() & F.col("passenger_id").isNotNull())


def seat_copies(legs: DataFrame) -> DataFrame:
    """(flight_id, passenger_id) with the number of leg rows behind it."""
    return (_seated(legs).groupBy("flight_id", "passenger_id")
            .agg(F.count(F.lit(1)).alias("copies")))


def pair_join(low: DataFrame, high: DataFrame) -> DataFrame:
    """Self-join of two reduced sides on flight, lower passenger id first."""
    a, b = low.alias("a"), high.alias("b")
    return a.join(b, (F.col("a.flight_id") == F.col("b.flight_id"))
                  & (F.col("a.passenger_id") < F.col("b.passenger_id")), "inner")


def co_travel_pairs(legs: DataFrame) -> DataFrame:
    """One row per co-travel row: flight, lower id, higher id, and the date of
    the higher id's leg. This is the full pair list, so repeats stay rows."""
    side = _seated(legs).select("flight_id", "passenger_id", "flight_date")
    return (pair_join(side, side)
            .select(F.col("a.flight_id").alias("flight_id"),
                    F.col("a.passenger_id").alias("passenger_1"),
                    F.col("b.passenger_id").alias("passenger_2"),
                    F.col("b.flight_date").alias("flight_date")))


def shared_flight_counts(legs: DataFrame, more_than: int = 0) -> DataFrame:
    """Every pair that shared a flight, with its number of co-travel rows, if
    that is above ``more_than``."""
    return count_pairs(legs, more_than)


def _most_first(pairs: DataFrame) -> DataFrame:
    # A sort reads its input twice; moved first, the pairs are counted only once.
    return pairs.repartition("passenger_1", "passenger_2").orderBy(F.desc("n_flights_together"), "passenger_1", "passenger_2")


def most_together(pairs: DataFrame, more_than: int) -> DataFrame:
    """Counted pairs above a number, most first."""
    return _most_first(pairs.where(F.col("n_flights_together") > more_than).select(*PAIR_COLUMNS))


def flown_together(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs with more than ``more_than`` co-travel rows, most first."""
    return most_together(shared_flight_counts(legs, more_than), more_than)


def echo_bounds(pairs: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Add a range's bounds, as text."""
    lo, hi = parse_bound(start), parse_bound(end)
    return pairs.select(*PAIR_COLUMNS,
                        F.lit(lo.strftime("%Y-%m-%d")).alias("from_date"),
                        F.lit(hi.strftime("%Y-%m-%d")).alias("to_date"))


def flown_together_between(legs: DataFrame, more_than: int = 5,
                           start: str | _dt.date = "2017-01-01",
                           end: str | _dt.date = "2017-03-31",
                           include_start: bool = False,
                           both_in_range: bool = False) -> DataFrame:
    """Pairs with more than ``more_than`` co-travel rows in a date range.

    By definition of the range report only the higher id's leg date is
    tested; ``both_in_range`` tests both legs. The range ends are excluded, the start
    day counts with ``include_start``. The bounds are echoed as text.
    """
    in_range = date_range_filter("flight_date", start, end, include_start)
    if both_in_range:
        pairs = count_pairs(legs.where(in_range), more_than)
    else:
        flights = legs.where(in_range).select("flight_id").distinct()
        pairs = count_pairs(legs, more_than, part=F.when(in_range, 1), flights=flights)
    return echo_bounds(most_together(pairs, more_than), start, end)


def flown_together_half_open(legs: DataFrame, more_than: int = 5,
                             start: str | _dt.date = "2017-01-01",
                             end: str | _dt.date = "2017-03-31") -> DataFrame:
    """As ``flown_together_between`` with the start day included."""
    return flown_together_between(legs, more_than, start, end, include_start=True)


def flown_together_both_in_range(legs: DataFrame, more_than: int = 5,
                                 start: str | _dt.date = "2017-01-01",
                                 end: str | _dt.date = "2017-03-31") -> DataFrame:
    """As ``flown_together_between``, testing both passengers' leg dates."""
    return flown_together_between(legs, more_than, start, end, both_in_range=True)


def flown_together_named(legs: DataFrame, passengers: DataFrame, more_than: int = 3) -> DataFrame:
    """The ``flown_together`` pairs with both passengers' names attached.

    Left joins keep a pair whose passenger has no row (names null); an id
    registered twice doubles the pair's rows.
    """
    pairs = shared_flight_counts(legs, more_than)
    names = passengers.where(F.col("passenger_id").isNotNull())
    n1 = names.select(F.col("passenger_id").alias("passenger_1"),
                      F.col("first_name").alias("first_name_1"),
                      F.col("last_name").alias("last_name_1"))
    n2 = names.select(F.col("passenger_id").alias("passenger_2"),
                      F.col("first_name").alias("first_name_2"),
                      F.col("last_name").alias("last_name_2"))
    return (pairs.join(n1, "passenger_1", "left").join(n2, "passenger_2", "left")
            .select("passenger_1", "first_name_1", "last_name_1",
                    "passenger_2", "first_name_2", "last_name_2", "n_flights_together"))


def flown_together_per_year(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs with more than ``more_than`` co-travel rows within one calendar
    year, the year being that of the higher id's leg."""
    pairs = count_pairs(legs, more_than, part=F.year("flight_date"))
    return pairs.select(F.col("part").alias("year"), *PAIR_COLUMNS)


def flown_together_distinct(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs sharing more than ``more_than`` distinct flights; repeated legs
    no longer inflate the count."""
    return _most_first(count_pairs(legs, more_than, repeats=False))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair as two rows (passenger_id, companion_id, n_flights_together),
    made in one pass over the pairs."""
    ends = F.array(
        F.struct(F.col("passenger_1").alias("passenger_id"), F.col("passenger_2").alias("companion_id")),
        F.struct(F.col("passenger_2").alias("passenger_id"), F.col("passenger_1").alias("companion_id")))
    return (pairs.select(F.explode(ends).alias("_e"), "n_flights_together")
            .select("_e.passenger_id", "_e.companion_id", "n_flights_together"))


def route_pairs_per_month(legs: DataFrame) -> DataFrame:
    """Pairs travelling together per route and calendar month, and how many of
    them have by then shared that route on two or more days.

    Route and date are those of the higher id's leg. Routes are numbered, so that pairs
    are counted without moving or storing them; there are few routes.
    """
    spark = legs.sparkSession
    coded = legs.withColumns({"origin": normalize_code("origin"), "destination": normalize_code("destination")})
    routes = coded.select("origin", "destination").dropna().distinct().coalesce(1)
    routes = store_and_reload(spark, routes.withColumn("route", F.monotonically_increasing_id()), scratch_path(spark, "routes"))
    counts = count_pairs_per_route_month(coded.join(routes, ["origin", "destination"], "left"), F.col("route"), F.col("flight_date"))
    return counts.join(routes, "route").select(
        "origin", "destination", (F.floor(F.col("month") / 12) + 1970).alias("year"),
        (F.pmod("month", F.lit(12)) + 1).alias("month"), "n_pairs", "n_repeat_pairs")


def companion_counts(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Per passenger, the number of companions it flew with more than
    ``more_than`` times and the most flights shared with one of them."""
    pairs = shared_flight_counts(legs, more_than)
    return (both_directions(pairs).groupBy("passenger_id")
            .agg(F.count_distinct("companion_id").alias("n_companions"),
                 F.max("n_flights_together").alias("max_shared")))


def top_companions(legs: DataFrame, k: int = 5) -> DataFrame:
    """Each passenger's k companions with most shared flights, ranked 1..k.

    Companions are cut to about k per passenger where they are counted, so the
    window sees few rows even of a passenger with millions of companions.
    """
    w = Window.partitionBy("passenger_id").orderBy(F.desc("n_flights_together"),
                                                   F.asc("companion_id"))
    return (best_companions(legs, k).withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("passenger_id", "rank", "companion_id", "n_flights_together"))


# Reference SQL (DuckDB dialect, tables as views by name) stating what each
# report returns; the tests compare the Spark operators with it. The pair
# rows are spelled out one by one here, as the plain definition.

_PAIR_ROWS = """
pair_rows AS (
  SELECT a.flight_id, a.passenger_id AS passenger_1, b.passenger_id AS passenger_2,
         a.flight_date AS date_1, b.flight_date AS flight_date
  FROM flight_legs a JOIN flight_legs b
    ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id)
"""

CO_TRAVEL_PAIRS_SQL = "WITH " + _PAIR_ROWS + """
SELECT flight_id, passenger_1, passenger_2, flight_date FROM pair_rows
"""

SHARED_FLIGHT_COUNTS_SQL = "WITH " + _PAIR_ROWS + """
SELECT passenger_1, passenger_2, count(*)::BIGINT AS n_flights_together
FROM pair_rows GROUP BY 1, 2
"""

FLOWN_TOGETHER_SQL = "WITH " + _PAIR_ROWS + """
SELECT passenger_1, passenger_2, count(*)::BIGINT AS n_flights_together
FROM pair_rows GROUP BY 1, 2 HAVING count(*) > 3
ORDER BY n_flights_together DESC, passenger_1, passenger_2
"""

FLOWN_TOGETHER_BETWEEN_SQL = "WITH " + _PAIR_ROWS + """
SELECT passenger_1, passenger_2, count(*)::BIGINT AS n_flights_together,
       '2017-01-01' AS from_date, '2017-03-31' AS to_date
FROM pair_rows WHERE flight_date > DATE '2017-01-01' AND flight_date < DATE '2017-03-31'
GROUP BY 1, 2 HAVING count(*) > 5
ORDER BY n_flights_together DESC, passenger_1, passenger_2
"""

FLOWN_TOGETHER_HALF_OPEN_SQL = "WITH " + _PAIR_ROWS + """
SELECT passenger_1, passenger_2, count(*)::BIGINT AS n_flights_together,
       '2017-01-01' AS from_date, '2017-03-31' AS to_date
FROM pair_rows WHERE flight_date >= DATE '2017-01-01' AND flight_date < DATE '2017-03-31'
GROUP BY 1, 2 HAVING count(*) > 5
ORDER BY n_flights_together DESC, passenger_1, passenger_2
"""

FLOWN_TOGETHER_BOTH_IN_RANGE_SQL = "WITH " + _PAIR_ROWS + """
SELECT passenger_1, passenger_2, count(*)::BIGINT AS n_flights_together,
       '2017-01-01' AS from_date, '2017-03-31' AS to_date
FROM pair_rows
WHERE flight_date > DATE '2017-01-01' AND flight_date < DATE '2017-03-31'
  AND date_1 > DATE '2017-01-01' AND date_1 < DATE '2017-03-31'
GROUP BY 1, 2 HAVING count(*) > 5
ORDER BY n_flights_together DESC, passenger_1, passenger_2
"""

FLOWN_TOGETHER_NAMED_SQL = "WITH " + _PAIR_ROWS + """,
pairs AS (SELECT passenger_1, passenger_2, count(*)::BIGINT AS n_flights_together
          FROM pair_rows GROUP BY 1, 2 HAVING count(*) > 3)
SELECT p.passenger_1, n1.first_name AS first_name_1, n1.last_name AS last_name_1,
       p.passenger_2, n2.first_name AS first_name_2, n2.last_name AS last_name_2,
       p.n_flights_together
FROM pairs p
LEFT JOIN passengers n1 ON n1.passenger_id = p.passenger_1
LEFT JOIN passengers n2 ON n2.passenger_id = p.passenger_2
"""

FLOWN_TOGETHER_PER_YEAR_SQL = "WITH " + _PAIR_ROWS + """
SELECT year(flight_date)::BIGINT AS year, passenger_1, passenger_2,
       count(*)::BIGINT AS n_flights_together
FROM pair_rows WHERE flight_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 3
"""

FLOWN_TOGETHER_DISTINCT_SQL = "WITH " + _PAIR_ROWS + """
SELECT passenger_1, passenger_2, count(DISTINCT flight_id)::BIGINT AS n_flights_together
FROM pair_rows GROUP BY 1, 2 HAVING count(DISTINCT flight_id) > 3
ORDER BY n_flights_together DESC, passenger_1, passenger_2
"""

COMPANION_COUNTS_SQL = "WITH " + _PAIR_ROWS + """,
pairs AS (SELECT passenger_1, passenger_2, count(*) AS n FROM pair_rows
          GROUP BY 1, 2 HAVING count(*) > 3),
directed AS (SELECT passenger_1 AS passenger_id, passenger_2 AS other, n FROM pairs
             UNION ALL SELECT passenger_2, passenger_1, n FROM pairs)
SELECT passenger_id, count(DISTINCT other)::BIGINT AS n_companions, max(n)::BIGINT AS max_shared
FROM directed GROUP BY 1
"""

TOP_COMPANIONS_SQL = "WITH " + _PAIR_ROWS + """,
pairs AS (SELECT passenger_1, passenger_2, count(*) AS n FROM pair_rows GROUP BY 1, 2),
directed AS (SELECT passenger_1 AS passenger_id, passenger_2 AS companion_id, n FROM pairs
             UNION ALL SELECT passenger_2, passenger_1, n FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY passenger_id
                                        ORDER BY n DESC, companion_id) AS rank FROM directed)
SELECT passenger_id, rank::BIGINT AS rank, companion_id, n::BIGINT AS n_flights_together
FROM ranked WHERE rank <= 5
"""

ROUTE_PAIRS_PER_MONTH_SQL = r"""
WITH shared AS (
  SELECT DISTINCT a.passenger_id AS passenger_1, b.passenger_id AS passenger_2, b.flight_date,
         lower(regexp_replace(b.origin, '^\s+|\s+$', '', 'g')) AS origin,
         lower(regexp_replace(b.destination, '^\s+|\s+$', '', 'g')) AS destination
  FROM flight_legs a JOIN flight_legs b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
  WHERE b.origin IS NOT NULL AND b.destination IS NOT NULL AND b.flight_date IS NOT NULL),
months AS (
  SELECT DISTINCT origin, destination, passenger_1, passenger_2, date_trunc('month', flight_date) AS start FROM shared),
days AS (
  SELECT m.*, count(*) AS n
  FROM months m JOIN shared s USING (origin, destination, passenger_1, passenger_2)
  WHERE s.flight_date < m.start + INTERVAL 1 MONTH GROUP BY ALL)
SELECT origin, destination, year(start)::BIGINT AS year, month(start)::BIGINT AS month,
       count(*)::BIGINT AS n_pairs, count(*) FILTER (n > 1)::BIGINT AS n_repeat_pairs
FROM days GROUP BY ALL
"""
