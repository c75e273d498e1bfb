"""One register entry per flight, and legs that agree with it.

Co-travel reports take it that all legs of a flight have its date and route.
A few legs say otherwise, so each flight gets the date and the route that most
of its legs have, and the legs are corrected to match.

Legs are first counted by flight, date and route. A flight has few such
variants, however many passengers it carries, and all votes are taken on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.columns import normalize_code
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

DETAILS = ["flight_date", "origin", "destination"]


def _normalized(legs: DataFrame) -> DataFrame:
    return legs.select("passenger_id", "flight_id", normalize_code("origin").alias("origin"),
                       normalize_code("destination").alias("destination"), "flight_date")


def _voted(variants: DataFrame, *columns: str) -> DataFrame:
    """Per flight, the values of ``columns`` that most legs have among those with
    all of them; the smallest of equally frequent ones."""
    votes = variants.dropna(subset=list(columns)).groupBy("flight_id", *columns).agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), *columns)).alias("best")
    return votes.groupBy("flight_id").agg(best).select("flight_id", *(F.col(f"best.{c}").alias(f"voted_{c}") for c in columns))


def flight_register(spark: SparkSession, legs: DataFrame) -> DataFrame:
    """One row per known flight: its date and route by majority, null where no
    leg tells, its leg rows, and how many of them differ from that."""
    counted = legs.where(F.col("flight_id").isNotNull())
    variants = store_and_reload(
        spark, _normalized(counted).groupBy("flight_id", *DETAILS).agg(F.count("*").alias("n")), scratch_path(spark, "flight-variants"))
    voted = (variants.join(_voted(variants, "flight_date"), "flight_id", "left")
             .join(_voted(variants, "origin", "destination"), "flight_id", "left"))
    differs = F.lit(False)
    for column in DETAILS:
        differs |= F.col(f"voted_{column}").isNotNull() & ~F.col(column).eqNullSafe(F.col(f"voted_{column}"))
    return voted.groupBy("flight_id").agg(
        *(F.first(f"voted_{c}").alias(c) for c in DETAILS), F.sum("n").alias("n_legs"),
        F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("n_corrected"))


def corrected_legs(legs: DataFrame, register: DataFrame) -> DataFrame:
    """Each leg with its flight's date and route where the register has them;
    codes are trimmed and lower-cased."""
    flights = register.select("flight_id", *(F.col(c).alias(f"voted_{c}") for c in DETAILS))
    return _normalized(legs).join(flights, "flight_id", "left").select(
        "passenger_id", "flight_id", *(F.coalesce(f"voted_{c}", c).alias(c) for c in ("origin", "destination", "flight_date")))


# Reference SQL (DuckDB dialect, tables as views by name).
FLIGHT_REGISTER_SQL = r"""
WITH legs AS (
  SELECT flight_id, flight_date AS d, lower(regexp_replace(origin, '^\s+|\s+$', '', 'g')) AS o,
         lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS t
  FROM flight_legs WHERE flight_id IS NOT NULL),
dates AS (
  SELECT flight_id, d AS flight_date FROM legs WHERE d IS NOT NULL GROUP BY flight_id, d
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, d) = 1),
routes AS (
  SELECT flight_id, o AS origin, t AS destination FROM legs WHERE o IS NOT NULL AND t IS NOT NULL GROUP BY flight_id, o, t
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, o, t) = 1)
SELECT flight_id, flight_date, origin, destination, count(*)::BIGINT AS n_legs,
       count(*) FILTER (WHERE coalesce(flight_date, d) IS DISTINCT FROM d OR coalesce(origin, o) IS DISTINCT FROM o
                          OR coalesce(destination, t) IS DISTINCT FROM t)::BIGINT AS n_corrected
FROM legs LEFT JOIN dates USING (flight_id) LEFT JOIN routes USING (flight_id)
GROUP BY flight_id, flight_date, origin, destination
"""
