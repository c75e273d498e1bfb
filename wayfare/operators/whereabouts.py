"""Where passengers are between their flights, and who an unidentified one was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import normalize_code
from wayfare.operators.companions import FLOWN_TOGETHER_SQL, shared_flight_counts
from wayfare.operators.contacts import PLACEHOLDER
from wayfare.operators.itinerary import NORMALIZED_LEGS_SQL, legs_with_previous
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path


def passengers_in_country(legs: DataFrame) -> DataFrame:
    """How many passengers are in each country, one row for each day on which
    the number changes.

    A day's legs take a passenger to the one country where they arrive but do not
    leave from; if there is not exactly one, to the destination of the day's last
    leg. They stay until their next day with legs. Legs are first reduced to one
    row per passenger and day, so windows hold days, never legs.
    """
    known = legs.dropna(subset=["passenger_id", "flight_date", "origin", "destination"]).select(
        "passenger_id", "flight_date", "flight_id", normalize_code("destination").alias("destination"),
        normalize_code("origin").alias("origin"))
    reached = F.array_except(F.collect_set("destination"), F.collect_set("origin"))
    days = known.groupBy("passenger_id", "flight_date").agg(
        reached.alias("reached"), F.max(F.struct("flight_id", "destination", "origin")).alias("last"))
    stays = days.select("passenger_id", "flight_date", F.when(F.size("reached") == 1, F.col("reached")[0]).otherwise(
        F.col("last.destination")).alias("country"))
    left = F.lag("country").over(Window.partitionBy("passenger_id").orderBy("flight_date"))
    moves = stays.withColumn("left", left).where(~F.col("country").eqNullSafe(F.col("left")))
    change = F.explode(F.array(F.struct(F.col("country"), F.lit(1).alias("n")), F.struct(F.col("left").alias("country"), F.lit(-1).alias("n"))))
    changes = (moves.select("flight_date", change.alias("change")).where(F.col("change.country").isNotNull())
               .groupBy("change.country", "flight_date").agg(F.sum("change.n").alias("n")).where("n <> 0"))
    so_far = Window.partitionBy("country").orderBy("flight_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("country", F.col("flight_date").alias("from_date"), F.sum("n").over(so_far).alias("n_passengers"))


def unidentified_leg_candidates(spark: SparkSession, legs: DataFrame, more_than: int = 3,
                                placeholder: int = PLACEHOLDER) -> DataFrame:
    """Known passengers who may have flown an unidentified leg: it fills a break
    in their itinerary, they are not on that flight, but a usual companion is.

    The search starts from the companions aboard, so a break only meets flights
    that a companion took, not all unidentified legs on its route.
    """
    known = legs.where(F.col("passenger_id") != placeholder)
    seats = known.select("flight_id", "passenger_id").dropna().distinct()
    pairs = store_and_reload(
        spark, shared_flight_counts(known, more_than).select("passenger_1", "passenger_2"),
        scratch_path(spark, "companions"))
    companions = pairs.toDF("passenger_id", "companion").union(pairs.select("passenger_2", "passenger_1"))
    gaps = legs_with_previous(known).where(F.col("origin") != F.col("previous.destination")).select(
        "passenger_id", F.col("previous.destination").alias("from"), F.col("origin").alias("to"),
        F.col("previous.flight_date").alias("earliest"), F.col("flight_date").alias("latest"))
    unidentified = legs.where(F.col("passenger_id") == placeholder).select(
        "flight_id", normalize_code("origin").alias("from"), normalize_code("destination").alias("to"), "flight_date").dropna().distinct()
    aboard = unidentified.join(seats.withColumnRenamed("passenger_id", "companion"), "flight_id")
    found = (gaps.join(companions, "passenger_id").join(aboard, ["companion", "from", "to"])
             .where(F.col("flight_date").between(F.col("earliest"), F.col("latest"))))
    return (found.groupBy("flight_id", "passenger_id").agg(F.count_distinct("companion").alias("n_companions"))
            .join(seats, ["flight_id", "passenger_id"], "left_anti"))


# Reference SQL (DuckDB dialect, tables as views by name).
PASSENGERS_IN_COUNTRY_SQL = f"""
WITH legs AS (SELECT DISTINCT * FROM ({NORMALIZED_LEGS_SQL}) WHERE flight_date IS NOT NULL),
last_legs AS (
  SELECT passenger_id, flight_date, destination FROM legs QUALIFY row_number() OVER (
    PARTITION BY passenger_id, flight_date ORDER BY flight_id DESC NULLS LAST, destination DESC, origin DESC) = 1),
reached AS (
  SELECT passenger_id, flight_date, min(destination) AS country FROM (
    SELECT passenger_id, flight_date, destination FROM legs
    EXCEPT SELECT passenger_id, flight_date, origin FROM legs)
  GROUP BY ALL HAVING count(*) = 1),
stays AS (
  SELECT passenger_id, flight_date, coalesce(country, destination) AS country,
         lead(flight_date) OVER (PARTITION BY passenger_id ORDER BY flight_date) AS until
  FROM last_legs LEFT JOIN reached USING (passenger_id, flight_date)),
changes AS (
  SELECT country, day, sum(n) AS n FROM (
    SELECT country, flight_date AS day, 1 AS n FROM stays
    UNION ALL SELECT country, until, -1 FROM stays WHERE until IS NOT NULL)
  GROUP BY ALL HAVING sum(n) <> 0)
SELECT country, day AS from_date, (sum(n) OVER (PARTITION BY country ORDER BY day))::BIGINT AS n_passengers FROM changes
"""

UNIDENTIFIED_LEG_CANDIDATES_SQL = f"""
WITH legs AS (SELECT DISTINCT * FROM ({NORMALIZED_LEGS_SQL})),
ordered AS (
  SELECT *, lag(destination) OVER w AS left_at, lag(flight_date) OVER w AS left_on FROM legs
  WINDOW w AS (PARTITION BY passenger_id ORDER BY flight_date NULLS FIRST, flight_id NULLS FIRST, destination, origin)),
pairs AS (SELECT passenger_1, passenger_2 FROM ({FLOWN_TOGETHER_SQL})),
companions AS (
  SELECT passenger_1 AS passenger_id, passenger_2 AS companion FROM pairs
  UNION ALL SELECT passenger_2, passenger_1 FROM pairs)
SELECT u.flight_id, b.passenger_id, count(DISTINCT c.companion)::BIGINT AS n_companions
FROM ordered b
JOIN legs u ON u.passenger_id = {PLACEHOLDER} AND u.origin = b.left_at AND u.destination = b.origin
  AND u.flight_date BETWEEN b.left_on AND b.flight_date
JOIN companions c ON c.passenger_id = b.passenger_id AND c.companion <> {PLACEHOLDER}
JOIN flight_legs s ON s.flight_id = u.flight_id AND s.passenger_id = c.companion
WHERE b.passenger_id <> {PLACEHOLDER} AND b.origin <> b.left_at
  AND NOT EXISTS (SELECT 1 FROM flight_legs o WHERE o.flight_id = u.flight_id AND o.passenger_id = b.passenger_id)
GROUP BY ALL
"""
