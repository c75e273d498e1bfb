"""Itineraries: runs of travel away from home and trips.

A passenger's legs are ordered by date, flight id, destination and origin
(nulls first); rows that tie on all of them are interchangeable. None of
these reports uses a window over all legs of a passenger: trips, breaks and
stretches order legs within blocks of limited size and hand on one summary per
block (see ``ordered``); legs before home only compare legs with the day's first
arrival, and then look at one row per passenger and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import is_home, normalize_code
from wayfare.operators.ordered import count_before, earlier_blocks, hand_on, in_block, in_blocks, store_blocks
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

LEG_ORDER = ["flight_date", "flight_id", "destination", "origin"]
FILE_ORDER = ["source_file", "line_no"]


def crossing_legs(legs: DataFrame) -> DataFrame:
    """Legs of known passengers whose origin and destination differ by exact,
    case-sensitive text; the legs the longest-run report walks."""
    return legs.where(F.col("passenger_id").isNotNull() & F.col("origin").isNotNull()
                      & F.col("destination").isNotNull()
                      & (F.col("origin") != F.col("destination")))


def legs_before_arrival(rows: DataFrame, part: str, order: Sequence[str], home: str) -> DataFrame:
    """Per passenger and ``part`` of its travel (a day, or a file), the legs
    before the first arrival home in that part, all if there is none, and
    whether there is one: (passenger_id, part, n_before, arrived).

    Nothing is sorted: first arrivals are minima, stored and joined back to the
    legs. The counts are grouped by another column than they are joined on, so
    that Spark can split a passenger of very many legs a day over tasks.
    """
    spark = rows.sparkSession
    keyed = rows.select("passenger_id", part, F.coalesce(F.col(part).cast("string"), F.lit("")).alias("_part"),
                        F.struct(*order).alias("_place"), is_home("destination", home).alias("_home"))
    arrivals = keyed.where("_home").groupBy("passenger_id", "_part").agg(F.min("_place").alias("_first"))
    arrivals = store_and_reload(spark, arrivals, scratch_path(spark, "first-arrivals"))
    arrived = F.col("_first").isNotNull()
    return (keyed.join(arrivals, ["passenger_id", "_part"], "left").groupBy("passenger_id", part)
            .agg(F.count_if(~arrived | (F.col("_place") < F.col("_first"))).alias("n_before"), F.max(arrived).alias("arrived")))


def legs_until_home(parts: DataFrame, part: str) -> DataFrame:
    """``legs_before_home`` from the summaries of ``legs_before_arrival``; a
    passenger's window holds one row for each part."""
    earlier = Window.partitionBy("passenger_id").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("_done", F.coalesce(F.max("arrived").over(earlier), F.lit(False)))
            .where(~F.col("_done")).groupBy("passenger_id")
            .agg(F.sum("n_before").cast("bigint").alias("longest_run"))
            .orderBy(F.desc("longest_run"), "passenger_id"))


def legs_before_home_by_day(legs: DataFrame, home: str = "uk") -> DataFrame:
    """``legs_before_arrival`` for each passenger's days."""
    return legs_before_arrival(crossing_legs(legs), "flight_date", ["flight_id", "destination", "origin"], home)


def legs_before_home(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Per passenger, the crossing legs flown before the first one whose
    destination is home (ignoring case, not white space); all of them when
    it never comes home. Revisited countries count again, a first leg home
    gives 0, and a passenger with no crossing leg has no row.

    Legs are counted within each passenger's day first; only one row per
    passenger and day then meets in the passenger's own window.
    """
    return legs_until_home(legs_before_home_by_day(legs, home), "flight_date")


def _stretches(rows: DataFrame, order: Sequence[str], home: Column,
               origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Rows (passenger_id, _stretch, _n): distinct non-home codes per stretch that has
    any. Home and missing codes share one row per passenger, with no stretch and 0,
    so that tasks need not hold one for each visit home.

    Each row contributes its origin, then its destination. A row's flag is
    the number of home codes among the two, so the prefix count of flags
    before a row is the stretch of its origin; its destination's stretch adds
    one when the origin itself is home.
    """
    origin_home = F.coalesce(F.lower(origin) == home, F.lit(False)).cast("int")
    dest_home = F.coalesce(F.lower(destination) == home, F.lit(False)).cast("int")
    cols = list(dict.fromkeys(["passenger_id", origin, destination, *order]))
    flagged = rows.select(*cols, origin_home.alias("_oh"), dest_home.alias("_dh"),
                          (origin_home + dest_home).alias("_homes"))
    staged = count_before(flagged, "passenger_id", order, "_homes", "_before")
    both = F.array(F.struct(F.col("_before").alias("_stretch"), F.col(origin).alias("_code"),
                            F.col("_oh").alias("_home")),
                   F.struct((F.col("_before") + F.col("_oh")).alias("_stretch"),
                            F.col(destination).alias("_code"), F.col("_dh").alias("_home")))
    codes = (staged.select("passenger_id", F.explode(both).alias("_e"))
             .select("passenger_id", "_e._stretch", F.when(F.col("_e._home") == 0, F.lower("_e._code")).alias("_code"))
             .withColumn("_stretch", F.when(F.col("_code").isNotNull(), F.col("_stretch"))))
    return codes.groupBy("passenger_id", "_stretch").agg(F.count_distinct("_code").alias("_n"))


def _longest(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("passenger_id").agg(F.max("_n").cast("bigint").alias("longest_run"))


def _longest_stretch(rows: DataFrame, order: Sequence[str], home: str) -> DataFrame:
    return _longest(_stretches(rows, order, F.lit(home.lower()))).orderBy(F.desc("longest_run"), "passenger_id")


def longest_run_abroad(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Per passenger, the most distinct countries visited in one stretch away
    from home.

    Each leg contributes its origin, then its destination; null codes are
    skipped and codes compare ignoring case (white space kept). Every home
    code ends a stretch, and the parts before the first and after the last
    home code are stretches too. A passenger who never leaves home scores 0.
    The stretch of each code is the number of home codes before it, found
    by a running count over blocks; stretches are then counted with ordinary
    grouped aggregation.
    """
    rows = legs.where(F.col("passenger_id").isNotNull())
    return _longest_stretch(rows, LEG_ORDER, home)


def stretch_lengths_histogram(legs: DataFrame, home: str = "uk") -> DataFrame:
    """How many stretches away from home have each number of distinct
    countries, with the stretches of ``longest_run_abroad``."""
    rows = legs.where(F.col("passenger_id").isNotNull())
    return (_stretches(rows, LEG_ORDER, F.lit(home.lower())).where("_n > 0")
            .groupBy(F.col("_n").alias("n_countries")).agg(F.count("*").alias("n_stretches")).orderBy("n_countries"))


def longest_run_from_own_home(legs: DataFrame, homes: DataFrame) -> DataFrame:
    """``longest_run_abroad`` with each passenger's own home, given rows
    (passenger_id, home_country), and codes compared in their normal form.
    Passengers without a home have no row.

    Nothing but the sort into blocks follows the join with the homes, so Spark can
    split a passenger of very many legs there.
    """
    coded = legs.join(homes.where(F.col("home_country").isNotNull()), "passenger_id").withColumns(
        {"_from": normalize_code("origin"), "_to": normalize_code("destination")})
    return _longest(_stretches(coded, LEG_ORDER, F.col("home_country"), "_from", "_to"))


def passenger_itineraries(legs: DataFrame) -> DataFrame:
    """Per passenger, the destinations of its crossing legs in itinerary order.

    The list is the result itself, so each passenger's destinations are
    gathered into one row; partial aggregation builds partial lists on every
    task before they are merged and sorted. ``sort_array`` compares legs itself;
    ``array_sort`` would evaluate an expression for each comparison, which is
    slow for a passenger with very many legs.
    """
    gathered = (crossing_legs(legs).groupBy("passenger_id")
                .agg(F.sort_array(F.collect_list(F.struct(*LEG_ORDER))).alias("_legs")))
    return gathered.select("passenger_id", F.col("_legs.destination").alias("destinations"),
                           F.size("_legs").cast("bigint").alias("n_legs"))


def _normalized_blocks(legs: DataFrame) -> DataFrame:
    """Legs with passenger, origin and destination present in blocks by day and
    flight, codes trimmed and lower-cased. Codes are no range columns: legs that
    only become equal in normal form share a block."""
    present = legs.where(F.col("passenger_id").isNotNull() & F.col("origin").isNotNull()
                         & F.col("destination").isNotNull())
    return in_blocks(present.select("passenger_id", *LEG_ORDER), "passenger_id", ["flight_date", "flight_id"]).withColumns(
        {"origin": normalize_code("origin"), "destination": normalize_code("destination")})


def trips_from_home(legs: DataFrame, home: str = "uk") -> DataFrame:
    """Split each passenger's travel into trips that leave home and return.

    A trip starts at a leg from home to another country and ends at the next
    leg into home, inclusive; legs outside trips are ignored and a trip still
    open at the end has a null return date.

    Whether a trip is open before a leg is what the last departure from or
    arrival at home before it left behind. Trips are first numbered as if none
    were open when a block begins. Where one is, the block's first departure, if no
    arrival comes before it, goes on with that trip instead of starting one.

    Legs are numbered within their block, so that summing up blocks needs no second
    sort: a task that reads stored blocks may get very many legs.
    """
    home = home.lower()
    in_order, blocks_before = in_block("passenger_id", LEG_ORDER), earlier_blocks("passenger_id")
    rows = _normalized_blocks(legs).withColumn(
        "_open_after", F.when(F.col("destination") == home, False).when(F.col("origin") == home, True))
    rows = rows.withColumn("_open_here", F.last("_open_after", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)))
    departs, open_here = (F.coalesce(c, F.lit(False)) for c in ("_open_after", "_open_here"))
    rows = store_blocks(rows.withColumns(
        {"_starts": F.count_if(departs & ~open_here).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
         "_leg": F.row_number().over(in_order)}))

    place = F.when(F.col("_open_after").isNotNull(), F.col("_leg"))
    sums = (rows.groupBy("passenger_id", "_block")
            .agg(F.max("_starts").alias("_n"), F.max(departs & F.col("_open_here").isNull()).alias("_departs_first"),
                 F.max_by("_open_after", place).alias("_open_at_end"))
            .withColumn("_open_before", F.coalesce(F.last("_open_at_end", ignorenulls=True).over(blocks_before), F.lit(False)))
            .withColumn("_goes_on", (F.col("_open_before") & F.col("_departs_first")).cast("int")))
    sums = sums.select("passenger_id", "_block", "_open_before", "_goes_on",
                       F.sum(F.col("_n") - F.col("_goes_on")).over(blocks_before).alias("_trips_before"))

    met_home = departs | F.col("_open_here").isNotNull()
    on_trip = F.coalesce("_open_here", "_open_before", F.lit(False))
    trip_no = (F.col("_starts") + F.coalesce("_trips_before", F.lit(0))
               - F.when(met_home, F.coalesce("_goes_on", F.lit(0))).otherwise(0))
    return (hand_on(rows, sums, "passenger_id").where(on_trip | departs)
            .select("passenger_id", trip_no.alias("trip_no"), "flight_date", "destination", "_open_after",
                    (departs & ~on_trip).alias("_begins"))
            .groupBy("passenger_id", "trip_no")
            .agg(F.max(F.when(F.col("_begins"), F.col("flight_date"))).alias("depart_date"),
                 F.max(F.when(~F.col("_open_after"), F.col("flight_date"))).alias("return_date"),
                 F.count(F.lit(1)).alias("n_legs"),
                 F.count_distinct(F.when(F.col("destination") != home, F.col("destination"))).alias("n_countries")))


def legs_with_previous(legs: DataFrame) -> DataFrame:
    """Each leg with its number in the passenger's itinerary (``leg_no``, from 1)
    and ``previous``, the destination and date of the leg before, null for the first.

    Codes are normalized and repeated rows kept once. The previous leg is the one
    before in the block; a block's first leg follows the last leg of the block
    before.
    """
    whole, arrival = F.struct(*LEG_ORDER), F.struct("destination", "flight_date")
    in_order, blocks_before = in_block("passenger_id", LEG_ORDER), earlier_blocks("passenger_id")
    rows = _normalized_blocks(legs)
    rows = rows.withColumn("_repeats", F.lag(whole).over(in_order).eqNullSafe(whole)).where(~F.col("_repeats"))
    rows = store_blocks(rows.drop("_repeats").withColumns(
        {"_leg": F.row_number().over(in_order), "_previous": F.lag(arrival).over(in_order)}))
    sums = rows.groupBy("passenger_id", "_block").agg(F.max("_leg").alias("_n"), F.max_by(arrival, "_leg").alias("_last"))
    sums = sums.select("passenger_id", "_block", F.sum("_n").over(blocks_before).alias("_legs_before"),
                       F.last("_last").over(blocks_before).alias("_last_before"))
    return hand_on(rows, sums, "passenger_id").select(
        "passenger_id", (F.col("_leg") + F.coalesce("_legs_before", F.lit(0))).alias("leg_no"), *LEG_ORDER,
        F.coalesce("_previous", "_last_before").alias("previous"))


def itinerary_breaks(legs: DataFrame) -> DataFrame:
    """Legs that do not start where the passenger's previous leg ended, numbered
    as in ``legs_with_previous``."""
    return (legs_with_previous(legs).where(F.col("origin") != F.col("previous.destination"))
            .select("passenger_id", "leg_no", "flight_id", "flight_date", "origin",
                    F.col("previous.destination").alias("previous_destination")))


def file_ordered_rows(conformed: DataFrame) -> DataFrame:
    """Raw file rows with a usable passenger id, as the file-order reports
    take them: codes exactly as written, empty text treated as missing."""
    return conformed.where(F.col("passenger_id").isNotNull())


def legs_before_home_file_order(conformed: DataFrame, home: str = "uk") -> DataFrame:
    """``legs_before_home`` over flight-file rows in the order the files
    wrote them (file path, then line number)."""
    rows = file_ordered_rows(conformed)
    kept = rows.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()
                      & (F.col("origin") != F.col("destination")))
    return legs_until_home(legs_before_arrival(kept, "source_file", ["line_no"], home), "source_file")


def longest_run_abroad_file_order(conformed: DataFrame, home: str = "uk") -> DataFrame:
    """``longest_run_abroad`` over flight-file rows in file order."""
    rows = file_ordered_rows(conformed)
    return _longest_stretch(rows, FILE_ORDER, home)


# Reference SQL (DuckDB dialect, tables as views by name) stating what each
# report returns, written with plain windows over each passenger's legs; the
# tests compare the Spark operators with it.

_LEG_ORDER = "flight_date NULLS FIRST, flight_id NULLS FIRST, destination NULLS FIRST, origin NULLS FIRST"

LEGS_BEFORE_HOME_SQL = f"""
WITH kept AS (
  SELECT * FROM flight_legs WHERE passenger_id IS NOT NULL AND origin IS NOT NULL
    AND destination IS NOT NULL AND origin <> destination),
ordered AS (
  SELECT passenger_id, lower(destination) = 'uk' AS home,
         row_number() OVER (PARTITION BY passenger_id ORDER BY {_LEG_ORDER}) AS rn
  FROM kept),
firsts AS (
  SELECT passenger_id, min(CASE WHEN home THEN rn END) AS first_home, count(*) AS n
  FROM ordered GROUP BY 1)
SELECT passenger_id, coalesce(first_home - 1, n)::BIGINT AS longest_run
FROM firsts ORDER BY longest_run DESC, passenger_id
"""

_STRETCH_SQL = """
elems AS (
  SELECT passenger_id, {k1}, {k2}, {k3}, {k4}, 0 AS pos, {origin} AS code FROM rows_in
  UNION ALL
  SELECT passenger_id, {k1}, {k2}, {k3}, {k4}, 1 AS pos, {destination} AS code FROM rows_in),
staged AS (
  SELECT passenger_id, code, lower(code) = 'uk' AS home,
         sum(CASE WHEN lower(code) = 'uk' THEN 1 ELSE 0 END) OVER (
           PARTITION BY passenger_id ORDER BY {order}, pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
  FROM elems WHERE code IS NOT NULL),
per_stretch AS (
  SELECT passenger_id, stretch, count(DISTINCT lower(code)) AS n
  FROM staged WHERE NOT home GROUP BY 1, 2),
people AS (SELECT DISTINCT passenger_id FROM rows_in)
SELECT p.passenger_id, coalesce(max(s.n), 0)::BIGINT AS longest_run
FROM people p LEFT JOIN per_stretch s USING (passenger_id)
GROUP BY 1 ORDER BY longest_run DESC, p.passenger_id
"""

LONGEST_RUN_ABROAD_SQL = (
    "WITH rows_in AS (SELECT * FROM flight_legs WHERE passenger_id IS NOT NULL),\n"
    + _STRETCH_SQL.format(k1="flight_date", k2="flight_id", k3="destination", k4="origin",
                          origin="origin", destination="destination", order=_LEG_ORDER))

STRETCH_LENGTHS_HISTOGRAM_SQL = f"""
WITH numbered AS (
  SELECT passenger_id, origin, destination,
         row_number() OVER (PARTITION BY passenger_id ORDER BY {_LEG_ORDER}) AS leg_no
  FROM flight_legs WHERE passenger_id IS NOT NULL),
codes AS (
  SELECT passenger_id, 2 * leg_no AS place, lower(origin) AS code FROM numbered
  UNION ALL SELECT passenger_id, 2 * leg_no + 1, lower(destination) FROM numbered),
staged AS (
  SELECT passenger_id, code, sum((code = 'uk')::INT) OVER (PARTITION BY passenger_id ORDER BY place) AS stretch
  FROM codes WHERE code IS NOT NULL),
stretches AS (
  SELECT count(DISTINCT code)::BIGINT AS n_countries FROM staged WHERE code <> 'uk' GROUP BY passenger_id, stretch)
SELECT n_countries, count(*)::BIGINT AS n_stretches FROM stretches GROUP BY 1 ORDER BY 1
"""

PASSENGER_ITINERARIES_SQL = f"""
SELECT passenger_id, list(destination ORDER BY {_LEG_ORDER}) AS destinations,
       count(*)::BIGINT AS n_legs
FROM flight_legs WHERE passenger_id IS NOT NULL AND origin IS NOT NULL
  AND destination IS NOT NULL AND origin <> destination
GROUP BY 1
"""

NORMALIZED_LEGS_SQL = r"""
SELECT passenger_id, flight_id,
       lower(regexp_replace(origin, '^\s+|\s+$', '', 'g')) AS origin,
       lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS destination, flight_date
FROM flight_legs
WHERE passenger_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
"""

TRIPS_FROM_HOME_SQL = f"""
WITH legs AS ({NORMALIZED_LEGS_SQL}),
ordered AS (
  SELECT *, row_number() OVER w AS rn,
         coalesce(sum(CASE WHEN destination = 'uk' THEN 1 ELSE 0 END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM legs WINDOW w AS (PARTITION BY passenger_id ORDER BY {_LEG_ORDER})),
starts AS (
  SELECT passenger_id, seg, min(rn) AS start_rn FROM ordered
  WHERE origin = 'uk' AND destination <> 'uk' GROUP BY 1, 2),
trip_legs AS (
  SELECT o.*, s.start_rn FROM ordered o JOIN starts s USING (passenger_id, seg)
  WHERE o.rn >= s.start_rn),
trips AS (
  SELECT passenger_id, seg, max(CASE WHEN rn = start_rn THEN flight_date END) AS depart_date,
         max(flight_date) FILTER (WHERE destination = 'uk') AS return_date,
         count(*)::BIGINT AS n_legs,
         count(DISTINCT destination) FILTER (WHERE destination <> 'uk')::BIGINT AS n_countries
  FROM trip_legs GROUP BY 1, 2)
SELECT passenger_id, row_number() OVER (PARTITION BY passenger_id ORDER BY seg)::BIGINT AS trip_no,
       depart_date, return_date, n_legs, n_countries
FROM trips
"""

ITINERARY_BREAKS_SQL = f"""
WITH legs AS (SELECT DISTINCT * FROM ({NORMALIZED_LEGS_SQL})),
ordered AS (
  SELECT *, row_number() OVER w::BIGINT AS leg_no, lag(destination) OVER w AS previous_destination
  FROM legs WINDOW w AS (PARTITION BY passenger_id ORDER BY {_LEG_ORDER}))
SELECT passenger_id, leg_no, flight_id, flight_date, origin, previous_destination
FROM ordered WHERE leg_no > 1 AND origin <> previous_destination
"""

_FILE_ROWS_SQL = r"""
SELECT source_file, line_no,
       CASE WHEN regexp_matches(regexp_replace(passengerId, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
            THEN TRY_CAST(regexp_replace(passengerId, '^\s+|\s+$', '', 'g') AS BIGINT) END
         AS passenger_id,
       nullif("from", '') AS origin, nullif("to", '') AS destination
FROM leg_rows
"""

LEGS_BEFORE_HOME_FILE_ORDER_SQL = f"""
WITH conformed AS ({_FILE_ROWS_SQL}),
kept AS (
  SELECT * FROM conformed WHERE passenger_id IS NOT NULL AND origin IS NOT NULL
    AND destination IS NOT NULL AND origin <> destination),
ordered AS (
  SELECT passenger_id, lower(destination) = 'uk' AS home,
         row_number() OVER (PARTITION BY passenger_id ORDER BY source_file, line_no) AS rn
  FROM kept),
firsts AS (
  SELECT passenger_id, min(CASE WHEN home THEN rn END) AS first_home, count(*) AS n
  FROM ordered GROUP BY 1)
SELECT passenger_id, coalesce(first_home - 1, n)::BIGINT AS longest_run
FROM firsts ORDER BY longest_run DESC, passenger_id
"""

LONGEST_RUN_ABROAD_FILE_ORDER_SQL = (
    f"WITH conformed AS ({_FILE_ROWS_SQL}),\n"
    "rows_in AS (SELECT *, 0 AS k3, 0 AS k4 FROM conformed WHERE passenger_id IS NOT NULL),\n"
    + _STRETCH_SQL.format(k1="source_file", k2="line_no", k3="k3", k4="k4",
                          origin="origin", destination="destination",
                          order="source_file, line_no"))
