"""Data-quality reports: what in the tables would bend the other reports.

Repeated legs inflate counts and pairs, flyers without a passenger row drop
out of named reports, flights whose legs disagree break the co-travel
assumption, and raw file rows can be unreadable or late. Each check is a
grouped aggregation or an anti-join, so it runs in one or two shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import normalize_code, strip_space
from wayfare.operators.activity import legs_per_passenger
from wayfare.sources.conform import CONFORM_LEG_SCHEMA_SQL
from wayfare.sources.tables import LEG_COLUMNS


def legs_without_passenger(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Flying passenger ids with no passenger row, with their leg counts."""
    known = passengers.select("passenger_id").where(F.col("passenger_id").isNotNull())
    return (legs_per_passenger(legs).join(known, "passenger_id", "left_anti")
            .select("passenger_id", F.col("n_flights").alias("n_legs"))
            .orderBy(F.desc("n_legs"), "passenger_id"))


def passengers_never_flown(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Distinct registered passenger ids with no leg at all.

    The flying ids are made distinct first, so a passenger with a huge
    number of legs is one row per task before the anti-join's shuffle."""
    flown = legs.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
    return (passengers.select("passenger_id").where(F.col("passenger_id").isNotNull())
            .distinct().join(flown, "passenger_id", "left_anti"))


def repeated_legs(legs: DataFrame) -> DataFrame:
    """Leg rows occurring more than once (all five columns equal, null equal
    to null), with their number of copies."""
    return (legs.groupBy(*LEG_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def flights_with_conflicting_details(legs: DataFrame) -> DataFrame:
    """Flight ids whose legs disagree on the date or the normalized route."""
    route = F.when(F.col("origin").isNotNull() & F.col("destination").isNotNull(),
                   F.struct(normalize_code("origin"), normalize_code("destination")))
    return (legs.where(F.col("flight_id").isNotNull())
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.count_distinct("flight_date").alias("n_dates"),
                 F.count_distinct(route).alias("n_routes"))
            .where((F.col("n_dates") > 1) | (F.col("n_routes") > 1))
            .orderBy("flight_id"))


def leg_null_profile(legs: DataFrame) -> DataFrame:
    """Null count of every leg column, from a single scan."""
    counts = legs.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in LEG_COLUMNS])
    return (counts.unpivot("n_rows", LEG_COLUMNS, "column_name", "n_null")
            .select("column_name", F.col("n_null").cast("bigint"), F.col("n_rows").cast("bigint")))


def country_code_variants(legs: DataFrame) -> DataFrame:
    """Country codes not written in trimmed lower case, with their normal
    form and number of occurrences in origin plus destination."""
    codes = legs.select(F.explode(F.array("origin", "destination")).alias("raw_code"))
    return (codes.where(F.col("raw_code").isNotNull()
                        & (F.col("raw_code") != normalize_code("raw_code")))
            .groupBy("raw_code")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_code", normalize_code("raw_code").alias("normalized_code"), "n_rows")
            .orderBy(F.desc("n_rows"), "raw_code"))


def passenger_id_conflicts(passengers: DataFrame) -> DataFrame:
    """Passenger ids registered more than once and their number of distinct
    spellings (null equal to null)."""
    return (passengers.where(F.col("passenger_id").isNotNull())
            .groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("first_name", "last_name")).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .orderBy("passenger_id"))


def delivery_date(source_file: str = "source_file"):
    """The delivery day written in a flight file's path,
    ``landing/flights/yyyy/MM/dd/...``."""
    parts = F.regexp_extract(F.col(source_file), r"landing/flights/(\d{4}/\d{2}/\d{2})/", 1)
    return F.try_to_date(F.when(parts != "", parts), "yyyy/MM/dd")


def late_leg_rows(conformed: DataFrame) -> DataFrame:
    """File rows delivered more than one day after their flight."""
    dated = conformed.select("source_file", "line_no", "flight_date",
                             delivery_date().alias("delivery_date"))
    late = F.datediff("delivery_date", "flight_date")
    return (dated.where(F.col("flight_date").isNotNull() & (late > 1))
            .select("source_file", "line_no", "flight_date", "delivery_date",
                    late.cast("bigint").alias("days_late")))


def clean_legs(legs: DataFrame) -> DataFrame:
    """Legs with codes trimmed and lower-cased and exact repeats kept once.
    Running it on its own output changes nothing."""
    return (legs.select("passenger_id", "flight_id", normalize_code("origin").alias("origin"),
                        normalize_code("destination").alias("destination"), "flight_date")
            .distinct())


def _two_letters(col: str):
    return F.coalesce(strip_space(col).rlike("^[A-Za-z]{2}$"), F.lit(False))


def validate_leg_rows(conformed: DataFrame) -> DataFrame:
    """Each conformed file row with ``is_valid`` and the first failed check
    (bad_passenger_id, bad_flight_id, bad_origin, bad_destination, bad_date)."""
    reason = (F.when(F.col("passenger_id").isNull(), "bad_passenger_id")
              .when(F.col("flight_id").isNull(), "bad_flight_id")
              .when(~_two_letters("origin"), "bad_origin")
              .when(~_two_letters("destination"), "bad_destination")
              .when(F.col("flight_date").isNull(), "bad_date"))
    checked = conformed.withColumn("reason", reason)
    return checked.select("*", F.col("reason").isNull().alias("is_valid"))


def valid_legs(checked: DataFrame) -> DataFrame:
    """Valid rows as typed legs with codes trimmed and lower-cased, keeping
    file and line."""
    return (checked.where(F.col("is_valid"))
            .select("source_file", "line_no", "passenger_id", "flight_id",
                    normalize_code("origin").alias("origin"),
                    normalize_code("destination").alias("destination"), "flight_date"))


def quarantined_rows(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Invalid rows as written, with their reason, keeping file and line."""
    reasons = checked.where(~F.col("is_valid")).select("source_file", "line_no", "reason")
    return raw.join(reasons, ["source_file", "line_no"], "inner")


# Reference SQL (DuckDB dialect, tables as views by name) for the checks with
# a plain SQL statement; the tests compare the operators with it.

LEGS_WITHOUT_PASSENGER_SQL = """
SELECT passenger_id, count(*)::BIGINT AS n_legs FROM flight_legs
WHERE passenger_id IS NOT NULL
  AND passenger_id NOT IN (SELECT passenger_id FROM passengers WHERE passenger_id IS NOT NULL)
GROUP BY 1 ORDER BY n_legs DESC, passenger_id
"""

PASSENGERS_NEVER_FLOWN_SQL = """
SELECT DISTINCT passenger_id FROM passengers WHERE passenger_id IS NOT NULL
  AND passenger_id NOT IN (SELECT passenger_id FROM flight_legs WHERE passenger_id IS NOT NULL)
"""

REPEATED_LEGS_SQL = """
SELECT passenger_id, flight_id, origin, destination, flight_date, count(*)::BIGINT AS n_copies
FROM flight_legs GROUP BY ALL HAVING count(*) > 1
"""

FLIGHTS_WITH_CONFLICTING_DETAILS_SQL = r"""
SELECT flight_id, count(*)::BIGINT AS n_legs, count(DISTINCT flight_date)::BIGINT AS n_dates,
       count(DISTINCT CASE WHEN origin IS NOT NULL AND destination IS NOT NULL THEN
         lower(regexp_replace(origin, '^\s+|\s+$', '', 'g')) || '>' ||
         lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')) END)::BIGINT AS n_routes
FROM flight_legs WHERE flight_id IS NOT NULL GROUP BY 1
HAVING n_dates > 1 OR n_routes > 1 ORDER BY flight_id
"""

LEG_NULL_PROFILE_SQL = """
SELECT column_name, n_null::BIGINT AS n_null, (SELECT count(*) FROM flight_legs)::BIGINT AS n_rows
FROM (
  SELECT 'passenger_id' AS column_name, count(*) FILTER (WHERE passenger_id IS NULL) AS n_null FROM flight_legs
  UNION ALL SELECT 'flight_id', count(*) FILTER (WHERE flight_id IS NULL) FROM flight_legs
  UNION ALL SELECT 'origin', count(*) FILTER (WHERE origin IS NULL) FROM flight_legs
  UNION ALL SELECT 'destination', count(*) FILTER (WHERE destination IS NULL) FROM flight_legs
  UNION ALL SELECT 'flight_date', count(*) FILTER (WHERE flight_date IS NULL) FROM flight_legs)
"""

COUNTRY_CODE_VARIANTS_SQL = r"""
WITH codes AS (SELECT origin AS raw_code FROM flight_legs
               UNION ALL SELECT destination FROM flight_legs)
SELECT raw_code, lower(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')) AS normalized_code,
       count(*)::BIGINT AS n_rows
FROM codes WHERE raw_code IS NOT NULL
  AND raw_code <> lower(regexp_replace(raw_code, '^\s+|\s+$', '', 'g'))
GROUP BY 1 ORDER BY n_rows DESC, raw_code
"""

PASSENGER_ID_CONFLICTS_SQL = """
SELECT passenger_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT {'f': first_name, 'l': last_name})::BIGINT AS n_versions
FROM passengers WHERE passenger_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
ORDER BY passenger_id
"""

LATE_LEG_ROWS_SQL = "WITH conformed AS (" + CONFORM_LEG_SCHEMA_SQL + """),
c AS (
  SELECT source_file, line_no, flight_date,
         strptime(regexp_extract(source_file, 'landing/flights/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1),
                  '%Y/%m/%d')::DATE AS delivery_date
  FROM conformed)
SELECT source_file, line_no, flight_date, delivery_date,
       (delivery_date - flight_date)::BIGINT AS days_late
FROM c WHERE flight_date IS NOT NULL AND delivery_date - flight_date > 1
"""

CLEAN_LEGS_SQL = r"""
SELECT DISTINCT passenger_id, flight_id,
       lower(regexp_replace(origin, '^\s+|\s+$', '', 'g')) AS origin,
       lower(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS destination, flight_date
FROM flight_legs
"""

_CHECKS_SQL = r"""
SELECT source_file, line_no, reason IS NULL AS is_valid, reason FROM (
  SELECT source_file, line_no,
    CASE WHEN passenger_id IS NULL THEN 'bad_passenger_id'
         WHEN flight_id IS NULL THEN 'bad_flight_id'
         WHEN NOT coalesce(regexp_matches(regexp_replace(origin, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{2}$'), false) THEN 'bad_origin'
         WHEN NOT coalesce(regexp_matches(regexp_replace(destination, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{2}$'), false) THEN 'bad_destination'
         WHEN flight_date IS NULL THEN 'bad_date' END AS reason
  FROM conformed)
"""

VALIDATE_LEG_ROWS_SQL = "WITH conformed AS (" + CONFORM_LEG_SCHEMA_SQL + ")" + _CHECKS_SQL


VALID_LEGS_SQL = "WITH conformed AS (" + CONFORM_LEG_SCHEMA_SQL + r"""),
checked AS (""" + _CHECKS_SQL + r""")
SELECT c.source_file, c.line_no, c.passenger_id, c.flight_id,
       lower(regexp_replace(c.origin, '^\s+|\s+$', '', 'g')) AS origin,
       lower(regexp_replace(c.destination, '^\s+|\s+$', '', 'g')) AS destination, c.flight_date
FROM conformed c JOIN checked k USING (source_file, line_no) WHERE k.is_valid
"""
