"""The report job: the five travel reports computed from one read of the
tables and written as CSV folders.

The legs are read once and persisted, so the five reports share one scan.
Each report is written as exactly one CSV file with a header into a folder
named after it, replacing what was there; an empty report still gets its
header. The job returns one row per report with the number of data rows
written, counted from the written files.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import activity, companions, itinerary
from wayfare.sources.conform import conform_leg_rows
from wayfare.sources.csv_files import count_report_rows, read_passengers_csv, write_csv_report
from wayfare.sources.flight_files import read_flight_files

# Headers of the written reports.
MONTH_HEADER = ["Month", "Number Of Flights"]
FLYERS_HEADER = ["Passenger ID", "Number Of Flights", "First Name", "Last Name"]
RUN_HEADER = ["Passenger ID", "Longest Run"]
PAIRS_HEADER = ["Passenger ID 1", "Passenger ID 2", "Number Of Flights Together"]
RANGE_HEADER = PAIRS_HEADER + ["From Date", "To Date"]

# Folder names and headers of the second layout, the one of the DataFrame
# style job, with names joined before the top-k cut and the start day kept.
FRAME_FOLDERS = {
    "flights_per_month": ("TotalFlightsByMonth-Output", ["month", "Number Of Flights"]),
    "frequent_known_flyers": ("top100Flyers",
                              ["passengerId", "Number Of Flights", "firstName", "lastName"]),
    "legs_before_home": ("LongestRun", ["Passenger ID", "Longest Run"]),
    "flown_together": ("FlownTogetherThrice",
                       ["passenger1", "passenger2", "Number Of Flights Together"]),
    "flown_together_half_open": ("flownTogetherNTimes",
                                 ["passenger1", "passenger2", "Number Of Flights Together",
                                  "from", "to"]),
}


@dataclass(frozen=True)
class ReportParams:
    k: int = 100
    home: str = "uk"
    more_than: int = 3
    range_more_than: int = 5
    start: str | _dt.date = "2017-01-01"
    end: str | _dt.date = "2017-03-31"


# Headers by report; each report's folder has its name.
HEADERS = {"flights_per_month": MONTH_HEADER, "frequent_flyers": FLYERS_HEADER, "legs_before_home": RUN_HEADER,
           "legs_before_home_file_order": RUN_HEADER, "flown_together": PAIRS_HEADER, "flown_together_between": RANGE_HEADER}


def _write_all(spark: SparkSession, reports: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    counts = []
    for name, df, folder, header in reports:
        write_csv_report(df, folder, header)
        counts.append((name, count_report_rows(spark, folder)))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as a CSV folder of its name under ``out_dir``."""
    return _write_all(spark, [(name, df, f"{out_dir.rstrip('/')}/{name}", HEADERS[name]) for name, df in reports.items()])


def run_report(spark: SparkSession, legs: DataFrame, passengers: DataFrame, out_dir: str,
               params: ReportParams = ReportParams(),
               itinerary_report=None) -> DataFrame:
    """Write flights_per_month, frequent_flyers, legs_before_home,
    flown_together and flown_together_between under ``out_dir``.

    ``itinerary_report`` replaces the legs-before-home measure (for example
    the file-order variant); it gets the persisted legs and the home code.
    """
    shared = legs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = (itinerary_report(shared, params.home) if itinerary_report
                else itinerary.legs_before_home(shared, params.home))
        return write_reports(spark, {
            "flights_per_month": activity.flights_per_month(shared),
            "frequent_flyers": activity.frequent_flyers(shared, passengers, params.k),
            getattr(itinerary_report, "report_name", "legs_before_home"): runs,
            "flown_together": companions.flown_together(shared, params.more_than),
            "flown_together_between": companions.flown_together_between(shared, params.range_more_than, params.start, params.end),
        }, out_dir)
    finally:
        shared.unpersist()


def run_frame_report(spark: SparkSession, legs: DataFrame, passengers: DataFrame, out_dir: str,
                     params: ReportParams = ReportParams()) -> DataFrame:
    """The second layout: frequent_known_flyers (names joined before the cut)
    and flown_together_half_open (start day included) in place of their
    counterparts, with that layout's folder names and headers."""
    out = out_dir.rstrip("/")
    shared = legs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = {
            "flights_per_month": activity.flights_per_month(shared),
            "frequent_known_flyers": activity.frequent_known_flyers(shared, passengers, params.k),
            "legs_before_home": itinerary.legs_before_home(shared, params.home),
            "flown_together": companions.flown_together(shared, params.more_than),
            "flown_together_half_open": companions.flown_together_half_open(
                shared, params.range_more_than, params.start, params.end),
        }
        return _write_all(spark, [(name, df, f"{out}/{FRAME_FOLDERS[name][0]}", FRAME_FOLDERS[name][1])
                                  for name, df in frames.items()])
    finally:
        shared.unpersist()


def file_order_runs(legs: DataFrame, home: str) -> DataFrame:
    """Legs before home over conformed file rows, in the order the files
    wrote them."""
    return itinerary.legs_before_home_file_order(legs, home)


file_order_runs.report_name = "legs_before_home_file_order"


def run_report_from_files(spark: SparkSession, flights: str, passengers: str, out_dir: str,
                          params: ReportParams = ReportParams()) -> DataFrame:
    """The whole job on files: the flight CSV files under ``flights`` and the
    passenger CSV at ``passengers`` in, five CSV folders under ``out_dir``
    out. Itineraries follow the order in which the files list the legs."""
    legs = conform_leg_rows(read_flight_files(spark, flights))
    return run_report(spark, legs, read_passengers_csv(spark, passengers), out_dir, params, file_order_runs)


# Reference SQL (DuckDB dialect): what the jobs return, stated over the
# reports' own SQL.
def count_rows_sql(named_sql: dict[str, str]) -> str:
    """SQL returning (report, n_rows) for each named report statement."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql}))::BIGINT AS n_rows"
        for name, sql in named_sql.items())


REPORT_ALL_SQL = count_rows_sql({
    "flights_per_month": activity.FLIGHTS_PER_MONTH_SQL, "frequent_flyers": activity.FREQUENT_FLYERS_SQL,
    "legs_before_home": itinerary.LEGS_BEFORE_HOME_SQL, "flown_together": companions.FLOWN_TOGETHER_SQL,
    "flown_together_between": companions.FLOWN_TOGETHER_BETWEEN_SQL})

REPORT_FRAME_VARIANT_SQL = count_rows_sql({
    "flights_per_month": activity.FLIGHTS_PER_MONTH_SQL,
    "frequent_known_flyers": activity.FREQUENT_KNOWN_FLYERS_SQL,
    "legs_before_home": itinerary.LEGS_BEFORE_HOME_SQL, "flown_together": companions.FLOWN_TOGETHER_SQL,
    "flown_together_half_open": companions.FLOWN_TOGETHER_HALF_OPEN_SQL})

WRITE_REPORT_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY n_flights_together DESC, passenger_1, passenger_2)::BIGINT AS row_no,
       passenger_1, passenger_2, n_flights_together
FROM ({companions.FLOWN_TOGETHER_SQL})
"""
