"""One job per report, each taking a session and the folder holding the
tables (``flight_legs.parquet``, ``passengers.parquet``, ``leg_rows.parquet``)
and returning the report as a lazy DataFrame with the library's defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import (activity, approx, companions, contacts, flights, forecast, graph, itinerary, profiles,
                               quality, whereabouts)
from wayfare.plans import report
from wayfare.plans.erasure import TravelStore, erase_passengers
from wayfare.plans.refresh import ReportStore, refreshed_rows
from wayfare.plans.storage import store_and_reload, write_table
from wayfare.sources.csv_files import (read_csv_report, read_passengers_csv, write_csv_report,
                                       write_passengers_csv)
from wayfare.session import scratch_path
from wayfare.sources.conform import conform_leg_rows
from wayfare.sources.tables import read_flight_legs, read_leg_rows, read_passengers


def flights_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_month(read_flight_legs(spark, tables_dir))


def distinct_flights_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_flights_per_month(read_flight_legs(spark, tables_dir))


def frequent_flyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.frequent_flyers(read_flight_legs(spark, tables_dir),
                                    read_passengers(spark, tables_dir))


def frequent_known_flyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.frequent_known_flyers(read_flight_legs(spark, tables_dir),
                                          read_passengers(spark, tables_dir))


def flights_per_year_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_year_month(read_flight_legs(spark, tables_dir))


def passenger_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.passenger_activity(read_flight_legs(spark, tables_dir))


def frequent_flyers_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.frequent_flyers_per_year(read_flight_legs(spark, tables_dir))


def busiest_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.busiest_flights(read_flight_legs(spark, tables_dir))


def flight_size_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flight_size_histogram(read_flight_legs(spark, tables_dir))


def legs_between_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.legs_between(read_flight_legs(spark, tables_dir))


def first_flight_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.first_flight_cohorts(read_flight_legs(spark, tables_dir))


def country_arrivals_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.country_arrivals_per_month(read_flight_legs(spark, tables_dir))


def route_leg_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.route_leg_counts(read_flight_legs(spark, tables_dir))


def international_legs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.international_legs(read_flight_legs(spark, tables_dir))


def co_travel_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.co_travel_pairs(read_flight_legs(spark, tables_dir))


def flown_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together(read_flight_legs(spark, tables_dir))


def flown_together_between_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_between(read_flight_legs(spark, tables_dir))


def flown_together_half_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_half_open(read_flight_legs(spark, tables_dir))


def flown_together_both_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_both_in_range(read_flight_legs(spark, tables_dir))


def flown_together_named_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_named(read_flight_legs(spark, tables_dir),
                                           read_passengers(spark, tables_dir))


def flown_together_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_per_year(read_flight_legs(spark, tables_dir))


def shared_flight_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.shared_flight_counts(read_flight_legs(spark, tables_dir))


def flown_together_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flown_together_distinct(read_flight_legs(spark, tables_dir))


def companion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.companion_counts(read_flight_legs(spark, tables_dir))


def top_companions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.top_companions(read_flight_legs(spark, tables_dir))


def exposure_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.exposure_dates(spark, read_flight_legs(spark, tables_dir))


def legs_before_home_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.legs_before_home(read_flight_legs(spark, tables_dir))


def longest_run_abroad_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.longest_run_abroad(read_flight_legs(spark, tables_dir))


def passenger_itineraries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.passenger_itineraries(read_flight_legs(spark, tables_dir))


def trips_from_home_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.trips_from_home(read_flight_legs(spark, tables_dir))


def itinerary_breaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.itinerary_breaks(read_flight_legs(spark, tables_dir))


def conform_leg_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_leg_rows(read_leg_rows(spark, tables_dir))


def legs_before_home_file_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.legs_before_home_file_order(conform_leg_rows(read_leg_rows(spark, tables_dir)))


def longest_run_abroad_file_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.longest_run_abroad_file_order(
        conform_leg_rows(read_leg_rows(spark, tables_dir)))


def legs_without_passenger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.legs_without_passenger(read_flight_legs(spark, tables_dir),
                                          read_passengers(spark, tables_dir))


def passengers_never_flown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.passengers_never_flown(read_flight_legs(spark, tables_dir),
                                          read_passengers(spark, tables_dir))


def repeated_legs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_legs(read_flight_legs(spark, tables_dir))


def flights_with_conflicting_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flights_with_conflicting_details(read_flight_legs(spark, tables_dir))


def leg_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.leg_null_profile(read_flight_legs(spark, tables_dir))


def country_code_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_code_variants(read_flight_legs(spark, tables_dir))


def passenger_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.passenger_id_conflicts(read_passengers(spark, tables_dir))


def late_leg_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_leg_rows(conform_leg_rows(read_leg_rows(spark, tables_dir)))


def clean_legs_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned legs as a table (replacing it) and return it as read back."""
    target = out_path or scratch_path(spark, "clean-legs")
    return store_and_reload(spark, quality.clean_legs(read_flight_legs(spark, tables_dir)), target)


def validate_leg_rows_job(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Check every file row, write valid rows as typed legs and invalid rows
    with their reason to a quarantine table, and return each row's verdict
    as read back from the two tables."""
    target = (out_dir or scratch_path(spark, "validated")).rstrip("/")
    raw = read_leg_rows(spark, tables_dir)
    checked = quality.validate_leg_rows(conform_leg_rows(raw))
    good = store_and_reload(spark, quality.valid_legs(checked), f"{target}/legs")
    bad = store_and_reload(spark, quality.quarantined_rows(raw, checked), f"{target}/quarantine")
    return (good.select("source_file", "line_no", F.lit(True).alias("is_valid"),
                        F.lit(None).cast("string").alias("reason"))
            .unionByName(bad.select("source_file", "line_no", F.lit(False).alias("is_valid"),
                                    "reason")))


def report_all_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five reports as CSV folders under ``out_dir``; rows written per report."""
    target = out_dir or scratch_path(spark, "report")
    return report.run_report(spark, read_flight_legs(spark, tables_dir),
                             read_passengers(spark, tables_dir), target)


def report_frame_variant_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The second report layout under ``out_dir``; rows written per report."""
    target = out_dir or scratch_path(spark, "frame-report")
    return report.run_frame_report(spark, read_flight_legs(spark, tables_dir),
                                   read_passengers(spark, tables_dir), target)


def refresh_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the flight files' rows to the travel history, write the five reports
    under ``out_dir`` and return their rows."""
    store = ReportStore(spark, scratch_path(spark, "report-store"))
    store.start(read_flight_legs(spark, tables_dir))
    store.add_files(read_leg_rows(spark, tables_dir))
    passengers = read_passengers(spark, tables_dir)
    store.write(passengers, out_dir or scratch_path(spark, "refreshed-report"))
    return refreshed_rows(store.reports(passengers))


def write_report_csv_job(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """flown_together written as one CSV file, then read back with each data
    line's position, showing that rows and order survive."""
    target = out_dir or scratch_path(spark, "pairs-csv")
    pairs = companions.flown_together(read_flight_legs(spark, tables_dir))
    write_csv_report(pairs, target, report.PAIRS_HEADER)
    return read_csv_report(spark, target, ["passenger_1", "passenger_2", "n_flights_together"],
                           ["bigint", "bigint", "bigint"])


def load_passenger_csv_job(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The passenger table written as one CSV file and read back by header."""
    target = out_dir or scratch_path(spark, "passengers-csv")
    write_passengers_csv(read_passengers(spark, tables_dir), target)
    return read_passengers_csv(spark, target)


def approx_distinct_flyers_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_flyers_per_month(read_flight_legs(spark, tables_dir))


def approx_leg_count_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_leg_count_percentiles(read_flight_legs(spark, tables_dir))


def approx_heavy_flyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_flyers(read_flight_legs(spark, tables_dir))


def approx_distinct_companions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_companions(read_flight_legs(spark, tables_dir))


def approx_flown_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_flown_together(read_flight_legs(spark, tables_dir))


def travel_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.travel_groups(read_flight_legs(spark, tables_dir))


def companion_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.companion_distance(read_flight_legs(spark, tables_dir))


def companion_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.companion_rank(read_flight_legs(spark, tables_dir))


def stretch_lengths_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.stretch_lengths_histogram(read_flight_legs(spark, tables_dir))


def route_pairs_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.route_pairs_per_month(read_flight_legs(spark, tables_dir))


def clean_passengers_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the tidied register as a table (replacing it) and return it as read back."""
    target = out_path or scratch_path(spark, "clean-passengers")
    return store_and_reload(spark, profiles.clean_passengers(read_passengers(spark, tables_dir)), target)


def passenger_home_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.passenger_home_countries(read_flight_legs(spark, tables_dir))


def passenger_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.passenger_profiles(read_flight_legs(spark, tables_dir), read_passengers(spark, tables_dir))


def flight_register_job(spark: SparkSession, tables_dir: str, register_path: str | None = None,
                        legs_path: str | None = None) -> DataFrame:
    """Write the flights and the legs corrected to match them as tables (replacing
    them) and return the flights as read back."""
    legs = read_flight_legs(spark, tables_dir)
    register = store_and_reload(spark, flights.flight_register(spark, legs), register_path or scratch_path(spark, "flights"))
    write_table(flights.corrected_legs(legs, register), legs_path or scratch_path(spark, "corrected-legs"))
    return register


def passengers_in_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whereabouts.passengers_in_country(read_flight_legs(spark, tables_dir))


def unidentified_leg_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whereabouts.unidentified_leg_candidates(spark, read_flight_legs(spark, tables_dir))


def expected_legs_job(spark: SparkSession, tables_dir: str, errors_path: str | None = None) -> DataFrame:
    """Each passenger's expected legs in 2019; how far they are off is written as
    a table beside the error of repeating the year before."""
    legs = read_flight_legs(spark, tables_dir)
    expected = forecast.expected_legs(legs)
    write_table(forecast.forecast_errors(expected, legs), errors_path or scratch_path(spark, "forecast-errors"))
    return expected


def erase_passengers_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                         requests: DataFrame | None = None) -> DataFrame:
    """Store the three tables under ``store_dir``, then erase the requested
    passengers (by default all registered ones whose id ends in 07) from them."""
    root = store_dir or scratch_path(spark, "travel-store")
    store = TravelStore(f"{root}/flight_legs", f"{root}/leg_rows", f"{root}/passengers", f"{root}/reports")
    write_table(read_flight_legs(spark, tables_dir), store.legs)
    write_table(read_leg_rows(spark, tables_dir), store.file_rows)
    passengers = read_passengers(spark, tables_dir)
    write_table(passengers, store.passengers)
    if requests is None:
        requests = passengers.where(F.col("passenger_id").cast("string").endswith("07"))
    return erase_passengers(spark, store, requests)
