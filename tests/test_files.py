"""CSV sources and sinks: exact round trips, one file per report, headers,
order, and the report jobs' row counts."""

import glob
import os

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, spark_rows
from wayfare.operators import activity, companions, itinerary
from wayfare.plans import jobs, report
from wayfare.session import scratch_path
from wayfare.sources.tables import read_flight_legs, read_passengers


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _data_files(folder):
    return sorted(glob.glob(os.path.join(_local(folder), "*.csv")))


def test_report_csv_keeps_rows_and_order(spark, sf001):
    pairs = companions.flown_together(read_flight_legs(spark, sf001))
    back = jobs.write_report_csv_job(spark, sf001).orderBy("row_no")
    expected = [(i, *r) for i, r in enumerate(spark_rows(pairs), 1)]
    assert_same_rows(spark_rows(back), expected, ordered=True)


@pytest.mark.parametrize("layout", ["report_all", "report_frame_variant"])
def test_report_jobs_write_each_report_once(spark, sf001, layout):
    out = scratch_path(spark, layout)
    counts = dict(spark_rows(getattr(jobs, layout + "_job")(spark, sf001, out)))
    legs, people = read_flight_legs(spark, sf001), read_passengers(spark, sf001)
    if layout == "report_all":
        expected = {
            "flights_per_month": activity.flights_per_month(legs),
            "frequent_flyers": activity.frequent_flyers(legs, people),
            "legs_before_home": itinerary.legs_before_home(legs),
            "flown_together": companions.flown_together(legs),
            "flown_together_between": companions.flown_together_between(legs),
        }
        folders = {name: name for name in expected}
        headers = {"flights_per_month": report.MONTH_HEADER, "frequent_flyers": report.FLYERS_HEADER,
                   "legs_before_home": report.RUN_HEADER, "flown_together": report.PAIRS_HEADER,
                   "flown_together_between": report.RANGE_HEADER}
    else:
        expected = {
            "flights_per_month": activity.flights_per_month(legs),
            "frequent_known_flyers": activity.frequent_known_flyers(legs, people),
            "legs_before_home": itinerary.legs_before_home(legs),
            "flown_together": companions.flown_together(legs),
            "flown_together_half_open": companions.flown_together_half_open(legs),
        }
        folders = {name: report.FRAME_FOLDERS[name][0] for name in expected}
        headers = {name: report.FRAME_FOLDERS[name][1] for name in expected}
    assert counts == {name: df.count() for name, df in expected.items()}
    for name, df in expected.items():
        files = _data_files(f"{out}/{folders[name]}")
        assert len(files) == 1
        lines = open(files[0], encoding="utf-8").read().splitlines()
        assert lines[0] == ",".join(headers[name])
        first = spark_rows(df.limit(1))
        if first:
            assert lines[1].split(",")[0] == str(first[0][0] if first[0][0] is not None else "")
