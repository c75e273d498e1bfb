"""Reloaded files, wide files and bounds that carry a time."""

import datetime as dt

import pytest

from wayfare.functions.columns import parse_bound
from wayfare.plans.ingest import merge_leg_batch, read_legs_table, read_quarantine
from wayfare.session import scratch_path
from wayfare.sources.flight_files import read_flight_files

COLUMNS = "source_file string, line_no long, passengerId string, flightId string, `from` string, to string, date string"


def test_a_reload_replaces_both_tables(spark):
    # Made-up rows: the first load has one bad id, the second has it mended, and another file turns bad.
    legs, quarantine = scratch_path(spark, "legs"), scratch_path(spark, "quarantine")
    good, bad = ("1", "2", "uk", "fr", "2019-01-01"), ("n/a", "2", "uk", "fr", "2019-01-01")
    for first, second in ((bad, good), (good, bad)):
        rows = [("a.csv", 2, *first), ("b.csv", 2, *second)]
        merge_leg_batch(spark.createDataFrame(rows, COLUMNS), legs, quarantine)
    assert [r["source_file"] for r in read_legs_table(spark, legs).collect()] == ["a.csv"]
    assert [r["source_file"] for r in read_quarantine(spark, quarantine).collect()] == ["b.csv"]


def test_columns_after_many_others(spark, tmp_path):
    extra = [f"x{i}" for i in range(20)]
    (tmp_path / "a.csv").write_text(",".join([*extra, "date", "to", "from", "flightId", "passengerId"]) + "\n"
                                    + ",".join(["", *extra[1:], "2019-01-01", '"f ""r"", x"', "uk", "7", "8"]) + "\nshort\n")
    rows = read_flight_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert tuple(rows[0])[2:] == ("8", "7", "uk", 'f "r", x', "2019-01-01") and rows[1]["date"] is None
    (tmp_path / "a.csv").write_text("passengerId,flightId,from,to\n1,2,uk,fr\n")
    with pytest.raises(Exception, match="no column date"):
        read_flight_files(spark, str(tmp_path)).collect()


def test_bound_with_a_time():
    assert parse_bound(dt.datetime(2017, 3, 31, 12)) == dt.date(2017, 3, 31)
