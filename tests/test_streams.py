"""Streams read files in pieces and still know every line's number and header."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from wayfare.session import scratch_path
from wayfare.sources.flight_files import read_flight_files
from wayfare.streaming import jobs


def test_files_larger_than_a_split(spark, tmp_path):
    # Made-up files: two column orders, one row in ten without a usable passenger.
    ids = ["x" if i % 10 == 0 else str(i) for i in range(1, 3001)]
    for name, header, line in [("a.csv", "passengerId,flightId,from,to,date", "{p},{f},uk,fr,2017-01-01"),
                               ("b.csv", "date,to,from,flightId,passengerId", "2017-01-02,uk,fr,{f},{p}")]:
        rows = [line.format(p=p, f=i // 50) for i, p in enumerate(ids)]
        (tmp_path / name).write_text("\n".join([header, *rows]) + "\n")
    out, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "checkpoint")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        jobs.ingest_leg_files(spark, str(tmp_path), "*.csv", out, checkpoint)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    legs = jobs.read_ingested_legs(spark, out)
    got = spark_rows(legs.select("source_file", "line_no", "passenger_id", "origin"))
    expected = [(name, line_no, int(p), origin) for name, origin in (("a.csv", "uk"), ("b.csv", "fr"))
                for line_no, p in enumerate(ids, 2) if p != "x"]
    assert sorted(got) == sorted(expected)
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.where(F.col("reason") == "bad_passenger_id").count() == 600
    assert read_flight_files(spark, str(tmp_path)).count() == legs.count() + rejected.count()


@pytest.fixture
def many_files(tmp_path):
    # Made-up files: file i holds i legs, in the first or the second month.
    for i in range(1, 25):
        rows = [f"{p},{i},fr,uk,2017-0{1 + i % 2}-01" for p in range(i)]
        (tmp_path / f"{i:02d}.csv").write_text("\n".join(["passengerId,flightId,from,to,date", *rows]) + "\n")
    return str(tmp_path)


@pytest.mark.parametrize("job, table", [
    (jobs.running_flights_per_month, ""), (jobs.daily_legs_watermarked, "/days"),
    (jobs.running_frequent_flyers, ""), (jobs.ingest_leg_files, "/legs"),
    (jobs.running_legs_before_home, ""), (jobs.running_flown_together, "/seats")])
def test_small_files_share_a_micro_batch(spark, many_files, job, table):
    out = scratch_path(spark, "out")
    job(spark, many_files, "*.csv", out, scratch_path(spark, "checkpoint"))
    assert [r[0] for r in spark.read.parquet(out + table).select("batch_id").distinct().collect()] == [0]


@pytest.mark.parametrize("files_per_trigger", [None, 5])
def test_monthly_counts_are_published_after_each_file(spark, many_files, files_per_trigger):
    out = scratch_path(spark, "out")
    jobs.running_flights_per_month(spark, many_files, "*.csv", out, scratch_path(spark, "checkpoint"), files_per_trigger)
    got = spark_rows(spark.read.parquet(out).select("source_file", "month", "n_flights"))
    assert sorted(got) == [(f"{i:02d}.csv", month, sum(n for n in range(1, i + 1) if 1 + n % 2 == month))
                           for i in range(1, 25) for month in (1, 2) if i > 1 or month == 2]
