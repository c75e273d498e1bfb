"""Streaming jobs over arriving flight files.

Every job reads each file once, as it arrives, and stores what the micro-batch
adds: rows, counts, or summaries that can be merged. Reading a result merges what
is stored. Everything is stored by batch id and replaced when a batch is replayed
after a failure, so a stop and restart at any moment neither loses nor repeats
rows, and readers always find the last complete result. Jobs return once they have
caught up with all files that have arrived, or with ``until_caught_up=False`` the
running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.operators import activity, companions, itinerary
from wayfare.operators.quality import quarantined_rows, valid_legs, validate_leg_rows
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path
from wayfare.sources.conform import conform_leg_rows
from wayfare.streaming.files import flight_line_stream, flight_rows


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=N``, replacing a
    previous attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written by ``write_batch`` under ``path`` (empty if none)."""
    full = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        # The folder appears with the first batch that has rows to write.
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], full)
        raise


def _for_each_batch(spark: SparkSession, root: str, pattern: str, checkpoint: str, files_per_trigger: int | None,
                    until_caught_up: bool, store: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Call ``store`` with the text rows and the id of each micro-batch.

    The rows are parsed once, into a scratch table that the next micro-batch
    replaces. They are read from it in the caller's session: a stream's own session
    runs without adaptive execution, which splits hot flights and passengers.
    """
    parsed = scratch_path(spark, "arrived-rows")

    def handle(lines: DataFrame, batch_id: int) -> None:
        store(store_and_reload(spark, flight_rows(lines, root), parsed), batch_id)

    writer = (flight_line_stream(spark, root, pattern, files_per_trigger).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    if not until_caught_up:
        return writer.trigger(processingTime="10 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _valid(rows: DataFrame) -> DataFrame:
    return valid_legs(validate_leg_rows(conform_leg_rows(rows)))


LEGS_SCHEMA = ("source_file string, line_no bigint, passenger_id bigint, flight_id bigint, "
               "origin string, destination string, flight_date date")
QUARANTINE_SCHEMA = ("source_file string, line_no bigint, passengerId string, flightId string, "
                     "`from` string, `to` string, date string, reason string")


def ingest_leg_files(spark: SparkSession, root: str, pattern: str, out_dir: str,
                     checkpoint: str, files_per_trigger: int | None = None,
                     until_caught_up: bool = True) -> StreamingQuery:
    """Append every valid row of arriving files to ``out_dir/legs`` (typed,
    codes trimmed and lower-cased) and every invalid row, as written, with
    its reason to ``out_dir/quarantine``."""
    out = out_dir.rstrip("/")

    def store(rows: DataFrame, batch_id: int) -> None:
        checked = validate_leg_rows(conform_leg_rows(rows))
        write_batch(valid_legs(checked), f"{out}/legs", batch_id)
        write_batch(quarantined_rows(rows, checked), f"{out}/quarantine", batch_id)

    return _for_each_batch(spark, root, pattern, checkpoint, files_per_trigger, until_caught_up, store)


def read_ingested_legs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/legs", LEGS_SCHEMA).drop("batch_id")


MONTHS_SCHEMA = "source_file string, month bigint, n_flights bigint"


def running_flights_per_month(spark: SparkSession, root: str, pattern: str, out_dir: str,
                              checkpoint: str, files_per_trigger: int | None = None,
                              until_caught_up: bool = True) -> StreamingQuery:
    """Legs per month of the year over valid rows. For each file the counts of
    all months up to and with it are published, however many files share a
    micro-batch."""
    def store(rows: DataFrame, batch_id: int) -> None:
        before = _largest_per_month(read_batches(spark, out_dir, MONTHS_SCHEMA).where(F.col("batch_id") < batch_id))
        new = activity.flights_per_month(_valid(rows), per="source_file")
        counts = before.withColumn("source_file", F.lit(None).cast("string")).unionByName(new)
        # One row per file and month, so a month's window is small.
        so_far = F.sum("n_flights").over(Window.partitionBy("month").orderBy("source_file"))
        published = (rows.select("source_file").distinct().crossJoin(F.broadcast(counts.select("month").distinct()))
                     .unionByName(counts, allowMissingColumns=True)
                     .groupBy("source_file", "month").agg(F.sum("n_flights").alias("n_flights"))
                     .withColumn("n_flights", so_far).where("source_file is not null and n_flights is not null"))
        write_batch(published.coalesce(1), out_dir, batch_id)

    return _for_each_batch(spark, root, pattern, checkpoint, files_per_trigger, until_caught_up, store)


def _largest_per_month(published: DataFrame) -> DataFrame:
    # Counts only grow, so the latest is the largest.
    return published.groupBy("month").agg(F.max("n_flights").alias("n_flights"))


def flights_per_month_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published count of each month."""
    return _largest_per_month(read_batches(spark, out_dir, MONTHS_SCHEMA)).orderBy("month")


def running_frequent_flyers(spark: SparkSession, root: str, pattern: str, out_dir: str,
                            checkpoint: str, files_per_trigger: int | None = None,
                            until_caught_up: bool = True) -> StreamingQuery:
    """Valid legs per passenger, counted once per micro-batch."""
    def store(rows: DataFrame, batch_id: int) -> None:
        write_batch(activity.legs_per_passenger(_valid(rows)), out_dir, batch_id)

    return _for_each_batch(spark, root, pattern, checkpoint, files_per_trigger, until_caught_up, store)


def frequent_flyers_so_far(spark: SparkSession, out_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` passengers with most legs so far, most first."""
    return (read_batches(spark, out_dir, "passenger_id bigint, n_flights bigint")
            .groupBy("passenger_id").agg(F.sum("n_flights").alias("n_legs"))
            .orderBy(F.desc("n_legs"), "passenger_id").limit(k))


def running_flown_together(spark: SparkSession, root: str, pattern: str, out_dir: str,
                           checkpoint: str, files_per_trigger: int | None = None,
                           until_caught_up: bool = True) -> StreamingQuery:
    """Co-travel counts kept up to date as files arrive.

    ``out_dir/seats`` holds who sat on which flight, with the number of leg rows.
    A micro-batch's seats meet the seats of all batches up to its own, so a leg that
    arrives late, in any later file, still pairs with the legs already seen. The new
    co-travel rows are counted per pair under ``out_dir/pairs``.
    """
    out = out_dir.rstrip("/")

    def store(rows: DataFrame, batch_id: int) -> None:
        write_batch(companions.seat_copies(_valid(rows)), f"{out}/seats", batch_id)
        seats = read_batches(spark, f"{out}/seats", "flight_id bigint, passenger_id bigint, copies bigint")
        new = seats.where(F.col("batch_id") == batch_id).alias("new")
        known = seats.where(F.col("batch_id") <= batch_id).alias("known")
        one, other = F.col("new.passenger_id"), F.col("known.passenger_id")
        # Two new seats meet twice, once from each side; the lower id's side counts.
        once = (one < other) | ((one > other) & (F.col("known.batch_id") < batch_id))
        met = new.join(known, (F.col("new.flight_id") == F.col("known.flight_id")) & once)
        pairs = met.groupBy(F.least(one, other).alias("passenger_1"), F.greatest(one, other).alias("passenger_2")).agg(
            F.sum(F.col("new.copies") * F.col("known.copies")).alias("n_flights_together"))
        write_batch(pairs, f"{out}/pairs", batch_id)

    return _for_each_batch(spark, root, pattern, checkpoint, files_per_trigger, until_caught_up, store)


def flown_together_so_far(spark: SparkSession, out_dir: str, more_than: int = 3) -> DataFrame:
    """Pairs with more than ``more_than`` co-travel rows so far, most first."""
    pairs = read_batches(spark, f"{out_dir.rstrip('/')}/pairs",
                         "passenger_1 bigint, passenger_2 bigint, n_flights_together bigint")
    counts = pairs.groupBy("passenger_1", "passenger_2").agg(F.sum("n_flights_together").alias("n_flights_together"))
    return companions.most_together(counts, more_than)


def running_legs_before_home(spark: SparkSession, root: str, pattern: str, out_dir: str,
                             checkpoint: str, home: str = "uk", files_per_trigger: int | None = None,
                             until_caught_up: bool = True) -> StreamingQuery:
    """Crossing legs before the first arrival home, per passenger, in arrival
    order (micro-batch, file, line).

    Each passenger's legs in a file are summed up as the number before home and
    whether home was reached; what follows a file that reached home never counts.
    """
    def store(rows: DataFrame, batch_id: int) -> None:
        crossing = itinerary.crossing_legs(_valid(rows))
        write_batch(itinerary.legs_before_arrival(crossing, "source_file", ["line_no"], home), out_dir, batch_id)

    return _for_each_batch(spark, root, pattern, checkpoint, files_per_trigger, until_caught_up, store)


def legs_before_home_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The value of each passenger so far; it is final once home is reached."""
    files = read_batches(spark, out_dir, "passenger_id bigint, source_file string, n_before bigint, arrived boolean")
    return itinerary.legs_until_home(files.withColumn("arrival", F.struct("batch_id", "source_file")), "arrival")


DAYS_SCHEMA = "flight_date date, n_legs bigint, n_late_dropped bigint"


def daily_legs_watermarked(spark: SparkSession, root: str, pattern: str, out_dir: str,
                           checkpoint: str, allowance_days: int = 7, files_per_trigger: int | None = None,
                           until_caught_up: bool = True) -> StreamingQuery:
    """Legs per flight day with a watermark that moves with every file.

    A file's watermark is the latest flight date of all files before it minus
    ``allowance_days``; its rows dated before that are too late: they are not counted
    but reported per day. How many files share a micro-batch makes no difference.
    Counts are stored under ``out_dir/days``. A day whose date falls behind the
    watermark is final and is published under ``out_dir/closed``.
    """
    out = out_dir.rstrip("/")

    def store(rows: DataFrame, batch_id: int) -> None:
        stored = read_batches(spark, f"{out}/days", DAYS_SCHEMA)
        latest_before = stored.where(F.col("batch_id") < batch_id).agg(F.max("flight_date")).first()[0]
        per_file = _valid(rows).groupBy("source_file", "flight_date").agg(F.count("*").alias("n"))
        # One row per file of this micro-batch, so a single window is small.
        files_before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
        latest = F.greatest(F.max("latest").over(files_before), F.lit(latest_before).cast("date"))
        marks = (per_file.groupBy("source_file").agg(F.max("flight_date").alias("latest"))
                 .select("source_file", F.date_sub(latest, allowance_days).alias("mark")))
        late = F.coalesce(F.col("flight_date") < F.col("mark"), F.lit(False))
        days = per_file.join(marks, "source_file").groupBy("flight_date").agg(
            F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("n_legs"),
            F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late_dropped"))
        write_batch(days, f"{out}/days", batch_id)

        stored = read_batches(spark, f"{out}/days", DAYS_SCHEMA).where(F.col("batch_id") <= batch_id)
        latest_now = stored.agg(F.max("flight_date")).first()[0]
        if latest_now == latest_before:
            return
        closing = F.col("flight_date") < F.date_sub(F.lit(latest_now), allowance_days)
        if latest_before is not None:
            closing = closing & (F.col("flight_date") >= F.date_sub(F.lit(latest_before), allowance_days))
        write_batch(stored.where(closing).groupBy("flight_date").agg(F.sum("n_legs").alias("n_legs")),
                    f"{out}/closed", batch_id)

    return _for_each_batch(spark, root, pattern, checkpoint, files_per_trigger, until_caught_up, store)


def daily_legs_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counted and dropped rows per flight day so far."""
    return (read_batches(spark, f"{out_dir.rstrip('/')}/days", DAYS_SCHEMA).groupBy("flight_date")
            .agg(F.sum("n_legs").alias("n_legs"), F.sum("n_late_dropped").alias("n_late_dropped"))
            .orderBy("flight_date"))
