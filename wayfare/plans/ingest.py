"""Loading flight files into a legs table that never holds a row twice.

Rows are keyed by (source_file, line_no) and every batch carries whole
files, so a batch replaces exactly the files it holds: the legs table and
the quarantine table are partitioned by source file and written with
dynamic partition overwrite. A new file's rows are inserted, a reloaded
file's rows replace the old ones, and rerunning a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.quality import quarantined_rows, valid_legs, validate_leg_rows
from wayfare.sources.conform import CONFORMED_COLUMNS, conform_leg_rows
from wayfare.sources.tables import LEG_ROW_SCHEMA

LEGS_TABLE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("passenger_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("flight_date", T.DateType()),
])

QUARANTINE_SCHEMA = T.StructType(LEG_ROW_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def _replace_files(df: DataFrame, files: DataFrame, path: str) -> None:
    # A row without a line number stands for each file of the batch, so that a
    # file with no rows left for this table still replaces its old ones.
    (df.unionByName(files, allowMissingColumns=True).repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(path))


def merge_leg_batch(raw_batch: DataFrame, legs_path: str, quarantine_path: str) -> None:
    """Upsert one batch of whole flight files (text rows with source_file and
    line_no) into the legs table and the quarantine table."""
    checked = validate_leg_rows(conform_leg_rows(raw_batch))
    files = raw_batch.select("source_file").distinct()
    _replace_files(valid_legs(checked), files, legs_path)
    _replace_files(quarantined_rows(raw_batch, checked), files, quarantine_path)


def read_legs_table(spark: SparkSession, legs_path: str) -> DataFrame:
    """The merged legs table with its key columns first."""
    return (spark.read.schema(LEGS_TABLE_SCHEMA).parquet(legs_path).where("line_no is not null")
            .select(*CONFORMED_COLUMNS))


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).where("line_no is not null")


def file_batches(leg_rows: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split text rows into ``n_batches`` batches of whole files by a hash of
    the file name."""
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(n_batches))
    return [leg_rows.where(bucket == i) for i in range(n_batches)]
