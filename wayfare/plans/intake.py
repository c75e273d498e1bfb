"""Taking in flight files of mixed quality.

Files are bound by their own headers. A file whose header lacks a needed column
is rejected whole, for its legs would be incomplete without saying so; the
others are loaded, and the report says what happened to each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path
from wayfare.sources.flight_files import bind_rows, file_headers
from wayfare.sources.lines import read_numbered_lines, relative_path
from wayfare.sources.tables import FLIGHT_FILE_COLUMNS


def missing_columns(header):
    """The needed columns that a header lacks, in their usual order."""
    return F.filter(F.array(*[F.lit(c) for c in FLIGHT_FILE_COLUMNS]),
                    lambda c: ~F.coalesce(F.exists(header, lambda name: name.eqNullSafe(c)), F.lit(False)))


def take_in_flight_files(spark: SparkSession, folder: str, table_path: str, glob: str = "*.csv") -> DataFrame:
    """Write the rows of all accepted files under ``folder`` to ``table_path``
    (text, as ``read_flight_files`` returns them) and report on every file:
    source_file, missing_columns, n_rows and n_complete, the rows whose needed
    fields all hold something. A rejected file has no rows. Spark skips files of
    no bytes, so they are not reported.
    """
    lines = read_numbered_lines(spark, folder, glob=glob)
    headers = store_and_reload(spark, file_headers(lines).withColumn("missing_columns", missing_columns(F.col("_header"))),
                               scratch_path(spark, "file-headers"))
    accepted = headers.where(F.size("missing_columns") == 0).select("file_path", "_header")
    rows = store_and_reload(spark, bind_rows(lines, accepted, folder), table_path)

    complete = F.lit(True)
    for name in FLIGHT_FILE_COLUMNS:
        complete = complete & F.coalesce(F.col(name).rlike(r"\S"), F.lit(False))
    counts = rows.groupBy("source_file").agg(F.count("*").alias("n_rows"), F.count_if(complete).alias("n_complete"))
    return (headers.select(relative_path(F.col("file_path"), folder).alias("source_file"), "missing_columns")
            .join(counts, "source_file", "left").fillna(0, ["n_rows", "n_complete"]))
