"""Arriving flight files as a stream of text lines, and each micro-batch's lines
as rows.

Files are scanned like any text, so a large one is split over tasks. Line
numbers and headers need a look at a whole file, which a stream cannot take but
each of its micro-batches can: files arrive whole, so a micro-batch holds all
lines of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.flight_files import bind_rows, file_headers
from wayfare.sources.lines import number_lines, with_splits


# A micro-batch costs seconds however little it holds, so its size is bounded, not its number of files.
_BATCH_BYTES = 1 << 30


def flight_line_stream(spark: SparkSession, root: str, pattern: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files matching ``root/pattern`` as they arrive, oldest
    first. A micro-batch takes all files that wait, up to about 1 GB, or at most
    ``files_per_trigger`` files if that is given."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", _BATCH_BYTES)
    return with_splits(spark.readStream.option(*limit).text(f"{root.rstrip('/')}/{pattern}"))


def flight_rows(lines: DataFrame, root: str) -> DataFrame:
    """The rows of one micro-batch of ``flight_line_stream``: source_file
    (relative to ``root``), line_no and the five text fields bound by the header
    of their file."""
    numbered = number_lines(lines)
    return bind_rows(numbered, file_headers(numbered), root)
