"""Flight CSV files: one header line, then one leg per line, all text.

Files do not agree on column order, so every file is bound by its own
header: the header line is parsed per file and each data line's fields are
picked by name. No type is inferred; typing is left to
``wayfare.sources.conform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.lines import read_numbered_lines, relative_path
from wayfare.sources.tables import FLIGHT_FILE_COLUMNS

# A field after its comma: quoted, with quotes inside doubled, or plain.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def csv_fields(line):
    """The fields of a CSV line, however many; an empty one is null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).when(f != "", f))


def bound_field(header, fields, name: str):
    """The field under ``name`` in the header; a header without it is an error,
    a line too short for it gives null."""
    pos = F.array_position(header, F.lit(name))
    missing = F.raise_error(F.lit(f"a flight file has no column {name}")).cast("string")
    return F.when(pos > 0, F.get(fields, pos.cast("int") - 1)).otherwise(missing)


def file_headers(lines: DataFrame) -> DataFrame:
    """The column names of each file, from its numbered lines."""
    names = F.transform(csv_fields(F.col("value")), lambda f: F.trim(f))
    return lines.where(F.col("line_no") == 1).select("file_path", names.alias("_header"))


def bind_rows(lines: DataFrame, headers: DataFrame, folder: str) -> DataFrame:
    """The data lines of the files in ``headers``, fields bound by name."""
    data = lines.where(F.col("line_no") > 1).select("file_path", "line_no",
                                                    csv_fields(F.col("value")).alias("_fields"))
    bound = data.join(headers, "file_path", "inner")
    return bound.select(relative_path(F.col("file_path"), folder).alias("source_file"),
                        "line_no", *[bound_field(F.col("_header"), F.col("_fields"), n).alias(n) for n in FLIGHT_FILE_COLUMNS])


def read_flight_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every data line of the flight files under ``folder``, fields bound by
    the header names of its own file.

    Columns: source_file (path relative to ``folder``), line_no (the header
    is line 1), passengerId, flightId, from, to, date, all text. Header text
    repeated inside a file is an ordinary data line. An empty field reads as
    null. One file that lacks a column stops the whole read; to load the others
    use ``wayfare.plans.intake``.
    """
    lines = read_numbered_lines(spark, folder, glob=glob)
    return bind_rows(lines, file_headers(lines), folder)
