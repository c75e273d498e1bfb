"""The three tables of the travel history, read from a folder of Parquet files.

``flight_legs`` holds one row per passenger on a flight, ``passengers`` the
register of names and ``leg_rows`` the raw text of incoming flight files with
their file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEG_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("flight_date", T.DateType()),
])

PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])

# Column names of the flight files as they are written, in their usual order.
FLIGHT_FILE_COLUMNS = ["passengerId", "flightId", "from", "to", "date"]

LEG_ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FLIGHT_FILE_COLUMNS]
)

LEG_COLUMNS = LEG_SCHEMA.fieldNames()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The schema is given, not inferred, and columns are selected by name so
    # the scan reads only what a query later keeps.
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def read_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "flight_legs"), LEG_SCHEMA)


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "passengers"), PASSENGER_SCHEMA)


def read_leg_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "leg_rows"), LEG_ROW_SCHEMA)
