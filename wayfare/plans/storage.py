"""Writing results as tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def store_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` and return the table as read back; the
    returned frame's lineage starts at the written files."""
    write_table(df, path)
    return spark.read.parquet(path)
