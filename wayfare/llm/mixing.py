"""Mixing sources to target weights.

Sizes are summed per source, each source gets a target amount of words, and
every document is emitted floor(rate) times plus one more time with a
probability equal to the rate's fraction, where rate is its source's target
over its source's size. The extra copy is drawn from a hash of the document,
so reruns agree. Everything is built-in DataFrame functions; the only rows
that meet in one task are the sources' sums, one row each.

A null text has size 0; a null source is a source of its own, the last one.
Rows that repeat each other wholly share one draw. An empty table mixes to an
empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: runs without spaces and the controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], total_share: float,
                   max_repeats: float) -> DataFrame:
    """Per source its size and target, from rows (source, size).

    Sources in code point order take ``weights`` in turn, repeating. They
    share ``total_share`` of all sizes by weight; a target stops at
    ``max_repeats`` times its source's size and the excess goes to the others
    by weight, until none is above. With sources ordered by limit over
    weight, the common level is the greatest of the levels that remain after
    the first 0, 1, 2, ... sources are full, so one running sum finds it.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level",
                    (F.sum("source_size").over(everything) * F.lit(float(total_share))
                     - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .select("source", "source_size",
                F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))
    )


def plan_copies(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (3, 1, 2),
                total_share: float = 1.5, max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Each document (as struct ``row``) with its ``size``, its source's
    ``source_size`` and ``target``, and the ``copies`` the mix takes of it."""
    sized = docs.select(F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"))
    # The stored table has a known size, so the join sends it to every task
    # only where it is small, and splits a hot source otherwise.
    targets = store_and_reload(spark, source_targets(sized, weights, total_share, max_repeats),
                               scratch_path(spark, "mix-targets")).withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) / F.lit(float(2 ** 53)))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
        .select("row", "size", "source_size", "target", "copies")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate says."""
    planned = plan_copies(spark, docs, **settings).where("copies > 0")
    return planned.select("row", F.explode(F.expr("array_repeat(true, int(copies))"))).select("row.*")


def mixed_words_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return plan_copies(spark, docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
