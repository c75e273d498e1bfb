"""A uniform shuffle into shards of exact sizes.

How many rows each input partition sends to each shard follows the
multivariate hypergeometric distribution, the one that a shuffle of all rows
at once would give. Each task draws its own row of that matrix, by halving the
range of partitions until only its own is left, with a seed per range: all
tasks agree without meeting. A task permutes its rows, deals them out by its
counts, the rows are exchanged, and permuted again where they arrive.

Large shards are dealt out in blocks of bounded rows and bytes, so that no task
holds a whole shard; a block's rows are exact, so every row's place in the shard
is known at once. An empty table gives an empty result; repeated rows are rows
like any other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's number in these
_ROWS_AT_ONCE = 500_000_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good.

    Inverts the distribution function over twelve standard deviations around
    the mean, beyond which less than 1e-30 of the mass lies; numbers of rows
    are not limited.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mean = draws * (good / total)
    spread = 12 * math.sqrt(mean * (bad / total) * ((total - draws) / max(total - 1, 1))) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((draws - k) / (bad - draws + k + 1))
    log_mass = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def split_draws(rng: np.random.Generator, sizes: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows fall into each block of ``sizes`` rows.

    Numpy draws for all blocks at once, but for less than a billion rows; beyond
    that, runs of neighbouring blocks (each of at most half a billion rows) share
    the draws first.
    """
    out, rest = np.zeros_like(sizes), int(sizes.sum())
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // _ROWS_AT_ONCE, prepend=-1))
    for first, end in zip(firsts.tolist(), [*firsts[1:].tolist(), len(sizes)]):
        run = int(sizes[first:end].sum())
        taken = draw_hypergeometric(rng, run, rest - run, draws)
        out[first:end] = rng.multivariate_hypergeometric(sizes[first:end], taken, method="marginals")
        rest, draws = rest - run, draws - taken
    return out


def deal_counts(partition: int, first_rows: np.ndarray, block_sizes: np.ndarray, seed: int) -> np.ndarray:
    """How many rows ``partition`` sends to each block. ``first_rows`` has the
    number of rows before each partition, and all rows at the end."""
    low, high, left = 0, len(first_rows) - 1, block_sizes.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        first = split_draws(rng, left, int(first_rows[middle] - first_rows[low]))
        if partition < middle:
            high, left = middle, first
        else:
            low, left = middle, left - first
    return left


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, shards: int, seed: int = 11,
                        block_rows: int = 500_000, block_bytes: int = 512 << 20) -> DataFrame:
    """Rows (struct ``row``, ``shard``, ``slot``): shard sizes differ by one row
    at most, slots count from 0 without gaps.

    A task permutes one block: at most ``block_rows`` rows, and on average at most
    ``block_bytes`` of text and binary data."""
    # Written once: every later step sees the same rows in the same partitions.
    path = scratch_path(spark, "dealt-rows")
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")).write.option(
        "compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    texts = [f.name for f in docs.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    row_bytes = sum((F.coalesce(F.octet_length(F.col("row").getField(name)), F.lit(0)) for name in texts), F.lit(0))
    # One row per input partition reaches the driver.
    parts = stored.groupBy(F.shiftright("id", _ROW_BITS)).agg(F.count("*"), F.sum(row_bytes.cast("long"))).collect()
    counts = {p: n for p, n, _ in parts}
    numbers = sorted(counts)
    first_rows = np.concatenate([[0], np.cumsum([counts[p] for p in numbers], dtype=np.int64)]).astype(np.int64)
    total = int(first_rows[-1])
    small, larger = divmod(total, shards)
    blocks = max(1, math.ceil((small + 1) / block_rows), math.ceil(sum(size for *_, size in parts) / shards / block_bytes))
    sizes = np.array([small + (s < larger) for s in range(shards)], dtype=np.int64)
    block_sizes = np.concatenate([[n // blocks + (b < n % blocks) for b in range(blocks)] for n in sizes]).astype(np.int64)

    def deal(partition: int) -> np.ndarray:
        counts_here = deal_counts(partition, first_rows, block_sizes, seed)
        rng = np.random.default_rng([seed, partition])
        return rng.permutation(np.repeat(np.arange(len(block_sizes), dtype=np.int32), counts_here))

    latest: dict[int, np.ndarray] = {}  # a task reads a partition's rows together

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        values = ids.to_numpy()
        partitions, out = values >> _ROW_BITS, np.empty(len(values), dtype=np.int32)
        for number in np.unique(partitions):
            here = partitions == number
            if number not in latest:
                latest.clear()
                latest[number] = deal(numbers.index(number))
            out[here] = latest[number][values[here] & ((1 << _ROW_BITS) - 1)]
        return pd.Series(out)

    shard = F.floor(F.col("block") / blocks).cast("int")
    number = F.col("block") % blocks
    shard_rows = F.lit(small) + (shard < larger).cast("long")
    share, extra = F.floor(shard_rows / blocks), shard_rows % blocks
    order = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), F.col("id")), "id")
    return (
        stored.withColumn("block", block_of("id"))
        .withColumn("place", F.row_number().over(order) - 1)
        .select("row", shard.alias("shard"),
                (number * share + F.least(number, extra) + F.col("place")).cast("long").alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(spark, docs, 40).select(
        "row.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
