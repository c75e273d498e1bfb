"""Near duplicates by Jaccard similarity of word n-grams.

Documents are sets of hashed word n-grams. In each run a set picks one of its
n-grams at random, by the smallest value of a hash function of that run, so
that two sets pick the same one with a probability equal to their similarity.
Sets with the same pick form a bucket; a large bucket is split again by a
second and a third pick. Small buckets are compared pair by pair, what is
still large after the last split is compared in square blocks, and runs are
repeated until a pair at the threshold is met with the wanted probability.

Equal sets are compared once, as one class with a number of copies. Pairs are
never listed: each bucket reports how many links its sets have, leaving out
pairs that an earlier bucket holds too, and which sets hang together.

Words are runs without white space, unchanged. A text of fewer words than n is
one n-gram of all its words. Texts without words are similar to nothing, and
each is a group of its own. Rows that repeat an id are rows of their own; a
group is named by its smallest document id, so by none if all ids are null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.files import remove_folder
from wayfare.llm.words import mix, sequence_hashes, word_slices
from wayfare.operators.graph import connected_components
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

LEVELS = 3
MOST_SENT = 2_000_000


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability
    ``recall``, even if each of its buckets was split to the last level."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** LEVELS))


def ngram_sets(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row, and where each row's begin."""
    lengths = np.diff(bounds)
    runs = sequence_hashes(hashes, n)
    rows = np.repeat(np.arange(len(lengths)), lengths)[:len(runs)]
    inside = np.arange(len(runs)) + n <= bounds[rows + 1]
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    whole = [sequence_hashes(hashes[bounds[r]:bounds[r + 1]], int(lengths[r]))[0] for r in short]
    rows, values = np.concatenate([rows[inside], short]), np.concatenate([runs[inside], np.array(whole, np.uint64)])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    rows, values = rows[new], values[new]
    return values, np.searchsorted(rows, np.arange(len(lengths) + 1))


def store_sets(spark: SparkSession, docs: DataFrame, n: int, runs: int, path: str) -> DataFrame:
    """Rows (row_id, doc_id, content, size, grams, paths): ``content`` tells
    sets apart, ``grams`` are 32-bit forms of the n-grams, ``paths`` the picks
    of each run, level by level."""
    factors = [mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(level + 1)) | np.uint64(1) for level in range(LEVELS)]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in word_slices(batch.column(2)):
                values, starts = ngram_sets(piece.hashes, piece.bounds, n)
                full = np.flatnonzero(np.diff(starts))
                first = starts[full]
                paths = np.zeros((len(full), runs, LEVELS), dtype=np.uint64)
                content = np.zeros((len(full), 2), dtype=np.uint64)
                with np.errstate(over="ignore"):
                    if len(full):
                        content[:, 0] = np.add.reduceat(values, first)
                        content[:, 1] = np.add.reduceat(mix(values), first)
                        for run in range(runs):
                            path = np.full(len(full), run, dtype=np.uint64)
                            for level in range(LEVELS):
                                path = mix(path * np.uint64(31) + np.minimum.reduceat(values * factors[level][run], first))
                                paths[:, run, level] = path
                grams = (values >> np.uint64(32)).astype("<u4")
                by_row = dict(zip(full.tolist(), range(len(full))))
                rows = range(piece.rows())
                here = [by_row.get(r) for r in rows]
                taken = batch.slice(piece.first_row, piece.rows())
                flat = pa.array(paths.reshape(-1).view(np.int64))
                ends = np.cumsum([0] + [0 if i is None else runs * LEVELS for i in here]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    taken.column(0), taken.column(1),
                    pa.array([None if i is None else content[i].tobytes() for i in here], pa.binary()),
                    pa.array(np.diff(starts).astype(np.int32)),
                    pa.array([grams[starts[r]:starts[r + 1]].tobytes() for r in rows], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), flat)],
                    ["row_id", "doc_id", "content", "size", "grams", "paths"])

    (docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(make, "row_id long, doc_id long, content binary, size int, grams binary, paths array<long>")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def sent_if_small(table: DataFrame, numbers: int) -> DataFrame:
    """``table``, to be sent to every task if it holds at most ``MOST_SENT``
    numbers (about 100 MB there), so that what it is joined to stays in place;
    a larger table is joined by shuffling both."""
    return F.broadcast(table) if numbers <= MOST_SENT else table


def split_into_buckets(spark: SparkSession, classes: DataFrame, small: int) -> DataFrame:
    """Rows (bucket, set_id, members): sets that share picks, at the first
    level where they are at most ``small``, or at the last level. Buckets of
    the same members are kept once."""
    steps = F.transform(F.sequence(F.lit(0), F.size("paths") - 1, F.lit(LEVELS)), lambda at: F.slice("paths", at + 1, LEVELS))
    rest = classes.select("set_id", F.explode(steps).alias("path"))
    found = []
    for level in range(LEVELS):
        rest = rest.withColumn("bucket", F.col("path")[level])
        # Stored, so that a very large bucket is split when its rows are joined.
        sizes = store_and_reload(spark, rest.groupBy("bucket").agg(
            F.count("*").alias("members"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("mark"),
        ).where("members > 1"), scratch_path(spark, "bucket-sizes"))
        done = sizes if level == LEVELS - 1 else sizes.where(F.col("members") <= small)
        first = store_and_reload(spark, done.groupBy("mark", "members").agg(F.min("bucket").alias("bucket")).drop("mark"),
                                 scratch_path(spark, "buckets"))
        found.append(rest.join(sent_if_small(first, 2 * first.count()), "bucket").select("bucket", "set_id", "members"))
        if level < LEVELS - 1:
            large = sizes.where(F.col("members") > small).select("bucket")
            rest = rest.join(sent_if_small(large, large.count()), "bucket", "left_semi")
            rest = store_and_reload(spark, rest.select("set_id", "path"), scratch_path(spark, "large-buckets"))
    return store_and_reload(spark, found[0].union(found[1]).union(found[2]), scratch_path(spark, "bucket-members"))


def similar_pairs(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of ``left`` x ``right`` are at least ``threshold`` similar."""
    sizes = np.array([len(g) for g in grams])
    values, columns, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    rows, shared = np.repeat(np.arange(len(grams)), sizes), counts[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = int(columns.max(initial=-1)) + 1
    width = min(total, max(64, (1 << 22) // len(grams)))  # columns of the incidence matrix at a time
    for first in range(0, total, width or 1):
        a, b = np.searchsorted(columns, [first, first + width])
        matrix = np.zeros((len(grams), width), dtype=np.float32)
        matrix[rows[a:b], columns[a:b] - first] = 1
        common += matrix[left] @ matrix[right].T
    return common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-4


def compare_bucket(rows: pd.DataFrame, bucket: int, i: int, j: int, threshold: float) -> pd.DataFrame:
    """Links of the sets in a bucket's blocks ``i`` and ``j``, each pair once
    over all buckets, and the smallest set each one hangs together with here."""
    ids, copies, blocks = (rows[c].to_numpy() for c in ("set_id", "copies", "block"))
    left, right = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
    linked = similar_pairs([np.frombuffer(g, "<u4") for g in rows["grams"]], left, right, threshold)
    linked &= ids[left][:, None] != ids[right][None, :]
    group = ids.copy()
    while linked.any():
        lowest = group.copy()
        far = np.iinfo(np.int64).max
        np.minimum.at(lowest, left, np.where(linked, group[right][None, :], far).min(axis=1))
        np.minimum.at(lowest, right, np.where(linked, group[left][:, None], far).min(axis=0))
        if (lowest == group).all():
            break
        group = lowest
    counted = linked.copy()
    of = [set(b) for b in rows["buckets"]]
    for earlier in {b for own in of for b in own if b < bucket}:
        has = np.array([earlier in own for own in of])
        counted[np.ix_(has[left], has[right])] = False
    links = np.zeros(len(ids), dtype=np.int64)
    np.add.at(links, left, counted @ copies[right])
    if i != j:
        np.add.at(links, right, counted.T @ copies[left])
    return pd.DataFrame({"set_id": ids, "links": links, "group": group})


def compare_buckets(spark: SparkSession, members: DataFrame, copies: DataFrame, grams: DataFrame, threshold: float,
                    block_sets: int) -> DataFrame:
    """Rows (set_id, links, group) from every bucket, given rows (set_id,
    copies) and (set_id, grams)."""
    # Each set carries its buckets, so that a pair is counted in the first only.
    own = members.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("bucket", "members"))).alias("own"))
    own = store_and_reload(spark, own.join(copies, "set_id"), scratch_path(spark, "bucketed-sets"))
    sets = grams.join(sent_if_small(own, 2 * (own.count() + members.count())), "set_id")
    placed = sets.select("set_id", "copies", "grams", F.col("own.bucket").alias("buckets"), F.explode("own").alias("at"))
    blocks = F.ceil(F.col("at.members") / block_sets)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    keyed = placed.select(
        F.col("at.bucket").alias("bucket"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "set_id", "copies", "block", "buckets", "grams")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            together = pd.concat([*held, frame]) if held else frame
            keys = together[["bucket", "i", "j"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            edges = [0, *cuts.tolist()]
            out = [compare_bucket(together[a:b], *keys[a].tolist(), threshold) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]
            held = [together[edges[-1]:]]  # its bucket may go on in the next frame
            if out:
                yield pd.concat(out)
        for last in held:
            if len(last) > 1:
                yield compare_bucket(last, *last[["bucket", "i", "j"]].iloc[0].tolist(), threshold)

    return (keyed.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInPandas(compare, "set_id long, links long, group long"))


def similar_groups(spark: SparkSession, docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999,
                   small: int = 256, block_sets: int = 1024) -> DataFrame:
    """Rows (row_id, doc_id, class_id, n_links, n_copies) for every row of
    ``docs``: the smallest id of its group, how many other documents are
    similar to it, and how many of those have the same n-grams."""
    path = scratch_path(spark, "ngram-sets")
    stored = store_sets(spark, docs, n, runs_needed(threshold, recall), path)
    contents = store_and_reload(
        spark, stored.where("content is not null").groupBy("content").agg(
            F.min("row_id").alias("set_id"), F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")),
        scratch_path(spark, "set-contents"))
    sets = stored.withColumnRenamed("row_id", "set_id")
    different = sent_if_small(contents.select("set_id"), contents.count())
    members = split_into_buckets(spark, sets.select("set_id", "paths").join(different, "set_id"), small)
    compared = store_and_reload(spark, compare_buckets(
        spark, members, contents.select("set_id", "copies"), sets.select("set_id", "grams"), threshold, block_sets),
        scratch_path(spark, "compared"))
    edges = compared.where("group != set_id").select(F.col("set_id").alias("passenger_1"), F.col("group").alias("passenger_2"))
    groups = connected_components(edges).withColumnRenamed("node", "set_id")
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = contents.join(groups, "set_id", "left").join(links, "set_id", "left").select(
        "content", "first_doc", "copies", F.coalesce("component", "set_id").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    named = store_and_reload(spark, named, scratch_path(spark, "named-sets"))
    first = store_and_reload(spark, named.groupBy("component").agg(F.min("first_doc").alias("class_id")), scratch_path(spark, "group-names"))
    described = store_and_reload(spark, named.join(first, "component"), scratch_path(spark, "described-sets"))
    result = stored.select("row_id", "doc_id", "content").join(described, "content", "left").select(
        "row_id", "doc_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"), F.coalesce("component", "row_id").alias("group_row"))
    result = store_and_reload(spark, result, scratch_path(spark, "similar-groups"))
    remove_folder(path)  # the sets are as large as the texts
    return result


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and its number of links."""
    return similar_groups(spark, spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row_id", "group_row")
