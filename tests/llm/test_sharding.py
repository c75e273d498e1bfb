import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents
from wayfare.llm.sharding import deal_counts, draw_hypergeometric, sharded_documents, shuffle_into_shards, split_draws


def test_exact_sizes_and_slots(spark):
    texts = [None, "", "same", "same"] + [f"text {i}" for i in range(1003)]
    docs = documents(spark, texts, extra="shard").repartition(7)
    rows = shuffle_into_shards(spark, docs, 6, block_rows=50).collect()
    assert sorted(r["row"]["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(6)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def test_fewer_rows_than_shards_and_none(spark):
    assert len({r["shard"] for r in shuffle_into_shards(spark, documents(spark, ["a", "b"]), 5).collect()}) == 2
    assert shuffle_into_shards(spark, documents(spark, ["a"]).limit(0), 5).count() == 0


def test_counts_add_up_and_follow_the_distribution():
    first_rows, blocks = np.array([0, 30, 30, 90, 200]), np.array([50, 50, 99, 1])
    for seed in range(20):
        matrix = np.array([deal_counts(p, first_rows, blocks, seed) for p in range(4)])
        assert (matrix.sum(axis=1) == np.diff(first_rows)).all() and (matrix.sum(axis=0) == blocks).all()
    ours = [draw_hypergeometric(np.random.default_rng(s), 40, 60, 25) for s in range(4000)]
    theirs = np.random.default_rng(1).hypergeometric(40, 60, 25, 4000)
    assert abs(np.mean(ours) - np.mean(theirs)) < 0.2 and abs(np.std(ours) - np.std(theirs)) < 0.15
    big = draw_hypergeometric(np.random.default_rng(0), 10 ** 12, 10 ** 12, 10 ** 11)
    assert abs(big - 5 * 10 ** 10) < 10 ** 7


def test_long_texts_make_more_blocks(spark):
    docs = documents(spark, ["x" * 10_000] * 400 + [None])
    rows = shuffle_into_shards(spark, docs, 2, block_bytes=200_000).withColumn("task", F.spark_partition_id())
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these few rows into one task
    spark.conf.set(merging, "false")
    try:
        found = rows.select("shard", "slot", "task").collect()
    finally:
        spark.conf.set(merging, "true")
    assert max(Counter(r["task"] for r in found).values()) < 200  # fewer than a shard
    for shard, size in Counter(r["shard"] for r in found).items():
        assert size in (200, 201) and sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))


def test_draws_beyond_a_billion_rows():
    sizes = np.full(9000, 500_000)
    draws = [split_draws(np.random.default_rng(s), sizes, 450_000_000) for s in range(3)]
    for drawn in draws:
        assert drawn.sum() == 450_000_000 and abs(drawn - 50_000).max() < 1500
        assert abs(np.std(drawn) - np.sqrt(500_000 * 0.1 * 0.9)) < 10


def test_sizes_and_checksums(spark, tmp_path):
    texts = [None, "", "Grüße", "same", "same"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in sharded_documents(spark, str(tmp_path)).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
