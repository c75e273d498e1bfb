import base64
import gzip
import hashlib
import os
import re

from pyspark.sql import functions as F

from wayfare.llm.archives import read_archives, resolve_revisits, write_archives
from wayfare.session import scratch_path

SCHEMA = "capture_id long, url string, payload string, digest string"


def archived(spark, rows, **settings):
    folder = scratch_path(spark, "test-archives")
    captures = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    files = write_archives(spark, resolve_revisits(spark, captures, **settings), folder)
    return read_archives(files, folder).collect()


def test_round_trip(spark):
    page = "<p>Grüße\r\n\r\nWARC/1.1\r\n</p>"  # made up to look like a record's end
    rows = [(5, "http://a/ä b", page), (3, "http://b", page), (9, None, page), (4, "http://c", None), (7, "u\nv", ""),
            (8, "http://d", "x" * 300_000)]
    found = {r["capture_id"]: r for r in archived(spark, rows)}
    assert len(found) == len(rows)
    for capture_id, url, payload in rows:
        r, data = found[capture_id], (payload or "").encode()
        assert r["url"] == url and r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["payload"] is None or bytes(r["payload"]) == data
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 4: ("response", None), 7: ("revisit", 4),
        8: ("response", None)}


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "u", "same")] * 3 + [(None, "u", "same")] * 2 + [(None, None, "other")] * 2
    found = archived(spark, rows)
    assert sorted((r["capture_id"] or 0, r["record_type"]) for r in found) == [
        (0, "response"), (0, "revisit"), (0, "revisit"), (0, "revisit"), (1, "response"), (1, "revisit"), (1, "revisit")]


def test_small_payloads_are_kept(spark):
    found = archived(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], smallest_revisit=3)
    assert {r["capture_id"] for r in found if r["record_type"] == "revisit"} == {4}


def test_empty_table(spark):
    captures = spark.createDataFrame([], SCHEMA)
    folder = scratch_path(spark, "test-archives")
    assert read_archives(write_archives(spark, resolve_revisits(spark, captures), folder), folder).count() == 0


def test_records_have_ids_of_their_own(spark):
    rows = [(1, "u", "a"), (1, "v", "a"), (1, "u", "b"), (1, None, "a"), (1, "", "a"), (1, "u", "a")]
    folder = scratch_path(spark, "test-archives")
    captures = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    files = write_archives(spark, resolve_revisits(spark, captures), folder)
    path = folder.removeprefix("file:")
    text = b"".join(gzip.open(os.path.join(path, r["file"])).read() for r in files.collect()).decode()
    names = re.findall("WARC-Record-ID: (.*)\r", text)
    assert len(names) == len(set(names)) == len(rows)
    assert set(re.findall("WARC-Refers-To: (.*)\r", text)) < set(names)


def test_rows_of_a_frequent_payload_are_split(spark):
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb", "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in low}
    captures = spark.range(0, 40_000, 1, 8).selectExpr(
        "id capture_id", "'u' url", "if(id % 2 = 0, 'same', cast(id as string)) payload")
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        revisits = resolve_revisits(spark, captures).where("record_type = 'revisit'")
        tasks = [r["count"] for r in revisits.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(tasks) == 19_999 and max(tasks) < 10_000
