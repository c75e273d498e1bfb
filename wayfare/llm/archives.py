"""Web archives in which each payload is stored once.

Captures are compared by the SHA-1 digest of their payloads. Per digest, the
capture with the smallest id is the original and keeps the payload. The
headers of the others are joined to it. The original is written as a response,
the others as revisit records that refer to it. All records get fresh headers
and an id of their own, in separate gzip members, so a reader can start at any
of them.

A null payload is an empty one. Null ids come last; among captures that share
the smallest id the smallest url decides, and of wholly repeated rows one is
the original. A null url gives a record without a target address.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.files import new_file, open_file
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("capture_id long, url string, record_type string, payload binary, "
                 "payload_bytes long, payload_digest string, refers_to long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 hex digits make 4 characters."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(spark: SparkSession, captures: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Rows (capture_id, url, payload) as responses and revisits.

    Payloads of fewer than ``smallest_revisit`` bytes are all responses. The
    result keeps the payload of responses only and adds ``refers_to`` and
    ``refers_to_url``, the original's id and address, to revisits; ``copy``
    numbers wholly repeated rows.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    rank = F.struct(F.col("capture_id").isNull().alias("no_id"), "capture_id",
                    F.col("url").isNull().alias("no_url"), "url")
    rows = captures.select("capture_id", "url", payload.alias("payload")).select(
        "*", base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    is_shared = F.col("payload_bytes") >= smallest_revisit
    # Each task sends one copy of a payload at most, however many it has read.
    originals = store_and_reload(
        spark, rows.where(is_shared).groupBy("payload_digest", "payload_bytes")
        .agg(F.min(rank).alias("original"), F.first("payload").alias("payload")), scratch_path(spark, "originals"))
    # Only headers meet their original here, and nothing after the join needs a
    # digest's rows together, so those of a very frequent one can be split.
    headers = rows.groupBy("capture_id", "url", "payload_digest", "payload_bytes").agg(
        F.count("*").cast("int").alias("copies"), F.first(F.when(~is_shared, F.col("payload"))).alias("payload"))
    others = (
        headers.join(originals.select("payload_digest", "original"), "payload_digest", "left")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
        .where(~(rank.eqNullSafe(F.col("original")) & (F.col("copy") == 0)))
    )
    columns = ["payload", "payload_bytes", "payload_digest"]
    return originals.select(
        "original.capture_id", "original.url", F.lit(0).alias("copy"), F.lit("response").alias("record_type"), *columns,
        F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast("string").alias("refers_to_url"),
    ).union(others.select(
        "capture_id", "url", "copy", F.when(F.col("original").isNull(), "response").otherwise("revisit"), *columns,
        "original.capture_id", "original.url"))


def _record_name(capture_id: object, url: str | None, digest: str, copy: int) -> str:
    """A record's own id: captures may share their number, not all of these."""
    rest = hashlib.sha1(f"{digest} {'' if url is None else 'at ' + url}".encode()).hexdigest()
    return f"<urn:capture:{'' if pd.isna(capture_id) else int(capture_id)}:{rest}:{copy}>"


def _address(url: str) -> str:
    return quote(url, safe=":/?#[]@!$&()*+,;=~")


def _record(row: tuple, written_at: str) -> bytes:
    capture_id, url, copy, kind, payload, payload_bytes, digest, refers_to, refers_to_url = row
    # A revisit repeats the original's HTTP header, which states the payload's length.
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_name(capture_id, url, digest, copy)}",
            f"WARC-Date: {written_at}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_address(url)}")
    if kind == "revisit":
        head += [f"WARC-Profile: {REVISIT_PROFILE}",
                 f"WARC-Refers-To: {_record_name(refers_to, refers_to_url, digest, 0)}"]
        if refers_to_url is not None:
            head.append(f"WARC-Refers-To-Target-URI: {_address(refers_to_url)}")
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Write resolved records to ``folder``, one archive per task; returns
    the list of files with their number of records."""
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, count = None, "", 0
        for frame in frames:
            for row in frame.itertuples(index=False, name=None):
                if out is None:
                    out, name = new_file(folder, ".warc.gz")
                out.write(gzip.compress(_record(row, written_at), 6))
                count += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "records": [count]})

    return store_and_reload(spark, records.mapInPandas(write, "file string, records long"), f"{folder}/files")


def _headers(stream: BinaryIO) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        key, _, value = line.decode().partition(": ")
        found[key.lower()] = value
    return found


def _capture_of(name: str | None) -> int | None:
    number = name.split(":")[2] if name else ""
    return int(number) if number else None


def _records(stream: BinaryIO) -> Iterator[tuple]:
    while stream.readline():  # the version line
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        is_response = head["warc-type"] == "response"
        if is_response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        url = head.get("warc-target-uri")
        yield (_capture_of(head["warc-record-id"]), None if url is None else unquote(url), head["warc-type"],
               payload if is_response else None, size, digest, _capture_of(head.get("warc-refers-to")))


def read_archives(files: DataFrame, folder: str, batch_records: int = 256) -> DataFrame:
    """The records of the listed archives, checked against their digests."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"capture_id": "Int64", "refers_to": "Int64"})

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for listed in frames:
            for name in listed["file"]:
                rows: list[tuple] = []
                with open_file(folder, name) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for record in _records(stream):
                        rows.append(record)
                        if len(rows) == batch_records:
                            yield frame(rows)
                            rows = []
                if rows:
                    yield frame(rows)

    return files.select("file").repartition(max(1, files.count())).mapInPandas(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, each payload once, and list the records read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    captures = pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"))
    folder = scratch_path(spark, "archives")
    files = write_archives(spark, resolve_revisits(spark, captures), folder)
    return read_archives(files, folder).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
