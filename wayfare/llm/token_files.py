"""Token ids in files of length-delimited binary records.

Each document is one record::

    length      8 bytes, little-endian: bytes of data
    checksum    4 bytes: masked CRC-32 of the length field
    data        the token ids, 2 or 4 bytes each, little-endian
    checksum    4 bytes: masked CRC-32 of data

Records follow the order of document ids, over files and within them. An
offset index, a table beside the files, says where each record begins, so
that training can read documents in any order.

A null text is an empty one: its record holds the end id only. Null document
ids come first; documents with equal ids are ordered by a hash of their text.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.files import new_file, open_file
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

INDEX_SCHEMA = ("part int, record int, doc_id long, file string, offset long, n_tokens long, "
                "tokens_before long, id_bytes int")

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
# Pieces that a byte-level tokenizer never merges across: a word with the
# space before it, or what stands between words. Spaces and apostrophes stay
# with what follows, for they can belong to it.
_PIECES = re.compile(rf" ?[{_LETTERS}]+|[^{_LETTERS}]*?[^{_LETTERS}\s'](?= ?[{_LETTERS}])|[^{_LETTERS}]+[{_LETTERS}]*")
_OTHER_LETTERS = re.compile(r"[^\x00-\xff‐-‧]")
_PIECES_KEPT = 1_000_000
_WORDS_AT_ONCE = 500


class PieceEncoder:
    """Encodes texts with a tokenizer, remembering pieces met before.

    Words recur, so most of a text is looked up. Texts that the piece pattern
    could cut wrongly go to the tokenizer whole: those with letters beyond
    Latin-1, and those with the string of an added token.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # A byte-level token has one character for each of its bytes.
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.id_type).tobytes() for e in encoded]

    def _pieces(self, text: str) -> list[str]:
        if _OTHER_LETTERS.search(text) or any(string in text for string in self.added):
            return [text]
        return _PIECES.findall(text)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that begin with a space, encoded as one text: the
        tokenizer splits it at the same spaces, and the bytes of its tokens say
        where. Nothing if they don't."""
        [encoded] = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype=self.id_type)
        ends, wanted = np.cumsum(self.token_bytes[ids]), np.cumsum([len(word.encode()) for word in words])
        last = np.minimum(np.searchsorted(ends, wanted), len(ids) - 1)
        if not np.array_equal(ends[last], wanted):
            return {}
        data, cuts = ids.tobytes(), ((last + 1) * ids.itemsize).tolist()
        return dict(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of pieces not met before."""
        words = [piece for piece in pieces if piece[0] == " " and piece[1:].isalpha()]
        out: dict[str, bytes] = {}
        for first in range(0, len(words), _WORDS_AT_ONCE):
            out |= self._encode_words(words[first:first + _WORDS_AT_ONCE])
        others = list(pieces.difference(out))
        return out | dict(zip(others, self._encode(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        pieces = [self._pieces(text) for text in texts]
        ids = [list(map(self.known.get, own)) for own in pieces]
        gaps = [(i, at) for i, own in enumerate(ids) for at in _places_of_none(own)]
        new = self._encode_pieces({pieces[i][at] for i, at in gaps})
        for i, at in gaps:
            ids[i][at] = new[pieces[i][at]]
        if len(self.known) < _PIECES_KEPT:  # frequent pieces are met early
            self.known.update(new)
        return [b"".join(own) for own in ids]


def _places_of_none(values: list) -> Iterator[int]:
    at = -1
    for _ in range(values.count(None)):
        at = values.index(None, at + 1)
        yield at


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return PieceEncoder(tokenizer_path)


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that itself
    holds checksums stay meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame_record(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def read_record(stream, offset: int) -> bytes:
    """The data of the record at ``offset``, checked."""
    stream.seek(offset)
    head = stream.read(12)
    if struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError(f"damaged length at {offset}")
    size = struct.unpack("<Q", head[:8])[0]
    data, check = stream.read(size), stream.read(4)
    if struct.unpack("<I", check)[0] != masked_crc(data):
        raise ValueError(f"damaged data at {offset}")
    return data


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int, batch_texts: int = 500) -> DataFrame:
    """Encode rows (doc_id, text), append ``end_id`` to each, write them to
    ``folder`` and return the offset index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=encoder.id_type).tobytes()
        out, name, offset, before, record = None, "", 0, 0, 0
        for whole in batches:
            for start in range(0, whole.num_rows, batch_texts):
                batch = whole.slice(start, batch_texts)
                if out is None:
                    out, name = new_file(folder, ".tokens")
                rows = []
                for doc_id, data in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    framed = frame_record(data + end)
                    n = len(data) // encoder.id_type.itemsize + 1
                    rows.append((part, record, doc_id, name, offset, n, before, encoder.id_type.itemsize))
                    out.write(framed)
                    offset, before, record = offset + len(framed), before + n, record + 1
                types = [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
                names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if out is not None:
            out.close()

    text = F.coalesce("text", F.lit(""))
    ordered = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return store_and_reload(spark, ordered.select("doc_id", "text").mapInArrow(write, INDEX_SCHEMA), f"{folder}/index")


def with_token_starts(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all documents before, over all files. Only
    one row per file is summed in one task."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.expr("sum(tokens) over (order by part rows between unbounded preceding and 1 preceding)")
    starts = store_and_reload(spark, totals.select("part", F.coalesce(before, F.lit(0)).alias("part_start")),
                              scratch_path(spark, "file-starts"))
    return index.join(starts, "part").withColumn("start", F.col("part_start") + F.col("tokens_before")).drop("part_start")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The token ids of each indexed document: the index's columns and
    ``ids``, little-endian 32-bit integers as binary."""
    columns = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, current = None, None
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = []
                for name, offset, width in zip(*(batch.column(columns.index(c)).to_pylist() for c in ("file", "offset", "id_bytes"))):
                    if name != current:
                        stream, current = open_file(folder, name), name
                    ids.append(np.frombuffer(read_record(stream, offset), f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*columns, "ids"])

    schema = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    # Ranges keep a file's records together and still split a long file.
    by_file = index.repartitionByRange("part", "record").sortWithinPartitions("part", "record")
    return by_file.mapInArrow(read, f"{schema}, ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files in document order and digest the ids
    read back. The tokenizer defaults to the byte-level one in the folder
    that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_file_digest(spark, docs, tokenizer_path)


def token_file_digest(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: the token it starts at, its tokens, their checksum, and
    where its record lies."""
    folder = scratch_path(spark, "token-files")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = with_token_starts(spark, write_token_files(spark, docs, folder, path, end_id=2))
    return read_token_files(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "offset")
