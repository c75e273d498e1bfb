"""Removing passages that occur more than once.

A window is a fixed number of consecutive words of one document. Every word of
a window whose words also occur in another place, of the same document or
another, is removed. The steps:

1. each window picks one short phrase inside it, the one with the smallest
   hash, so equal windows pick equal phrases. Phrases picked in one place only
   cannot belong to a repeated window;
2. the stretches around the other phrases are brought together by phrase;
   passages of windows found twice there are confirmed and compiled into
   Aho-Corasick automata, in shards of bounded size, with one letter per word;
3. the stretches stream through their shard's automaton, which reports every
   occurrence;
4. each document is written anew without the words covered.

Words are runs without spaces and the controls 9 to 13, unchanged; a null text
has none. Repeated rows are places of their own, so they remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import WordSlice, mix, sequence_hashes, word_slices
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

PHRASE_WORDS = 8
_SHARD_WORDS = 400_000
_LETTERS = 0x10FFFF - 0x800  # what Unicode has beside the surrogates and 0
_PICK = "struct<phrase:long,first:int,last:int,times:int>"


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place, where the smallest of the next ``reach`` values lies
    (the first of equal ones)."""
    best = np.arange(len(values))
    done = 1
    while done < reach:
        step = min(done, reach - done)
        later = best[step:]
        best = np.where(values[later] < values[best[:len(later)]], later, best[:len(later)])
        done += step
    return best


def picked_phrases(piece: WordSlice, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows of a row that pick equal phrases: row,
    phrase, first and last window, and at how many places it was picked."""
    phrases = sequence_hashes(piece.hashes, PHRASE_WORDS)
    places = smallest_in_reach(phrases, window - PHRASE_WORDS + 1) if len(piece.hashes) >= window else np.zeros(0, np.int64)
    rows = np.repeat(np.arange(piece.rows()), np.diff(piece.bounds))[:len(places)]
    inside = np.flatnonzero(np.arange(len(places)) + window <= piece.bounds[rows + 1])
    rows, places = rows[inside], places[inside]
    phrase = phrases[places]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (rows[1:] != rows[:-1])
    moved = np.ones(len(inside), dtype=np.int64)
    moved[1:] = new[1:] | (places[1:] != places[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts, len(inside))[1:] - 1
    row = rows[starts]
    times = np.add.reduceat(moved, starts) if len(starts) else moved
    return row, phrase[starts].view(np.int64), inside[starts] - piece.bounds[row], inside[ends] - piece.bounds[row], times


def store_documents(spark: SparkSession, docs: DataFrame, window: int) -> DataFrame:
    """Rows (row_id, doc_id, packed, picks): the text compressed, for it is
    moved twice, and the phrases its windows pick."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in batches:
            for piece in word_slices(batch.column(2)):
                row, phrase, first, last, times = picked_phrases(piece, window)
                taken = batch.slice(piece.first_row, piece.rows())
                picks = pa.StructArray.from_arrays(
                    [pa.array(phrase), *(pa.array(x.astype(np.int32)) for x in (first, last, times))], ["phrase", "first", "last", "times"])
                ends = np.searchsorted(row, np.arange(piece.rows() + 1)).astype(np.int32)
                packed = [packer.compress((t or "").encode()) for t in taken.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [taken.column(0), taken.column(1), pa.array(packed, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), picks)],
                    ["row_id", "doc_id", "packed", "picks"])

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return store_and_reload(spark, rows.mapInArrow(store, f"row_id long, doc_id long, packed binary, picks array<{_PICK}>"),
                            scratch_path(spark, "packed-documents"))


def stretches(stored: DataFrame, picks: DataFrame, window: int) -> DataFrame:
    """Rows (phrase, row_id, first, words): the words of each given run of
    windows, as 32-bit hashes. ``picks`` has rows (row_id, runs)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = pa.array([unpacker.decompress(p) for p in batch.column(1).to_pylist()], pa.binary()).cast(pa.string())
                row_ids, runs = batch.column(0).to_pylist(), batch.column(2)
                bounds, flat = runs.offsets.to_numpy(), runs.values
                phrase, first, last = (flat.field(i).to_numpy() for i in range(3))
                for piece in word_slices(texts):
                    words = (piece.hashes >> np.uint64(32)).astype("<u4")
                    out = []
                    for r in range(piece.rows()):
                        at = piece.first_row + r
                        own = words[piece.bounds[r]:piece.bounds[r + 1]]
                        out += [(phrase[i], row_ids[at], first[i], own[first[i]:last[i] + window].tobytes())
                                for i in range(bounds[at], bounds[at + 1])]
                    if out:
                        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["phrase", "row_id", "first", "words"])

    return stored.select("row_id", "packed").join(picks, "row_id").mapInArrow(cut, "phrase long, row_id long, first int, words binary")


def _as_letters(words: np.ndarray, letters: int = _LETTERS) -> tuple[str, int]:
    """Different words as different letters, leaving out the surrogates' range,
    and the letters of a word: two, a first and a second one, if there are more
    words than letters. Both kinds differ, so a find never starts inside a word."""
    numbers = np.unique(words, return_inverse=True)[1].astype("<u4")
    width = 1
    if len(numbers) and numbers.max() >= letters:
        half, width = letters // 2, 2
        numbers = np.stack([numbers // half, half + numbers % half], axis=1).ravel()
    numbers += 1
    return np.where(numbers < 0xD800, numbers, numbers + 0x800).astype("<u4").tobytes().decode("utf-32-le"), width


def repeated_spans(words: list[np.ndarray], window: int, letters: int = _LETTERS) -> list[list[tuple[int, int]]]:
    """First and last words, in each stretch, of what repeated windows cover.

    Windows found more than once among all ``words`` are confirmed; where
    several follow each other they make one longer phrase, and the phrases are
    looked for in every different stretch.
    """
    import ahocorasick

    text, lengths = np.concatenate(words), np.array([len(w) for w in words])
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    hashes = sequence_hashes(mix(text.astype(np.uint64)), window)
    stretch = np.repeat(np.arange(len(words)), lengths)[:len(hashes)]
    inside = np.flatnonzero(np.arange(len(hashes)) + window <= bounds[stretch + 1])
    _, which, counts = np.unique(hashes[inside], return_inverse=True, return_counts=True)
    confirmed = inside[counts[which] > 1]
    if not len(confirmed):
        return [[]] * len(words)
    cuts = np.flatnonzero((np.diff(confirmed) > 1) | (np.diff(stretch[confirmed]) > 0))
    begins, ends = confirmed[np.append(0, cuts + 1)], confirmed[np.append(cuts, len(confirmed) - 1)] + window
    coded, width = _as_letters(text, letters)
    automaton = ahocorasick.Automaton()
    for phrase in {coded[a * width:b * width] for a, b in zip(begins.tolist(), ends.tolist())}:
        automaton.add_word(phrase, len(phrase) // width)
    automaton.make_automaton()
    known: dict[str, list[tuple[int, int]]] = {}
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = coded[a * width:b * width]
        if own not in known:
            known[own] = _merged((end // width - length + 1, end // width) for end, length in automaton.iter(own))
        out.append(known[own])
    return out


def _merged(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans, given by their ends in order, without those that others hold."""
    out: list[tuple[int, int]] = []
    for first, last in spans:
        while out and first <= out[-1][0]:
            out.pop()
        if not out or last > out[-1][1]:
            out.append((first, last))
    return out


def locate(found: DataFrame, window: int) -> DataFrame:
    """Rows (row_id, first, last): words covered by repeated windows."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        spans = repeated_spans([np.frombuffer(w, "<u4") for w in rows["words"]], window)
        out = [(row_id, first + a, first + b) for row_id, first, own in zip(rows["row_id"].tolist(), rows["first"].tolist(), spans)
               for a, b in own]
        return pd.DataFrame(out, columns=["row_id", "first", "last"]).astype("int64")

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            held.append(frame)
            size += int(frame["words"].str.len().sum()) // 4
            if size < _SHARD_WORDS:
                continue
            together = pd.concat(held)
            # The last phrase may go on in the next frame.
            whole = (together["phrase"] != together["phrase"].iloc[-1]).to_numpy()
            if whole.any():
                yield shard(together[whole])
            held = [together[~whole]]
            size = int(held[0]["words"].str.len().sum()) // 4
        if held:
            yield shard(pd.concat(held))

    return found.repartition("phrase").sortWithinPartitions("phrase").mapInPandas(walk, "row_id long, first long, last long")


def without_repeats(spark: SparkSession, docs: DataFrame, window: int = 35) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept): ``kept`` holds the words left,
    joined by single spaces."""
    stored = store_documents(spark, docs, window)
    picks = stored.select("row_id", F.explode("picks").alias("pick")).select("row_id", "pick.*")
    often = store_and_reload(spark, picks.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase"),
                             scratch_path(spark, "recurring-phrases"))
    runs = picks.join(often, "phrase").groupBy("row_id").agg(F.collect_list(F.struct("phrase", "first", "last")).alias("runs"))
    covered = store_and_reload(spark, locate(stretches(stored, runs, window), window), scratch_path(spark, "covered-words"))
    spans = covered.groupBy("row_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                totals, removed, texts = [], [], []
                for packed, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    words = unpacker.decompress(packed).split()
                    totals.append(len(words))
                    if own:
                        keep = np.ones(len(words), dtype=bool)
                        for span in own:
                            keep[span["first"]:span["last"] + 1] = False
                        words = [words[i] for i in np.flatnonzero(keep).tolist()]
                    removed.append(totals[-1] - len(words))
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return (stored.select("row_id", "doc_id", "packed").join(spans, "row_id", "left").select("doc_id", "packed", "spans")
            .mapInArrow(rewrite, "doc_id long, n_words long, n_removed long, kept string"))


def rewritten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words
    that occur elsewhere."""
    return without_repeats(spark, spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
