"""Finding benchmark items in documents, copied or paraphrased.

Only the words that occur in the benchmark matter, so each document is read
once and reduced to those words and their places. From there:

1. overlapping passages become TF-IDF vectors over the benchmark's words;
2. a randomised singular value decomposition, summed over all passages of all
   documents, finds the directions in which passages vary most;
3. in those directions, passages close to an item by cosine are candidates.
   So are passages that hold an item's answer, or as many of its rarest words
   as any copy must: these miss no match, however often an item is copied and
   however many items there are;
4. a candidate is confirmed by the longest common subsequence of words, or by
   a shorter one together with the item's answer, its last words in a row.

The benchmark is the stated query set: it is taken ``items_at_once`` items at
a time, and only that many are held by each task. Case and ASCII punctuation
are ignored. Null and empty texts, and those without
words, match nothing, whether of documents or items. Rows
that repeat a document id are reported once per item, with the best match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.files import remove_folder
from wayfare.llm.words import mix, sequence_hashes, word_slices
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

TERMS_SCHEMA = "doc_id long, places binary, terms binary"
MATCH_SCHEMA = "doc_id long, item_id long, matched double, has_answer boolean, first_word int"
WINDOW, STRIDE = 64, 32  # words of a passage, and from one passage to the next
_HITS_AT_ONCE = 1 << 17
_ENTRIES_AT_ONCE = 1 << 15  # multiplied with a matrix at a time, whatever the length of a text
_COSINES_AT_ONCE = 1 << 22
_ITEMS_COUNTED_AT_ONCE = 128


@dataclass
class Items:
    """Benchmark items as sequences of term numbers; ``vocabulary`` holds the
    terms' hashes in order."""

    item_ids: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray

    @staticmethod
    def of(item_ids: list[int], texts: list[str]) -> Items:
        hashes: list[np.ndarray] = []
        for piece in word_slices(pa.array(texts, pa.string()), plain=True):
            hashes += [piece.hashes[a:b] for a, b in zip(piece.bounds[:-1], piece.bounds[1:])]
        # An item of nothing but punctuation has no words to look for.
        item_ids = [item for item, own in zip(item_ids, hashes) if len(own)]
        hashes = [own for own in hashes if len(own)]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        return Items(item_ids, [np.searchsorted(vocabulary, h) for h in hashes], vocabulary)


def find_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The vocabulary's words in each document and their places, for documents
    that have any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most words are ruled out by a table of the hashes' first 20 bits.
        possible = np.zeros(1 << 20, dtype=bool)
        possible[(vocabulary >> np.uint64(44)).astype(np.int64)] = True
        for batch in batches:
            for piece in word_slices(batch.column(1), plain=True):
                at = np.flatnonzero(possible[(piece.hashes >> np.uint64(44)).astype(np.int64)])
                terms = np.minimum(np.searchsorted(vocabulary, piece.hashes[at]), len(vocabulary) - 1)
                sure = vocabulary[terms] == piece.hashes[at]
                at, terms = at[sure], terms[sure].astype("<i4")
                cuts = np.searchsorted(at, piece.bounds)
                rows = np.flatnonzero(np.diff(cuts))
                places = [(at[cuts[r]:cuts[r + 1]] - piece.bounds[r]).astype("<i4").tobytes() for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + piece.first_row)), pa.array(places, pa.binary()),
                     pa.array([terms[cuts[r]:cuts[r + 1]].tobytes() for r in rows], pa.binary())], ["doc_id", "places", "terms"])

    return docs.select("doc_id", "text").mapInArrow(find, TERMS_SCHEMA)


@dataclass
class Passages:
    """Sparse TF-IDF rows of unit length: entries from ``starts[i]`` on belong
    to passage ``number[i]`` of row ``row[i]``."""

    row: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def blocks(self) -> Iterator[tuple[int, int, int, int]]:
        """First and last passage of each block, then its first and last entry."""
        firsts = np.flatnonzero(np.diff(self.starts // _ENTRIES_AT_ONCE, prepend=-1)).tolist()
        entries = self.starts[firsts].tolist()
        yield from zip(firsts, [*firsts[1:], len(self.starts)], entries, [*entries[1:], len(self.terms)])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.concatenate([
            np.add.reduceat(self.values[first:last, None] * matrix[self.terms[first:last]], self.starts[a:b] - first, axis=0)
            for a, b, first, last in self.blocks()])

    def transposed_times(self, matrix: np.ndarray, terms: int) -> np.ndarray:
        of = np.repeat(np.arange(len(self.starts)), np.diff(self.starts, append=len(self.terms)))
        out = np.zeros((terms, matrix.shape[1]), dtype=np.float32)
        for _, _, first, last in self.blocks():
            order = first + np.argsort(self.terms[first:last], kind="stable")
            sorted_terms = self.terms[order]
            new = np.flatnonzero(np.diff(sorted_terms, prepend=-1))
            out[sorted_terms[new]] += np.add.reduceat(self.values[order, None] * matrix[of[order]], new, axis=0)
        return out


def passages_of(places: list[np.ndarray], terms: list[np.ndarray], weights: np.ndarray) -> Passages | None:
    """All passages of some documents that hold a term of any weight."""
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    place, term = np.concatenate(places).astype(np.int64), np.concatenate(terms)
    kept = weights[term] > 0
    rows, place, term = rows[kept], place[kept], term[kept]
    if not len(term):
        return None
    # Each word lies in the passage that starts at its stride and in the one before.
    key = (rows << 32) + place // STRIDE
    keys = np.concatenate([key, key[place >= STRIDE] - 1])
    term = np.concatenate([term, term[place >= STRIDE]])
    order = np.argsort(keys, kind="stable")
    keys, term = keys[order], term[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    values = weights[term]
    norms = np.sqrt(np.add.reduceat(values ** 2, starts))
    values = values / np.repeat(norms, np.diff(starts, append=len(term)))
    return Passages(keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, starts, term, values.astype(np.float32))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Rows of ``find_terms``, about ``_HITS_AT_ONCE`` terms at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)) // (4 * _HITS_AT_ONCE)
        cuts = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist() + [batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(a, b - a)
            yield part, *([np.frombuffer(x, "<i4") for x in part.column(c).to_pylist()] for c in (1, 2))


def term_frequencies(found: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, dtype=np.int64)
        for _, _, words in _groups(batches):
            for own in words:
                seen[np.unique(own)] += 1
        here = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"term": here.astype(np.int32), "n": seen[here]}), preserve_index=False)

    counted = found.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(terms)
    frequency[counted["term"]] = counted["n"]
    return frequency


def term_weights(frequency: np.ndarray, items: Items, documents: int, common: float, least_terms: int = 4) -> np.ndarray:
    """Squared inverse document frequency of each term; 0 for terms in more than the
    share ``common`` of all documents, which tell passages apart the least.
    Each item keeps its ``least_terms`` rarest terms in any case, so that an
    item in very many documents can still be found."""
    telling = frequency <= common * documents
    for words in items.words:
        own = np.unique(words)
        telling[own[np.argsort(frequency[own], kind="stable")[:least_terms]]] = True
    return np.where(telling, np.maximum(np.log((1 + documents) / (1 + frequency)) ** 2, 1e-3), 0).astype(np.float32)


def gram_times(found: DataFrame, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """A'A times ``matrix``, where A holds all passages of all documents: each
    task sums its own share, and the shares are summed by ranges of terms."""
    ranges = range(0, len(weights), 1024)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(matrix.shape, dtype=np.float32)
        for _, places, terms in _groups(batches):
            if passages := passages_of(places, terms, weights):
                total += passages.transposed_times(passages.times(matrix), len(weights))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(ranges), pa.int32()), pa.array([total[r:r + 1024].tobytes() for r in ranges], pa.binary())], ["first", "part"])

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"first": [key[0]], "part": [sum(np.frombuffer(p, "<f4") for p in parts["part"]).tobytes()]})

    summed = found.mapInArrow(multiply, "first int, part binary").groupBy("first").applyInPandas(add, "first int, part binary")
    out = np.zeros(matrix.shape, dtype=np.float32)
    for first, part in summed.collect():  # as large as the benchmark's vocabulary
        rows = np.frombuffer(part, "<f4").reshape(-1, matrix.shape[1])
        out[first:first + len(rows)] = rows
    return out


def item_vectors(items: Items, weights: np.ndarray) -> np.ndarray:
    """TF-IDF of each whole item, of unit length."""
    out = np.zeros((len(items.words), len(weights)), dtype=np.float32)
    for row, words in zip(out, items.words):
        np.add.at(row, words, weights[words])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def latent_directions(found: DataFrame, weights: np.ndarray, rank: int, seed: int = 5) -> np.ndarray:
    """The leading right singular vectors of the passage matrix, by two
    multiplications of a random start (terms x rank)."""
    start = np.random.default_rng(seed).normal(size=(len(weights), min(rank + 8, len(weights)))).astype(np.float32)
    basis = np.linalg.qr(gram_times(found, weights, start))[0]
    inner = basis.T @ gram_times(found, weights, basis)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    return (basis @ vectors[:, np.argsort(-values)[:rank]]).astype(np.float32)


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item, given as the bit
    places of each of its words, and ``words``."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            same = row & mask
            row = ((row + same) | (row - same)) & full
    return length - row.bit_count()


@dataclass
class Rules:
    """When a passage counts as an item: ``cosine`` makes a candidate, then
    ``copied`` of the item's words in order, or ``paraphrased`` of them and the
    last ``answer_words`` in a row."""

    cosine: float = 0.4
    copied: float = 0.8
    paraphrased: float = 0.6
    answer_words: int = 5


def _strides_beyond(length: int) -> int:
    """Strides by which an item may reach out of its passage on either side."""
    return -(-max(0, length - STRIDE) // STRIDE)


@dataclass
class RareWords:
    """The rarest words of some items of like length. A copy lacks few of an
    item's words, so it holds at least ``needed`` of these. Entries from
    ``starts[t]`` on say which items have term ``t`` among them, and how often."""

    items: np.ndarray
    beyond: int
    needed: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    times: np.ndarray

    @staticmethod
    def of(items: Items, frequency: np.ndarray, copied: float) -> list[RareWords]:
        alike: dict[int, list[int]] = {}
        for i, words in enumerate(items.words):
            alike.setdefault(_strides_beyond(len(words)), []).append(i)
        out = []
        for beyond, members in alike.items():
            for first in range(0, len(members), _ITEMS_COUNTED_AT_ONCE):
                own = members[first:first + _ITEMS_COUNTED_AT_ONCE]
                needed, entries = [], []
                for i, number in enumerate(own):
                    words = items.words[number]
                    lacking = len(words) - int(np.ceil(copied * len(words) - 1e-9))
                    rarest = words[np.argsort(frequency[words], kind="stable")[:2 * lacking + 4]]
                    needed.append(len(rarest) - lacking)
                    term, times = np.unique(rarest, return_counts=True)
                    entries.append(np.stack([term, np.full(len(term), i), times]))
                term, item, times = np.concatenate(entries, axis=1)
                order = np.argsort(term, kind="stable")
                starts = np.searchsorted(term[order], np.arange(len(frequency) + 1))
                out.append(RareWords(np.array(own), beyond, np.array(needed), starts, item[order], times[order]))
        return out

    def likely(self, blocks: np.ndarray, terms: np.ndarray, row_starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Passages and items with enough words in common. ``blocks`` are the
        strides, numbered over all rows, that hold ``terms``, in order."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        held, at = np.unique(blocks[sizes > 0], return_inverse=True)
        if not len(held):
            return
        begins, sizes = self.starts[terms[sizes > 0]], sizes[sizes > 0]
        entry = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(at, sizes) * len(self.items) + self.item[entry]
        counts = np.bincount(cells, self.times[entry], len(held) * len(self.items)).astype(np.int32).reshape(len(held), -1)
        sums = np.concatenate([np.zeros((1, len(self.items)), np.int32), np.cumsum(counts, axis=0, dtype=np.int32)])
        row = np.searchsorted(row_starts, held, side="right") - 1
        near = held[:, None] + np.arange(-1 - self.beyond, self.beyond + 1)
        passages = np.unique(near[(near >= row_starts[row, None]) & (near < row_starts[row + 1, None])])
        row = np.searchsorted(row_starts, passages, side="right") - 1
        low = np.searchsorted(held, np.maximum(passages - self.beyond, row_starts[row]))
        high = np.searchsorted(held, np.minimum(passages + self.beyond + 2, row_starts[row + 1]))
        step = _COSINES_AT_ONCE // _ITEMS_COUNTED_AT_ONCE
        for first in range(0, len(passages), step):
            passage, item = np.nonzero(sums[high[first:first + step]] - sums[low[first:first + step]] >= self.needed)
            yield passages[first + passage], self.items[item]


@dataclass
class Signs:
    """What tells that a passage may hold an item, besides its direction: rare
    words for copies, and for paraphrases the answers, by length and hash."""

    rare: list[RareWords]
    answers: dict[int, dict[int, list[int]]]

    @staticmethod
    def of(items: Items, frequency: np.ndarray, rules: Rules) -> Signs:
        answers: dict[int, dict[int, list[int]]] = {}
        for i, words in enumerate(items.words):
            if len(answer := words[-rules.answer_words:]):
                hashed = int(sequence_hashes(mix(answer.astype(np.uint64)), len(answer))[0])
                answers.setdefault(len(answer), {}).setdefault(hashed, []).append(i)
        return Signs(RareWords.of(items, frequency, rules.copied), answers)

    def candidates(self, places: list[np.ndarray], terms: list[np.ndarray], items: Items) -> Iterator[tuple[int, int, int]]:
        """Row, passage number and item."""
        rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        place, term = np.concatenate(places).astype(np.int64), np.concatenate(terms).astype(np.int64)
        row_starts = np.concatenate([[0], np.cumsum([p[-1] // STRIDE + 1 for p in places])]).astype(np.int64)
        width = int(term.max()) + 1
        blocks, held = np.divmod(np.unique((row_starts[rows] + place // STRIDE) * width + term), width)
        for rare in self.rare:
            for passage, item in rare.likely(blocks, held, row_starts):
                row = np.searchsorted(row_starts, passage, side="right") - 1
                yield from zip(row.tolist(), (passage - row_starts[row]).tolist(), item.tolist())
        hashes = mix(term.astype(np.uint64))
        for length, known in self.answers.items():
            runs = sequence_hashes(hashes, length)
            for at in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))).tolist():
                if rows[at] != rows[at + length - 1]:
                    continue
                for item in known[int(runs[at])]:
                    beyond = _strides_beyond(len(items.words[item]))
                    first = max(0, int(place[at + length - 1]) // STRIDE - 1 - beyond)
                    for number in range(first, int(place[at]) // STRIDE + beyond + 1):
                        yield int(rows[at]), number, item


def close_passages(places: list[np.ndarray], terms: list[np.ndarray], weights: np.ndarray, directions: np.ndarray,
                   near: np.ndarray, cosine: float) -> Iterator[tuple[int, int, int]]:
    """Row, passage number and item where the passage points the item's way."""
    passages = passages_of(places, terms, weights)
    if passages is None:
        return
    latent = passages.times(directions)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    step = max(1, _COSINES_AT_ONCE // len(near))
    for start in range(0, len(latent), step):
        passage, item = np.nonzero(latent[start:start + step] @ near.T >= cosine)
        yield from zip(passages.row[start + passage].tolist(), passages.number[start + passage].tolist(), item.tolist())


def match_passages(places: list[np.ndarray], terms: list[np.ndarray], items: Items, rules: Rules,
                   candidates: Iterable[tuple[int, int, int]]) -> list[tuple]:
    """Confirmed matches (row, item, share of words matched, answer found,
    first word) among candidates (row, passage number, item)."""
    out = []
    masks_of: dict[int, dict[int, int]] = {}
    for row, number, item in candidates:
        words = items.words[item]
        # An item longer than a stride may reach out of the passage on either side.
        more = max(0, len(words) - STRIDE)
        first = number * STRIDE
        a, b = np.searchsorted(places[row], [first - more, first + WINDOW + more])
        own = terms[row][a:b].tolist()
        if item not in masks_of:
            masks = masks_of[item] = {}
            for i, word in enumerate(words.tolist()):
                masks[word] = masks.get(word, 0) | 1 << i
        matched = common_subsequence(masks_of[item], len(words), own) / len(words)
        if matched >= rules.paraphrased:
            answer = words[-rules.answer_words:].astype("<i4").tobytes()
            # Both are 4 bytes a word; a find between words is ruled out by looking on.
            region, at = terms[row][a:b].tobytes(), -1
            while (at := region.find(answer, at + 1)) % 4 and at >= 0:
                pass
            if matched >= rules.copied or at >= 0:
                out.append((row, item, matched, at >= 0, first))
    return out


def find_benchmark_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules(),
                         rank: int = 128, common: float = 0.002, items_at_once: int = 20_000) -> DataFrame:
    """Rows (doc_id, item_id, matched, has_answer, first_word), one for each
    document and item it holds."""
    wanted = benchmark.where("trim(text) != ''").select("item_id", "text")
    n_items, n_docs = wanted.count(), docs.count()
    out = spark.createDataFrame([], MATCH_SCHEMA)
    groups = -(-n_items // items_at_once)
    for group in range(groups):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").toPandas()
        items = Items.of(own["item_id"].tolist(), own["text"].tolist())
        if len(items.vocabulary):
            out = out.union(_find_items(spark, docs, items, n_docs, rules, rank, common))
    return out.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("matched", "has_answer", "first_word"), F.struct("matched", "has_answer", -F.col("first_word"))).alias("best")
    ).select("doc_id", "item_id", "best.*")


def _find_items(spark: SparkSession, docs: DataFrame, items: Items, n_docs: int, rules: Rules, rank: int,
                common: float) -> DataFrame:
    path = scratch_path(spark, "benchmark-terms")
    find_terms(docs, items.vocabulary).write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    frequency = term_frequencies(found, len(items.vocabulary))
    weights = term_weights(frequency, items, n_docs, common)
    signs = Signs.of(items, frequency, rules)
    directions = latent_directions(found, weights, rank)
    near = item_vectors(items, weights) @ directions
    near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, places, terms in _groups(batches):
            candidates = {*close_passages(places, terms, weights, directions, near, rules.cosine),
                          *signs.candidates(places, terms, items)}
            if rows := match_passages(places, terms, items, rules, sorted(candidates)):
                row, item, matched, answer, first = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array([items.item_ids[i] for i in item], pa.int64()),
                     pa.array(matched, pa.float64()), pa.array(answer), pa.array(first, pa.int32())],
                    ["doc_id", "item_id", "matched", "has_answer", "first_word"])

    matches = store_and_reload(spark, found.mapInArrow(match, MATCH_SCHEMA), scratch_path(spark, "benchmark-matches"))
    remove_folder(path)
    return matches


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
