"""Toxicity by a weighted lexicon.

Texts are folded first: accents and look-alike letters of other alphabets
become plain Latin letters, digits and signs inside words become the letters
they stand for, everything else a space. One Aho-Corasick automaton then finds
all lexicon entries and all exception phrases in a single pass; an entry
inside an exception phrase ("clown fish") does not count. The weights found,
over a slowly growing function of the text's length, give the score.

The lexicon and its weights are learned from labelled documents: word
beginnings that occur in toxic documents far more often than chance allows.
At most ``max_examples`` labelled documents are used, those with the smallest
hash of their id; their number bounds what reaches the driver.

Null and empty texts have no entries and get the lowest score. A document
labelled twice counts as toxic if any label says so.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from re import compile as pattern

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import sequence_hashes, word_slices

# Letters of other alphabets that look like Latin ones, and letters that do
# not decompose into a Latin letter and an accent.
LOOK_ALIKES = str.maketrans({
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "н": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
    "м": "m", "п": "n", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x", "ω": "w", "ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d", "ı": "i", "ſ": "s",
})
# Digits and signs that stand for letters inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Harmless phrases that hold words of a usual lexicon.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash bag", "idiot proof", "idiot board", "pond scum")

_PLAIN = bytes(
    ord(SUBSTITUTES[c]) if (c := chr(i).lower()) in SUBSTITUTES else ord(c) if "a" <= c <= "z" else 32 for i in range(256))
_NUMBERS = pattern(rb"(?<![A-Za-z0-9@$])[0-9@$]+(?![A-Za-z0-9@$])")
STEM_LETTERS = range(4, 13)


def fold(text: str) -> str:
    """Lower-case Latin letters and single-byte spaces, one before the first
    and after the last word."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text.lower()).translate(LOOK_ALIKES)
    plain = _NUMBERS.sub(b" ", text.encode("ascii", "ignore"))
    return f" {plain.translate(_PLAIN).decode('ascii')} "


def stems(text: str) -> set[str]:
    """The beginnings of a text's words."""
    return {word[:n] for word in set(fold(text).split()) for n in STEM_LETTERS if len(word) >= n}


@dataclass
class Lexicon:
    """Word beginnings with weights; a text is toxic above ``cut``."""

    weights: dict[str, float]
    cut: float = 0.85
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
        found.make_automaton()
        return found


def evidence(automaton, text: str) -> float:
    """The weights of a text's entries over its length's logarithm. Of the
    entries that begin at one word the longest counts."""
    folded = fold(text)
    best: dict[int, tuple[int, float]] = {}
    covered = []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = end - length
        if weight == 0.0:
            covered.append((start, end))
        elif length > best.get(start, (0, 0.0))[0]:
            best[start] = length, weight
    total = sum(w for start, (_, w) in best.items() if not any(a <= start < b for a, b in covered))
    return total / math.log2(64 + folded.count(" ")) if total else 0.0


def choose_stems(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the word beginnings whose share of toxic documents cannot be
    chance, given how many beginnings there are to choose from. ``counts``
    has the toxic and clean documents of each."""
    base = toxic / max(toxic + clean, 1)
    if not 0 < base < 1:
        return {}
    needed = math.log(len(counts) + 1) + 2

    def surprise(stem: str) -> float:
        t, c = counts.get(stem, (0, 0))
        share = t / (t + c) if t else 0.0
        if share < 0.5 or share <= base:
            return 0.0
        rest = (1 - share) * math.log((1 - share) / (1 - base)) if share < 1 else 0.0
        return (t + c) * (share * math.log(share / base) + rest)

    good = {stem for stem in counts if surprise(stem) > needed}
    chosen = {}
    for stem in good:
        if stem[:-1] in good:
            continue  # its beginning says as much
        # The longest form that holds nearly all of the same documents.
        longer = {s for s in good if s.startswith(stem)} if counts[stem][0] else set()
        same = [s for s in longer if counts[s][0] >= 0.97 * counts[stem][0]]
        best = max(same, key=len)
        t, c = counts[best]
        chosen[best] = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
    return chosen


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """At most ``max_examples`` labelled documents (toxic, text)."""
    picked = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    # No more rows than max_examples, each of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Lexicon:
    """Learn entries and weights from rows (doc_id, text) and (doc_id, toxic).

    Near copies of a document would make its rare words look telling; of
    documents that share the smallest hash among their five-word sequences,
    one is used.
    """
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = []
            for piece in word_slices(pa.array(frame["text"], pa.string())):
                runs = sequence_hashes(piece.hashes, 5)
                for a, b in zip(piece.bounds[:-1], piece.bounds[1:]):
                    marks.append(int(runs[a:b - 4].min() >> 1) if b - a >= 5 else hash(tuple(piece.hashes[a:b].tolist())) >> 1)
            yield frame.assign(mark=marks)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_class = {0: Counter(), 1: Counter()}
        for frame in frames:
            for toxic, text in zip(frame["toxic"], frame["text"]):
                by_class[int(toxic > 0)].update(["", *stems(text)])
        for toxic, found in by_class.items():
            yield pd.DataFrame({"stem": list(found), "toxic": toxic, "n": list(found.values())}).astype({"stem": "str"})

    examples = labelled_examples(docs, labels, max_examples).mapInPandas(sketch, "toxic int, text string, mark long")
    single = examples.groupBy("mark").agg(F.max_by("text", F.struct("toxic", "text")).alias("text"), F.max("toxic").alias("toxic"))
    totals = (single.select("toxic", "text").mapInPandas(count, "stem string, toxic int, n long")
              .groupBy("stem").agg(F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum("n").alias("n")))
    # Beginnings seen in fewer than three toxic documents cannot be told from chance.
    rows = totals.where("t >= 3 or stem = ''").collect()
    counts = {r["stem"]: (r["t"], r["n"] - r["t"]) for r in rows}
    toxic, clean = counts.pop("", (0, 0))
    return Lexicon(choose_stems(counts, toxic, clean))


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, from 0 to 1: a half where the evidence meets the cut."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in texts:
            found = [evidence(automaton, text) if text else 0.0 for text in batch]
            yield pd.Series([1 / (1 + math.exp(-6 * (min(x / lexicon.cut, 20) - 1))) for x in found], dtype="float64")

    return docs.withColumn("score", score("text"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a lexicon learned from four fifths of the
    labels; ``held_out`` marks the documents of the other fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    return score_texts(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
