"""Grouping spelling variants: words one edit apart, by how often they occur.

One edit touches at most one of two disjoint bigrams of a word. If it spares the
first, and all letters before, the other word has these too; otherwise it spares
the second and all letters after. So:

1. bigrams are ranked by how many places hold them, rare ones first; a word's
   prefix is its three rarest bigrams, and two disjoint ones of these, the
   rarest pair that dynamic programming finds, are its pivots;
2. of two similar words, the one whose prefix ends earlier in the ranking has a
   pivot inside the other's prefix. Pivots are joined to prefixes on the bigram
   together with the letters on the side that stays, which fixes its position,
   and on the length;
3. pairs whose letters differ in more than two are dropped, the others are
   verified by their edit distance.

Words are runs of Latin letters, of which only A-Z are lower-cased. A null text
has no words; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import BASE, INVERSE, mix, powers
from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
_SLOTS = 1 << 16  # bigrams are counted by a hash of this size, whatever the alphabet
_PREFIX = 3  # bigrams that one edit can touch (2), and one more
_KEYS = "word string, n long, letters long, last int, key long, pivot int"


def word_runs(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0))


@dataclass
class Bigrams:
    """The neighbouring letters of many words: ``words`` and ``places`` say
    where each pair lies, ``slots`` which pair it is, by a 16-bit hash."""

    letters: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    places: np.ndarray
    slots: np.ndarray


def bigrams(words: Sequence[str]) -> Bigrams:
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum([len(word) for word in words], dtype=np.int64)])
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    first = np.flatnonzero(word[1:] == word[:-1])
    pairs = letters[first] << np.uint64(21) | letters[first + 1]
    return Bigrams(letters, starts, word[first], first - starts[word[first]], (mix(pairs) >> np.uint64(48)).astype(np.int64))


def rank_bigrams(words: DataFrame) -> np.ndarray:
    """A rank for each slot of bigrams, those in the fewest places of all words
    first. At most 65,536 numbers reach the driver."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SLOTS, dtype=np.int64)
        for frame in frames:
            total += np.bincount(bigrams(frame["word"].tolist()).slots, minlength=_SLOTS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    rows = words.select("word").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts, ranks = np.zeros(_SLOTS, dtype=np.int64), np.empty(_SLOTS, dtype=np.int64)
    counts[[r["slot"] for r in rows]] = [r["n"] for r in rows]
    ranks[np.argsort(counts, kind="stable")] = np.arange(_SLOTS)
    return ranks


def choose_pivots(places: list[int], weights: list[int], wanted: int = 2) -> tuple[int, ...]:
    """``wanted`` of the bigram places, given in order, that don't overlap and
    whose weights have the smallest sum."""
    # Per number of places looked at: the lightest choice of 0, 1, ... of them.
    best = [(0, ())] * (len(places) + 1)
    for _ in range(wanted):
        more = [(float("inf"), ())]
        for place, weight in zip(places, weights):
            lightest, chosen = best[bisect_right(places, place - 2)]
            more.append(min(more[-1], (lightest + weight, (*chosen, place))))
        best = more
    return best[-1][1]


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the letters between each start and end, wherever they lie."""
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(letters * powers(BASE, len(letters))[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(letters))[starts]


def word_keys(words: Sequence[str], slot_ranks: np.ndarray) -> dict[str, np.ndarray]:
    """The keys under which words are found, as columns: the number of the
    word, ``key``, ``last`` (where its prefix ends) and ``pivot``.

    A key stands for a bigram, all letters on one side of it and the word's
    length. Pivots are listed under the lengths that one edit leads to. Of a
    bigram that recurs in a word, the first place goes with the letters before
    and the last place with those after, in both words alike.
    """
    grams = bigrams(words)
    ranks, every = slot_ranks[grams.slots], np.arange(len(words))
    first_gram = np.searchsorted(grams.words, every)
    last = ranks[np.lexsort((ranks, grams.words))][first_gram + _PREFIX - 1]
    prefix = np.flatnonzero(ranks <= last[grams.words])
    places, weights = grams.places[prefix], ranks[prefix].tolist()
    bounds, listed = np.searchsorted(grams.words[prefix], np.arange(len(words) + 1)).tolist(), places.tolist()
    pivots = np.array([choose_pivots(listed[a:b], weights[a:b]) for a, b in zip(bounds, bounds[1:])])

    parts = []
    for before in (True, False):
        way = 1 if before else -1
        _, at, same = np.unique((grams.words * _SLOTS + grams.slots)[prefix][::way], return_index=True, return_inverse=True)
        kept = prefix[::way][at]  # one place for each different bigram of a word
        pivot = kept[same[::way][np.searchsorted(prefix, first_gram + pivots[:, 0 if before else 1])]]
        for gram, change, is_pivot in [(kept, 0, 0), (pivot, -1, 1), (pivot, 0, 1), (pivot, 1, 1)]:
            word = grams.words[gram]
            start, end = grams.starts[word], grams.starts[word + 1]
            place = start + grams.places[gram]
            spans = span_hashes(grams.letters, start, place + 2) if before else span_hashes(grams.letters, place, end)
            side = ((end - start + change) * 2 + before).astype(np.uint64)
            parts.append((word, last[word], mix(mix(spans) + side).view(np.int64), np.full(len(word), is_pivot)))
    return dict(zip(("word", "last", "key", "pivot"), map(np.concatenate, zip(*parts))))


def odd_letters(words: Sequence[str]) -> np.ndarray:
    """Which letters, by their last 5 bits, occur an odd number of times; one
    edit changes two of them at most. As long numbers, so that the 32nd bit (ß and
    ÿ) is not taken for a sign, which would count as many bits."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    starts = np.cumsum([0, *(len(word) for word in words[:-1])])
    return np.bitwise_xor.reduceat(np.uint32(1) << (letters & np.uint32(31)), starts).astype(np.int64)


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, from rows (word, n) with
    words of at least 4 code points: (word, n, near, near_n), each pair in both
    directions."""
    ranks = rank_bigrams(words)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["word"].tolist()
            columns = word_keys(texts, ranks)
            number = columns.pop("word")
            yield frame.iloc[number].reset_index(drop=True).assign(letters=odd_letters(texts)[number], **columns)

    keys = words.select("word", "n").mapInPandas(index, _KEYS)
    # Both sides are one table, moved once: pivots are told from prefixes as
    # they meet, and only verified pairs leave the join.
    a, b = keys.alias("a"), keys.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.pivot") > F.col("b.pivot")) & (F.col("a.last") <= F.col("b.last"))
                   & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2) & (F.levenshtein("a.word", "b.word", 1) == 1))
    ways = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"),
                     F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.explode(F.array(*ways)).alias("pair")).select("pair.*").distinct()


def follow_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Rows (word, root) from rows (word, form): where the forms lead to.

    Each round doubles the steps taken; a form is always more frequent than its
    word, so there are no circles.
    """
    roots = store_and_reload(spark, forms.select("word", F.col("form").alias("root")), scratch_path(spark, "word-roots"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            return roots
        roots = store_and_reload(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                                 scratch_path(spark, "word-roots"))


def group_spellings(spark: SparkSession, words: DataFrame, times: int = 10) -> DataFrame:
    """Each word with its usual spelling, from rows (word, n).

    ``form`` is the most frequent near word, the first in code point order of
    equally frequent ones, if it occurs at least ``times`` as often; ``root``
    is where the forms lead to, the word itself if it has none.
    """
    near = near_words(spark, words)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.select("word", "n").join(best, "word", "left")
    form_n = -F.col("best.less")
    usual = form_n >= times * F.col("n")
    found = store_and_reload(spark, found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, form_n).alias("form_n")), scratch_path(spark, "word-forms"))
    roots = follow_forms(spark, found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_words(spark: SparkSession, words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``group_spellings`` for the different words among rows (word), one for
    each place, that have at least ``shortest`` letters and ``least`` places."""
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return group_spellings(spark, store_and_reload(spark, counts, scratch_path(spark, "words")))
