import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from wayfare.llm.spelling import choose_pivots, group_spellings, group_words, word_runs


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def compare_all(words):
    """Every pair of words compared, one by one."""
    form, out = {}, {}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), form[w] and words[form[w]])
    return out


def found_groups(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("letters", ["ab", "aé÷", "abcdefgh"])
def test_matches_comparing_all_pairs(spark, letters):
    rng = random.Random(1)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(4, 9))): 10 ** rng.randint(0, 6) for _ in range(400)}
    base = [w for w in words if len(w) > 5][:60]
    words |= {w[:i] + w[i + 1:]: 10 ** rng.randint(0, 6) for w in base for i in range(0, len(w), 2)}
    df = spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, near int")
    assert found_groups(group_spellings(spark, df)) == compare_all(words)


def test_words_of_texts(spark):
    texts = [None, "", "Laterne, laterne ÉCLAIRÉE x²", "laterne " * 20 + "latarne", "Word" * 30_000]
    words = documents(spark, texts, extra="n").select(F.explode(word_runs(F.col("text"))).alias("word"))
    assert found_groups(group_words(spark, words, least=1)) == compare_all(
        {"laterne": 22, "Éclair\u00c9e": 1, "latarne": 1, "word" * 30_000: 1})


def test_every_letter_can_be_the_one_that_differs(spark):
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    words = {"laterne": 1} | {f"late{x}rne": 1 for x in letters}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert found_groups(group_spellings(spark, df)) == compare_all(words)


def test_no_words(spark):
    assert group_spellings(spark, spark.createDataFrame([], "word string, n long")).count() == 0


def test_pivots_are_the_lightest_disjoint_pair():
    rng = random.Random(4)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 6)))
        weights = [rng.randint(1, 50) for _ in places]
        pairs = [p for p in itertools.combinations(range(len(places)), 2) if places[p[1]] - places[p[0]] > 1]
        chosen = choose_pivots(places, weights)
        assert chosen[1] - chosen[0] > 1
        assert sum(weights[places.index(p)] for p in chosen) == min(sum(weights[i] for i in p) for p in pairs)
