from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, sentence
from wayfare.llm.repeated_passages import repeated_spans, without_repeats


def expected(texts, window):
    """Count every window; returns words, removed and what is kept."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [35, 12])
def test_matches_brute_force(spark, window):
    passage, line = sentence(900, 80), sentence(901, 11)
    texts = [sentence(i, 10 + 7 * i) for i in range(40)]
    texts += [f"{sentence(100 + i, 20 + i)} {passage} {line} {sentence(200 + i, 30)}" for i in range(25)]
    texts += [texts[30]] * 3 + [texts[31] + " more", "ha " * 200, "ab cd " * 40, f"{sentence(5, 40)} x {sentence(5, 40)}"]
    texts += [" ".join(passage.split()[:35]), " ".join(passage.split()[3:37]), None, "", " é x \t\n y", "Passage " + passage.upper()]
    docs = documents(spark, texts, extra="words").repartition(5)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in without_repeats(spark, docs, window).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts, window)


def test_nothing_repeated_and_empty_table(spark):
    docs = documents(spark, ["a b c", None])
    assert sorted(r["n_removed"] for r in without_repeats(spark, docs).collect()) == [0, 0]
    assert without_repeats(spark, docs.limit(0)).count() == 0


def test_more_words_than_letters():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**32, 12, dtype=np.uint32)
    stretches = [np.concatenate([rng.integers(0, 2**32, n, dtype=np.uint32), shared]) for n in (30, 0, 41)]
    expected = [[(30, 41)], [(0, 11)], [(41, 52)]]
    assert repeated_spans(stretches, 10) == expected
    assert repeated_spans(stretches, 10, letters=20) == expected


def test_very_varied_surroundings_of_one_phrase():
    words = np.arange(1_200_000, dtype=np.uint32)
    assert repeated_spans([words, words[5:45]], 35) == [[(5, 44)], [(0, 39)]]
