import random

import pytest

from tests.llm.rows import documents, sentence
from wayfare.llm import similar_documents
from wayfare.llm.similar_documents import runs_needed, similar_groups


def expected(texts, n=5, threshold=0.8):
    """Compare every pair; returns each row's group and links."""
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in own)]) for i, own in enumerate(links)]
    return {i: (group[i], len(own)) for i, own in enumerate(links)}


def edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("small, block, most_sent", [(256, 1024, 2_000_000), (4, 7, 2_000_000), (4, 7, 0)])
def test_matches_brute_force(spark, monkeypatch, small, block, most_sent):
    monkeypatch.setattr(similar_documents, "MOST_SENT", most_sent)  # with 0, every join shuffles
    line = sentence(999, 30)  # shared by many otherwise different texts
    texts = [sentence(i, 120) for i in range(20)]
    texts += [edited(texts[i % 4], 1 + i % 3, i) for i in range(60)] + texts[:5] * 3
    texts += [f"{line} {sentence(1000 + i, 60)}" for i in range(30)]
    texts += [None, "", "  \n", "a b", "a b", "a  b\n", "b a", "one", "w " * 5000]
    docs = documents(spark, texts, extra="class_id").repartition(4)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_groups(spark, docs, small=small, block_sets=block).collect()}
    assert found == expected(texts)


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "x y"]).selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")
    rows = similar_groups(spark, docs.union(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"], r["n_links"]) for r in rows) == [
        (0, 1, 3), (0, 1, 3), (1, 1, 3), (1, 1, 3), (2, 2, 1), (2, 2, 1)]


def test_empty_table_and_runs(spark):
    assert similar_groups(spark, documents(spark, ["a"]).limit(0)).count() == 0
    assert (1 - 0.8 ** 3) ** runs_needed(0.8, 0.999) <= 0.001
