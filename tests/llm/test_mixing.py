import re

import pytest

from tests.llm.rows import documents, sentence
from wayfare.llm.mixing import mix_documents, plan_copies


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            target |= {s: left * weight[s] / total for s in open_}
            break
        target |= {s: most * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


def test_targets_and_copies(spark):
    # Made-up sources of very different sizes; "b" holds most rows, one has no words, one is null.
    texts = [sentence(i, 5 + i % 40) for i in range(400)] + ["", None, "\t one word \n"]
    sources = ["b" if i % 4 else ["a", "Z", "é", None][i // 4 % 4] for i in range(400)] + ["empty", "empty", "z"]
    docs = documents(spark, texts, sources, extra="target")
    rows = [(r["row"]["source"], r["row"]["text"], r["size"], r["source_size"], r["target"], r["copies"])
            for r in plan_copies(spark, docs).collect()]
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for s, t in zip(sources, texts):
        sizes[s] = sizes.get(s, 0) + count(t)
    targets = expected_targets(sizes)
    assert len(rows) == len(texts)
    for source, text, size, source_size, target, copies in rows:
        assert (size, source_size) == (count(text), sizes[source])
        assert target == pytest.approx(targets[source])
        rate = target / source_size if source_size else 0
        assert int(rate) <= copies <= -int(-rate // 1) <= 2
    taken = sum(r[2] * r[5] for r in rows if r[0] == "b")
    assert taken == pytest.approx(targets["b"], rel=0.15)


def test_reruns_agree_and_columns_stay(spark):
    docs = documents(spark, [sentence(i, 20) for i in range(60)], ["a", "b", "c"] * 20, extra="copies")
    first, second = (sorted(r["doc_id"] for r in mix_documents(spark, docs).collect()) for _ in range(2))
    assert first == second and len(first) > 60
    assert mix_documents(spark, docs).columns == docs.columns


def test_empty_table(spark):
    assert mix_documents(spark, documents(spark, ["x"]).limit(0)).count() == 0
