import os
import random

import numpy as np

from tests.llm.rows import sentence
from wayfare.llm.fingerprints import PrefixHashes, compare_slice, compare_texts


def _codes(text):
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def test_spans_and_extensions_match_comparing_letters():
    rng = random.Random(1)
    text = "".join(rng.choice("ab") for _ in range(600)) + "é𝄞" * 20
    hashes = PrefixHashes(_codes(text))
    places = [(rng.randrange(len(text)), rng.randrange(len(text)), rng.randrange(12)) for _ in range(3000)]
    one, other, n = (np.array(x) for x in zip(*[(a, b, min(n, len(text) - max(a, b))) for a, b, n in places]))
    equal = hashes.spans(one, one + n) == hashes.spans(other, other + n)
    assert equal.tolist() == [text[a:a + k] == text[b:b + k] for a, b, k in zip(one, other, n)]
    limit = len(text) - np.maximum(one, other)
    expected = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(one, other)]
    assert hashes.common_extension(one, other, limit).tolist() == expected


def _share(a, b):
    """The share of spans in common, over all spans instead of a sample."""
    one, other = ({("\0" * 11 + t)[i:i + 12] for i in range(len(t))} for t in (a, b))
    return 2 * len(one & other) / (len(one) + len(other)) if one or other else 1.0


def test_likeness_is_near_the_exact_share():
    texts = [sentence(i, 400) for i in range(12)]
    rows = []
    for i, text in enumerate(texts):
        cut = len(text) * i // 12
        rows.append((text, text[:cut] + texts[i - 1][cut:], texts[i - 1][:300]))
    errors = [found - _share(row[0], other) for row, (_, alike, _) in zip(rows, compare_slice(rows)) for found, other in zip(alike, row[1:])]
    assert max(map(abs, errors)) < 0.15 and abs(np.mean(errors)) < 0.03
    short = [("abcdefgh", "abcdxxxx"), ("", ""), ("a", ""), ("a", "a"), ("ab", "ax")]
    assert [alike[0] for _, alike, _ in compare_slice(short)] == [_share(a, b) for a, b in short]


def test_table_with_nulls_long_texts_and_clashing_names(spark):
    long = sentence(5, 200_000)
    texts = [None, "", "é", "same text here", "same text here", long, long + "!", "x" * 5000, "x" * 5001]
    rows = spark.createDataFrame([(i, t, (t or "") + "?", "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, other string, values string")
    found = {r["doc_id"]: r for r in compare_texts(rows, "text", ["other"]).collect()}
    prints = [found[i]["fingerprints"][0] for i in range(len(texts))]
    assert [prints.index(p) for p in prints] == [0, 0, 2, 3, 3, 5, 6, 7, 8]
    assert [found[i]["common_start"] for i in range(len(texts))] == [[len(t or "")] for t in texts]
    assert found[6]["likeness"][0] > 0.97 and all(r["values"] == "kept" for r in found.values())
    assert compare_texts(rows.limit(0), "text", ["other"]).count() == 0
