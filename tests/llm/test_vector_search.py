import numpy as np
import pytest

from wayfare.llm.vector_search import build_cover_tree, top_k_by_inner_product


def expected(rows, k):
    """Score every pair."""
    kept = [(i, np.floor(256 * np.array(v))) for i, v in rows if v is not None and i is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    dims = max((len(v) for _, v in kept), default=0)
    whole = np.array([np.pad(v, (0, dims - len(v))) for _, v in kept])
    ids, out = np.array([i for i, _ in kept]), []
    for at in np.flatnonzero(ids % 50 == 0):
        scores = (whole @ whole[at]).astype(np.int64)
        best = sorted((-s, i) for n, (s, i) in enumerate(zip(scores.tolist(), ids.tolist())) if n != at)[:k]
        out += [(int(ids[at]), rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_matches_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    rows = [(i, (centres[i % 8] + spread * rng.normal(size=6)).tolist()) for i in range(3000)]
    rows += [(i, centres[0].tolist()) for i in range(3000, 3400)]  # ties
    rows += [(50, None), (100, [1.0, float("nan")]), (150, [None, 1.0]), (200, [float("inf")]), (None, [1.0]), (250, []), (250, [2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    found = top_k_by_inner_product(spark, df, "vec_id % 50 = 0", 5, block_rows=700)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k_by_inner_product(spark, df, "vec_id % 50 = 0", 5).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k_by_inner_product(spark, df.limit(0), "vec_id % 50 = 0", 5).count() == 0


def test_tree_covers_its_points():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    order, nodes = build_cover_tree(points)
    assert sorted(order) == list(range(2000)) and len(nodes) > 10
    for node in nodes:
        members = points[order[node["first"]:node["last"]]]
        assert np.linalg.norm(members - members[0], axis=1).max() <= node["radius"] + 1e-12
        inner = nodes[node["child"]:node["child"] + node["children"]]
        assert (inner["radius"] <= node["radius"] / 2 + 1e-12).all()
