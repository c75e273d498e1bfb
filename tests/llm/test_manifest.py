import hashlib
import random

import pytest

from wayfare.llm.manifest import fold_proof, prove, row_digest


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


# Made-up numbers of rows per source; one tree is deeper than a block.
@pytest.mark.parametrize("sizes", [{"a": 4500, None: 17, "Z": 1, "é": 16, **{f"s{i}": 2 for i in range(20)}}, {"a": 1, "b": 1}, {"a": 1}])
def test_roots_and_proofs(spark, sizes):
    rows = [(source, i, _hash([str(source), str(i)])) for source, n in sizes.items() for i in range(n)]
    expected = {s: _root([leaf for source, _, leaf in rows if source == s]) for s in sizes}
    root = _root([expected[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    random.Random(1).shuffle(rows)
    proved = prove(spark, spark.createDataFrame(rows, "source string, id long, leaf string").repartition(5))
    found = proved.withColumn("folded", fold_proof(proved["leaf"], proved["proof"])).collect()
    assert sorted(r["leaf"] for r in found) == sorted(r[2] for r in rows)
    assert all((r["subroot"], r["root"], r["folded"]) == (expected[r["source"]], root, root) for r in found)


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, "y")], "source string, id long, leaf string")
    assert prove(spark, rows.limit(0)).count() == 0
    proved = prove(spark, rows)
    assert proved.where(fold_proof(proved["leaf"], proved["proof"]) == proved["root"]).count() == 3


def test_values_do_not_run_together(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("1:a", "b")], "x string, y string")
    assert rows.select(row_digest(rows["x"], rows["y"])).distinct().count() == 5
    assert rows.select(row_digest(rows["x"], rows["y"])).first()[0] == _hash(["1:a1:b"])
