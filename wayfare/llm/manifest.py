"""A Merkle manifest of a dataset: one digest for all of it, one proof per row.

The rows of each source are the leaves of a tree in which every run of 16
consecutive nodes is hashed into their parent; the trees' roots are in turn the
leaves of one last tree, whose root stands for the whole dataset.

Both directions are processed forward in time. Nodes carry labels that put
children before parents, and a digest is a message to its parent: a priority
queue ordered by label hands each node its children's digests just when the
sweep reaches it. Inside a block of leaves the queue is a heap that holds a few
messages per level; between blocks it is a table that Spark sorts and spills.
A sweep in the reversed order then hands each node its proof, extended by its
siblings, down to the leaves.

Leaves of a source are ordered by id, nulls first, then by digest, so wholly
repeated rows are neighbouring leaves of their own. Rows without a source form
a source, the first one. Nulls, empty texts and texts of any length are hashed
like other values. An empty table has no manifest and gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

FAN = 16
BLOCK_LEVELS = 3  # a block has up to FAN ** 3 leaves
PROOF = "array<struct<before:string,after:string>>"
_PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_OUT_ROWS = 512


def field_text(value: Column) -> Column:
    """A value so that no two lists of values run together: its length in
    bytes, a colon and the value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values of a row."""
    return F.sha2(F.concat(*[field_text(v) for v in values]), 256)


def number_leaves(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, which counts each tree's leaves from 0 in ``order``, and
    ``n``, the tree's number of leaves.

    Rows are sorted over all tasks, so a tree of any size is numbered by many;
    one row per tree and task meets in a window.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = store_and_reload(spark, ranged.select("*", F.spark_partition_id().alias("part"),
                                                   F.monotonically_increasing_id().alias("at")), scratch_path(spark, "leaves"))
    whole_tree = Window.partitionBy("tree")
    before = whole_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
             .select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(whole_tree).alias("n")))
    parts = store_and_reload(spark, parts, scratch_path(spark, "leaf-parts"))
    return placed.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def levels_above(n: int) -> int:
    """Levels between ``n`` leaves and their root."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN), levels + 1
    return levels


def sweep_up(first: int, digests: list[str], n: int, levels: int) -> list[tuple[int, int, list[str]]]:
    """Form the nodes above consecutive leaves, which start at ``first`` of a
    tree of ``n``, up to ``levels``: (level, index, digests of the children),
    children before parents.

    A node's label is its last leaf's place, then its level, so its children's
    labels are smaller.
    """

    def label(level: int, index: int) -> tuple[int, int, int]:
        return min((index + 1) * FAN ** level, n) - 1, level, index

    nodes, queue = [], []
    for place, digest in enumerate(digests, first):
        heapq.heappush(queue, (label(1, place // FAN), place, digest))
        while queue and queue[0][0][0] == place:
            node, children = queue[0][0], []
            while queue and queue[0][0] == node:
                children.append(heapq.heappop(queue)[2])
            _, level, index = node
            nodes.append((level, index, children))
            if level < levels:
                heapq.heappush(queue, (label(level + 1, index // FAN), index, join_digests(children)))
    return nodes


def join_digests(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def sweep_down(nodes: list[tuple[int, int, list[str]]], proof: list[tuple[str, str]]) -> dict[int, list[tuple[str, str]]]:
    """Hand the top node's proof down to the leaves: per leaf's place the
    digests before and after it on each level, the leaf's own level first."""
    proofs = {nodes[-1][:2]: proof}
    for level, index, children in reversed(nodes):
        above = proofs.pop((level, index))
        for i, _ in enumerate(children):
            proofs[level - 1, index * FAN + i] = [("".join(children[:i]), "".join(children[i + 1:])), *above]
    return {place: found for (_, place), found in proofs.items()}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of sorted batches, gathered by tree and block."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["tree"], row["block"]) != (held[0]["tree"], held[0]["block"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** BLOCK_LEVELS).cast("long"))


def climb(nodes: DataFrame) -> DataFrame:
    """The digests of each block's top nodes, as leaves of a smaller tree.
    Rows are (tree, place, n, digest)."""

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = []
        for rows in _blocks(batches):
            n = rows[0]["n"]
            levels = min(BLOCK_LEVELS, levels_above(n))
            digests = [row["digest"] for row in rows]
            top = join_digests(sweep_up(rows[0]["place"], digests, n, levels)[-1][2]) if levels else digests[0]
            tops.append({"tree": rows[0]["tree"], "place": rows[0]["block"], "n": -(-n // FAN ** BLOCK_LEVELS), "digest": top})
        if tops:
            yield pa.RecordBatch.from_pylist(tops, pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string())]))

    return _by_block(_with_block(nodes.select("tree", "place", "n", "digest"))).mapInArrow(
        up, "tree long, place long, n long, digest string")


def descend(nodes: DataFrame, proofs: DataFrame) -> DataFrame:
    """Add ``proof`` to rows (tree, place, n, digest, ...), given the proofs of
    their blocks' top nodes as rows (tree, place, proof)."""
    carried = [c for c in nodes.columns if c not in ("tree", "place", "n", "digest")]
    kinds = dict(nodes.dtypes)
    columns = ["tree", "place", "digest", *carried]

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top, *rows in _blocks(batches):
            n, proof = rows[0]["n"], [(p["before"], p["after"]) for p in top["proof"]]
            levels = min(BLOCK_LEVELS, levels_above(n))
            found = {rows[0]["place"]: proof}
            if levels:
                found = sweep_down(sweep_up(rows[0]["place"], [r["digest"] for r in rows], n, levels), proof)
            for start in range(0, len(rows), _OUT_ROWS):
                some = rows[start:start + _OUT_ROWS]
                proved = [[{"before": b, "after": a} for b, a in found[r["place"]]] for r in some]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[c] for r in some], types[c]) for c in columns), pa.array(proved, _PROOF_TYPE)], [*columns, "proof"])

    arrow = {"bigint": pa.int64(), "string": pa.string()}
    types = {c: arrow[kinds[c]] for c in columns}
    # A block's proof comes in front of its leaves.
    tops = proofs.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "proof")
    both = _with_block(nodes).unionByName(tops, allowMissingColumns=True)
    return _by_block(both).mapInArrow(down, ", ".join(f"{c} {kinds[c]}" for c in columns) + f", proof {PROOF}")


def _sweep(spark: SparkSession, leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of digests up to one per tree: the rounds, and the roots."""
    rounds, nodes = [], leaves
    while nodes.where("n > 1").limit(1).count():
        rounds.append(nodes)
        nodes = store_and_reload(spark, climb(nodes), scratch_path(spark, "tree-level"))
    return rounds, nodes


def prove(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Build the manifest of rows (source, id, leaf, ...), further columns being
    long or string, and add ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf's level to the last, the digests before and
    after the node on the leaf's way to the root.
    """
    sources = rows.groupBy("source").agg(F.lit(0).cast("long").alias("tree"))
    sources = store_and_reload(spark, number_leaves(spark, sources, ["source"]).select("source", F.col("place").alias("tree")),
                               scratch_path(spark, "sources"))
    named = sources.withColumnRenamed("source", "named")
    leaves = rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named", "source").withColumnRenamed("leaf", "digest")
    rounds, subroots = _sweep(spark, number_leaves(spark, leaves, ["id", "digest"]))

    total = sources.count()
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(total).cast("long").alias("n"), "digest")
    top_rounds, root = _sweep(spark, tops)
    proofs = root.select("tree", "place", F.expr(f"cast(array() as {PROOF})").alias("proof"))
    for nodes in reversed(top_rounds):
        proofs = descend(nodes, proofs)
    proofs = store_and_reload(spark, proofs.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof"),
                              scratch_path(spark, "source-proofs"))
    for nodes in reversed(rounds):
        proofs = descend(nodes, proofs)
    if not rounds:
        proofs = leaves.join(proofs, "tree").withColumn("place", F.lit(0))
    # One digest reaches the driver.
    top = root.first()
    roots = store_and_reload(spark, subroots.join(sources, "tree").select(
        "tree", "source", F.col("digest").alias("subroot"), F.lit(top and top["digest"]).alias("root")), scratch_path(spark, "roots"))
    return proofs.join(roots, "tree").withColumnRenamed("digest", "leaf").drop("tree", "place")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
