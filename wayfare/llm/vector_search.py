"""Exact top-k search by inner product with two trees.

Vectors are packed into blocks of a few thousand; each block has a cover tree:
every node has a centre among its points and a radius that covers them, and
children's radii are at most half as large. Query blocks meet candidate
blocks, and their trees are walked together: a pair of nodes is left out when
no point of one can reach, for any query of the other, the worst of the k
scores held so far. What is left is scored exactly.

Components become integers, floor(scale * x), so scores are exact and ties are
real; ties go to the smaller id. Vectors that are null or hold null or
non-finite components take no part. A shorter vector counts as ending in
zeros. Rows that repeat an id are rows of their own: each repeated query row
gets its own ranks, and may find its twin.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from wayfare.plans.storage import store_and_reload
from wayfare.session import scratch_path

BLOCK_SCHEMA = "is_query boolean, n long, dims int, kind string, vectors binary, vec_ids binary, row_ids binary, nodes binary"
FOUND_SCHEMA = "query_row long, query_id long, vec_id long, vec_row long, score long"
_LEAF_POINTS = 256
# A node's points are order[first:last]; the first is its centre.
_NODE = np.dtype([("first", "<i4"), ("last", "<i4"), ("radius", "<f8"), ("child", "<i4"), ("children", "<i4")])


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the points so that each node is a range; returns that order and
    the nodes, the root first and siblings together."""
    order = np.arange(len(points))
    nodes = [[0, len(points), 0.0, 0, 0]]
    at = 0
    while at < len(nodes):
        first, last = nodes[at][:2]
        members = order[first:last]
        away = np.linalg.norm(points[members] - points[members[0]], axis=1)
        radius = float(away.max(initial=0.0))
        nodes[at][2] = radius
        if last - first > _LEAF_POINTS and radius > 0:
            groups, rest = [], members
            # A centre takes what lies within half the radius; the next centre is
            # the first point left. Where most points stand alone, splitting
            # would tell nothing, and the node stays whole.
            while len(rest) and len(groups) <= len(members) // 16:
                near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= radius / 2
                groups.append(rest[near])
                rest = rest[~near]
            if not len(rest):
                order[first:last] = np.concatenate(groups)
                nodes[at][3:] = [len(nodes), len(groups)]
                for group in groups:
                    nodes.append([first, first + len(group), 0.0, 0, 0])
                    first += len(group)
        at += 1
    return order, np.array([tuple(n) for n in nodes], dtype=_NODE)


@dataclass
class Block:
    vectors: np.ndarray
    vec_ids: np.ndarray
    row_ids: np.ndarray
    nodes: np.ndarray

    @staticmethod
    def unpack(row: tuple) -> Block:
        n, dims, kind, vectors, vec_ids, row_ids, nodes = row
        return Block(np.frombuffer(vectors, kind).reshape(n, dims).astype(np.float64), np.frombuffer(vec_ids, "<i8"),
                     np.frombuffer(row_ids, "<i8"), np.frombuffer(nodes, _NODE))


def _as_integers(vectors: pd.Series, scale: float) -> np.ndarray:
    dims = max(map(len, vectors))
    out = np.zeros((len(vectors), dims))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return np.floor(out * scale)


def _smallest_kind(values: np.ndarray) -> str:
    top = np.abs(values).max(initial=0)
    return "<i2" if top < 2 ** 15 else "<i4" if top < 2 ** 31 else "<f8"


def pack_blocks(vectors: DataFrame, is_query: str, scale: float, block_rows: int) -> DataFrame:
    """Rows (vec_id, embedding) as blocks with trees: all rows as candidates,
    and those where the SQL condition ``is_query`` holds as queries too."""

    def block(rows: pd.DataFrame, queries: bool) -> dict:
        values = _as_integers(rows["embedding"], scale)
        order, nodes = build_cover_tree(values)
        kind = _smallest_kind(values)
        return {"is_query": queries, "n": len(rows), "dims": values.shape[1], "kind": kind,
                "vectors": values[order].astype(kind).tobytes(), "vec_ids": rows["vec_id"].to_numpy("<i8")[order].tobytes(),
                "row_ids": rows["row_id"].to_numpy("<i8")[order].tobytes(), "nodes": nodes.tobytes()}

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, list[pd.DataFrame]] = {False: [], True: []}
        for frame in frames:
            for queries, rows in ((False, frame), (True, frame[frame["is_query"]])):
                held[queries].append(rows)
                if sum(map(len, held[queries])) >= block_rows:
                    together = pd.concat(held[queries])
                    full = len(together) // block_rows * block_rows
                    for first in range(0, full, block_rows):
                        yield pd.DataFrame([block(together[first:first + block_rows], queries)])
                    held[queries] = [together[full:]]
        for queries, rest in held.items():
            if sum(map(len, rest)):
                yield pd.DataFrame([block(pd.concat(rest), queries)])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                    F.expr(is_query).alias("is_query"), F.monotonically_increasing_id().alias("row_id")))
    return rows.mapInPandas(pack, BLOCK_SCHEMA)


def _exact_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    top = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if top < 2 ** 53:  # every partial sum is a whole number that a double holds
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def search_block(queries: Block, candidates: Block, k: int) -> pd.DataFrame:
    """The k best candidates of each query, by walking both trees."""
    dims = max(queries.vectors.shape[1], candidates.vectors.shape[1])
    q, c = (np.pad(b.vectors, ((0, 0), (0, dims - b.vectors.shape[1]))) for b in (queries, candidates))
    worst = np.full(len(q), -np.inf)
    held = pd.DataFrame({"query": [], "score": [], "vec_id": [], "vec_row": []}, dtype="int64")
    q_norm, c_norm = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)

    def reach(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most that a point of ``b`` can score for a query of ``a``."""
        centres = q[a["first"]] @ c[b["first"]].T
        slack = (q_norm[a["first"]] + a["radius"])[:, None] * b["radius"] + a["radius"][:, None] * c_norm[b["first"]]
        return centres + slack + 1e-9 * (np.abs(centres) + slack) + 1e-6

    start = reach(queries.nodes[:1], candidates.nodes[:1])[0, 0]
    heap = [(-start, 0, 0)]  # the most promising pair first
    while heap:
        most, i, j = heapq.heappop(heap)
        a, b = queries.nodes[i], candidates.nodes[j]
        rows = slice(a["first"], a["last"])
        if -most < worst[rows].min():
            continue
        if a["children"] or b["children"]:
            split_query = a["children"] and (not b["children"] or a["radius"] > b["radius"])
            first, n = (a["child"], a["children"]) if split_query else (b["child"], b["children"])
            inner = np.arange(first, first + n)
            mosts = reach(queries.nodes[inner], candidates.nodes[j:j + 1])[:, 0] if split_query else \
                reach(queries.nodes[i:i + 1], candidates.nodes[inner])[0]
            for child, bound in zip(inner.tolist(), mosts.tolist()):
                heapq.heappush(heap, (-bound, child, j) if split_query else (-bound, i, child))
            continue
        columns = slice(b["first"], b["last"])
        scores = _exact_scores(q[rows], c[columns])
        good = (scores >= worst[rows, None]) & (queries.row_ids[rows, None] != candidates.row_ids[None, columns])
        query, column = np.nonzero(good)
        if not len(query):
            continue
        new = pd.DataFrame({"query": query + a["first"], "score": scores[query, column],
                            "vec_id": candidates.vec_ids[columns][column], "vec_row": candidates.row_ids[columns][column]})
        touched = held["query"].between(a["first"], a["last"] - 1)
        both = pd.concat([held[touched], new]).sort_values(["query", "score", "vec_id", "vec_row"], ascending=[True, False, True, True])
        best = both[both.groupby("query").cumcount() < k]
        held = pd.concat([held[~touched], best])
        full = best.groupby("query")["score"].agg(["size", "min"])
        full = full[full["size"] == k]
        worst[full.index.to_numpy(dtype=np.int64)] = full["min"]
    at = held["query"].to_numpy(dtype=np.int64)
    return pd.DataFrame({"query_row": queries.row_ids[at], "query_id": queries.vec_ids[at], "vec_id": held["vec_id"],
                         "vec_row": held["vec_row"], "score": held["score"]})


def top_k_by_inner_product(spark: SparkSession, vectors: DataFrame, is_query: str, k: int, scale: float = 256.0,
                           block_rows: int = 4096) -> DataFrame:
    """The ``k`` highest-scoring other rows of each query row: query_id, rank
    from 1, vec_id, score."""
    blocks = store_and_reload(spark, pack_blocks(vectors, is_query, scale, block_rows), scratch_path(spark, "vector-blocks"))
    fields = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")[1:]]
    candidates, queries = (blocks.where(c).select(F.struct(*fields).alias(name))
                           for c, name in (("not is_query", "candidates"), ("is_query", "queries")))
    # Every query block visits every group of candidate blocks.
    groups = max(1, candidates.count())
    numbered = candidates.withColumn("group", F.pmod(F.xxhash64("candidates.row_ids"), F.lit(groups)))
    visiting = queries.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for query_block, candidate_block in zip(frame["queries"], frame["candidates"]):
                a, b = (Block.unpack(tuple(block[f] for f in fields)) for block in (query_block, candidate_block))
                yield search_block(a, b, k)

    found = numbered.join(visiting, "group").select("queries", "candidates").mapInPandas(search, FOUND_SCHEMA)
    best = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id", "vec_row")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k_by_inner_product(spark, vectors, "vec_id % 50 = 0", 5)
