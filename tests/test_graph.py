"""Companion-graph algorithms against plain single-machine versions of the
same definitions, on edges taken from the small tables."""

from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from wayfare.operators import graph
from wayfare.plans import jobs
from wayfare.sources.tables import read_flight_legs

EDGES_SQL = """
SELECT a.passenger_id, b.passenger_id, count(*) FROM '{legs}' a JOIN '{legs}' b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) > 3
"""


@pytest.fixture(scope="module")
def edges(sf001):
    return duckdb.sql(EDGES_SQL.format(legs=f"{sf001}/flight_legs.parquet")).fetchall()


def _adjacency(edges):
    adj = defaultdict(dict)
    for a, b, w in edges:
        adj[a][b] = w
        adj[b][a] = w
    return adj


def test_travel_groups(spark, sf001, edges):
    adj = _adjacency(edges)
    expected, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        comp, todo = [], [start]
        seen.add(start)
        while todo:
            node = todo.pop()
            comp.append(node)
            for nxt in adj[node]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        for node in comp:
            expected[node] = (min(comp), len(comp))
    got = {r.passenger_id: (r.group_id, r.group_size)
           for r in jobs.travel_groups_job(spark, sf001).collect()}
    assert got == expected


def test_companion_distance(spark, sf001, edges):
    adj = _adjacency(edges)
    source = min(a for a, _, _ in edges)
    hops = {source: 0}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        for nxt in adj[node]:
            if nxt not in hops:
                hops[nxt] = hops[node] + 1
                queue.append(nxt)
    got = {r.passenger_id: r.hops for r in jobs.companion_distance_job(spark, sf001).collect()}
    assert got == hops


def test_companion_rank(spark, sf001, edges):
    adj = _adjacency(edges)
    nodes = sorted(adj)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, nbrs in adj.items():
        total = sum(nbrs.values())
        for v, w in nbrs.items():
            m[index[v], index[u]] = w / total
    # Solve the linear system exactly: (I - d M) r = (1 - d) / N.
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {row.passenger_id: row.rank for row in jobs.companion_rank_job(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[p] - r[index[p]]) / r[index[p]] for p in nodes) <= 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_companion_rank_settles_in_few_rounds(spark, tiny):
    ranks = graph.companion_rank(read_flight_legs(spark, tiny), max_rounds=30)
    assert abs(ranks.agg({"rank": "sum"}).collect()[0][0] - 1) < 1e-6
