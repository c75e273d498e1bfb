"""The companion graph: passengers linked by repeated co-travel.

Nodes are the passengers of ``flown_together`` pairs, edges those pairs,
weighted by their number of shared flights. The algorithms are iterative;
each round is a handful of joins and grouped aggregations over edge and
node tables, and the state of every round is checkpointed to the shared
checkpoint folder so the plan never grows and a lost executor only repeats
the current round. Each round asks Spark for one number (a count or a
change) to decide whether to go on; no table passes through the driver.

A very well connected passenger (the placeholder for unidentified
travellers links thousands of others) is one hot key in the per-node
aggregations, which Spark combines partially before the shuffle, and in the
edge joins, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.companions import both_directions, shared_flight_counts
from wayfare.session import checkpoint_root


def companion_edges(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Undirected weighted edges (passenger_1 < passenger_2, weight)."""
    return (shared_flight_counts(legs, more_than)
            .select("passenger_1", "passenger_2", F.col("n_flights_together").alias("weight")))


def _keep(df: DataFrame) -> DataFrame:
    """Materialize a round's state in the checkpoint folder, cutting lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    # Link every larger neighbour of a node to the smallest node of its
    # neighbourhood (the node included).
    directed = (edges.select(F.col("u").alias("a"), F.col("v").alias("b"))
                .unionByName(edges.select(F.col("v").alias("a"), F.col("u").alias("b"))))
    # Kept before the join: only then can a node of very many edges be split.
    least = _keep(directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    return (directed.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Link every node and its smaller neighbours to the smallest of them.
    oriented = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
    least = _keep(oriented.groupBy("hi").agg(F.min("lo").alias("m")))
    linked = oriented.join(least, "hi")
    return (linked.select(F.col("lo").alias("u"), F.col("m").alias("v"))
            .unionByName(linked.select(F.col("hi").alias("u"), F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) with component the smallest node id of its part.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract every component into a star around its smallest node in a
    logarithmic number of rounds, each a pair of grouped minima and joins.
    """
    current = _keep(edges.select(F.col("passenger_1").alias("u"), F.col("passenger_2").alias("v"))
                    .where(F.col("u") != F.col("v")).distinct())
    for _ in range(max_rounds):
        updated = _keep(_small_star(_large_star(current)))
        changed = (updated.exceptAll(current).limit(1).count()
                   + current.exceptAll(updated).limit(1).count())
        current = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    # Now every edge joins a node to its component's smallest node.
    label = current.groupBy("u").agg(F.min("v").alias("component"))
    return label.select(F.col("u").alias("node"), "component").unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()


def travel_groups(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Connected components of the companion graph: each node with its
    group id (smallest member id) and group size."""
    parts = connected_components(companion_edges(legs, more_than))
    # Kept before the join, so that a giant group can be split.
    sizes = _keep(parts.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")))
    return (parts.join(sizes, "component")
            .select(F.col("node").alias("passenger_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint")))


def companion_distance(legs: DataFrame, source: int | None = None, more_than: int = 3,
                       max_rounds: int = 10_000) -> DataFrame:
    """Fewest companion-graph hops from ``source`` to every node it reaches
    (breadth-first search, one round per hop). ``source`` defaults to the
    smallest passenger_1 of the companion pairs."""
    spark: SparkSession = legs.sparkSession
    edges = _keep(companion_edges(legs, more_than))
    if source is None:
        first = edges.agg(F.min("passenger_1")).collect()[0][0]
        if first is None:
            return spark.createDataFrame([], "passenger_id bigint, hops bigint")
        source = int(first)
    adjacency = both_directions(edges.withColumnRenamed("weight", "n_flights_together")).select(
        F.col("passenger_id").alias("node"), F.col("companion_id").alias("next"))
    adjacency = _keep(adjacency)
    reached = _keep(spark.createDataFrame([(source, 0)], "passenger_id bigint, hops bigint"))
    frontier = reached.select(F.col("passenger_id").alias("node"))
    for hop in range(1, max_rounds + 1):
        step = (frontier.join(adjacency, "node").select(F.col("next").alias("passenger_id"))
                .distinct().join(reached, "passenger_id", "left_anti"))
        step = _keep(step.select("passenger_id", F.lit(hop).cast("bigint").alias("hops")))
        if step.limit(1).count() == 0:
            break
        reached = _keep(reached.unionByName(step))
        frontier = step.select(F.col("passenger_id").alias("node"))
    else:
        raise RuntimeError(f"passengers are more than {max_rounds} hops away")
    return reached


def companion_rank(legs: DataFrame, more_than: int = 3, damping: float = 0.85,
                   tolerance: float = 1e-5, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank of the companion graph.

    rank(v) = (1 - d)/N + d * sum over neighbours u of rank(u) * w(u,v) / W(u),
    found by Chebyshev iteration: each round applies this rule to the ranks and
    goes on beyond its result, away from the ranks of the round before. As edges have
    no direction, this needs about a third of the rounds of repeating the rule alone.
    Iteration stops once the rule moves no node's rank by more than ``tolerance`` of its
    value; the remaining error is then below tolerance * d / (1 - d) relative.
    Iteration starts from ranks proportional to each node's total weight,
    the walk's stationary vector without teleporting, which is close to the
    answer. Every round's ranks are checkpointed, so plans stay one round
    long and a lost executor replays at most one round.
    """
    edges = _keep(companion_edges(legs, more_than))
    directed = (edges.select(F.col("passenger_1").alias("u"), F.col("passenger_2").alias("v"), "weight")
                .unionByName(edges.select(F.col("passenger_2").alias("u"),
                                          F.col("passenger_1").alias("v"), "weight")))
    # Kept before the join, so that a passenger of very many companions can be split.
    out_weight = _keep(directed.groupBy("u").agg(F.sum("weight").alias("_total")))
    transition = _keep(directed.join(out_weight, "u")
                       .select("u", "v", (F.col("weight") / F.col("_total")).alias("p")))
    n = out_weight.count()
    if n == 0:
        return legs.sparkSession.createDataFrame([], "passenger_id bigint, rank double")
    base = (1.0 - damping) / n
    grand_total = out_weight.agg(F.sum("_total")).collect()[0][0]
    ranks = _keep(out_weight.select(F.col("u").alias("node"),
                                    (F.col("_total") / F.lit(float(grand_total))).alias("rank"),
                                    F.lit(0.0).alias("_before")))
    beyond = 1.0  # how far to go: the first round only applies the rule
    for done in range(max_rounds):
        spread = (ranks.join(transition, ranks.node == transition.u)
                  .groupBy("v").agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        ruled = F.lit(base) + F.lit(damping) * F.col("_in")
        # The old rank rides along so the round's largest relative move is
        # read from the checkpointed table without another join.
        updated = _keep(spread.join(ranks, spread.v == ranks.node)
                        .select("node", ruled.alias("_ruled"), F.col("rank").alias("_old"),
                                (F.col("_before") + F.lit(beyond) * (ruled - F.col("_before"))).alias("rank")))
        moved = updated.agg(F.max(F.abs(F.col("_ruled") - F.col("_old")) / F.col("_ruled"))).collect()[0][0]
        if moved is not None and moved <= tolerance:
            break
        ranks = updated.select("node", "rank", F.col("_old").alias("_before"))
        beyond = 1 / (1 - damping ** 2 * beyond / (4 if done else 2))
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    return updated.select(F.col("node").alias("passenger_id"), F.col("_ruled").alias("rank"))
