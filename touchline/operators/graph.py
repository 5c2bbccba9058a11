"""Iterative graph algorithms on DataFrames of weighted edges.

Both algorithms run a bounded number of join-and-aggregate rounds; every few
rounds the state is checkpointed to the session's reliable checkpoint folder,
which cuts the lineage (so a lost executor recomputes at most a few rounds)
and keeps query plans small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.sources.tables import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_rounds: int = 500,
    rounds_per_check: int = 10,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)`` rows.

    Nodes without out-edges spread their rank evenly over all nodes, and ranks sum
    to 1.  With that rule the rank vector is proportional to the solution of
    ``x = (1 - d) / n + d * P^T x``, whose iteration needs no global sum per round;
    the result is normalised once at the end.  Every node also gets a zero-weight
    edge to itself, so each round is one join and one aggregate, no node drops out,
    and the node's previous value travels with it.  The largest relative change of
    a round is collected while its state is checkpointed; rounds stop once it is
    below ``tolerance`` (the remaining error is then about ``tolerance / (1 - d)``).

    Raises ``RuntimeError`` when ``max_rounds`` rounds do not get there.
    Returns ``(node, rank)``."""
    spark = edges.sparkSession
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    steps = weights.join(out_weight, "src").select(
        F.col("src").alias("node"), "dst", (F.col("w") / F.col("out_w")).alias("p")
    )
    anchors = nodes.select("node", F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    # Partitioned like each round's aggregate output (by node, into the session's shuffle
    # partitions), so a sort-merge join of the two needs no new shuffle of the edges.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    transition = _cut(steps.unionByName(anchors).repartition(shuffle_partitions, "node"))
    n = transition.select("node").distinct().count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    base = (1.0 - damping) / n
    ranks = _cut(transition.select("node").distinct().withColumn("x", F.lit(1.0 / n)))
    done = 0
    while done < max_rounds:
        current = ranks
        for _ in range(rounds_per_check):
            current = (
                transition.join(current, "node")
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    (F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"),
                    F.max(F.when(F.col("node") == F.col("dst"), F.col("x"))).alias("previous"),
                )
                .select("node", "x", "previous")
            )
        change = Observation(f"pagerank_{uuid.uuid4().hex}")
        measured = current.observe(
            change, F.max(F.abs(F.col("x") - F.col("previous")) / F.col("x")).alias("c")
        )
        ranks = _cut(measured.select("node", "x"))
        done += rounds_per_check
        largest = change.get["c"]
        if largest is None or largest < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {done} rounds: last change {largest}")
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of an undirected graph given as ``(src, dst)`` rows.

    Alternates the large-star and small-star operations (Kiveris et al., 2014)
    until the edge set is a star around each component's smallest node, which
    takes O(log^2 n) rounds.  Every node, isolated ones included, is returned as
    ``(node, component)`` where ``component`` is the smallest node in its
    component by the column's ordering.  Raises ``RuntimeError`` when ``max_rounds``
    rounds do not get there."""
    nodes = _cut(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    )
    links, state = _cut_and_digest(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    for _ in range(max_rounds):
        before = state
        links, state = _cut_and_digest(_small_star(_large_star(links)))
        if state == before:
            break
    else:
        raise RuntimeError(f"connected components have not converged after {max_rounds} rounds")
    # In the final stars every edge joins a node ``a`` to its component's root ``b``.
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def _cut_and_digest(links: DataFrame) -> tuple[DataFrame, tuple[int, int | None, int | None]]:
    """Checkpoint distinct edges and collect a digest of the set in the same pass."""
    digest = Observation(f"links_{uuid.uuid4().hex}")
    measured = links.observe(
        digest,
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("a", "b")).alias("x"),
        F.bit_xor(F.xxhash64("b", "a")).alias("y"),
    )
    stored = _cut(measured)
    found = digest.get
    return stored, (found["n"], found["x"], found["y"])


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest
    neighbourhood member (the node itself included)."""
    adjacent = _both_ways(links)
    smallest = adjacent.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least(F.col("u"), F.col("m")).alias("m")
    )
    return (
        adjacent.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    joined = smaller.join(smallest, "u")
    spokes = joined.select(F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b"))
    centres = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centres).filter(F.col("a") != F.col("b")).distinct()
