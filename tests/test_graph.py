"""Graph operators against brute-force answers on small graphs with odd shapes."""

import numpy as np
import pytest

from touchline.operators.graph import connected_components, pagerank


def exact_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[s], index[d]] += w
    out = m.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = m[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1 - d) / n + d * P^T r, solved directly.
    r = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r / r.sum()))


@pytest.mark.parametrize(
    "edges",
    [
        # A chain into a dangling node, a self-loop and a repeated edge.
        [("a", "b", 1), ("b", "c", 2), ("c", "c", 1), ("b", "c", 1), ("c", "d", 1)],
        # Two separate cycles and a node that only receives.
        [("x", "y", 1), ("y", "x", 3), ("p", "q", 1), ("q", "p", 1), ("p", "sink", 5)],
    ],
)
def test_pagerank_matches_linear_solve(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    for node, rank in want.items():
        assert abs(got[node] - rank) <= 1e-7 * rank
    assert abs(sum(got.values()) - 1.0) < 1e-12


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_match_union_find(spark):
    # Club names here are made up for the test.
    rng = np.random.default_rng(7)
    names = [f"club {i:03d}" for i in range(120)] + ["Ålesund", "ålesund", "Zeta "]
    pairs = [(names[a], names[b]) for a, b in rng.integers(0, len(names), size=(90, 2))]
    # A long path, which needs many label-propagation rounds, plus a lone self-loop.
    pairs += [(f"path {i:02d}", f"path {i + 1:02d}") for i in range(40)]
    pairs += [("alone", "alone")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(pairs)


def test_graph_loops_raise_when_they_do_not_converge(spark):
    path = [(f"path {i:02d}", f"path {i + 1:02d}", 1) for i in range(40)]
    df = spark.createDataFrame(path, "src string, dst string, weight bigint")
    with pytest.raises(RuntimeError, match="not converged"):
        connected_components(df.select("src", "dst"), max_rounds=1)
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank(df, max_rounds=1, rounds_per_check=1)
