"""Merger chains against a brute-force walk over made-up graphs with
chains, forks, repeats, self loops and cycles."""

import random
from collections import deque

from plazas.operators.graph import final_successors


def brute_force(edges):
    adj = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
    out = set()
    for src in adj:
        dist = {src: 0}
        queue = deque([src])
        while queue:
            n = queue.popleft()
            for m in adj.get(n, ()):
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
        finals = {(src, n, d) for n, d in dist.items() if n != src and n not in adj}
        out |= finals if finals else {(src, None, None)}
    return out


def run(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {tuple(r) for r in final_successors(df).collect()}


def test_chain_fork_cycle(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 4), (5, 6), (6, 5), (7, 5), (8, 9), (8, 10), (8, 10),
             (11, 11), (12, None), (13, 13), (13, 14)]
    assert run(spark, edges) == brute_force(edges)


def test_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(35)]
        assert run(spark, edges) == brute_force(edges)


def test_a_long_chain_takes_few_rounds(spark):
    """A thousand mergers in a row, with a fork in the middle and a cycle aside."""
    edges = [(i, i + 1) for i in range(1000)] + [(500, 2000), (2000, 700), (3000, 3001), (3001, 3000), (3002, 3000)]
    found = final_successors(spark.createDataFrame(edges, "src long, dst long")).collect()
    hops = {r.src: (r.final, r.hops) for r in found}
    assert len(found) == len(hops) == 1004
    assert hops[999] == (1000, 1) and hops[600] == (1000, 400)
    assert hops[500] == (1000, 302) and hops[0] == (1000, 802) and hops[3002] == (None, None)
