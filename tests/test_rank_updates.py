"""Updated ranks against a direct solution, and ranking ranges against resampling history by history."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from hopgraph.plans.graph import build_graph
from hopgraph.plans.rank_updates import TOLERANCE, update_ranks
from hopgraph.sources.published import PublishedTables

SCHEMA = "k long, items array<string>"


def _histories(seed: int, n: int) -> list[list[str]]:
    """Made-up histories in which low-numbered items are the popular ones."""
    rnd = random.Random(seed)
    return [[f"i{int(25 * rnd.random() ** 2)}" for _ in range(rnd.randrange(1, 6))] for _ in range(n)]


def _solved(histories: list[list[str]]) -> dict[str, float]:
    items = sorted({i for h in histories for i in h})
    at = {i: k for k, i in enumerate(items)}
    counts = np.zeros((len(items), len(items)))
    for h in histories:
        for j in range(len(h)):
            for i in range(j):
                counts[at[h[i]], at[h[j]]] += 1
    shares = counts / np.maximum(1, counts.sum(1, keepdims=True))
    return dict(zip(items, np.linalg.solve(np.eye(len(items)) - 0.85 * shares.T, np.full(len(items), 0.15))))


def test_updated_ranks_solve_the_changed_graph_with_fewer_pushes(spark, tmp_path):
    histories = _histories(1, 150)
    out = PublishedTables(spark, str(tmp_path / "ranks"))
    sent = []
    # An item appears, a history grows and an item vanishes with its only history.
    versions = [histories + [["gone", "i3"]], histories + [["i20", "new", "new"]], histories + [["i20", "new", "new"]]]
    for rows in versions:
        g = build_graph(spark.createDataFrame(list(enumerate(rows)), SCHEMA), "k")
        got = {r["item"]: r for r in update_ranks(spark, g.items, g.edges, out).collect()}
        want = _solved(rows)
        assert got.keys() == want.keys()
        assert all(abs(got[i]["rank"] / want[i] - 1) <= TOLERANCE / 0.15 + 1e-9 for i in want)
        sent.append(sum(r["sent"] for r in got.values()))
    assert sent[1] < sent[0] and sent[2] == 0
    assert out.version() == 3


def _scores(histories: list[list[str]]) -> dict[str, float]:
    visits, links, total, scores = Counter(), Counter(), Counter(), defaultdict(float)
    for h in histories:
        visits.update(h)
        for j in range(len(h)):
            for i in range(j):
                links[h[i], h[j]] += j - i
                total[h[i]] += j - i
    for (u, v), w in links.items():
        scores[v] += visits[u] * w / total[u]
    return scores
