"""Cut vertices, communities and core numbers against plain versions on small graphs."""

from __future__ import annotations

import random

import pytest

from hopgraph.operators.sequences import pair_counts
from hopgraph.plans import bridges, communities, cores
from hopgraph.plans.iterate import RoundStore
from hopgraph.plans.undirected import numbered


def _random_histories(seed: int) -> list[list[str]]:
    """Made-up histories: a few dense groups, chains between them, and items alone."""
    rnd = random.Random(seed)
    found = [["alone"], ["twice", "twice"], []]
    for group in range(4):
        names = [f"g{group}-{i}" for i in range(rnd.randint(2, 7))]
        found += [rnd.choices(names, k=rnd.randint(2, 4)) for _ in range(rnd.randint(3, 10))]
        if rnd.random() < 0.7:
            found.append([names[0], f"between-{group}", f"g{rnd.randrange(4)}-0"])
    found += [[f"chain-{i}", f"chain-{i + 1}"] for i in range(5)]
    return found


def _neighbours(histories) -> dict[str, set[str]]:
    near = {item: set() for items in histories for item in items}
    for items in histories:
        for item in items:
            near[item] |= set(items) - {item}
    return near


def _reached(near, start, without=None) -> set[str]:
    seen, todo = {start}, [start]
    while todo:
        new = near[todo.pop()] - seen - {without}
        seen |= new
        todo += new
    return seen


def _graph(spark, histories, purpose):
    rows = spark.createDataFrame(list(enumerate(histories)), "id long, items array<string>")
    store = RoundStore(spark, purpose=purpose)
    return numbered(store, rows.selectExpr("explode(items) as item"), pair_counts(rows, "id")), store


@pytest.mark.parametrize("seed", [1, 2])
def test_cut_vertices_equal_removing_each_item_in_turn(spark, seed):
    histories = _random_histories(seed)
    near = _neighbours(histories)
    expected = {}
    for item in near:
        pieces = {frozenset(_reached(near, other, without=item)) for other in near[item]}
        if len(pieces) > 1:
            expected[item] = len(pieces)
    graph, store = _graph(spark, histories, "bridges")
    got = graph.named(bridges.cut_vertices(spark, graph, store)).collect()
    assert {r["item"]: r["pieces"] for r in got} == expected
    assert expected["chain-2"] == 2


def test_core_numbers_equal_peeling(spark):
    histories = _random_histories(3)
    near = _neighbours(histories)
    left, expected, k = {item: set(others) for item, others in near.items()}, {}, 0
    while left:
        item = min(left, key=lambda i: len(left[i]))
        k = max(k, len(left[item]))
        expected[item] = k
        for other in left.pop(item):
            left[other].discard(item)
    graph, store = _graph(spark, histories, "cores")
    assert {r["item"]: r["core"] for r in graph.named(cores.core_numbers(graph, store)).collect()} == expected
    assert expected["alone"] == expected["twice"] == 0


def test_communities_are_connected_and_find_dense_groups(spark):
    rnd = random.Random(4)
    groups = [[f"g{g}-{i}" for i in range(6)] for g in range(4)]
    histories = [rnd.choices(g, k=4) for g in groups for _ in range(15)] + [["g0-0", "g1-0"], ["g2-0", "g3-0"], ["alone"]]
    near = _neighbours(histories)
    graph, store = _graph(spark, histories, "communities")
    found = {r["item"]: r["community"] for r in graph.named(communities.communities(spark, graph, store)).collect()}
    assert found.keys() == near.keys()
    assert len(set(found.values())) == 5
    for group in [*groups, ["alone"]]:
        assert len({found[i] for i in group if i in found}) == 1
    for item in found:
        members = {i for i in found if found[i] == found[item]}
        assert _reached({i: near[i] & members for i in members}, item) == members


def test_empty_graphs_give_no_rows(spark):
    graph, store = _graph(spark, [], "empty")
    assert bridges.cut_vertices(spark, graph, store).count() == 0
    assert cores.core_numbers(graph, RoundStore(spark, purpose="empty")).count() == 0
    assert communities.communities(spark, graph, RoundStore(spark, purpose="empty")).count() == 0
