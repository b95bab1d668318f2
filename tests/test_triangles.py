"""Triangle counting: what is counted, and how many rows move for it."""

from __future__ import annotations

import pytest

from hopgraph.plans import triangles as tri


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(
        shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pairs_of_neighbours_are_not_shuffled(spark, no_broadcasts):
    """Two sides of 60 vertices have 3,600 edges and over 100,000 pairs of neighbours."""
    pairs = [(f"a{i}", f"b{j}") for i in range(60) for j in range(60)] + [("a0", "a1")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    items = spark.createDataFrame([(f"{s}{i}",) for s in "abc" for i in range(60)], "item string")
    counts = tri.triangle_counts(items, edges)
    found = {r["item"]: r["triangles"] for r in counts.collect()}
    assert found == {f"{s}{i}": {"a": 60 if i < 2 else 0, "b": 1, "c": 0}[s] for s in "abc" for i in range(60)}
    assert shuffled_rows(counts._jdf.queryExecution().executedPlan()) < 40_000
