"""Groups kept over export batches equal those of all lines at once, after every batch."""

from __future__ import annotations

import random

from hopgraph.functions.java_hash import java_string_hash
from hopgraph.streaming.history_components import quarantined_lines, stream_history_components


def _groups(histories: list[list[str]]) -> set[frozenset[str]]:
    found: list[set[str]] = []
    for items in histories:
        joined = set(items)
        for other in [g for g in found if g & joined]:
            found.remove(other)
            joined |= other
        found.append(joined)
    return {frozenset(g) for g in found if g}


def test_every_batch_leaves_the_groups_of_all_lines_so_far(spark, tmp_path):
    """Made-up lines; "Aa" and "BB" have the same Java id, and some lines are malformed."""
    rnd = random.Random(6)
    names = ["Aa", "BB", *(f"n{i}" for i in range(60))]
    lines, kept, bad = [], [], 0
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for batch in range(4):
        new = []
        for _ in range(12):
            items = [rnd.choice(names) for _ in range(rnd.choice([0, 1, 2, 2, 3, 8]))]
            broken = rnd.random() < 0.1
            new.append((len(lines) + len(new), f"b{batch}", "[" + ", ".join(f"'{i}'" for i in items) + ("" if broken else "]")))
            bad += broken
            if not broken:
                kept.append(items[-6:])
        lines += new
        spark.createDataFrame(new, "line_no long, batch string, line string").coalesce(1).write.mode("append").parquet(landing)
        rows = stream_history_components(spark, landing, out, compact_every=2).collect()
        by_name: dict[tuple, set[str]] = {}
        for r in rows:
            by_name.setdefault((r["component"], r["representative"]), set()).add(r["item"])
        assert len(rows) == len({r["item"] for r in rows})
        assert {frozenset(g) for g in by_name.values()} == _groups(kept)
        ids = {r["item"]: r["id"] for r in spark.createDataFrame([(n,) for n in names], "item string").select(
            "item", java_string_hash("item").alias("id")).collect()}
        assert all(min((ids[i], i) for i in g) == name for name, g in by_name.items())
        assert quarantined_lines(spark, out).count() == bad
