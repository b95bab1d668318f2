"""Text-file histories, generic row sequences and vertex ids."""

from __future__ import annotations

import os
import tempfile

import pytest

from hopgraph.functions.vertex_ids import vertex_ids
from hopgraph.operators.sequences import sequences_from_rows


def _text_file(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="hopgraph-lines-")
    path = os.path.join(folder, "histories.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_sequences_from_rows_keeps_the_last_items_in_order(spark):
    rows = [(1, t, f"e{t}") for t in range(9)] + [(2, 5, "x"), (2, 1, "y"), (2, None, "z"), (3, 1, None)]
    df = spark.createDataFrame(rows, "k long, t int, e string")
    got = {r["k"]: list(r["items"]) for r in sequences_from_rows(df, "k", ["t"], "e").collect()}
    assert got == {1: ["e3", "e4", "e5", "e6", "e7", "e8"], 2: ["z", "y", "x"]}


def test_vertex_ids_raise_on_java_collisions(spark):
    items = spark.createDataFrame([("Aa",), ("BB",), ("HP",)], "item string")
    with pytest.raises(ValueError):
        vertex_ids(items, "java")
    ids = {r["item"]: r["id"] for r in vertex_ids(items, "java", check=False).collect()}
    assert ids == {"Aa": 2112, "BB": 2112, "HP": 2312}
    assert vertex_ids(items).count() == 3
