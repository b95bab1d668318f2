"""Shards hold every row once, are near equal in bytes, and number their rows without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from hopgraph.llm import sharding


def test_equal_sizes_with_ties_and_nulls(spark):
    draw = random.Random(3)
    texts = ["x" * int(draw.lognormvariate(5, 1)) for _ in range(3000)] + ["same text"] * 1000 + [None, ""]
    rows = [(i, t, None if i % 9 == 0 else "en", "hot" if i % 3 else f"s{i % 50}", 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    got = sharding.shard_documents(df, shards=13).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(13))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len(t or "") + 16 for t in texts)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string, lang string, source string"
    same = spark.createDataFrame([(None, "abc", None, None)] * 80, schema)
    counts = sharding.shard_documents(same, shards=8).groupBy("shard").count().collect()
    assert [r["count"] for r in counts] == [10] * 8
    assert sharding.shard_documents(spark.createDataFrame([], schema)).count() == 0
