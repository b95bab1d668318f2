"""The prefix trie of conversations, with totals over every subtree.

A node stands for one sequence of first turns, shared by all conversations that
start with it.  It is named by its smallest conversation and its depth, so the
nodes of one name lie on a path.

Totals come from parallel tree contraction.  Each round rakes all leaves into
their parents and compresses chains of nodes with a single child into their top
node.  A raked leaf knows its total; a compressed node's total is that of its
chain's top less what lies above it.  So the rounds, read backwards, give every
total.  The number of rounds grows with the logarithm of the trie's size, for
bushy tries and for long chains alike.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import written

#: Turns of one conversation, or nodes of one chain, that a window holds together at first.
BLOCK = 1024
#: Ids in one piece of a node's list of ended conversations.
IDS_PER_PIECE = 1000


def coded_turns(df: DataFrame) -> DataFrame:
    """``(conv_id, place, code_a, code_b, chars)``: every turn's place from 0 and two digests of it.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn``, null first, then role and text; a null role or text counts as
    empty.  Repeated rows are turns of their own, and rows without a ``conv_id``
    belong to no conversation.  Other columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = df.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.sha2(F.concat_ws("\n", F.length("role").cast("string"), "role", "text").cast("binary"), 256)
    half = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("long") for i in (0, 1)]
    ordered = turns.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    row = F.monotonically_increasing_id()
    coded = written(
        ordered.select(
            "conv_id", row.alias("row"), half[0].alias("code_a"), half[1].alias("code_b"), F.char_length("text").alias("chars")
        ),
        "coded-turns",
    )
    # A conversation can go on in the next partitions: count its rows in each, and add up the earlier ones.
    part = F.shiftright("row", 33)
    shares = coded.groupBy("conv_id", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select("conv_id", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = coded.withColumn("part", part).join(starts, ["conv_id", "part"])
    return placed.select("conv_id", (F.col("before") + F.col("row") - F.col("first")).alias("place"), "code_a", "code_b", "chars")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the key of the prefix that it ends (``a, b``) and of the one before it.

    A prefix's key is the exclusive or of its turns' digests, each mixed with its
    place; the empty prefix has key 0.  Blocks of turns are added up first, so
    that a conversation of any length is spread over many tasks.
    """
    mixed = [F.xxhash64(F.lit(i), "place", "code_a", "code_b").alias(f"own_{x}") for i, x in enumerate("ab")]
    block = F.floor(F.col("place") / BLOCK).alias("block")
    turns = turns.select("conv_id", "place", "chars", block, *mixed)
    totals = turns.groupBy("conv_id", "block").agg(*(F.expr(f"bit_xor(own_{x})").alias(f"sum_{x}") for x in "ab"))
    blocks = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "conv_id", "block", *(F.expr(f"bit_xor(sum_{x})").over(blocks).alias(f"base_{x}") for x in "ab")
    ).where("block > 0")
    inside = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    run = turns.select("*", *(F.expr(f"bit_xor(own_{x})").over(inside).alias(f"run_{x}") for x in "ab"))
    keyed = run.join(bases, ["conv_id", "block"], "left").select(
        "conv_id",
        (F.col("place") + 1).alias("depth"),
        "chars",
        *(F.coalesce(f"base_{x}", F.lit(0)).bitwiseXOR(F.col(f"run_{x}")).alias(x) for x in "ab"),
        "own_a",
        "own_b",
    )
    return keyed.select("*", *(F.col(x).bitwiseXOR(F.col(f"own_{x}")).alias(f"up_{x}") for x in "ab"))


def _ended(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)`` from ``(conv_id, a, b)``: a digest of the ids that end at each node.

    Ids are joined in pieces, and a node's pieces pass through its digest one
    after the other, so no list has to fit into memory.
    """
    piece = F.expr(f"conv_id div {IDS_PER_PIECE}").alias("piece")
    pieces = ends.groupBy("a", "b", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")

    def digests(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) == current:
                    state.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if current:
            yield rows([(*current, state.hexdigest())])

    def rows(done):
        columns = list(zip(*done)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            names=["a", "b", "ends_sha256"],
        )

    return ordered.select("a", "b", "ids").mapInArrow(digests, "a long, b long, ends_sha256 string")


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node, from ``(conv_id, place, code_a, code_b, chars)`` and all ``conv_id``.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``chars`` (of the last turn) and ``ends_sha256``.
    """
    prefixes = written(_prefixes(turns), "conversation-prefixes")
    last = prefixes.groupBy("conv_id").agg(*(F.expr(f"bit_xor(own_{x})").alias(x) for x in "ab"))
    ends = conversations.select("conv_id").distinct().join(last, "conv_id", "left")
    ends = ends.select("conv_id", *(F.coalesce(x, F.lit(0)).alias(x) for x in "ab"))
    found = prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", "chars", "up_a", "up_b")),
    )
    everyone = conversations.agg(F.min("conv_id").alias("conv_id"), F.countDistinct("conv_id").alias("n_convs"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = everyone.where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("depth"), F.lit(0).alias("chars"),
        none.alias("up_a"), none.alias("up_b"),
    )
    nodes = written(found.unionByName(root), "trie-nodes")
    children = nodes.where("depth > 0").groupBy("up_a", "up_b").agg(F.count(F.lit(1)).alias("n_children"))
    upper = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(upper, ["up_a", "up_b"], "left")
    counted = named.join(children.toDF("a", "b", "n_children"), ["a", "b"], "left").join(_ended(ends), ["a", "b"], "left")
    return counted.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("chars").cast("long").alias("chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def _contract(live: DataFrame, sums: list[str], span: int) -> tuple[DataFrame, DataFrame, int]:
    """One round: rake the leaves, then compress chains of nodes with one child.

    Returns the nodes left, the compressed ones, and how many are left.  ``live``
    has ``conv_id, depth``, the parent's ``up_conv, up_depth``, ``kids`` and the sums.
    """
    leaf = F.col("kids") == 0
    raked = live.where("up_conv is not null").groupBy("up_conv", "up_depth").agg(
        F.count_if(leaf).alias("_gone"),
        F.max(F.when(~leaf, F.struct("conv_id", "depth"))).alias("child"),
        *(F.coalesce(F.sum(F.when(leaf, F.col(c))), F.lit(0)).alias(f"_{c}") for c in sums),
    )
    raked = raked.withColumnsRenamed({"up_conv": "conv_id", "up_depth": "depth"})
    grown = live.where(~leaf).join(raked, ["conv_id", "depth"]).select(
        "conv_id", "depth", "up_conv", "up_depth", (F.col("kids") - F.col("_gone")).alias("kids"), "child",
        *((F.col(c) + F.col(f"_{c}")).alias(c) for c in sums),
    )
    # Nodes of one conversation are a path, and each is the parent of the next.
    single = F.col("kids") == 1
    block = F.floor(F.col("depth") / span)
    path = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    runs = grown.withColumn("block", block).withColumn("single", single)
    runs = runs.withColumn("run", F.count_if(~F.col("single")).over(path))
    chain = Window.partitionBy("conv_id", "block", "run", "single").orderBy("depth")
    above, all_of = chain.rowsBetween(Window.unboundedPreceding, -1), chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = runs.select(
        "*",
        F.when(F.col("single"), F.first("depth").over(all_of)).otherwise(F.col("depth")).alias("top"),
        (F.col("single") & (F.col("depth") == F.last("depth").over(all_of))).alias("bottom"),
        *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"above_{c}") for c in sums),
        *(F.sum(c).over(all_of).alias(f"all_{c}") for c in sums),
    )
    seen = Observation()
    merged = written(runs.observe(seen, F.count(F.lit(1)).alias("n")), "trie-chains")
    moved = merged.where("bottom and depth != top").select(
        F.col("child.conv_id").alias("conv_id"), F.col("child.depth").alias("depth"),
        F.col("conv_id").alias("new_conv"), F.col("top").alias("new_depth"),
    )
    tops = merged.where("depth = top").join(moved, ["conv_id", "depth"], "left")
    left = tops.select(
        "conv_id", "depth", F.coalesce("new_conv", "up_conv").alias("up_conv"), F.coalesce("new_depth", "up_depth").alias("up_depth"),
        "kids", *(F.when(F.col("single"), F.col(f"all_{c}")).otherwise(F.col(c)).alias(c) for c in sums),
    )
    compressed = merged.where("depth != top").select("conv_id", "depth", "top", *(f"above_{c}" for c in sums))
    return left, compressed, seen.get["n"]


def subtree_totals(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``(conv_id, depth, *sums)``: each value summed over the node's subtree, itself included.

    ``nodes`` has ``conv_id, depth, parent_conv_id, n_children`` and the values.
    """
    up = F.when(F.col("parent_conv_id").isNotNull(), F.col("depth") - 1)
    live = nodes.select(
        "conv_id", "depth", F.col("parent_conv_id").alias("up_conv"), up.alias("up_depth"), F.col("n_children").alias("kids"), *sums
    )
    rounds, span, left = [], BLOCK, 1
    while left:
        live = written(live, "trie-round")
        leaves = live.where("kids = 0").select("conv_id", "depth", *sums)
        live, compressed, left = _contract(live, sums, span)
        rounds.append((leaves, compressed))
        span = min(span * BLOCK, 2**60)
    known = [rounds[-1][0]]
    for leaves, compressed in reversed(rounds[:-1]):
        tops = reduce(DataFrame.unionByName, known).withColumnRenamed("depth", "top")
        found = compressed.join(tops, ["conv_id", "top"]).select(
            "conv_id", "depth", *((F.col(c) - F.col(f"above_{c}")).alias(c) for c in sums)
        )
        known += [written(found, "trie-totals"), leaves]
    return reduce(DataFrame.unionByName, known)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the trie of conversations, with totals over its subtree.

    ``turns`` is ``(conv_id, place, code_a, code_b, chars)`` as ``coded_turns``
    gives it, with places 0, 1, ... in every conversation; ``conversations`` lists
    all ``conv_id``, also those without turns, which end at the root.

    Columns: ``conv_id`` (the smallest that starts with the node's turns),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (code
    points that conversations share with others in the subtree) and
    ``ends_sha256`` (of the ids of the conversations that end here, ascending and
    joined by commas).  No conversations give no nodes.
    """
    nodes = written(trie_nodes(turns, conversations), "conversation-trie")
    valued = nodes.select(
        "*",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = subtree_totals(valued, ["n_leaves", "saved_tokens"])
    return nodes.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
