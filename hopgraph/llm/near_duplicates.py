"""Near duplicates: groups of documents linked by the Jaccard similarity of their word shingles.

Two sets that are similar enough must share a token among the first few of each,
under any order of all tokens.  Three orders are used together: by rarity, by
ascending and by descending hash.

1. Equal sets count as one.  A first pass drops sets that share too few of their
   lowest-hashed tokens with any other set to be similar to one.
2. Among the sets left, each takes its prefix in the order of rarity.  The sets
   that share a prefix token meet in the group of that token's leader, the set
   with the fewest tokens of its own; sets of one family share their leader, so a
   set joins few groups.
3. Inside a group a pair must also share prefix tokens in both hash orders before
   its sets are compared.  Sets already connected aren't compared again, so a
   family of many near copies gives a link for each member and not for each pair.
4. Groups beyond a task's size are split into blocks; whatever the blocks left
   apart is then compared with all blocks of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.storage import written
from hopgraph.llm.words import coded_words, mixed, slices, word_hashes
from hopgraph.plans.components import component_labels

WORDS, PERCENT = 5, 80
BYTES_PER_SLICE = 8_000_000
#: Tokens looked up by the first pass beyond the prefix, in percent of a set.
EXTRA_PERCENT = 8
#: Tokens in one block of a group.
BLOCK_TOKENS = 1_500_000
#: Bits of the filter on ids that every task gets: 16 MB, however many ids there are.
FILTER_BITS = 2**27


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and the offsets of each text.

    A text with fewer words is one shingle; a text without words has none.
    """
    coded = coded_words(texts)
    hashes = word_hashes(coded.vocabulary)[coded.codes] if len(coded.codes) else np.zeros(0, np.uint64)
    rows, counts = coded.rows(), coded.counts
    value = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(rows))):  # words after the text's last leave the value as it is
        value[: len(hashes) - k] = np.where(
            rows[: len(rows) - k] == rows[k:],
            mixed(value[: len(hashes) - k] * np.uint64(3) + hashes[k:] + np.uint64(1)),
            value[: len(hashes) - k],
        )
    place = np.arange(len(rows)) - coded.offsets[:-1][rows]
    whole = place < np.maximum(1, counts - words + 1)[rows]
    rows, value = rows[whole], value[whole]
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(rows[order].astype(np.int32), kind="stable")]
    rows, value = rows[order], value[order]
    first = np.append(True, (value[1:] != value[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
    return value[first], np.concatenate(([0], np.cumsum(np.bincount(rows[first], minlength=len(counts)))))


def prefix_length(size, percent: int):
    """Tokens of a set of this size that must hold one of any similar set's prefix."""
    return size - (size * percent + 99) // 100 + 1


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def described(df: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, credit, asked, told)`` for each row of ``(doc_id, text)``.

    The tokens to look up are the lowest-hashed ones.  A token that other sets
    of the same slice hold too is credited at once; then only two sets still
    mention it (``told``), so a frequent token costs two rows for each slice.
    """

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1), BYTES_PER_SLICE):
                tokens, offsets = shingles(batch.column(1).slice(a, b - a), words)
                sizes = np.diff(offsets)
                row = np.repeat(np.arange(b - a), sizes)
                reach = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(tokens), dtype=np.uint64)))
                digest = mixed(reach[offsets[1:]] - reach[offsets[:-1]] + sizes.astype(np.uint64))
                _, first = np.unique(digest, return_index=True)
                speaks = np.zeros(b - a, bool)
                speaks[first] = True
                length = prefix_length(sizes, percent) + (sizes * EXTRA_PERCENT + 99) // 100
                near = (np.arange(len(tokens)) - offsets[:-1][row] < length[row]) & speaks[row]
                token, owner = tokens[near], row[near]
                order = np.argsort(token, kind="stable")
                token, owner = token[order], owner[order]
                same = token[1:] == token[:-1]
                shared = np.append(False, same) | np.append(same, False) if len(token) else np.zeros(0, bool)
                place = np.arange(len(token))
                start = np.maximum.accumulate(np.where(np.append(False, same)[: len(token)], 0, place))
                told = shared & (place - start < 2)
                columns = [batch.column(0).slice(a, b - a), pa.array(sizes.astype(np.int64)), _as_long(digest)]
                columns.append(pa.array(np.bincount(owner[shared], minlength=b - a)))
                for chosen in (~shared, told):
                    by_row = np.argsort(owner[chosen], kind="stable")
                    ends = np.cumsum(np.bincount(owner[chosen], minlength=b - a))
                    lists = pa.array(np.concatenate(([0], ends)), pa.int32())
                    columns.append(pa.ListArray.from_arrays(lists, _as_long(token[chosen][by_row])))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_shingles long, digest long, credit long, asked array<long>, told array<long>"
    names = [f.split()[0] for f in schema.split(", ")]
    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def promising(rows: DataFrame, percent: int) -> DataFrame:
    """``(digest, doc_id)``: a document for each set that may be similar to another one."""
    asked = rows.select("digest", F.explode("asked").alias("token"), F.lit(True).alias("asks"))
    told = rows.select("digest", F.explode("told").alias("token"), F.lit(False).alias("asks"))
    mentions = asked.unionByName(told).repartition("token").sortWithinPartitions("token")

    def credit(batches):
        """Sets that ask for a token which another set mentions, and how often.

        A token can go on in the next batches.  As long as only one set has
        mentioned it, that set and how often it asked are all there is to keep.
        """
        last, only, waiting = None, None, 0
        for batch in batches:
            if not len(batch):
                continue
            digest, token, asks = (np.asarray(column) for column in batch.columns)
            starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            lowest = np.minimum.reduceat(digest, starts)
            several = lowest != np.maximum.reduceat(digest, starts)
            late = 0
            if token[0] == last:
                several[0] |= only != lowest[0]  # "only" is None once there were several
                late = waiting if several[0] else 0
            hit = np.repeat(several, np.diff(np.append(starts, len(token)))) & asks
            sets, times = np.unique(digest[hit], return_counts=True)
            if late:
                sets, times = np.append(sets, only), np.append(times, late)
            yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(times)], names=["digest", "credit"])
            before = waiting if token[-1] == last and not several[-1] else 0
            last, only = token[-1], None if several[-1] else digest[-1]
            waiting = 0 if several[-1] else before + int(asks[starts[-1] :].sum())

    credits = mentions.mapInArrow(credit, "digest long, credit long")
    totals = rows.select("digest", "credit").where("credit > 0").unionByName(credits)
    totals = totals.groupBy("digest").agg(F.sum("credit").alias("_credit"))
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("_n")
    )
    # The smallest similar set has percent / 100 of the tokens, and looks up so many more than its prefix.
    least = F.expr(f"(((_n * {percent} + 99) div 100) * {EXTRA_PERCENT} + 99) div 100")
    return sets.join(totals, "digest").where(F.col("_credit") >= least).select("digest", "doc_id")


def texts_of(df: DataFrame, ids: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(doc_id, text)`` of the rows whose id is among ``ids``.

    A bitmap of hashed ids drops most other rows where they are read, so that
    their texts aren't shuffled; the join after it is exact.  The more ids the
    bitmap holds, the fewer rows it drops.
    """
    ids = ids.select("doc_id").distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(filter_bits))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = ids.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    rows = df.select(F.col("doc_id").cast("long"), "text")
    octet = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = rows.join(F.broadcast(bitmaps), (bucket == F.col("_bucket")) & (F.getbit(octet, bit % 8) == 1))
    return likely.select("doc_id", "text").join(ids, "doc_id")


def with_sets(df: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n, tokens)`` for rows of ``(doc_id, text)``."""

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1), BYTES_PER_SLICE):
                tokens, offsets = shingles(batch.column(1).slice(a, b - a), words)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _as_long(tokens))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(offsets)), lists], names=["doc_id", "n", "tokens"]
                )

    return df.mapInArrow(run, "doc_id long, n long, tokens array<long>")


def leaders(sets: DataFrame, percent: int) -> DataFrame:
    """``(leader, doc_id)``: the groups that each set joins by its rarest tokens."""
    tokens = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    rare = (
        tokens.join(shared, "token")
        .groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("_shared"))  # one set's tokens
        .withColumn("_own", F.col("n") - F.size("_shared"))
        .withColumn("_take", F.expr(f"n - (n * {percent} + 99) div 100 + 1 - _own"))
        .where("_take > 0")
        .select("doc_id", "_own", F.explode(F.slice("_shared", 1, F.col("_take").cast("int"))).alias("_t"))
        .select("doc_id", "_own", "_t.token")
    )
    prefixes = written(rare, "prefixes")
    first = prefixes.groupBy("token").agg(F.min(F.struct("_own", "doc_id"))["doc_id"].alias("leader"))
    return prefixes.join(first, "token").select("leader", "doc_id").distinct()


def _links(percent: int):
    """Compares the sets of one block; gives links that connect all similar ones."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes = np.asarray(table["doc_id"]), np.asarray(table["n"])
        ids, kept = np.unique(ids, return_index=True)  # a set can come by two ways
        sizes = sizes[kept]
        lists = table["tokens"].chunk(0).take(pa.array(kept)) if len(table) else pa.array([], pa.list_(pa.int64()))
        _, codes = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        group = np.unique(np.asarray(table["label"])[kept], return_inverse=True)[1]
        frequent = np.bincount(codes)[codes] > 1
        own = sizes - np.add.reduceat(frequent, starts, dtype=np.int64)
        mark = np.zeros(codes.max() + 1, bool)
        head = prefix_length(sizes, percent)
        out = []

        def common(others: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
            """Marked tokens in a stretch of each other set."""
            reach = np.cumsum(length)
            shift = np.repeat(first - (reach - length), length)
            return np.add.reduceat(mark[codes[shift + np.arange(reach[-1])]], reach - length, dtype=np.int64)

        left = np.argsort(own, kind="stable")
        while len(left) > 1:
            x, left = left[0], left[1:]
            n = sizes[left]
            fits = 100 * np.minimum(n, sizes[x]) >= percent * np.maximum(n, sizes[x])
            others = left[fits & (group[left] != group[x])]
            for low, high, begin in (
                (starts[x], starts[x] + head[x], starts),
                (ends[x] - head[x], ends[x], ends - head),
                (starts[x], ends[x], None),
            ):
                if not len(others):
                    break
                mark[codes[low:high]] = True
                if begin is not None:
                    others = others[common(others, begin[others], head[others]) > 0]
                else:
                    both = common(others, starts[others], sizes[others])
                    others = others[100 * both >= percent * (sizes[x] + sizes[others] - both)]
                mark[codes[low:high]] = False
            if len(others):
                met, at = np.unique(group[others], return_index=True)
                out.extend((ids[x], ids[o]) for o in others[at])
                group[np.isin(group, met)] = group[x]
        pairs = np.array(out, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def linked(sets: DataFrame, groups: DataFrame, percent: int, block_tokens: int) -> DataFrame:
    """``(doc_id, label)``: sets connected by links, labelled by their smallest id."""
    spark = sets.sparkSession
    sizes = groups.join(sets.select("doc_id", "n"), "doc_id").groupBy("leader").agg(
        F.count(F.lit(1)).alias("members"), F.ceil(F.sum("n") / block_tokens).cast("int").alias("blocks")
    )
    placed = written(groups.join(sizes.where("members > 1"), "leader"), "groups").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    compare = _links(percent)
    columns = ["leader", "block", "part", "doc_id", "label"]

    def compared(rows: DataFrame, name: str) -> DataFrame:
        blocks = rows.select(*columns).join(sets, "doc_id").groupBy("leader", "block", "part")
        return written(blocks.applyInArrow(compare, "a long, b long"), name)

    links = compared(placed.withColumns({"part": F.lit(0), "label": F.col("doc_id")}), "links")
    nodes = sets.select(F.col("doc_id").alias("node"))
    labels = written(component_labels(spark, nodes, links), "labels").withColumnRenamed("node", "doc_id")
    split = placed.where("blocks > 1")
    if not split.take(1):
        return labels
    # Sets outside their group's main component, in parts, against every block of the group.
    joined = written(split.join(labels, "doc_id"), "split-groups")
    main = joined.groupBy("leader").agg(F.mode("label", True).alias("main"))
    apart = joined.join(main, "leader").where(F.col("label") != F.col("main")).drop("main")
    parts = apart.groupBy("leader").agg(F.max("block").alias("last"))
    every_part = F.explode(F.sequence(F.lit(0), "last")).alias("part")
    members = joined.join(parts, "leader").select("leader", "block", every_part, "doc_id", "label")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    asking = apart.select("leader", every_block, F.col("block").alias("part"), "doc_id", "label")
    more = compared(members.unionByName(asking), "more-links")
    return component_labels(spark, nodes, links.unionByName(more)).withColumnRenamed("node", "doc_id")


def near_duplicate_groups(
    df: DataFrame, words: int = WORDS, percent: int = PERCENT, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``df`` (``doc_id``, ``text``).

    Two rows are linked when their sets' intersection has at least ``percent``
    percent of the tokens of their union.  ``component_id`` is the smallest id
    that links reach.  A row without words is linked with nothing and has its
    own id.  Rows that share an id are compared by the text that each has.  A row
    without an id joins the group of equal sets, and has a null component if
    none of them has an id.
    """
    rows = written(described(df, words, percent), "shingle-probes")
    chosen = written(promising(rows, percent), "promising")
    sets = written(with_sets(texts_of(df, chosen), words).dropDuplicates(["doc_id"]), "shingle-sets")
    labels = linked(sets, leaders(sets, percent), percent, block_tokens)
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("_first"))
        .join(labels.select(F.col("doc_id").alias("_first"), "label"), "_first", "left")
        .select("digest", F.coalesce("label", "_first").alias("_component"))
    )
    own = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", own.alias("component_id")
    )
