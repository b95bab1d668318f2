"""Compression of vectors to short codes: each part becomes the number of its nearest codebook entry.

The distinct parts of many vectors, in lexicographic order, form a trie: a node
is a value of one more dimension.  A depth-first walk keeps each node's squared
distances to all entries so far, and everything below the node starts from them,
so a shared beginning is compared once.  A subtree of few parts is finished
dimension by dimension in whole arrays.  At the leaves the nearest entry is
chosen, and the parts' sums are added to it, weighted by how often they occur.

All arithmetic is on whole numbers, so the result depends neither on the number
of tasks nor on their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.storage import written

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Whole steps into which a component's unit is cut.
STEPS = 256
#: Vectors whose parts share one trie, and leaves that are finished in whole arrays.
VECTORS_PER_TRIE, LEAVES_PER_SUBTREE = 65_536, 4_096
#: Components stay below this size, so that squared distances are exact.
LARGEST_COMPONENT = 2.0**20


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, keep: list[str]) -> DataFrame:
    """``(id, vector array<int>, *keep)``: components as whole steps, rounded down; incomplete vectors go.

    A vector is incomplete if it is null or empty or holds a null or non-finite component.
    """
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    too_large = F.exists(x, lambda v: F.abs(v) >= LARGEST_COMPONENT)
    steps = F.when(too_large, F.raise_error(F.lit(f"vector components must be below {LARGEST_COMPONENT:.0f}"))).otherwise(
        F.transform(x, lambda v: F.floor(v.cast("double") * STEPS).cast("int"))
    )
    return df.where(sound & (F.size(x) > 0)).select(F.col(id_col).alias("id"), steps.alias("vector"), *keep)


def _subtree(parts: np.ndarray, entries: np.ndarray, depth: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and its distance for sorted distinct parts that agree before ``depth``."""
    node = np.zeros(len(parts), np.int64)
    distances = shared[None, :]
    for d in range(depth, parts.shape[1]):
        first = np.append(True, (node[1:] != node[:-1]) | (parts[1:, d] != parts[:-1, d]))
        heads = np.flatnonzero(first)
        distances = distances[node[heads]] + (parts[heads, d][:, None] - entries[:, d]) ** 2
        node = np.cumsum(first) - 1
    nearest = distances.argmin(axis=1)
    return nearest[node], distances[np.arange(len(distances)), nearest][node]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equally near ones) and squared distance for sorted distinct parts."""
    nearest, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros(len(entries), np.int64))]
    while waiting:
        low, high, depth, shared = waiting.pop()
        if high - low <= LEAVES_PER_SUBTREE or depth == parts.shape[1]:
            nearest[low:high], distance[low:high] = _subtree(parts[low:high], entries, depth, shared)
            continue
        values = parts[low:high, depth]
        bounds = [low, *(low + 1 + np.flatnonzero(values[1:] != values[:-1])).tolist(), high]
        for a, b in zip(bounds, bounds[1:]):
            waiting.append((a, b, depth + 1, shared + (parts[a, depth] - entries[:, depth]) ** 2))
    return nearest, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, each row's place among them, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    first = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(parts)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(first) - 1
    heads = np.flatnonzero(first)
    return ordered[heads], place, np.diff(np.append(heads, len(parts)))


def _vectors(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if any(n != length for n in np.unique(np.asarray(flat.value_lengths()))):
        raise ValueError(f"all vectors must have {length} components")
    return np.asarray(flat.flatten(), np.int64).reshape(-1, length)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold enough vectors for one trie."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= VECTORS_PER_TRIE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every part is assigned and each entry becomes the rounded-down mean of its parts."""
    parts, entries, width = books.shape

    def run(batches):
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for table in _gathered(batches):
            whole = _vectors(table.column(0), parts * width)
            for p in range(parts):
                own, _, times = distinct_parts(whole[:, p * width : (p + 1) * width])
                nearest, _ = nearest_entries(own, books[p])
                np.add.at(totals[p], nearest, np.column_stack((own * times[:, None], times)))
        used = np.argwhere(totals[:, :, -1])
        sums = totals[used[:, 0], used[:, 1]]
        offsets = pa.array(np.arange(len(used) + 1) * (width + 1), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))],
            names=["part", "entry", "sums"],
        )

    found = vectors.select("vector").mapInArrow(run, "part long, entry long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(F.array(*(F.sum(F.get("sums", i)) for i in range(width + 1))).alias("sums"))
    books = books.copy()
    for r in totals.collect():  # at most one row for each entry of each part
        books[r["part"], r["entry"]] = np.array(r["sums"][:-1]) // r["sums"][-1]
    return books


def codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Entries of each part, ``[part, entry, component]``, from ``(id, vector array<int>)``.

    They start as the parts of the vectors with the smallest ids (null last,
    equal ids by their components) and move ``rounds`` times to the mean of the
    parts nearest to them.  Entries without parts stay.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len({len(r["vector"]) for r in first}) > 1:
        raise ValueError(f"all vectors must have {len(first[0]['vector'])} components")
    start = np.array([r["vector"] for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """``(id, code, error, *keep)``: two hex digits for each part, and the squared distance to the coded vector."""
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    digits = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), "S2")

    def run(batches):
        for table in _gathered(batches):
            whole = _vectors(table.column(1), parts * width)
            codes, error = np.empty((len(whole), parts), np.int64), np.zeros(len(whole), np.int64)
            for p in range(parts):
                own, place, _ = distinct_parts(whole[:, p * width : (p + 1) * width])
                nearest, distance = nearest_entries(own, books[p])
                codes[:, p] = nearest[place]
                error += distance[place]
            text = np.ascontiguousarray(digits[codes]).view(f"S{2 * parts}").ravel()
            coded = pa.table(
                [table.column(0), pa.array(text).cast(pa.string()), pa.array(error), *table.columns[2:]],
                names=["id", "code", "error", *keep],
            )
            yield from coded.to_batches()

    kinds = "".join(f", `{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)
    id_kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector", *keep).mapInArrow(run, f"id {id_kind}, code string, error long{kinds}")


def decode(codes: DataFrame, books: np.ndarray, code_col: str = "code") -> DataFrame:
    """Adds ``vector``, the nearest entries of all parts joined, as whole steps."""
    shared = F.array(*(F.array(*(F.array(*map(F.lit, e)) for e in part)) for part in books.tolist()))
    digits = F.sequence(F.lit(0), F.lit(len(books) - 1))

    def entry(part):
        number = F.conv(F.substring(F.col(code_col), 2 * part + 1, F.lit(2)), 16, 10)
        return F.get(F.get(shared, part), number.cast("int"))

    return codes.withColumn("vector", F.flatten(F.transform(digits, entry)))


def compress_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Codes of all complete vectors, with the error that they leave.

    Columns: ``id_col``; ``code``; ``error``, the squared distance in whole steps;
    ``label_error``, the errors of all vectors with an equal label, null labels
    together; ``codebooks_sha256``, a digest of the entries used.

    Null vectors and those with a null or non-finite component give no row.
    Repeated rows give a row each.  All other vectors must have the same number of
    components, a multiple of ``parts``, each below 2**20.  An empty table gives
    no rows.  Other columns are not read.
    """
    vectors = written(whole_vectors(df, id_col, vector_col, [F.col(label_col).alias("label")]), "whole-vectors")
    books = codebooks(vectors, parts, entries, rounds)
    coded = written(encode(vectors, books, ["label"]), "vector-codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
