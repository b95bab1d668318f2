"""Packing tokenized documents into sequences of a fixed length.

All documents are joined into one stream of ids, each followed by an end id,
and the stream is cut every ``length`` ids.  The first pass tokenizes and
writes each document with its place in its partition; the partitions' totals
then give every partition its place in the stream, and the second pass cuts
documents where windows end.  Only the last sequence can need padding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.llm.bpe import encoder_source, id_lists
from hopgraph.llm.storage import written

SEQUENCE_LENGTH = 4096
END_ID = 2
#: Ids that the second pass cuts at once; a longer document is cut by itself.
IDS_PER_BATCH = 500_000


def tokenized_stream(
    df: DataFrame, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(part, place, id_col, ids)``: ids with the end id, numbered through within each partition.

    ``place`` counts the ids before the document in its partition ``part``.  The
    ids are 32-bit numbers in binary, which takes the least memory and disk.
    """
    encoder = encoder_source(df, tokenizer_path)

    def run(batches):
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, ids, counts in encoder().encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ends = np.concatenate(([0], np.cumsum(counts + 1)))
                places = place + ends[:-1]
                place += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(end - row, part, np.int32)),
                        pa.array(places),
                        batch.column(0).slice(row, end - row),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(counts), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids.astype("<u4"))]
                        ).cast(pa.binary()),
                    ],
                    names=["part", "place", id_col, "ids"],
                )

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"part int, place long, `{id_col}` {kind}, ids binary"
    )


def pack(
    df: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: a document's ids that lie in one sequence.

    Columns: ``id_col``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``
    (the document's ids with the end id), ``sequence_id``, ``offset`` (its
    place in the sequence) and, unless turned off, ``ids``.

    Every row of ``df`` is a document of its own, also with a null or repeated
    key; a null or empty text gives the end id alone.  An empty table gives no
    rows.  Other columns are not read.
    """
    stream = written(tokenized_stream(df, tokenizer_path, end_id, id_col, text_col), "tokens")
    totals = stream.groupBy("part").agg(F.max(F.col("place") + F.expr("octet_length(ids) div 4")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass.
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(bases), "part").select(
        id_col, (F.col("base") + F.col("place")).alias("place"), "ids"
    )
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def cut(batches):
        for batch in batches:
            reach = np.cumsum(np.asarray(pc.binary_length(batch.column(2)), np.int64)) // 4
            row = 0
            while row < len(batch):
                before = int(reach[row - 1]) if row else 0
                end = max(row + 1, int(np.searchsorted(reach, before + IDS_PER_BATCH, "right")))
                yield pieces_of(batch.slice(row, end - row))
                row = end

    def pieces_of(batch):
        ids = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u4")
        ends = np.cumsum(np.asarray(pc.binary_length(batch.column(2)), np.int64)) // 4
        sizes = np.diff(ends, prepend=0)
        place = np.asarray(batch.column(1), np.int64)
        first = place // length
        pieces = (place + sizes - 1) // length - first + 1
        doc = np.repeat(np.arange(len(pieces)), pieces)
        sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.maximum(sequence * length, place[doc])
        stop = np.minimum((sequence + 1) * length, (place + sizes)[doc])
        inside = start - place[doc] + (ends - sizes)[doc]
        count = stop - start
        sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(inside.tolist(), count.tolist())]
        columns = [
            batch.column(0).take(pa.array(doc)),
            pa.array(start - place[doc]),
            pa.array(count),
            pa.array(sums, pa.int64()),
            pa.array(sizes[doc]),
            pa.array(sequence),
            pa.array(start - sequence * length),
        ]
        if with_ids:  # pieces follow each other, so their ids are the batch's ids
            columns.append(id_lists(ids, count))
        return pa.RecordBatch.from_arrays(columns, names=names)

    kind = df.schema[id_col].dataType.simpleString()
    counts = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(cut, f"`{id_col}` {kind}, {counts}" + ", ids array<int>" * with_ids)
