"""SimHash fingerprints of documents, and search within a Hamming radius.

Terms are pairs of neighbouring words, lower-cased; a term weighs as much as
its letters, so that chance pairs of short common words count little.  Each
term's hash votes on every bit, for it where the hash has a one and against it
where it has a zero, and the fingerprint keeps the signs.

Two fingerprints that differ in at most ``radius`` bits agree on at least two
of ``radius + 2`` blocks.  Each pair of blocks has a table of the fingerprints
permuted so that these two come first; equal leading blocks meet, and the rest is
compared.  One block alone would be too short to tell fingerprints apart.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.words import coded_words, mixed, slices, word_hashes

BITS = 256
#: Cosine of two documents' weighted terms from which they count as near: one replaced word in 200.
SIMILARITY = 0.99
BYTES_PER_SLICE = 4_000_000
#: Rows whose votes are counted together.
ROWS_PER_COUNT = 256
#: The value of each bit of each byte, as -1 or 1.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def fingerprint_batch(texts: pa.Array, bits: int = BITS) -> np.ndarray:
    """``bits / 8`` bytes for each text; a text without words has all bits zero."""
    parts = [_fingerprints(texts.slice(a, b - a), bits) for a, b in slices(texts, BYTES_PER_SLICE)]
    return np.concatenate(parts) if parts else np.zeros((0, bits // 8), np.uint8)


def _fingerprints(texts: pa.Array, bits: int) -> np.ndarray:
    words = coded_words(texts)
    hashes = word_hashes(words.vocabulary)
    sizes = np.asarray(words.vocabulary.cast(pa.large_binary()).to_pandas().str.len(), np.float64)
    row, code = words.rows(), words.codes
    # A document's last word pairs with its first, so that one word is a term too.
    after = np.arange(1, len(code) + 1)
    some = words.counts > 0
    after[words.offsets[1:][some] - 1] = words.offsets[:-1][some]
    terms = mixed(hashes[code] + mixed(hashes[code[after]]))
    weight = sizes[code] + sizes[code[after]]
    out = np.zeros((len(texts), bits // 8), np.uint8)
    for top in range(0, len(texts), ROWS_PER_COUNT):
        end = min(len(texts), top + ROWS_PER_COUNT)
        own = slice(words.offsets[top], words.offsets[end])
        cell, seed, w = (row[own] - top) * 256, terms[own], weight[own]
        for block in range(bits // 64):
            octets = mixed(seed + np.uint64(block)).view(np.uint8).reshape(-1, 8)
            for k in range(8):
                counts = np.bincount(cell + octets[:, k], w, (end - top) * 256).reshape(-1, 256)
                out[top:end, 8 * block + k] = np.packbits(counts @ SIGNS > 0, axis=1)[:, 0]
    return out


def hex_digits(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints]


def fingerprints(
    df: DataFrame, bits: int = BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fingerprint)`` for every row, as ``bits / 4`` hex digits.

    Equal texts have equal fingerprints.  A null text counts as an empty one.
    """

    def run(batches):
        for batch in batches:
            prints = hex_digits(fingerprint_batch(batch.column(1), bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.string())], names=[id_col, "fingerprint"]
            )

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint string")


def _differing_bits(a: str, b: str, digits: int) -> Column:
    """Differing bits of two columns of hex digits."""
    parts = [
        F.bit_count(
            F.conv(F.substring(a, i + 1, 8), 16, 10).cast("long").bitwiseXOR(
                F.conv(F.substring(b, i + 1, 8), 16, 10).cast("long")
            )
        )
        for i in range(0, digits, 8)
    ]
    return reduce(lambda x, y: x + y, parts)


def radius_for(similarity: float = SIMILARITY, bits: int = BITS) -> int:
    """Bits within which nearly all documents of at least this similarity differ.

    A bit differs with the chance that a random plane parts the two documents'
    terms; the radius lies three standard deviations above the mean.
    """
    chance = math.acos(similarity) / math.pi
    return math.ceil(bits * chance + 3 * math.sqrt(bits * chance * (1 - chance)))


def near_fingerprints(prints: DataFrame, radius: int | None = None, bits: int = BITS) -> DataFrame:
    """``(a, b, distance)``: all pairs of distinct fingerprints at most ``radius`` bits apart, ``a < b``.

    ``prints`` has a column ``fingerprint`` of ``bits / 4`` hex digits; documents with one fingerprint are
    members of it and aren't paired with each other.  Null fingerprints match
    nothing.  Without a radius, it is that of ``SIMILARITY`` at this width.
    """
    radius = radius_for(bits=bits) if radius is None else radius
    digits = bits // 4
    edges = [round(i * digits / (radius + 2)) for i in range(radius + 3)]
    distinct = prints.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
    blocks = F.array(*[F.substring("fingerprint", lo + 1, hi - lo) for lo, hi in zip(edges, edges[1:])])

    def table(name: str) -> DataFrame:
        firsts = distinct.select(
            F.col("fingerprint").alias(name), blocks.alias("_blocks"), F.posexplode(blocks).alias("first", "lead")
        )
        both = firsts.select(name, "first", "lead", F.posexplode("_blocks").alias("second", "next"))
        return both.where(F.col("first") < F.col("second"))

    met = table("a").join(table("b"), ["first", "second", "lead", "next"]).where(F.col("a") < F.col("b"))
    near = met.withColumn("distance", _differing_bits("a", "b", digits)).where(F.col("distance") <= radius)
    return near.select("a", "b", "distance").distinct()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.unpackbits(a ^ b, axis=1).mean(axis=1)


def compare_texts(df: DataFrame, others: list[str], text_col: str = "text", bits: int = BITS) -> DataFrame:
    """``df`` with fingerprints in place of the texts, and how alike each other text is to ``text_col``.

    ``others`` names the text columns to compare with.  New columns: ``fingerprint``
    and, for each other text, ``<name>_fingerprint`` and ``near_<name>``, the share of
    equal bits.  A null text counts as empty, and every row is compared by itself.
    """
    texts = [text_col, *others]
    kept = [c for c in df.columns if c not in texts]
    prints = ["fingerprint", *(f"{o}_fingerprint" for o in others)]
    near = [f"near_{o}" for o in others]

    def run(batches):
        for batch in batches:
            own, *rest = (fingerprint_batch(column, bits) for column in batch.columns[len(kept) :])
            columns = [pa.array(hex_digits(p), pa.string()) for p in (own, *rest)] + [pa.array(likeness(own, p)) for p in rest]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=[*kept, *prints, *near])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema]
    fields += [f"`{n}` string" for n in prints] + [f"`{n}` double" for n in near]
    return df.select(*kept, *texts).mapInArrow(run, ", ".join(fields))
