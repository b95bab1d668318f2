"""Byte-pair encoding of whole texts by a pair occurrence index, and decoding.

A batch of texts is reduced to its distinct pieces first: white space cuts
texts into chunks, the tokenizer's pattern cuts distinct chunks into pieces,
and only distinct pieces are merged.  All pieces of a batch share one symbol
array.  An index maps every adjacent pair that has a merge rank to all its
positions; ranks are applied in ascending order, each one at all its positions
at once, and only the neighbours of merged positions change their entries.

The tokenizer file is a JSON description in the format of the ``tokenizers``
library: byte-level symbols, a word-end suffix, and lower-casing.  Ids equal
those of that library without added special tokens; a special token's string
inside a text becomes its id.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.words import coded_words, ragged_take, slices

#: Bytes of text encoded together and tokens in one output batch; both bound a worker's memory.
BYTES_PER_SLICE = 4_000_000
TOKENS_PER_BATCH = 1_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_symbols() -> list[str]:
    """Byte-level tokenizers write each byte as a printable character: itself
    where it is one, else the next free character from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Merges of one tokenizer file, applied to batches of texts."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        left, right, self.merged = (
            np.array(ids, np.int64)
            for ids in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges))
        )
        self.twin = left == right
        #: Small ranks sort faster; the largest value stands for "no merge".
        self.kind = np.uint16 if len(merges) < 2**16 - 1 else np.uint32
        self.no_rank = self.kind(np.iinfo(self.kind).max)
        codes = left * self.size + right
        self.by_code = np.argsort(codes, kind="stable")
        self.codes = codes[self.by_code]
        self.by_code = self.by_code.astype(self.kind)
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        names = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.names = pa.array([names.get(i, "") for i in range(self.size + 1)], pa.large_string())
        split = next(
            p["pattern"]["Regex"]
            for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"
        )
        # "\n" ends a chunk and "\r<digits>\r" stands for a special token; chunks hold neither.
        self.pieces = regex.compile(rf"\n|\r\d+\r|{split}")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.by_code[at], self.no_rank)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces whose bytes are joined in ``data``, and how many each has."""
        if not len(data):
            return np.zeros(0, np.int64), lengths
        n = len(data)
        ends = np.cumsum(lengths)
        starts, last = ends - lengths, ends - 1
        symbol = np.append(self.inner[data], -1)
        symbol[last] = self.final[data[last]]
        after = np.append(np.arange(1, n + 1), n)  # position n stands for "none"
        before = np.append(np.arange(-1, n - 1), n)
        after[last] = n
        before[starts] = n
        rank = np.full(n + 1, self.no_rank, self.kind)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def refresh(at: np.ndarray) -> None:
            """Look up the pairs that start at these positions and enter them in the index."""
            following = after[at]
            found = np.where(following < n, self._ranks(symbol[at], symbol[following]), self.no_rank)
            rank[at] = found
            keep = found < self.no_rank
            at, found = at[keep], found[keep]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            heads = found[np.concatenate(([0], cuts))].tolist()
            bounds = [0, *cuts.tolist(), len(at)]
            for r, lo, hi in zip(heads, bounds, bounds[1:]):
                if r in index:
                    index[r].append(at[lo:hi])
                else:
                    index[r] = [at[lo:hi]]
                    heapq.heappush(active, r)

        refresh(np.arange(n))
        while active:
            r = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(r)))
            at = at[(rank[at] == r) & np.append(True, at[1:] != at[:-1])]
            if self.twin[r] and len(at) > 1:  # in "aaa" only the first pair merges
                linked = np.append(False, at[1:] == after[at[:-1]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(linked, 0, place))) % 2 == 0]
            if not len(at):
                continue
            second = after[at]
            following = after[second]
            symbol[at] = self.merged[r]
            symbol[second] = -1
            rank[second] = self.no_rank
            after[at] = following
            before[following] = at
            previous = before[at]
            refresh(np.concatenate((at, previous[previous < n])))
        alive = symbol[:n] >= 0
        return symbol[:n][alive], np.add.reduceat(alive, starts, dtype=np.int64)

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, joined, and the offsets of each chunk."""
        whole = pa.LargeListArray.from_arrays(pa.array([0, len(chunks)]), chunks)
        joined = pc.binary_join(whole, pa.scalar("\n", pa.large_string()))[0].as_py() + "\n" * bool(len(chunks))
        for content, i in self.special.items():
            joined = joined.replace(content, f"\r{i}\r")
        joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        found = pc.dictionary_encode(pa.array(self.pieces.findall(joined), pa.large_string()))
        pieces, codes = found.dictionary, np.asarray(found.indices, np.int64)
        marks = np.flatnonzero(np.asarray(pc.starts_with(pieces, "\r")))
        newline = pc.index(pieces, pa.scalar("\n", pieces.type)).as_py()
        lengths = np.asarray(pc.binary_length(pieces), np.int64)
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        data = np.frombuffer(pieces.buffers()[2], np.uint8, bounds[-1])
        ids, counts = self.merge(data, lengths)
        offsets = np.concatenate(([0], np.cumsum(counts)))
        for m in marks:  # a special token is one id: its first slot holds it
            ids[offsets[m]] = int(bytes(data[bounds[m] : bounds[m + 1]]).strip())
        ends = np.flatnonzero(codes == newline)
        starts, stops = offsets[:-1].copy(), offsets[1:].copy()
        stops[marks] = starts[marks] + 1
        stops[newline] = starts[newline]
        taken = (stops - starts)[codes]
        reach = np.cumsum(taken)
        shift = np.repeat(starts[codes] - (reach - taken), taken)
        return ids[shift + np.arange(len(shift))], np.concatenate(([0], reach[ends]))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(first row, end row, ids, ids per row)`` for consecutive slices of the texts."""
        for first, end in slices(texts, BYTES_PER_SLICE):
            for row, stop, ids, counts in self._encode_slice(texts.slice(first, end - first)):
                yield first + row, first + stop, ids, counts

    def decode(self, lists: pa.Array) -> pa.Array:
        """The names of each list's ids, joined by a space."""
        ids = np.asarray(pc.fill_null(lists.flatten(), -1), np.int64)
        known = (ids >= 0) & (ids < self.size)
        strings = self.names.take(pa.array(np.where(known, ids, self.size)))
        lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0), np.int64)
        offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))))
        space = pa.scalar(" ", pa.large_string())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, strings), space)
        return pc.if_else(lists.is_valid(), joined, pa.scalar(None, joined.type)).cast(pa.string())

    def _encode_slice(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        words = coded_words(texts, lower=False)
        ids, offsets = self.encode_chunks(words.vocabulary)
        reach = np.concatenate(([0], np.cumsum(np.diff(offsets)[words.codes])))[words.offsets]
        row, rows = 0, len(texts)
        while row < rows:
            end = max(row + 1, int(np.searchsorted(reach, reach[row] + TOKENS_PER_BATCH, "right")) - 1)
            part, _ = ragged_take(ids, offsets, words.codes[words.offsets[row] : words.offsets[end]])
            yield row, end, part, np.diff(reach[row : end + 1])
            row = end


@lru_cache(maxsize=4)
def _load(description: str) -> PairIndexEncoder:
    return PairIndexEncoder(description)


def encoder_source(df: DataFrame, tokenizer_path: str):
    """A function that gives tasks the encoder; the file's few megabytes are broadcast."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    return lambda: _load(shared.value)


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


def encode(
    df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """``(id_col, ids array<int>)`` for every row, in the order of the input.

    ``decoded`` adds a column of that name with the text that the ids decode
    to, made in the same pass.

    A null or empty text has no ids.  Rows with equal or null keys are encoded
    each by itself; other columns are not read.
    """
    encoder = encoder_source(df, tokenizer_path)

    def run(batches):
        for batch in batches:
            for row, end, ids, counts in encoder().encode(batch.column(1)):
                lists = id_lists(ids, counts)
                columns = [batch.column(0).slice(row, end - row), lists]
                if decoded:
                    columns.append(encoder().decode(lists))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "ids", *["decoded"] * decoded]
    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>" + ", decoded string" * decoded)


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Adds the text of ``ids_col``: the vocabulary's strings joined by a space,
    as the library decodes when the tokenizer file names no decoder.

    Null ids give a null text and an empty list gives an empty one; an id
    outside the vocabulary gives an empty string in its place.
    """
    encoder = encoder_source(df, tokenizer_path)
    kept = [c for c in df.columns if c != name]

    def run(batches):
        for batch in batches:
            decoded = encoder().decode(batch.column(batch.schema.get_field_index(ids_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*kept, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.select(*kept).mapInArrow(run, f"{fields}, `{name}` string")


def encoding_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the decoded text."""
    coded = encode(documents, tokenizer_path, decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
