"""A positional inverted index of documents, to find phrases of other texts in them.

Documents are indexed in segments of bounded size.  A segment holds, for each of
its words, the ascending places where it stands; places run through the
segment's documents with a gap between them, so no phrase reaches into the next
document.  A segment answers a search by itself, which needs no shuffle.

A phrase is looked up from its rarest word in the segment: each place of that
word gives one place where the phrase could start, and the lists of the other
words, rarest first and moved by their offsets in the phrase, strike out the
places that they don't hold.  Phrases with a word that the segment lacks end
there.

Words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import written
from hopgraph.llm.words import coded_words, slices, whole

#: Bytes of text in one segment; a longer document has a segment to itself.
BYTES_PER_SEGMENT = 1_000_000
#: Words of a benchmark text that count as copied when they follow each other in a document.
PHRASE_WORDS = 10
#: Phrases sent to the executors at once, and possible starts that a task tests at once.
PHRASES_PER_BLOCK, STARTS_AT_ONCE = 200_000, 2_000_000

_WORD_BYTES = {*string.digits.encode(), *string.ascii_lowercase.encode(), *range(128, 256)}
_PLAIN = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def _plain(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with a space for every character that belongs to no word."""
    texts = whole(texts)
    _, offsets, data = texts.buffers()
    cleaned = pa.py_buffer((data.to_pybytes() if data else b"").translate(_PLAIN))
    return pa.LargeStringArray.from_buffers(len(texts), offsets, cleaned)


def index_words(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of ``df``, one row per segment.

    Columns: ``segment``; ``ids`` and ``starts``, each document's key and first
    place, and the place after the last one; ``words``; ``places`` of all words, and
    ``ends``, where each word's places end, both as 32-bit numbers in binary.

    Every row is a document of its own, also with a null or repeated key.  A null
    text has no words.  Other columns are not read.
    """

    def run(batches):
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, end in slices(batch.column(1), BYTES_PER_SEGMENT):
                coded = coded_words(_plain(batch.column(1).slice(row, end - row)), lower=False)
                order = np.argsort(coded.codes, kind="stable")
                places = (np.arange(len(order)) + coded.rows())[order]
                counts = np.bincount(coded.codes, minlength=len(coded.vocabulary))
                starts = coded.offsets + np.arange(len(coded.offsets))
                lists = [batch.column(0).slice(row, end - row), pa.array(starts, pa.int32()), coded.vocabulary.cast(pa.string())]
                numbers = [np.asarray(x, "<i4").tobytes() for x in (np.cumsum(counts), places)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment]),
                        *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists),
                        *(pa.array([n], pa.binary()) for n in numbers),
                    ],
                    names=["segment", "ids", "starts", "words", "ends", "places"],
                )
                segment += 1

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"segment long, ids array<{kind}>, starts array<int>, words array<string>, ends binary, places binary"
    )


@dataclass
class Phrases:
    """Phrase ``i`` is ``words[codes[offsets[i]:offsets[i + 1]]]``."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


@dataclass
class Segment:
    """The places of word ``i`` are ``places[ends[i - 1]:ends[i]]``."""

    words: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray

    def known(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """The segment's number for each word of the phrases, and the phrases of which it holds all words."""
        found = pc.fill_null(pc.index_in(phrases.words, value_set=self.words), -1)
        codes = np.asarray(found, np.int64)[phrases.codes]
        return codes, np.flatnonzero(np.minimum.reduceat(codes, phrases.offsets[:-1]) >= 0)


def exact_places(segment: Segment, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(phrase, first place, end place)`` wherever all words of a phrase follow each other."""
    codes, possible = segment.known(phrases)
    if not len(possible):
        return
    lengths = np.diff(phrases.offsets)[possible]
    sizes = np.diff(segment.ends, prepend=0)
    span = int(segment.starts[-1] + lengths.max())
    held = np.repeat(np.arange(len(sizes)), sizes) * span + segment.places  # ascending
    # Words of the possible phrases, rarest first within each.
    first = np.cumsum(lengths) - lengths
    phrase = np.repeat(np.arange(len(possible)), lengths)
    offset = np.arange(len(phrase)) - first[phrase]
    code = codes[phrases.offsets[possible][phrase] + offset]
    order = np.lexsort((sizes[code], phrase))
    code, offset = code[order], offset[order]
    reach = np.cumsum(sizes[code[first]])
    low = 0
    while low < len(possible):
        high = max(low + 1, int(np.searchsorted(reach, reach[low] + STARTS_AT_ONCE)))
        rarest = code[first[low:high]]
        at = np.repeat(np.arange(low, high), sizes[rarest])
        inside = np.arange(len(at)) - np.repeat(np.cumsum(sizes[rarest]) - sizes[rarest], sizes[rarest])
        start = segment.places[(segment.ends - sizes)[code[first[at]]] + inside] - offset[first[at]]
        start, at = start[start >= 0], at[start >= 0]
        for k in range(1, int(lengths[low:high].max())):
            longer = lengths[at] > k
            word = first[at] + np.where(longer, k, 0)
            wanted = code[word] * span + start + offset[word]
            stands = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
            at, start = at[stands], start[stands]
        yield possible[at], start, start + lengths[at]
        low = high


def near_places(reach: int) -> Callable:
    """A search for stretches of at most ``reach`` words that hold all words of a phrase, in any order."""

    def find(segment: Segment, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        codes, possible = segment.known(phrases)
        for p in possible:
            words = np.unique(codes[phrases.offsets[p] : phrases.offsets[p + 1]])
            lists = [segment.places[segment.ends[w - 1] if w else 0 : segment.ends[w]] for w in words]
            lists.sort(key=len)
            # A stretch holds the rarest word, so it ends less than ``reach`` places after one.
            last = np.unique(np.concatenate(lists))
            before = np.searchsorted(lists[0], last, "right") - 1
            last = last[(before >= 0) & (last - lists[0][before] < reach)]
            start = last
            for places in lists:
                before = np.searchsorted(places, last, "right") - 1
                nearest = np.where(before >= 0, places[before], -reach)
                close = last - nearest < reach
                last, start = last[close], np.minimum(start, nearest)[close]
            inside = start >= segment.starts[np.searchsorted(segment.starts, last, "right") - 1]
            start, last = start[inside], last[inside]
            shortest = np.append(True, start[1:] != start[:-1])[: len(start)]
            yield np.full(int(shortest.sum()), p), start[shortest], last[shortest] + 1

    return find


def find_phrases(index: DataFrame, phrases: DataFrame, find: Callable = exact_places) -> DataFrame:
    """Where phrases stand in the indexed documents.

    ``phrases`` is ``(item_id, words array<string>)`` in the index's spelling of
    words; phrases without words are found nowhere.  ``find`` is ``exact_places``
    or what ``near_places`` gives.

    Columns: ``segment`` and ``row`` name the document; ``item_id``; ``start``, the
    first word's place in the document; ``length``.  Overlapping places of one
    item's phrases are joined.  Phrases go to the executors in blocks, each of
    which reads the index once.
    """
    spark = index.sparkSession
    kept = written(phrases.where("size(words) > 0").select("item_id", "words"), "phrases")
    blocks = -(-kept.count() // PHRASES_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))
    kind = phrases.schema["item_id"].dataType.simpleString()
    schema = f"segment long, row int, item_id {kind}, start int, length int"
    found = []
    for b in range(blocks):
        held = kept.where(block == b).toArrow()  # about PHRASES_PER_BLOCK rows
        shared = spark.sparkContext.broadcast(held.combine_chunks())

        def run(batches, shared=shared):
            lists = shared.value.column("words").combine_chunks()
            coded = pc.dictionary_encode(lists.flatten())
            offsets = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths(), np.int64))))
            sought = Phrases(coded.dictionary, np.asarray(coded.indices, np.int64), offsets)
            items = pc.dictionary_encode(shared.value.column("item_id").combine_chunks(), null_encoding="encode")
            item_of = np.asarray(items.indices, np.int64)
            for batch in batches:
                for i in range(len(batch)):
                    ends, places = (np.frombuffer(batch.column(c)[i].as_py(), "<i4").astype(np.int64) for c in (3, 4))
                    starts = np.asarray(batch.column(1)[i].values, np.int64)
                    segment = Segment(batch.column(2)[i].values, starts, ends, places)
                    if not len(segment.places) or not len(lists):
                        continue
                    parts = [(item_of[p], s, e) for p, s, e in find(segment, sought)]
                    if not parts:
                        continue
                    item, start, end = _joined(*(np.concatenate(x) for x in zip(*parts)))
                    row = np.searchsorted(segment.starts, start, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(row), batch.column(0)[i].as_py())),
                            pa.array(row, pa.int32()),
                            items.dictionary.take(pa.array(item)),
                            pa.array(start - segment.starts[row], pa.int32()),
                            pa.array(end - start, pa.int32()),
                        ],
                        names=["segment", "row", "item_id", "start", "length"],
                    )

        found.append(index.select("segment", "starts", "words", "ends", "places").mapInArrow(run, schema))
    return reduce(DataFrame.unionByName, found)


def _joined(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``(item, start, end)`` with the overlapping ones of an item joined."""
    if not len(item):
        return item, start, end
    order = np.lexsort((end, start, item))
    item, start, end = item[order], start[order], end[order]
    shift = item * (int(end.max()) + 1)  # keeps the items apart
    reached = np.maximum.accumulate(end + shift)
    first = np.append(True, start[1:] + shift[1:] >= reached[:-1])
    heads = np.flatnonzero(first)
    return item[heads], start[heads], np.append(reached[heads[1:] - 1], reached[-1]) - shift[heads]


def phrase_windows(items: DataFrame, length: int = PHRASE_WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, words)``: every ``length`` consecutive words of each text; a shorter text is one phrase."""
    lowered = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    split = items.select(F.col(id_col).alias("item_id"), words.alias("all")).where("size(all) > 0")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1))))
    return split.select("item_id", "all", first.alias("at")).select("item_id", F.slice("all", F.col("at"), length).alias("words"))


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    length: int = PHRASE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Which documents hold passages of ``benchmark (item_id, text)``, and how many of their words.

    A passage is ``length`` consecutive words of an item, or all words of a
    shorter one.  Columns: ``id_col``; ``n_words``; ``n_hit``, words inside any
    passage; ``n_items``, items with a passage in the document; ``items_sha256``, of
    their ids as strings, sorted and joined by commas; ``contaminated``.

    Every row of ``documents`` gives one row, also with a null or repeated key.
    Null texts and items have no words.  Items with equal ids count as one, and
    items without an id mark words but are not counted.  Empty tables are allowed.
    """
    index = written(index_words(documents, id_col, text_col), "word-index")
    found = find_phrases(index, phrase_windows(benchmark, length))
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("segment", "row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.least(end, F.coalesce(F.max(end).over(before), F.lit(0)))
    new = found.select("segment", "row", "item_id", (end - F.greatest("start", covered)).alias("new"))
    hits = new.groupBy("segment", "row").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    rows = index.select("segment", F.posexplode("ids").alias("row", id_col), "starts")
    words = F.get("starts", F.col("row") + 1) - F.get("starts", "row") - 1
    counted = rows.select("segment", "row", id_col, words.cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, ["segment", "row"], "left").select(
        id_col,
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
