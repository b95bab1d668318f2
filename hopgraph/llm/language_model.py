"""Scoring texts by a language model with deleted interpolation.

A word's probability mixes maximum-likelihood estimates of falling order: the
word after the one before it, the word itself, then its characters given the
last 3, 2, 1 and 0 characters, from a mark before the word to a mark after it.
All words that no training text has are one word to the model, which gets what
spelling leaves to them.  How much the pair and each character order count
depends on how often the longest context occurs; these weights, and the word's
own, are learned by expectation-maximisation on a deleted part of the training
texts, whose counts the estimates leave out.

Counts cover all training documents and are keyed by the real contexts.  Texts
are coded in chunks, which stay where they are, in buckets: each chunk asks once
for its words and for those word pairs that other chunks may hold too, and only
the answers come back.  Questions travel as compressed blocks of sorted keys, one
for each chunk and bucket of keys.  Each chunk is worked on in a function of its own,
so that its arrays are gone before the next chunk's are made; what is larger than its
tokens is made for a piece or a share of them at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.storage import written, written_in_buckets
from hopgraph.llm.words import CodedWords, coded_words, slices, word_hashes

BYTES_PER_CHUNK = 16_000_000
#: Texts are cut into words so much at a time.
BYTES_PER_PIECE = 1_000_000
#: Character contexts are up to so long; a symbol takes 9 bits: 256 bytes and the end mark.
LONGEST = 3
SYMBOLS = 257
END = 256
#: A context that occurs 4 times as often lies in the next bucket.
BUCKETS = 12
#: Weights have settled when a step raises the mean log probability of an event by less.
SETTLED = 0.0001
#: One training document in so many is deleted to learn the weights.
DELETED = 10
#: So many words are spelled out at a time, and so many tokens looked at in their texts.
PIECE = 1 << 16
#: The word pairs of a chunk, or of a bucket, are counted in so many shares, one after another.
SHARES = 8
#: No word is less likely, so that every logarithm is finite.
LEAST = 1e-300
#: The end of a text is a token too, and the context of a text's first word; words never hold white space.
TEXT_END = "\n"


def release() -> None:
    """Give memory back that Arrow and the C library, which NumPy uses, keep after arrays are gone.

    Workers live on for the next tasks.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def each_chunk(work: Callable[[pa.RecordBatch, int], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that does the work for one chunk after another."""

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield work(batch, i)
                release()
            del batch  # before the next one is read

    return run


def coded_in_pieces(texts: pa.Array) -> CodedWords:
    """What ``coded_words`` gives; only codes and different words are kept of each piece of the texts."""
    counts, codes, spelled, known = [], [], [], 0
    for a, b in slices(texts, BYTES_PER_PIECE):
        words = coded_words(texts.slice(a, b - a))
        counts.append(words.counts)
        codes.append(words.codes + np.int32(known))
        spelled.append(words.vocabulary)
        known += len(words.vocabulary)
    merged = pa.concat_arrays(spelled).dictionary_encode()
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    return CodedWords(offsets, np.asarray(merged.indices)[np.concatenate(codes)], merged.dictionary)


def coded_texts(df: DataFrame) -> DataFrame:
    """Chunks of documents: ``(chunk, ids, held_out, away, texts, words, seen, deleted)``.

    ``texts`` holds the places of each document's tokens among ``words``,
    compressed; ``seen`` and ``deleted`` count a word in the chunk's training
    texts and in their deleted part, whose documents are ``away``.  ``df`` has ``doc_id``, ``held_out``,
    ``deleted`` and ``text``.
    """

    def coded(part: pa.RecordBatch, chunk: int) -> pa.RecordBatch:
        words = coded_in_pieces(part.column(3))
        learned = ~np.asarray(part.column(1), bool)
        away = learned & np.asarray(part.column(2), bool)
        size = len(words.vocabulary)
        order = np.argsort(-np.bincount(words.codes, minlength=size), kind="stable")
        place = np.empty(size, np.int32)
        place[order] = np.arange(size)
        codes = place[words.codes]
        seen, deleted = (np.bincount(codes[np.repeat(n, words.counts)], minlength=size) for n in (learned, away))
        payload = np.concatenate((words.counts.astype(np.int32), codes))
        columns = [
            pa.array([chunk], pa.int64()),
            pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
            pa.array([part.column(1).to_pylist()], pa.list_(pa.bool_())),
            pa.array([away.tolist()], pa.list_(pa.bool_())),
            pa.array([zstandard.compress(payload, 3)], pa.binary()),
            pa.ListArray.from_arrays(
                pa.array([0, size + 1], pa.int32()),
                pa.concat_arrays([words.vocabulary.take(pa.array(order)).cast(pa.string()), pa.array([TEXT_END])]),
            ),
            pa.array([[*seen.tolist(), int(learned.sum())]], pa.list_(pa.int64())),
            pa.array([[*deleted.tolist(), int(away.sum())]], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches):
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch.column(3), BYTES_PER_CHUNK):
                yield coded(batch.slice(a, b - a), chunk)
                release()
                chunk += 1
            del batch

    schema = (
        "chunk long, ids array<long>, held_out array<boolean>, away array<boolean>, texts binary, "
        "words array<string>, seen array<long>, deleted array<long>"
    )
    names = [f.split()[0] for f in schema.split(", ")]
    return df.select("doc_id", "held_out", "deleted", "text").mapInArrow(run, schema)


def spelled_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of the words with the three before it, 9 bits each, and the word it is from."""
    words = words.cast(pa.large_string())
    data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
    sizes = np.asarray(pc.binary_length(words), np.int64)
    ends = np.cumsum(sizes + 1)
    symbol = np.full(ends[-1] if len(ends) else 0, END, np.int64)
    inside = np.ones(len(symbol), bool)
    inside[ends - 1] = False
    symbol[inside] = data
    word = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(symbol)) - (ends - sizes - 1)[word]
    gram = symbol.copy()
    for k in range(1, LONGEST + 1):
        before = np.where(place >= k, np.roll(symbol, k), END)  # the mark before a word
        gram |= before << (9 * k)
    return gram, word


def pieces(size: int) -> list[tuple[int, int]]:
    """Bounds of consecutive pieces."""
    return [(a, min(a + PIECE, size)) for a in range(0, size, PIECE)]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values, in no order, and each value's place among them."""
    coded = pa.array(values).dictionary_encode()
    return np.asarray(coded.dictionary), np.asarray(coded.indices).astype(np.int64)


def sorted_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and each value's place among them."""
    order = np.argsort(values)
    values = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(first, dtype=np.int32) - 1
    return values[first], places


def bucket_of(times: Column) -> Column:
    return F.least(F.lit(BUCKETS - 1), F.floor(F.log2(1 + times) / 2)).cast("int")


def weight_table(weights: np.ndarray) -> Column:
    """Weights by bucket and order as one constant column."""
    rows = (", ".join(f"{w!r}D" for w in row) for row in weights.tolist())
    return F.expr("array(" + ", ".join(f"array({row})" for row in rows) + ")")


def settled_weights(events: DataFrame, orders: int, buckets: int = BUCKETS) -> np.ndarray:
    """Weights of each bucket's estimates that make the events likeliest.

    ``events`` has ``bucket``, ``times`` and the estimates ``e0``, ``e1`` ...  Each
    step sums the expected uses of every estimate over all events.
    """
    weights = np.full((buckets, orders), 1 / orders)
    before = -np.inf
    while True:
        shared = weight_table(weights)
        parts = [F.col(f"e{k}") * shared[F.col("bucket")][k] for k in range(orders)]
        joint = events.select("bucket", "times", *[p.alias(f"j{k}") for k, p in enumerate(parts)])
        total = sum((F.col(f"j{k}") for k in range(1, orders)), F.col("j0"))
        expected = [F.sum(F.col("times") * F.col(f"j{k}") / total) for k in range(orders)]
        uses, likelihood = np.full((buckets, orders), 0.01), 0.0
        for bucket, fit, *found in (
            joint.groupBy("bucket").agg(F.sum(F.col("times") * F.log(total)), *expected).collect()
        ):  # one row for each bucket
            uses[bucket] += found
            likelihood += fit
        weights = uses / uses.sum(axis=1, keepdims=True)
        if likelihood - before < SETTLED * uses.sum():
            return weights
        before = likelihood


def chunk_grams(chunks: DataFrame) -> DataFrame:
    """``(chunk, grams, gram_seen, gram_deleted)``: the distinct grams of each chunk's words and their counts."""
    names = ["chunk", "grams", "gram_seen", "gram_deleted"]

    def summed(grams: np.ndarray, counts: list[np.ndarray]) -> np.ndarray:
        grams, code = distinct(grams)
        return np.array([grams, *[np.bincount(code, n, len(grams)).astype(np.int64) for n in counts]])

    def counted(batch: pa.RecordBatch, i: int) -> pa.RecordBatch:
        words, *counts = (batch.column(k)[i].values for k in (1, 2, 3))
        found = []
        for a, b in pieces(len(words)):
            gram, word = spelled_grams(words.slice(a, b - a))
            found.append(summed(gram, [np.asarray(n)[a:b][word] for n in counts]))
        grams, *sums = np.hstack(found)
        lists = [pa.array([x], pa.list_(pa.int64())) for x in summed(grams, sums)]
        return pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), *lists], names=names)

    schema = "chunk long, grams array<long>, gram_seen array<long>, gram_deleted array<long>"
    return chunks.select("chunk", "words", "seen", "deleted").mapInArrow(each_chunk(counted), schema)


def gram_estimates(grams: DataFrame) -> DataFrame:
    """Every gram's estimates of all orders, with the deleted part left out (``kept_e0`` ...) and in (``seen_e0`` ...).

    The longest order comes first and a uniform estimate last; ``kept_bucket``
    and ``seen_bucket`` are those of the longest context.  ``deleted`` counts the
    gram in the deleted part.
    """
    grams = (
        grams.select(F.inline(F.arrays_zip("grams", "gram_seen", "gram_deleted")))
        .groupBy(F.col("grams").alias("gram"))
        .agg(F.sum("gram_seen").alias("seen"), F.sum("gram_deleted").alias("deleted"))
    )
    grams = written(grams.withColumn("kept", F.col("seen") - F.col("deleted")), "gram-counts")
    found = grams.select("gram", "deleted")
    for e, length in enumerate(range(LONGEST, -1, -1)):
        short = F.col("gram").bitwiseAND((1 << 9 * (length + 1)) - 1)
        own = grams.groupBy(short.alias("short")).agg(F.sum("seen").alias("seen"), F.sum("kept").alias("kept"))
        context = F.shiftright("short", 9).alias("context")
        sums = own.groupBy(context).agg(F.sum("seen").alias("all_seen"), F.sum("kept").alias("all_kept"))
        if length < 2:
            sums = F.broadcast(sums)  # 257 contexts at most
        shares = own.withColumn("context", context).join(sums, "context")
        values = [
            (F.col(n) / F.greatest(F.lit(1), F.col(f"all_{n}"))).alias(f"{n}_e{e}") for n in ("seen", "kept")
        ]
        if e == 0:
            values += [bucket_of(F.col(f"all_{n}")).alias(f"{n}_bucket") for n in ("seen", "kept")]
        shares = shares.select("short", *values)
        if length == 0:
            shares = F.broadcast(shares)  # a row for each symbol
        found = found.withColumn("short", short).join(shares, "short").drop("short")
    uniform = F.lit(1 / SYMBOLS)
    return written(found.withColumns({f"{n}_e{LONGEST + 1}": uniform for n in ("seen", "kept")}), "gram-estimates")


def gram_chances(chunks: DataFrame) -> DataFrame:
    """``(chunk, spelling)``: log probabilities of each of a chunk's grams, with the deleted part in and left out."""
    asked = written(chunk_grams(chunks), "chunk-grams")
    grams = gram_estimates(asked)
    orders = LONGEST + 2
    events = grams.where("deleted > 0").select(
        F.col("kept_bucket").alias("bucket"),
        F.col("deleted").alias("times"),
        *[F.col(f"kept_e{k}").alias(f"e{k}") for k in range(orders)],
    )
    weights = weight_table(settled_weights(events, orders))

    def mixed_estimate(n: str) -> Column:
        parts = [F.col(f"{n}_e{k}") * weights[F.col(f"{n}_bucket")][k] for k in range(orders)]
        return F.log(sum(parts[1:], parts[0])).alias(n)

    values = grams.select("gram", mixed_estimate("seen"), mixed_estimate("kept"))
    found = asked.select("chunk", F.explode("grams").alias("gram")).join(values, "gram")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("gram", "seen", "kept")).alias("spelling"))


def packed(*columns: np.ndarray) -> bytes:
    """Whole-number columns of one length, compressed byte plane by byte plane."""
    table = np.array(columns, np.int64)
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(payload: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]


def answers_by_chunk(answers: DataFrame, name: str) -> DataFrame:
    """``(chunk, name)``: a chunk's answers in the order of their buckets."""
    blocks = F.array_sort(F.collect_list(F.struct("bucket", "answer")))
    return answers.groupBy("chunk").agg(F.transform(blocks, lambda b: b["answer"]).alias(name))


def by_bucket(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' places ordered by bucket and spelling, and where each bucket starts."""
    bucket = (word_hashes(words) % np.uint64(buckets)).astype(np.int64)
    keys = pa.table({"bucket": bucket, "word": words})
    order = np.asarray(pc.sort_indices(keys, [("bucket", "ascending"), ("word", "ascending")])).astype(np.int64)
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def word_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """``(chunk, counts)``: what all texts know of each of a chunk's words.

    A block of answers has the words' ids, how often the training texts and those
    kept have them, whether other chunks hold them, and whether this chunk is the
    first that does.
    """

    def ask(batches):
        for batch in batches:
            for i in range(len(batch)):
                words, seen, deleted = (batch.column(k)[i].values for k in (1, 2, 3))
                order, starts = by_bucket(words, buckets)
                spelled = words.take(pa.array(order)).to_pylist()
                counts = np.array([seen, deleted])[:, order]
                used = np.flatnonzero(np.diff(starts))
                spans = list(zip(starts[used], starts[used + 1]))
                columns = [
                    pa.array(used),
                    pa.array([batch.column(0)[i].as_py()] * len(used), pa.int64()),
                    pa.array([zstandard.compress(" ".join(spelled[a:b]).encode(), 3) for a, b in spans], pa.binary()),
                    pa.array([packed(*counts[:, a:b]) for a, b in spans], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "chunk", "words", "counts"])

    def add(table: pa.Table) -> pa.Table:
        release()
        table = table.sort_by("chunk")  # which chunk is first must not depend on the order of arrival
        lists = [pa.array(zstandard.decompress(w.as_py()).decode().split(" ")) for w in table.column("words")]
        ends = np.cumsum([len(x) for x in lists])[:-1]
        found = pa.concat_arrays(lists).dictionary_encode()
        rank = np.empty(len(found.dictionary), np.int64)
        rank[np.asarray(pc.sort_indices(found.dictionary))] = np.arange(len(rank))
        place = rank[np.asarray(found.indices)]
        seen, deleted = np.hstack([unpacked(c.as_py(), 2) for c in table.column("counts")])
        all_seen, all_deleted = (np.bincount(place, n).astype(np.int64) for n in (seen, deleted))
        first = np.zeros(len(place), np.int64)
        first[np.unique(place, return_index=True)[1]] = 1
        ids = table.column("bucket")[0].as_py() + buckets * place
        shared = np.bincount(place) > 1
        values = np.array([ids, all_seen[place], (all_seen - all_deleted)[place], shared[place], first])
        answers = [packed(*block) for block in np.split(values, ends, axis=1)]
        return pa.table([table.column("bucket"), table.column("chunk"), pa.array(answers, pa.binary())], names=names)

    names = ["bucket", "chunk", "answer"]
    asked = chunks.select("chunk", "words", "seen", "deleted").mapInArrow(
        ask, "bucket long, chunk long, words binary, counts binary"
    )
    return answers_by_chunk(asked.groupBy("bucket").applyInArrow(add, "bucket long, chunk long, answer binary"), "counts")


def word_values(chunks: DataFrame, buckets: int) -> DataFrame:
    """``(chunk, values, distinct, spelled, events)``: each chunk's words with their counts and spelled probabilities.

    ``values`` packs the columns that ``CodedChunk`` names.  ``distinct`` counts the
    words of training texts that no earlier chunk has, and ``spelled`` sums their
    probabilities.  ``events`` has the words of the chunk's deleted texts.
    """
    names = ["chunk", "values", "distinct", "spelled", "events"]

    def spelled(words: pa.Array, spelling: pa.StructArray) -> np.ndarray:
        """The words' log probabilities by spelling, with the deleted part in and left out."""
        known = np.asarray(spelling.field("gram"))
        by_gram = np.argsort(known)
        known = known[by_gram]
        values = [np.asarray(spelling.field(n))[by_gram] for n in ("seen", "kept")]
        found = np.empty((2, len(words)))
        for a, b in pieces(len(words)):
            gram, word = spelled_grams(words.slice(a, b - a))
            grams, code = distinct(gram)
            at = np.searchsorted(known, grams)[code]
            found[:, a:b] = [np.bincount(word, v[at], b - a) for v in values]
        return found

    def valued(batch: pa.RecordBatch, i: int) -> pa.RecordBatch:
        words, deleted, answers, spelling = (batch.column(k)[i].values for k in (1, 2, 3, 4))
        deleted = np.asarray(deleted)
        order, _ = by_bucket(words, buckets)
        values = np.empty((5, len(words)), np.int64)
        values[:, order] = np.hstack([unpacked(a.as_py(), 5) for a in answers])
        ids, seen, kept, shared, first = values
        chance, kept_chance = (
            np.where(used > 0, np.exp(fit), 0.0) for fit, used in zip(spelled(words, spelling), (seen, deleted))
        )
        own = (first > 0) & (seen > 0)
        away = deleted > 0
        events = pa.StructArray.from_arrays(
            [pa.array(deleted[away]), pa.array(kept[away]), pa.array(kept_chance[away])], ["times", "kept", "e1"]
        )
        columns = [
            batch.column(0).slice(i, 1),
            pa.array([packed(ids, seen, kept, shared, chance.view(np.int64), kept_chance.view(np.int64))]),
            pa.array([int(own.sum())], pa.int64()),
            pa.array([float(chance[own].sum())]),
            pa.ListArray.from_arrays(pa.array([0, len(events)], pa.int32()), events),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    schema = (
        "chunk long, values binary, distinct long, spelled double, "
        "events array<struct<times: long, kept: long, e1: double>>"
    )
    joined = chunks.select("chunk", "words", "deleted").join(word_counts(chunks, buckets), "chunk")
    return joined.join(gram_chances(chunks), "chunk").mapInArrow(each_chunk(valued), schema)


class CodedChunk:
    """A chunk's tokens with what is known of its words.

    ``word`` and ``context`` are the places of each token and of the one before it,
    ``row`` is the token's document.
    """

    FIELDS = ["held_out", "away", "texts", "values"]

    def __init__(self, batch: pa.RecordBatch, i: int):
        held, away, texts, values = (batch.column(batch.schema.get_field_index(n))[i] for n in self.FIELDS)
        self.held_out = held.values
        self.learned = ~np.asarray(held.values, bool)
        self.away = self.learned & np.asarray(away.values, bool)
        payload = np.frombuffer(zstandard.decompress(texts.as_py()), np.int32)
        n = len(self.away)
        sizes, codes = payload[:n].astype(np.int64), payload[n:]
        self.sizes = sizes + 1
        self.id, self.seen, self.kept, shared, spelled, kept_spelled = unpacked(values.as_py(), 6)
        self.shared = shared > 0
        self.spelled, self.kept_spelled = spelled.view(np.float64), kept_spelled.view(np.float64)
        self.word = np.insert(codes, np.cumsum(sizes), len(self.id) - 1)  # the end is the chunk's last word
        self.context = np.roll(self.word, 1)
        self.row = np.repeat(np.arange(n, dtype=np.int32), self.sizes)
        self.by_id = np.argsort(self.id)
        self.rank = np.empty_like(self.by_id)
        self.rank[self.by_id] = np.arange(len(self.by_id))


class ChunkPairs:
    """The distinct word pairs in one share of a chunk's tokens.

    ``token`` has the share's tokens and ``place`` the pair of each; ``seen`` and
    ``kept`` count the pairs in the chunk's own training texts.  Only pairs of two
    words that other chunks hold too are ``sent``, ordered by bucket, context and
    word, and ``starts`` has where each bucket from ``low`` on starts; of the others
    the chunk has every occurrence.
    """

    def __init__(self, chunk: CodedChunk, token: np.ndarray, low: int, high: int, buckets: int):
        self.token, self.low = token, low
        by_id = chunk.by_id
        keys = chunk.rank[chunk.context[token]]
        keys *= len(by_id)
        keys += chunk.rank[chunk.word[token]]
        keys, self.place = sorted_places(keys)  # ordered by the words' ids
        context, word = (by_id[k] for k in np.divmod(keys, len(by_id)))
        row = chunk.row[token]
        self.seen, away = (np.bincount(self.place, n[row], len(keys)).astype(np.int64) for n in (chunk.learned, chunk.away))
        self.kept = self.seen - away
        sent = np.flatnonzero(chunk.shared[context] & chunk.shared[word])
        first, second = chunk.id[context[sent]], chunk.id[word[sent]]
        bucket = ((first + second) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        self.sent, self.first, self.second = sent[order], first[order], second[order]
        self.starts = np.searchsorted(bucket[order], np.arange(low, high + 1))

    @classmethod
    def shares(cls, chunk: CodedChunk, buckets: int) -> Iterator[ChunkPairs]:
        """The pairs of all tokens; each share has those of some consecutive buckets."""
        bounds = [buckets * k // SHARES for k in range(SHARES + 1)]
        share = np.empty(len(chunk.word), np.int8)
        for a, b in pieces(len(share)):
            bucket = (chunk.id[chunk.context[a:b]] + chunk.id[chunk.word[a:b]]) % buckets
            share[a:b] = np.searchsorted(bounds, bucket, "right") - 1
        for k in range(SHARES):
            token = np.flatnonzero(share == k)
            if len(token):
                yield cls(chunk, token, bounds[k], bounds[k + 1], buckets)

    def used(self) -> np.ndarray:
        """Places in ``starts`` of the buckets that get questions."""
        return np.flatnonzero(np.diff(self.starts))

    def add(self, answers: list[bytes]) -> None:
        """Take in how often other chunks have the pairs sent."""
        if answers:
            seen, kept = np.hstack([unpacked(a, 2) for a in answers])
            self.seen[self.sent] += seen
            self.kept[self.sent] += kept


def pair_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """``(chunk, pairs)``: how often other chunks' training texts, and those kept, have the pairs a chunk sends."""

    def questions(pairs: ChunkPairs, number: int) -> pa.RecordBatch:
        used = pairs.used()
        seen, kept = pairs.seen[pairs.sent], pairs.kept[pairs.sent]
        blocks = [
            packed(np.diff(pairs.first[a:b], prepend=0), pairs.second[a:b], seen[a:b], kept[a:b])
            for a, b in zip(pairs.starts[used], pairs.starts[used + 1])
        ]
        columns = [pa.array(used + pairs.low), pa.array([number] * len(used), pa.int64()), pa.array(blocks, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def ask(batches):
        for batch in batches:
            for i in range(len(batch)):
                number = batch.column(0)[i].as_py()
                yield from (questions(pairs, number) for pairs in ChunkPairs.shares(CodedChunk(batch, i), buckets))
                release()

    def add(table: pa.Table) -> pa.Table:
        release()
        blocks = table.column("answer")
        ends = np.cumsum([zstandard.frame_content_size(b.as_py()) // 32 for b in blocks])  # four numbers a pair
        pairs = np.empty((4, ends[-1]), np.int64)
        for block, part in zip(blocks, np.split(pairs, ends[:-1], axis=1)):
            part[:] = unpacked(block.as_py(), 4)
            np.cumsum(part[0], out=part[0])  # the context
        first, second, *counts = pairs
        share = ((first + second) // buckets % SHARES).astype(np.int8)
        for k in range(SHARES):
            own = np.flatnonzero(share == k)
            words, place = distinct(second[own])
            place += distinct(first[own])[1] * len(words)
            place = distinct(place)[1]
            for n in counts:
                n[own] = np.bincount(place, n[own]).astype(np.int64)[place] - n[own]
        answers = [packed(*block) for block in np.split(pairs[2:], ends[:-1], axis=1)]
        return pa.table([table.column("bucket"), table.column("chunk"), pa.array(answers, pa.binary())], names=names)

    names = ["bucket", "chunk", "answer"]
    schema = "bucket long, chunk long, answer binary"
    asked = texts.select("chunk", *CodedChunk.FIELDS).mapInArrow(ask, schema)
    return answers_by_chunk(asked.groupBy("bucket").applyInArrow(add, schema), "pairs")


def score_texts(df: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of ``df`` (``doc_id``, ``text``), learned from those not held out.

    Tokens are a text's words, with A-Z lower-cased, and one end.  ``score`` is
    the model's log10 probability of them, and ``base_score`` that of single
    words with half a count added.  ``n_known`` counts tokens that occur in
    training texts, which have ``train_tokens`` tokens in all.  A null text has
    the end alone; rows with equal or null ids are scored one by one.
    """
    deleted = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("deleted")), F.lit(DELETED)) == 0
    marked = df.select("doc_id", held_out.alias("held_out"), deleted.alias("deleted"), "text")
    coded = written_in_buckets(coded_texts(marked), "coded-texts", "chunk")
    total = F.aggregate("seen", F.lit(0).cast("long"), lambda a, n: a + n)
    gone = F.aggregate("deleted", F.lit(0).cast("long"), lambda a, n: a + n)
    n_chunks, train_tokens, away_tokens = coded.agg(
        F.count("*"), F.coalesce(F.sum(total), F.lit(0)), F.coalesce(F.sum(gone), F.lit(0))
    ).first()
    # A bucket has about as many words, or pairs, as two chunks.
    buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_chunks // 2)
    values = written_in_buckets(word_values(coded, buckets), "word-values", "chunk")
    vocabulary, known = values.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("spelled"), F.lit(0.0))).first()
    kept_tokens = max(1, train_tokens - away_tokens)
    events = values.select(F.inline("events")).select(
        F.lit(0).alias("bucket"), "times", (F.col("kept") / F.lit(float(kept_tokens))).alias("e0"), "e1"
    )
    own_weight = float(settled_weights(events, 2, 1)[0, 0])
    unknown = (1 - own_weight) * max(1 - known, 1e-9)
    texts = coded.drop("words", "seen", "deleted").join(values.select("chunk", "values"), "chunk")
    unit = float(np.log10(train_tokens + 0.5 * (vocabulary + 1)))

    def bucket(times: np.ndarray) -> np.ndarray:
        return np.minimum(BUCKETS - 1, np.log2(1 + times) // 2).astype(np.int64)

    def counted_pairs(batch: pa.RecordBatch, i: int) -> pa.RecordBatch:
        """How often all training texts have each token's pair, and the tokens of the deleted part.

        Of the latter, those whose pair is new are one row for each bucket.
        """
        chunk = CodedChunk(batch, i)
        answers = batch.column(batch.schema.get_field_index("pairs"))[i].values
        chance = own_weight * chunk.kept / kept_tokens + (1 - own_weight) * chunk.kept_spelled
        chance = np.maximum(chance, LEAST)
        seen, taken = np.empty(len(chunk.word), np.int64), 0
        columns = [[np.arange(BUCKETS)], [np.zeros(BUCKETS, np.int64)], [np.zeros(BUCKETS)], [np.ones(BUCKETS)]]
        for pairs in ChunkPairs.shares(chunk, buckets):
            asked = len(pairs.used())
            pairs.add([answers[k].as_py() for k in range(taken, taken + asked)])
            taken += asked
            seen[pairs.token] = pairs.seen[pairs.place]
            own = chunk.away[chunk.row[pairs.token]]
            token, pair = pairs.token[own], pairs.kept[pairs.place[own]]
            times = chunk.kept[chunk.context[token]]
            old = (times > 0) & (pair > 0)
            columns[1][0] += np.bincount(bucket(times[(times > 0) & (pair == 0)]), minlength=BUCKETS)
            found = bucket(times[old]), np.ones(old.sum(), np.int64), pair[old] / times[old], chance[chunk.word[token[old]]]
            for column, values in zip(columns, found):
                column.append(values)
        columns = [np.concatenate(c) for c in columns]
        events = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["bucket", "times", "e0", "e1"])
        found = [
            batch.column(0).slice(i, 1),
            pa.array([[packed(seen[a:b]) for a, b in pieces(len(seen))]], pa.list_(pa.binary())),
            pa.ListArray.from_arrays(pa.array([0, len(events)], pa.int32()), events),
        ]
        return pa.RecordBatch.from_arrays(found, names=["chunk", "pairs", "events"])

    asked = texts.join(pair_counts(texts, buckets), "chunk", "left").select("chunk", *CodedChunk.FIELDS, "pairs")
    schema = "chunk long, pairs array<binary>, events array<struct<bucket: long, times: long, e0: double, e1: double>>"
    counted = written_in_buckets(asked.mapInArrow(each_chunk(counted_pairs), schema), "token-pairs", "chunk")
    weights = settled_weights(counted.select(F.inline("events")), 2)[:, 0]

    def scores(batch: pa.RecordBatch, i: int) -> pa.RecordBatch:
        own_ids, chunk = batch.column(0)[i].values, CodedChunk(batch, i)
        pairs = batch.column(batch.schema.get_field_index("pairs"))[i].values
        weight = np.where(chunk.seen > 0, weights[bucket(chunk.seen)], 0)
        alone = own_weight * chunk.seen / max(1, train_tokens) + (1 - own_weight) * chunk.spelled
        alone = np.maximum(np.where(chunk.seen > 0, alone, unknown), LEAST)
        of_word = [chunk.seen > 0, np.log10(chunk.seen + 0.5) - unit]
        known, base, score = np.zeros((3, len(own_ids)))
        for (a, b), pair in zip(pieces(len(chunk.word)), pairs):
            word, context, row = chunk.word[a:b], chunk.context[a:b], chunk.row[a:b]
            after = weight[context] * unpacked(pair.as_py(), 1)[0] / np.maximum(1, chunk.seen[context])
            chance = after + (1 - weight[context]) * alone[word]
            first, last = row[0], row[-1] + 1
            for total, of_token in zip((known, base, score), (*[v[word] for v in of_word], np.log10(chance))):
                total[first:last] += np.bincount(row - first, of_token)

        columns = [
            own_ids,
            chunk.held_out,
            pa.array(chunk.sizes),
            pa.array(known.astype(np.int64)),
            pa.array(np.full(len(own_ids), train_tokens, np.int64)),
            pa.array(base),
            pa.array(score),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    names = [f.split()[0] for f in schema.split(", ")]
    scored = texts.join(counted.select("chunk", "pairs"), "chunk")
    return scored.select("ids", *CodedChunk.FIELDS, "pairs").mapInArrow(each_chunk(scores), schema)
