"""Quality scores by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and a few pairs of
features have a table over coarser bins.  Boosting fits the tables in turn:
each step grows a shallow tree on one feature, or one pair, for the current
residuals and adds its leaves to the table.  A text's score is the sum of the
entries that its bins select, so a batch is scored by vectorised additions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.storage import written
from hopgraph.llm.words import coded_words, mixed, slices, whole

#: The model learns from at most so many labelled texts.
MOST_LABELS = 40_000
BINS, COARSE_BINS = 48, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 40, 8
RATE, SMOOTHING = 0.15, 5.0
BYTES_PER_SLICE = 8_000_000

#: Characters whose share of a text's bytes is a feature.
CHARACTER_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".?",
    "exclamation": b"!",
    "comma": b",;:",
    "bar": b"|",
    "symbol": b"#*$%&<>@^~=_+{}[]\\/",
    "line_end": b"\n",
}
FEATURES = [
    "log_words", "mean_length", "distinct_words", "distinct_pairs", "short_words", "long_words", "commonest_word",
    *CHARACTER_CLASSES,
]


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; all zero for a text without words."""
    parts = [_features(texts.slice(a, b - a)) for a, b in slices(texts, BYTES_PER_SLICE)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)), np.float32)


def _features(texts: pa.Array) -> np.ndarray:
    texts = whole(texts)
    words = coded_words(texts)
    n = len(texts)
    row, code = words.rows(), words.codes.astype(np.int64)
    count = np.maximum(1, words.counts)
    length = np.asarray(pc.utf8_length(words.vocabulary), np.int64)[code]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, n)

    def distinct(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Different keys of each row, and how often its commonest one occurs."""
        keys = np.sort((keys % 2**40) | (rows << 40))
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
        runs, owners = np.diff(np.append(heads, len(keys))), keys[heads] >> 40
        most = np.zeros(n)
        np.maximum.at(most, owners, runs)
        return np.bincount(owners, minlength=n), most

    kinds, most = distinct(code, row)
    together = row[1:] == row[:-1]
    pair = mixed(code[:-1].astype(np.uint64) * np.uint64(2**32) + code[1:].astype(np.uint64))
    pairs, _ = distinct((pair >> np.uint64(24)).astype(np.int64)[together], row[1:][together])
    columns = [
        np.log1p(words.counts), total(length) / count, kinds / count, pairs / np.maximum(1, count - 1),
        total(length <= 3) / count, total(length >= 12) / count, most / count,
    ]
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    size = np.maximum(1, np.diff(bounds))
    for members in CHARACTER_CLASSES.values():
        is_member = np.zeros(256, bool)
        is_member[list(members)] = True
        reach = np.append(0, np.cumsum(is_member[data]))
        columns.append(np.diff(reach[bounds - bounds[0]]) / size)
    return np.column_stack(columns).astype(np.float32)


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row is of good quality."""
        bins = self.bins(x)
        coarse = bins * COARSE_BINS // BINS
        total = np.full(len(x), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for i, j, table in self.pairs:
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaves of a tree with up to three leaves along one feature's bins."""
    leaves = np.zeros(len(gradient))

    def cut(lo: int, hi: int) -> tuple[float, int]:
        g, h = np.cumsum(gradient[lo:hi]), np.cumsum(weight[lo:hi])
        gain = g**2 / (h + SMOOTHING) + (g[-1] - g) ** 2 / (h[-1] - h + SMOOTHING) - g[-1] ** 2 / (h[-1] + SMOOTHING)
        at = int(np.argmax(gain[:-1])) if hi - lo > 1 else 0
        return (float(gain[at]), lo + at + 1) if hi - lo > 1 else (0.0, hi)

    _, middle = cut(0, len(gradient))
    lower, upper = cut(0, middle), cut(middle, len(gradient))
    bounds = sorted({0, middle, max(lower, upper)[1], len(gradient)})
    for lo, hi in zip(bounds, bounds[1:]):
        leaves[lo:hi] = gradient[lo:hi].sum() / (weight[lo:hi].sum() + SMOOTHING)
    return RATE * leaves


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaves of the best tree that cuts both features of a pair once."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(t: np.ndarray) -> np.ndarray:
        low, left, above = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1]
        return np.stack([low, left - low, above - low, t[-1, -1] - left - above + low])

    cg, ch = corners(g), corners(h) + SMOOTHING
    gain = (cg**2 / ch).sum(axis=0)
    a, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    low, left, above, rest = RATE * cg[:, a, b] / ch[:, a, b]
    leaves = np.empty_like(gradient)
    leaves[: a + 1, : b + 1], leaves[: a + 1, b + 1 :] = low, left
    leaves[a + 1 :, : b + 1], leaves[a + 1 :, b + 1 :] = above, rest
    return float(gain[a, b]), leaves


def fit(x: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit the tables to rows of features and their labels, 0 or 1."""
    shares = np.arange(1, BINS) / BINS
    model = AdditiveModel([np.quantile(c, shares) for c in x.T])
    share = np.clip(good.mean(), 0.01, 0.99)
    model.start = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(BINS) for _ in x.T]
    bins = model.bins(x)
    total = np.full(len(x), model.start)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            g, h = residuals()
            leaves = _step(np.bincount(bins[:, i], g, BINS), np.bincount(bins[:, i], h, BINS))
            table += leaves
            total += leaves[bins[:, i]]
    coarse = bins * COARSE_BINS // BINS
    cells = {(i, j): coarse[:, i] * COARSE_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}

    def grids(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        g, h = residuals()
        return _quadrants(*(np.bincount(cells[pair], v, COARSE_BINS**2).reshape(COARSE_BINS, -1) for v in (g, h)))

    best = sorted(cells, key=lambda pair: -grids(pair)[0])[:PAIRS]
    tables = {pair: np.zeros((COARSE_BINS, COARSE_BINS)) for pair in best}
    for _ in range(PAIR_ROUNDS):
        for pair, table in tables.items():
            _, leaves = grids(pair)
            table += leaves
            total += leaves.ravel()[cells[pair]]
    model.pairs = [(i, j, table) for (i, j), table in tables.items()]
    return model


def with_features(df: DataFrame) -> DataFrame:
    """``df`` with its texts replaced by a ``_features`` array."""
    kept = [c for c in df.columns if c not in ("text", "_features")]

    def run(batches):
        for batch in batches:
            values = features(batch.column(len(kept)))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel())
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*kept, "_features"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.select(*kept, "text").mapInArrow(run, f"{fields}, _features array<float>")


def learn_quality(described: DataFrame, labels: DataFrame) -> AdditiveModel | None:
    """A model from ``(doc_id, _features)`` rows and ``(doc_id, quality)`` labels, or None without any.

    Documents with several labels count by the lower one.  Beyond
    ``MOST_LABELS`` documents, those with the smallest hashes of their ids teach.
    """
    one = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("_good"))
    rows = (
        described.select("doc_id", "_features")
        .join(one, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_LABELS)
        .select("_features", "_good")
        .toArrow()
    )
    if not len(rows):
        return None
    flat = rows["_features"].combine_chunks().flatten()
    x = np.asarray(flat, np.float64).reshape(-1, len(FEATURES))
    return fit(x, np.asarray(rows["_good"], np.float64))


def score(described: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """Rows of ``with_features`` with ``score`` in place of the features; 0.5 without a model."""
    kept = [c for c in described.columns if c not in ("_features", "score")]
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            x = np.asarray(batch.column(len(kept)).flatten(), np.float64).reshape(-1, len(FEATURES))
            scores = shared.value.scores(x) if shared.value else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*kept, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in described.select(*kept).schema)
    return described.select(*kept, "_features").mapInArrow(run, f"{fields}, score double")


def learn_from_texts(df: DataFrame, labels: DataFrame) -> AdditiveModel | None:
    """``learn_quality`` for rows of ``(doc_id, text)``; only texts that teach are described."""
    known = df.select("doc_id").join(labels.where(F.col("quality").isNotNull()).select("doc_id"), "doc_id").distinct()
    teaching = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELS)
    chosen = df.select("doc_id", "text").join(F.broadcast(teaching), "doc_id")
    return learn_quality(with_features(chosen), labels)


def score_texts(df: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """``df`` with the ``score`` of its texts, in one pass; 0.5 without a model."""
    kept = [c for c in df.columns if c != "score"]
    place = kept.index("text")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = shared.value.scores(features(batch.column(place))) if shared.value else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*kept, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.select(*kept).mapInArrow(run, f"{fields}, score double")


def score_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; ``held_out`` rows teach nothing.

    Null and empty texts are scored like any other.
    """
    described = written(with_features(documents.select("doc_id", held_out.alias("held_out"), "text")), "features")
    model = learn_quality(described.where(~F.col("held_out")), labels)
    scored = score(described, model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
