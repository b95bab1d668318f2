"""Language identification by a string kernel.

Two texts are alike as far as they contain the same character n-grams, of
lengths 1 to 3 together: ``k(x, z) = |x & z| / sqrt(|x| |z|)`` over the sets of
n-grams present.  Ridge regression, one language against the rest, runs on the
Nystroem features of a set of landmark texts.  For a given text the kernel is
linear in its presence vector, so landmarks and weights are multiplied once and
a batch of texts is scored by one matrix product.

An n-gram is a whole number that holds its characters, so no two share a column.
N-grams that no taught text has count towards a text's size alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import held_out
from hopgraph.llm.words import slices, whole

LONGEST_GRAM = 3
#: The model learns from at most so many texts, and so many of each language, and keeps so many as landmarks.
TEXTS, TEXTS_PER_LANGUAGE = 2400, 600
LANDMARKS_PER_LANGUAGE = 100
RIDGE = 1e-2
#: Turns margins between regression outputs, which lie near -1 and 1, into scores.
SHARPNESS = 4.0
#: Text read at once, and cells of a matrix of texts and n-grams; both bound a worker's memory.
BYTES_PER_SLICE, CELLS = 2_000_000, 8_000_000
UNKNOWN = "und"


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and place of every n-gram of the lower-cased letters and gaps, and the different n-grams."""
    text = pc.replace_substring_regex(pc.utf8_lower(whole(texts)), r"[^\p{L}]+", " ")
    lengths = np.asarray(pc.utf8_length(text), np.int64)
    chars = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    rows, grams, gram = [], [], np.zeros(len(chars), np.int64)
    for n in range(min(LONGEST_GRAM, len(chars))):
        inside = len(chars) - n
        gram = (gram[:inside] << 21) + chars[n:] + 1
        joined = row[:inside] == row[n:]
        rows.append(row[:inside][joined])
        grams.append(gram[joined])
    coded = pc.dictionary_encode(pa.array(np.concatenate(grams) if grams else gram))
    return np.concatenate(rows) if rows else row, np.asarray(coded.indices, np.int64), np.asarray(coded.dictionary)


@dataclass
class KernelModel:
    """``weights`` has a row for each of the ascending ``grams`` and a column for each language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A share for each language; each row adds up to 1."""
        step = max(1, CELLS // len(self.grams))
        return np.concatenate([self._scores(texts.slice(i, step)) for i in range(0, len(texts), step)])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        row, place, grams = text_grams(texts)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        column = np.where(self.grams[at] == grams, at, -1)[place]
        known = column >= 0
        found = np.zeros((len(texts), len(self.grams)), np.float32)
        found[row[known], column[known]] = 1
        others = np.unique(row[~known] * len(grams) + place[~known]) // max(1, len(grams))
        size = np.maximum(1, found.sum(axis=1) + np.bincount(others, minlength=len(texts)))
        margins = SHARPNESS * (found @ self.weights) / np.sqrt(size)[:, None]
        shares = np.exp(margins - margins.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


def fit(texts: list[np.ndarray], languages: np.ndarray) -> KernelModel:
    """Ridge regression on Nystroem features of the first texts of each language, given as their sets of n-grams."""
    names = sorted(set(languages))
    sizes = np.array([len(t) for t in texts])
    grams, column = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    chosen = np.concatenate([np.flatnonzero(languages == n)[:LANDMARKS_PER_LANGUAGE] for n in names])

    def presence():
        """Normalised presence vectors, some columns at a time."""
        step = max(1, CELLS // len(texts))
        for low in range(0, len(grams), step):
            a, b = np.searchsorted(column, (low, low + step))
            part = np.zeros((len(texts), min(step, len(grams) - low)), np.float32)
            part[row[a:b], column[a:b] - low] = 1 / np.sqrt(sizes[row[a:b]])
            yield part

    alike = sum((x @ x[chosen].T).astype(np.float64) for x in presence())
    values, vectors = np.linalg.eigh(alike[chosen])
    strong = values > 1e-6 * values[-1]
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = alike @ root
    goals = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    share = np.array([1 / np.sum(languages == n) for n in languages])[:, None]
    left = features.T @ (features * share) + RIDGE * np.eye(features.shape[1]) / len(texts)
    solution = root @ np.linalg.solve(left, features.T @ (goals * share))
    return KernelModel(names, grams, np.concatenate([x[chosen].T @ solution for x in presence()]).astype(np.float32))


def learn_languages(labelled: DataFrame) -> KernelModel | None:
    """A model from ``(doc_id, text, lang)`` rows, or None without any.

    It takes ``TEXTS`` texts at most and equally many of each language, up to
    ``TEXTS_PER_LANGUAGE``, in the order of a hash of their ids.  With more
    languages than ``TEXTS``, each has one.  Rows without a language, an id or a
    letter teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    languages = counts.count()
    most = max(1, min(TEXTS_PER_LANGUAGE, TEXTS // max(1, languages)))
    counts = F.broadcast(counts) if languages <= TEXTS else counts
    # Far more rows than needed are not ranked: about twice as many of each language pass.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    likely = known.join(counts, "lang").where(draw * F.col("_n") <= 2 * most + 50)
    place = Window.partitionBy("lang").orderBy(draw, "doc_id")
    picked = (
        likely.select("doc_id", "lang", F.row_number().over(place).alias("_place"))
        .where(F.col("_place") <= most)
        .groupBy("doc_id")
        .agg(F.min("lang").alias("_lang"))
    )

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(0), BYTES_PER_SLICE):
                row, place, grams = text_grams(batch.column(0).slice(a, b - a))
                pairs = np.unique(row * len(grams) + place)
                ends = np.cumsum(np.bincount(pairs // max(1, len(grams)), minlength=b - a))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(grams[pairs % max(1, len(grams))])
                )
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(a, b - a), lists], names=["lang", "grams"])

    texts = labelled.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    taught = texts.select("text", "_lang").mapInArrow(run, "lang string, grams array<long>").where("size(grams) > 0").toArrow()
    rows = [(n, np.sort(np.asarray(g.values))) for n, g in zip(taught["lang"].to_pylist(), taught["grams"])]
    if not rows:
        return None
    rows.sort(key=lambda r: (r[0], r[1].tobytes()))
    order = np.random.default_rng(0).permutation(len(rows))
    return fit([rows[i][1] for i in order], np.array([rows[i][0] for i in order]))


def identify(df: DataFrame, model: KernelModel | None) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1) added, read from ``text`` alone.

    A null text, or one without a letter, gets ``und`` and score 0, as does
    every text if there is no model.  Columns of those two names are replaced.
    """
    kept = [c for c in df.columns if c not in ("lang_pred", "score")]
    place = kept.index("text")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(place), BYTES_PER_SLICE):
                part = batch.slice(a, b - a)
                texts = part.column(place)
                names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
                if shared.value and lettered.any():
                    scores = shared.value.scores(texts.filter(pa.array(lettered)))
                    names[lettered] = np.array(shared.value.languages, object)[scores.argmax(axis=1)]
                    best[lettered] = scores.max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(best)], names=[*kept, "lang_pred", "score"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.select(*kept).mapInArrow(run, f"{fields}, lang_pred string, score double")


def predict_languages(documents: DataFrame) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    apart = held_out(F.col("doc_id"), 5, 0)
    model = learn_languages(documents.where(~apart))
    return identify(documents.select("doc_id", apart.alias("held_out"), "text"), model).drop("text")
