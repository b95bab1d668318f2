"""Dropping lines that an earlier document already holds.

Documents arrive in batches of ascending id.  The keys of all lines seen so far
lie in sorted runs, arranged in levels: a batch is anti-joined with the runs,
its own new keys become a run of level 0, and once a level has ``FAN_IN`` runs
they are merged into one run of the next level before the next batch.  The first document that
holds a key keeps its lines; every later document loses them.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.storage import cut_points, written
from hopgraph.session import scratch_folder

#: Shorter keys are never dropped.
LEAST_CHARS = 10
BATCHES = 4
FAN_IN = 2
SPACE = b" \t\n\v\f\r"
LAST_ID = 2**63 - 1


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """Digest of a line without surrounding white space and with A-Z lower-cased, or None if it is short."""
    key = line.strip(SPACE).lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode()) < least_chars):
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Sorted runs of ``(key, owner)``: each key seen so far and the first document with it.

    A run is a table in buckets by key, so that a batch is joined with it, and two
    runs are merged, bucket by bucket: no stored row is shuffled again.
    """

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN):
        self.spark = spark
        self.fan_in = fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in a batch's ``(doc_id, key)`` rows; returns those whose lines are repeats.

        The batch's documents must come after all earlier ones.
        """
        self._compact()
        firsts = batch.groupBy("key").agg(F.min("doc_id").alias("owner"))
        for run in [run for level in self.levels for run in level]:
            firsts = firsts.join(run.select("key"), "key", "left_anti")
        run = self._stored(firsts.repartition(self.buckets, "key"))
        self.levels[0].append(run)
        kept = run.select("key", F.col("owner").alias("doc_id"))
        return batch.join(kept, ["key", "doc_id"], "left_anti")

    def _stored(self, run: DataFrame) -> DataFrame:
        folder = scratch_folder(self.spark, "line-run")
        name = "line_run_" + folder.rsplit("-", 1)[1]
        run.write.bucketBy(self.buckets, "key").sortBy("key").option("path", folder).saveAsTable(name)
        return self.spark.table(name)

    def _compact(self) -> None:
        """Merge the runs of every full level into one of the next."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level] = []
                self.levels[level + 1].append(self._stored(reduce(self._merged, runs)))

    @staticmethod
    def _merged(left: DataFrame, right: DataFrame) -> DataFrame:
        """Both runs in one; they share no key."""
        other = right.withColumnRenamed("owner", "other")
        return left.join(other, "key", "full").select("key", F.coalesce("owner", "other").alias("owner"))


def line_keys(df: DataFrame, least_chars: int) -> DataFrame:
    """``(doc_id, key)``: the distinct keys of each row's lines."""

    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    own = {line_key(line, least_chars) for line in text.encode().split(b"\n")} - {None}
                    keys.extend(own)
                    ids.extend([doc] * len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"]
            )

    return df.mapInArrow(run, "doc_id long, key binary")


def drop_repeated_lines(
    df: DataFrame, least_chars: int = LEAST_CHARS, batches: int = BATCHES, fan_in: int = FAN_IN
) -> DataFrame:
    """``df`` without repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    ``df`` needs ``doc_id`` and ``text``; its other columns stay, but for
    columns named like the two new ones.  Lines end at ``\\n``.  A line whose
    key has at least ``least_chars`` characters stays only in the smallest
    ``doc_id`` that holds it, there with all its repeats.  A null text counts
    as one empty line and stays null.  Rows with one id count as one document,
    and rows without an id as one that comes last.
    """
    spark = df.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    keys = line_keys(df.select(order.alias("doc_id"), "text"), least_chars)
    cuts = cut_points(df.select(order.alias("doc_id")), "doc_id", batches)
    batch_of = reduce(lambda a, b: a + b, [(F.col("doc_id") > c).cast("int") for c in cuts], F.lit(0))
    keyed = written(keys.withColumn("batch", batch_of), "line-keys")
    runs = LineRuns(spark, fan_in)
    repeats = [runs.add(keyed.where(F.col("batch") == k).drop("batch")) for k in range(len(cuts) + 1)]
    by_doc = reduce(DataFrame.unionByName, repeats).groupBy("doc_id").agg(F.collect_set("key").alias("_keys"))
    kept = [c for c in df.columns if c not in ("n_lines", "n_dropped")]
    joined = df.select(*kept, order.alias("_order")).join(by_doc.withColumnRenamed("doc_id", "_order"), "_order", "left")
    return _rebuilt(joined.select(*kept, "_keys"), kept, least_chars)


def _rebuilt(df: DataFrame, kept: list[str], least_chars: int) -> DataFrame:
    """Texts without the lines whose keys are in ``_keys``."""
    place = kept.index("text")

    def run(batches):
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column(place).to_pylist(), batch.column(len(kept)).to_pylist()):
                n = gone = 1 + (text or "").count("\n")
                if keys and text:
                    repeats = set(keys)
                    stay = [x for x in text.encode().split(b"\n") if line_key(x, least_chars) not in repeats]
                    text, gone = b"\n".join(stay).decode(), len(stay)
                texts.append(text)
                lines.append(n)
                dropped.append(n - gone)
            columns = batch.columns[: len(kept)]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names=[*kept, "n_lines", "n_dropped"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.mapInArrow(run, f"{fields}, n_lines long, n_dropped long")


def kept_line_digests(documents: DataFrame) -> DataFrame:
    """Line counts of every document and a digest of what stays of it."""
    return drop_repeated_lines(documents.select("doc_id", "text")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
