"""Connected groups of items, kept current while export batches land.

The stored table gives every item its group, named by the group's smallest Java
id.  A batch's histories link items of stored groups and new items; components
are computed on these groups alone, so earlier links are never read again and
the work of a batch grows with the batch.  Only items whose group changed are
written: a group's name can only fall, so the smallest name ever written for an
item is its current one, in whatever order and size batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators.sequences import keep_last
from hopgraph.plans.components import component_labels, java_key, sequence_star_edges
from hopgraph.plans.iterate import RoundStore
from hopgraph.session import path_exists
from hopgraph.sources import history_lines as hl
from hopgraph.streaming.epoch_table import EpochTable
from hopgraph.streaming.placement_stream import read_feed

GROUPS = "item string, component bigint, representative string"


def _lowest(df: DataFrame) -> DataFrame:
    name = F.min(F.struct("component", "representative")).alias("name")
    return df.groupBy("item").agg(name).select("item", "name.*")


def groups_table(spark: SparkSession, out: str, compact_every: int = 16) -> EpochTable:
    """``(item, component, representative)``: the stored groups below ``out``."""
    return EpochTable(spark, f"{out}/groups", GROUPS, _lowest, compact_every)


def changed_groups(spark: SparkSession, stored: DataFrame, sequences: DataFrame, store: RoundStore) -> DataFrame:
    """Rows of the groups table for new items and for items whose group joins another one.

    ``sequences`` has ``items``, of which each row's are connected.  An item without
    a stored group starts as one of its own.
    """
    name = F.struct(F.col("component").alias("id"), F.col("representative").alias("item"))
    seen = sequences.select(F.explode("items").alias("item")).distinct().select("item", java_key(F.col("item")).alias("own"))
    known = stored.select("item", name.alias("group"))

    def current() -> DataFrame:
        joined = seen.join(known, "item", "left")
        return joined.select("item", F.coalesce("group", "own").alias("group"), F.col("group").isNull().alias("is_new"))

    groups = store.table("touched", current)
    links = sequence_star_edges(sequences)
    first = groups.select(F.col("item").alias("a"), F.col("group").alias("ga"))
    second = groups.select(F.col("item").alias("b"), F.col("group").alias("gb"))
    between = links.join(first, "a").join(second, "b").select(F.col("ga").alias("a"), F.col("gb").alias("b"))
    labels = component_labels(spark, groups.select(F.col("group").alias("node")), between, f"{store.folder}/components")
    labels = store.table("labels", lambda: labels)
    moved = known.join(labels.where("node != label"), F.col("group") == F.col("node")).select("item", "label")
    added = groups.where("is_new").join(labels, F.col("group") == F.col("node")).select("item", "label")
    return moved.unionByName(added).select("item", F.col("label.id").alias("component"), F.col("label.item").alias("representative"))


def stream_history_components(
    spark: SparkSession, landing: str, out: str, files_per_batch: int = 1, compact_every: int = 16
) -> DataFrame:
    """Take in the export files that landed since the last run; returns the groups.

    Malformed lines go to ``out/quarantine`` as ``(line_no, batch, line)``.  After a
    stop, call it again with the same folders: a batch that was cut off runs again
    on the groups from before it and replaces what it had written.
    """
    table = groups_table(spark, out, compact_every)

    def take_in(batch: DataFrame, epoch: int) -> None:
        store = RoundStore(spark, purpose="joined-groups")
        lines = store.table("lines", lambda: batch.select("line_no", "batch", "line"))
        hl.quarantine_history_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")
        sequences = keep_last(hl.parse_history_lines(lines))
        table.write(epoch, changed_groups(spark, table.current(epoch - 1), sequences, store))

    feed = read_feed(spark, landing, files_per_batch)
    query = (
        feed.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current()


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """``(line_no, batch, line)``: every malformed line so far."""
    schema = "line_no long, batch string, line string"
    folder = f"{out}/quarantine"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, epoch long").parquet(folder).drop("epoch")
