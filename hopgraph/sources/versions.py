"""Every state that a placement has had, with the period it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.sources.placements import CHANGED_COLUMNS, normalized_changes


def placement_versions(placements: DataFrame, changes: DataFrame) -> DataFrame:
    """``(placement_id, valid_from, valid_to, values...)``, one row per unbroken period with equal values.

    A placement starts as its feed row when that is recorded, and takes the values
    of each change when the change is made; of changes made at one moment the last
    by ``change_id`` counts.  A row recorded after the first change never shows.
    ``valid_to`` is exclusive and null for the period that still holds.  Repeated
    rows and the order of delivery make no difference.

    All steps are windows over one shuffle and sort by placement.
    """
    values = F.struct(*CHANGED_COLUMNS)
    feed = placements.dropDuplicates(["placement_id"]).select(
        "placement_id", F.col("recorded_at").alias("at"), F.lit(None).cast("long").alias("change_id"), values.alias("state")
    )
    known = normalized_changes(changes).where(F.col("changed_at").isNotNull()).dropDuplicates(["change_id"])
    made = known.select(
        "placement_id", F.col("changed_at").alias("at"), "change_id", F.when(F.col("op") != "delete", values).alias("state")
    )
    in_order = Window.partitionBy("placement_id").orderBy("at", F.col("change_id").asc_nulls_first())

    def next_at():
        return F.lead("at").over(in_order)

    events = feed.unionByName(made).withColumns({"_later": next_at(), "_first": F.row_number().over(in_order) == 1})
    shown = events.where((F.col("change_id").isNotNull() | F.col("_first")) & (F.col("_later").isNull() | (F.col("_later") > F.col("at"))))
    turns = shown.withColumn("_before", F.lag("state").over(in_order)).where(~F.col("_before").eqNullSafe(F.col("state")))
    periods = turns.withColumn("valid_to", next_at()).where(F.col("state").isNotNull())
    return periods.select("placement_id", F.col("at").alias("valid_from"), "valid_to", "state.*")
