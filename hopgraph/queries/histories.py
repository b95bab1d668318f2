"""Jobs over the placement feed: clean tables, histories and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgraph.operators import sequences as sq
from hopgraph.queries.common import placement_graph, placements
from hopgraph.session import scratch_folder
from hopgraph.sources import placements as pl
from hopgraph.sources.tables import read_table

# The moment the time-travel view looks at.
AS_OF = "2020-01-01 00:00:00"


def placement_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student's full employer history, oldest first."""
    return pl.full_histories(placements(spark, tables_dir))


def truncated_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last six employers of every student: the window all graph jobs use."""
    return placement_graph(spark, tables_dir).sequences


def history_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept placement with its position (0 = oldest kept)."""
    return placement_graph(spark, tables_dir).visits


def forward_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every earlier-to-later pair of a truncated history, weighted by the gap."""
    return placement_graph(spark, tables_dir).links.select(
        "student_id", "src", "src_pos", "dst", "dst_pos", "weight"
    )


def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive moves of every truncated history."""
    return placement_graph(spark, tables_dir).moves


def walk_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest kept employer of every student: where walks start."""
    return placement_graph(spark, tables_dir).starts


def history_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of students per untruncated history length."""
    return pl.history_lengths(placements(spark, tables_dir))


def dedupe_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placement feed with re-sent copies removed."""
    return pl.dedupe_placements(placements(spark, tables_dir))


def quarantine_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offending placement with the rule it breaks."""
    return pl.quarantine_placements(
        placements(spark, tables_dir), read_table(spark, tables_dir, "students")
    )


def merge_placement_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the correction feed as an upsert and publish the current table.

    The merged table is written to ``out_dir`` (replacing any previous
    version) and read back, so the returned rows are the published ones.
    """
    merged = pl.merge_placement_changes(
        placements(spark, tables_dir), read_table(spark, tables_dir, "placement_changes")
    )
    target = out_dir or scratch_folder(spark, "merged-placements")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def placements_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The placement table as it stood at ``as_of``."""
    return pl.placements_as_of(
        placements(spark, tables_dir), read_table(spark, tables_dir, "placement_changes"), as_of
    )


def unmatched_employer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed names that match no directory name or alias exactly."""
    return pl.unmatched_employer_names(
        placements(spark, tables_dir), read_table(spark, tables_dir, "employers")
    )


def case_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by case or white space."""
    return pl.case_variant_groups(placements(spark, tables_dir))


def co_occurring_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs of employers sharing a truncated history."""
    g = placement_graph(spark, tables_dir)
    return sq.co_occurring_pairs(g.sequences, g.key)
