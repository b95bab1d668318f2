"""Shared inputs of the jobs: tables by name and the employer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgraph.plans.graph import SequenceGraph, build_graph
from hopgraph.sources.history_lines import parse_history_lines
from hopgraph.sources.placements import truncated_histories
from hopgraph.sources.tables import read_table
from hopgraph.operators.sequences import keep_last


def placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "placements")


def placement_graph(spark: SparkSession, tables_dir: str) -> SequenceGraph:
    """The employer graph of the placement feed: last six placements per student."""
    return build_graph(truncated_histories(placements(spark, tables_dir)), "student_id")


def export_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_no, items)``: valid lines of the raw history export, last six names kept."""
    return keep_last(parse_history_lines(read_table(spark, tables_dir, "coop_lines")))


def export_graph(spark: SparkSession, tables_dir: str) -> SequenceGraph:
    """The employer graph of the raw history export."""
    return build_graph(export_sequences(spark, tables_dir), "line_no")
