"""What jobs write to a folder of the caller's: complete, in order, and replaced by the next run."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hopgraph.operators.ordering import rank_in_group
from hopgraph.queries import export_jobs, graph_jobs, histories, walk_jobs

# Export lines made up for the test; the last one of each table is malformed.
FIRST = ["['Acme', 'Globex, Inc.', 'Acme']", "['Initech', 'Acme']", "['Hooli', 'Umbrella']", "['open]"]
SECOND = ["['Hooli', 'Acme']", "[oops"]


@pytest.fixture
def exports(spark, tmp_path):
    """Two folders of tables that differ in their lines."""
    folders = []
    for name, lines in (("first", FIRST), ("second", SECOND)):
        rows = [(i, "export-2024-01", line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "line_no long, batch string, line string")
        df = df.withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
        df.write.parquet(str(tmp_path / name / "coop_lines.parquet"))
        folders.append(str(tmp_path / name))
    return folders


def lines_of(folder: Path) -> list[str]:
    """Lines of the part files, read in their order."""
    return [line for f in sorted(folder.glob("part-*")) for line in f.read_text().splitlines()]


def test_flow_listings_are_sorted_and_replaced(spark, exports, tmp_path):
    out = tmp_path / "out"
    for tables in exports:
        rows = export_jobs.history_flow_rank_job(spark, tables, str(out)).collect()
        for column in ("score", "score_per_visit", "score_per_sqrt_visit", "score_per_log_visit"):
            order = sorted(rows, key=lambda r: (-r[column], r["item"]))
            assert [x[1:].rsplit(",", 1)[0] for x in lines_of(out / column)] == [r["item"] for r in order]
        assert spark.read.parquet(str(out / "quarantine")).count() == 1


def test_components_follow_the_new_export(spark, exports, tmp_path):
    out = tmp_path / "out"
    for tables, groups in zip(exports, ([["Acme", "Globex, Inc.", "Initech"], ["Hooli", "Umbrella"]], [["Acme", "Hooli"]])):
        labels = export_jobs.history_components_job(spark, tables, str(out)).collect()
        assert sorted(json.loads(x)["members"] for x in lines_of(out / "groups")) == groups
        assert len(lines_of(out / "components")) == len(labels) == sum(map(len, groups))


def test_ranks_follow_the_new_export(spark, exports, tmp_path):
    out = tmp_path / "out"
    for tables, items in zip(exports, (5, 2)):
        ranks = {r["item"]: r["rank"] for r in export_jobs.history_pagerank_job(spark, tables, str(out)).collect()}
        assert len(ranks) == items
        values = [float(x[1:-1].rsplit(",", 1)[1]) for x in lines_of(out / "ranks")]
        assert values == sorted(ranks.values(), reverse=True)


def test_graph_tables_and_report(spark, sf0001, tmp_path):
    for _ in range(2):
        vertices = graph_jobs.build_employer_graph(spark, sf0001, str(tmp_path / "graph"))
        assert vertices.count() == spark.read.parquet(str(tmp_path / "graph" / "vertices")).count()
        links = spark.read.parquet(str(tmp_path / "graph" / "links"))
        assert links.count() == histories.forward_links(spark, sf0001).count()
    report = walk_jobs.expected_step_report(spark, sf0001, str(tmp_path / "report"))
    assert lines_of(tmp_path / "report") == [r["line"] for r in report.orderBy("step").collect()]


def test_ranks_within_groups_larger_than_a_task(spark):
    rows = spark.range(5000).select(
        (F.col("id") % 3).alias("step"), (F.xxhash64("id") % 50).alias("p"), F.col("id").alias("item")
    )
    got = rank_in_group(rows, ["step"], [F.col("p").desc(), F.col("item")]).collect()
    for step in range(3):
        own = sorted((r for r in got if r["step"] == step), key=lambda r: (-r["p"], r["item"]))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
