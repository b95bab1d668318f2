"""State on a shared file system, resumed runs, exact positions and very long lines."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from hopgraph.operators.ordering import with_position
from hopgraph.plans import pagerank
from hopgraph.plans.iterate import RoundStore, finish, resumable_folder
from hopgraph.queries import structure


def test_positions_are_exact_without_shuffle_reuse(spark):
    rows = spark.range(150_000).select(
        F.xxhash64("id").alias("score"), "id", F.repeat(F.lit("x"), 20).alias("extra")
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(rows, [F.col("score").desc(), F.col("id")]).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    got = got.sort_values("position")
    assert got["position"].tolist() == list(range(1, 150_001))
    assert got["score"].is_monotonic_decreasing


def test_state_is_used_for_its_own_inputs_and_parameters_only(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copyfile(f"{sf0001}/placements.parquet", tables / "placements.parquet")
    state = str(tmp_path / "state")

    def folder(**parameters) -> str:
        return resumable_folder(spark, "job", str(tables), ["placements"], state, **parameters)

    first = folder(rounds=3)
    RoundStore(spark, first).save(0, spark.range(1))
    assert folder(rounds=3) == first != folder(rounds=4)
    finish(spark, first)
    assert folder(rounds=3) not in (first, folder(rounds=4))
    later = folder(rounds=3)
    spark.read.parquet(f"{sf0001}/placements.parquet").limit(9).toPandas().to_parquet(tables / "placements.parquet")
    assert folder(rounds=3).rsplit("/", 1)[0] != later.rsplit("/", 1)[0]


def test_a_stopped_job_goes_on_where_it_was(spark, sf0001, tmp_path, monkeypatch):
    whole = {r["item"]: r["score"] for r in structure.weighted_pagerank(spark, sf0001).collect()}
    saved, save = [], RoundStore.save

    def stopping(self, k, df):
        if k == 6 and 6 not in saved:
            saved.append(k)
            raise KeyboardInterrupt
        saved.append(k)
        return save(self, k, df)

    monkeypatch.setattr(RoundStore, "save", stopping)
    try:
        structure.weighted_pagerank(spark, sf0001, str(tmp_path))
    except KeyboardInterrupt:
        pass
    resumed = {r["item"]: r["score"] for r in structure.weighted_pagerank(spark, sf0001, str(tmp_path)).collect()}
    assert saved == [0, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10]
    assert resumed.keys() == whole.keys()
    assert all(abs(resumed[k] - whole[k]) < 1e-9 for k in whole)


def test_two_runs_at_once_share_their_rounds(spark, sf0001, tmp_path, monkeypatch):
    whole = {r["item"]: r["score"] for r in structure.weighted_pagerank(spark, sf0001).collect()}
    save, others = RoundStore.save, []

    def interleaved(self, k, df):
        if k == 3 and not others:
            others.append(None)
            others[0] = structure.weighted_pagerank(spark, sf0001, str(tmp_path)).collect()
        return save(self, k, df)

    monkeypatch.setattr(RoundStore, "save", interleaved)
    outer = structure.weighted_pagerank(spark, sf0001, str(tmp_path)).collect()
    for run in (outer, others[0]):
        found = {r["item"]: r["score"] for r in run}
        assert found.keys() == whole.keys() and all(abs(found[k] - whole[k]) < 1e-9 for k in whole)
    assert len(list(tmp_path.glob("weighted-pagerank-*/run=*"))) == 1


def test_fewer_rounds_than_saved(spark, tmp_path):
    vertices = spark.createDataFrame([("a",), ("b",)], "item string")
    edges = spark.createDataFrame([("a", "b", 1)], "src string, dst string, weight long")
    state = str(tmp_path / "ranks")
    pagerank.weighted_pagerank(spark, vertices, edges, rounds=3, state_dir=state)
    one = pagerank.weighted_pagerank(spark, vertices, edges, rounds=1, state_dir=state)
    assert {r["item"]: round(r["score"], 6) for r in one.collect()} == {"a": 0.15, "b": 1.0}
