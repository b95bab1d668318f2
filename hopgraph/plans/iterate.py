"""Persisted rounds for iterative jobs.

Catalyst cannot see a Python loop, so an iterative job would grow its plan
and lineage every round.  ``RoundStore`` writes each completed round to a
folder under the shared checkpoint root and reads it back, which cuts the
lineage; a marker file commits the round.  A job restarted with the same
folder resumes after the last committed round, and a lost executor only
costs the round in flight.  Every attempt writes to a folder of its own and
the first to commit wins, so two runs over one folder share their rounds.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hopgraph.session import (
    checkpoint_root,
    claim_marker,
    input_version,
    list_dir,
    path_exists,
    read_marker,
    scratch_folder,
    write_marker,
)

_DONE = "_done_round_"
_FINISHED = "_finished"


def resumable_folder(
    spark: SparkSession, purpose: str, tables_dir: str, tables: list[str], state_dir: str | None = None, **parameters
) -> str:
    """The folder of the latest unfinished run over the same files and parameters, or a new one.

    Other inputs or parameters never meet this state, and a finished run is
    never continued.  A run that finds another one still in progress joins it.
    """
    known = json.dumps([input_version(spark, tables_dir, tables), sorted(parameters.items())])
    key = hashlib.sha256(known.encode()).hexdigest()[:16]
    root = f"{state_dir or checkpoint_root(spark) + '/hopgraph'}/{purpose}-{key}"
    runs = [int(n.removeprefix("run=")) for n in list_dir(spark, root) if n.startswith("run=")]
    last = max(runs, default=0)
    if not runs or path_exists(spark, f"{root}/run={last}/{_FINISHED}"):
        last += 1
    return f"{root}/run={last}"


def finish(spark: SparkSession, folder: str) -> None:
    """Mark the run in this folder as complete."""
    write_marker(spark, f"{folder}/{_FINISHED}")


class RoundStore:
    """Round-indexed DataFrame snapshots in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str | None = None, purpose: str = "rounds"):
        self.spark = spark
        self.folder = (folder or scratch_folder(spark, purpose)).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def last_round(self) -> int | None:
        """Highest committed round, or None when nothing was committed."""
        done = [int(n[len(_DONE):]) for n in list_dir(self.spark, self.folder) if n.startswith(_DONE)]
        return max(done) if done else None

    def _commit(self, marker: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, commit it unless another run has, and read back what was committed."""
        folder = f"{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(self._path(folder))
        return self.spark.read.parquet(self._path(claim_marker(self.spark, self._path(marker), folder)))

    def load(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self._path(read_marker(self.spark, self._path(f"{_DONE}{k}"))))

    def save(self, k: int, df: DataFrame) -> DataFrame:
        """Write round ``k``, commit it, and return it read back (lineage cut)."""
        return self._commit(f"{_DONE}{k}", f"round={k}", df)

    def save_observed(self, k: int, df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Like ``save``, and the measures taken while the rows were written."""
        seen = Observation()
        saved = self.save(k, df.observe(seen, *(c.alias(n) for n, c in measures.items())))
        return saved, seen.get

    def table(self, name: str, build) -> DataFrame:
        """A loop-invariant table, written once and reused by later rounds and restarts."""
        marker = f"_done_{name}"
        if marker in list_dir(self.spark, self.folder):
            return self.spark.read.parquet(self._path(read_marker(self.spark, self._path(marker))))
        return self._commit(marker, name, build())
