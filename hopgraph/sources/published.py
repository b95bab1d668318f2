"""Tables that belong together, replaced together.

Each version is written to a folder of its own.  A marker then makes it the
current one, for all its tables at once: readers see the old version or the
new one, also when a job stops between two tables.  Earlier versions stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hopgraph.session import claim_marker, list_dir, read_marker

_VERSION = "_version_"


class PublishedTables:
    """The current version of a set of tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def version(self) -> int:
        """The current version's number; 0 before the first one."""
        return max((int(n.removeprefix(_VERSION)) for n in list_dir(self.spark, self.folder) if n.startswith(_VERSION)), default=0)

    def publish(self, **tables: DataFrame) -> int:
        """Write all the tables, then make them the current version, after any published meanwhile."""
        name = f"tables-{uuid.uuid4().hex[:12]}"
        for table, df in tables.items():
            df.write.parquet(f"{self.folder}/{name}/{table}")
        version = self.version() + 1
        while claim_marker(self.spark, f"{self.folder}/{_VERSION}{version}", name) != name:
            version += 1
        return version

    def read(self, table: str, version: int | None = None) -> DataFrame:
        name = read_marker(self.spark, f"{self.folder}/{_VERSION}{version or self.version()}")
        return self.spark.read.parquet(f"{self.folder}/{name}/{table}")
