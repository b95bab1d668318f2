"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.session import scratch_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps and retried tasks read the same rows, whatever happens to the
    executors that made them.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written_in_buckets(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Like ``written``, but as a table in buckets by ``key``: joins by it don't shuffle its rows again."""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    name = purpose.replace("-", "_") + "_" + folder.rsplit("-", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", folder).saveAsTable(name)
    return spark.table(name)


def cut_points(df: DataFrame, column: str, parts: int) -> list[int]:
    """At most ``parts - 1`` ascending values that cut a whole-number column into about equal parts."""
    shares = [i / parts for i in range(1, parts)]
    return sorted({int(c) for c in df.approxQuantile(column, shares, 0.1 / parts)}) if shares else []


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part of ``parts``, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
