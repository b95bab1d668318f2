"""Text outputs of the batch jobs and their readers.

* Pair lines ``(name,value)``: names are written verbatim -- unquoted and
  unescaped -- so a reader splits after the first ``(`` and before the
  final ``)`` at the **last** comma; names may hold commas and brackets, and
  carriage returns, since only a line feed ends a line.  A name with a line
  feed has no place in this format and ends the job with an error.
  Values are written in Java's shortest round-trip decimal form, so
  reading them back gives the same double, bit for bit.
* Groups: one JSON object per line, so member names need no escaping
  rules of our own.
* Reports: a few lines in a fixed order, in one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR_LINE = r"(?s)\A\((.*),([^,]*)\)\z"


def pair_lines(df: DataFrame, name: str, value: str) -> DataFrame:
    """``(line)`` as ``'(' + name + ',' + value + ')'``."""
    line = F.concat(F.lit("("), F.col(name), F.lit(","), F.col(value).cast("string"), F.lit(")"))
    refused = F.raise_error(F.concat(F.lit("a pair line can't hold a name with a line feed: "), F.col(name)))
    return df.select(F.when(F.contains(F.col(name), F.lit("\n")), refused).otherwise(line).alias("line"))


def write_pairs(
    df: DataFrame,
    path: str,
    name: str,
    value: str,
    order_by: list[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write pair lines to ``path``, replacing it.

    With ``order_by`` the lines are range-partitioned and sorted, so the
    part files read in order give the sorted listing; ``single_file``
    funnels the sorted lines through one writer, for small outputs only.
    """
    out = df
    if order_by is not None:
        out = out.orderBy(*order_by)
        if single_file:
            out = out.coalesce(1)
    pair_lines(out, name, value).write.mode("overwrite").text(path, lineSep="\n")


def read_pairs(spark: SparkSession, path: str, name: str = "item", value: str = "score", value_type: str = "double") -> DataFrame:
    """Read pair lines back into ``(name, value)``."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        F.regexp_extract("value", PAIR_LINE, 1).alias(name),
        F.regexp_extract("value", PAIR_LINE, 2).cast(value_type).alias(value),
    )


def write_groups(groups: DataFrame, path: str) -> None:
    """One JSON object per component: representative and sorted members."""
    groups.write.mode("overwrite").json(path)


def write_report(report: DataFrame, path: str, order_col: str = "step", line_col: str = "line") -> None:
    """Write a short report's lines, in ``order_col`` order, to one text file."""
    report.repartition(1).sortWithinPartitions(order_col).select(line_col).write.mode(
        "overwrite"
    ).text(path)
