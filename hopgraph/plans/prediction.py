"""Next-item prediction from the first-order chain of observed moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.ordering import top_k_per_group


def _best_next(counts: DataFrame) -> DataFrame:
    """``(src, predicted, n)``: the most frequent target of each source, ties by target."""
    best = top_k_per_group(counts, ["src"], [F.col("n").desc(), F.col("dst").asc()], 1)
    return best.select("src", F.col("dst").alias("predicted"), "n")


def next_item_prediction(sequences: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """``(key, last_item, predicted, p)`` for sequences whose last item has moves."""
    counts = moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("total"))
    best = _best_next(counts).join(totals, "src")
    last = sequences.where(F.size("items") > 0).select(
        key, F.element_at("items", -1).alias("last_item")
    )
    joined = last.join(best, last["last_item"] == best["src"])
    return joined.select(key, "last_item", "predicted", (F.col("n") / F.col("total")).alias("p"))


def holdout_accuracy(moves: DataFrame, key: str) -> DataFrame:
    """One row ``(evaluated, covered, hits, accuracy)``: each sequence's last
    move is held out and predicted from all other moves."""
    last_pos = moves.groupBy(key).agg(F.max("pos").alias("_last"))
    tagged = moves.join(last_pos, key).withColumn("_held", F.col("pos") == F.col("_last"))
    training = tagged.where(~F.col("_held")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    best = _best_next(training)
    held = tagged.where(F.col("_held")).select("src", F.col("dst").alias("actual"))
    scored = held.join(best, "src", "left")
    agg = scored.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count("predicted").alias("covered"),
        F.count_if(F.col("predicted") == F.col("actual")).alias("hits"),
    )
    return agg.select(
        "evaluated",
        "covered",
        "hits",
        F.when(F.col("evaluated") > 0, F.col("hits") / F.col("evaluated")).alias("accuracy"),
    )


def top_next(transitions: DataFrame, k: int = 5) -> DataFrame:
    """``(src, rank, dst, n, p)``: the ``k`` most common targets of every source."""
    top = top_k_per_group(transitions, ["src"], [F.col("n").desc(), F.col("dst").asc()], k)
    return top.select("src", F.col("rank").cast("int").alias("rank"), "dst", "n", "p")


def return_rate(moves: DataFrame) -> DataFrame:
    """``(item, moves, returns, rate)``: how often the next item is the same item."""
    agg = moves.groupBy("src").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(F.col("src") == F.col("dst")).alias("returns"),
    )
    return agg.select(
        F.col("src").alias("item"), "moves", "returns", (F.col("returns") / F.col("moves")).alias("rate")
    )


def position_top(visits: DataFrame, k: int = 10) -> DataFrame:
    """``(pos, rank, item, visits)``: the ``k`` most frequent items at every position."""
    counts = visits.groupBy("pos", "item").agg(F.count(F.lit(1)).alias("visits"))
    top = top_k_per_group(counts, ["pos"], [F.col("visits").desc(), F.col("item").asc()], k)
    return top.select("pos", F.col("rank").cast("int").alias("rank"), "item", "visits")
