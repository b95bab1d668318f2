"""Quality rules: an ordered decision list learned from labelled documents.

Sequential covering: a rule is a conjunction of thresholds on statistics of a
text.  It grows by the condition with the most information gain until it covers
hardly any good document, and is pruned on rows kept apart.  The documents that
it covers are set aside and the next rule is learned from the rest.  The list
becomes one conditional expression of Spark; everything runs as built-in
functions and aggregations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.storage import written

SPACE = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50
MOST_REPEAT_SHARE = 0.5
THRESHOLDS = 24
MOST_RULES, MOST_CONDITIONS = 12, 3
#: A rule stops growing at the first share of bad documents, and is kept only from the second on.
PURE, RELIABLE = 0.995, 0.95
#: A rule must cover so many bad documents among those it is tested on.
LEAST_COVERED = 5

STATISTICS = {
    "mean_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "sentence_share": "n_sentence_ends / greatest(n_words, 1)",
}


def text_statistics(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and counts of each text; a null text counts as an empty one.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    occurs at least twice in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = df.select(
        *keep,
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count(text, F.lit("[.?]")).cast("long").alias("n_sentence_ends"),
    )
    window = F.transform(
        "_words", lambda x, i: F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2))
    )
    counts = [c for c in counted.columns if c not in ("_words", "_lines")]
    hashed = counted.select(
        *counts,
        F.size("_words").cast("long").alias("n_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"),
    )
    # Equal windows lie side by side once sorted by hash and place.
    ordered = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")),
    ).drop("_windows")
    same = lambda x, k: F.coalesce(x["h"] == F.get("_sorted", k)["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    starts = ordered.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop("_sorted")
    fresh = F.transform(
        "_starts", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - at, F.lit(3)))
    )
    total = F.aggregate(fresh, F.lit(0).cast("long"), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", total).drop("_starts")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > MOST_REPEAT_SHARE * F.col("n_words")
    )


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """Whether a document stays: the first rule that covers it rejects it."""
    chain = F
    for rule in rules:
        chain = chain.when(covers(rule), F.lit(False))
    return chain.otherwise(F.lit(True)) if rules else F.lit(True)


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information gained on the bad documents that stay covered."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject bad documents, from rows of ``text_statistics`` with ``doc_id`` and ``good`` (0 or 1).

    Each step is one aggregation over the labelled rows: counts of good and
    bad documents on either side of every threshold.  Without bad documents
    there are no rules.
    """
    values = labelled.select(*(F.expr(e).alias(n) for n, e in STATISTICS.items()))
    shares = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    if not labelled.take(1):
        return []
    cuts = dict(zip(STATISTICS, (sorted(set(q)) for q in values.approxQuantile(list(STATISTICS), shares, 0.002))))
    testing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    bad, good = (F.col("good") == 0).cast("long"), (F.col("good") == 1).cast("long")

    def counts(rows: DataFrame, conditions: dict[str, Column]) -> dict[str, tuple[int, int]]:
        sums = [F.struct(F.sum(c.cast("long") * bad), F.sum(c.cast("long") * good)).alias(n) for n, c in conditions.items()]
        return {n: (pair[0] or 0, pair[1] or 0) for n, pair in rows.agg(*sums).first().asDict().items()}

    rules: list[Rule] = []
    options = [Condition(n, above, t) for n, own in cuts.items() for t in own for above in (True, False)]
    while len(rules) < MOST_RULES:
        left = labelled.where(verdict(rules))
        rule: Rule = ()
        growing = left.where(~testing)
        while len(rule) < MOST_CONDITIONS:
            found = counts(
                growing.where(covers(rule)), {"all": F.lit(1)} | {str(i): c.column() for i, c in enumerate(options)}
            )
            all_bad, all_good = found.pop("all")
            if not all_bad or all_bad >= PURE * (all_bad + all_good):
                break
            best = max(found, key=lambda i: _gain(*found[i], all_bad, all_good))
            if _gain(*found[best], all_bad, all_good) <= 0:
                break
            rule = (*rule, options[int(best)])
        if not rule:
            break
        # Keep the shortest beginning of the rule that does best on the rows kept apart.
        starts = [rule[:n] for n in range(1, len(rule) + 1)]
        tested = counts(left.where(testing), {str(n): covers(r) for n, r in enumerate(starts)})
        worth = {n: (b - g) / (b + g) if b + g else -1.0 for n, (b, g) in tested.items()}
        best = max(worth, key=lambda n: (round(worth[n], 3), -int(n)))
        covered_bad, covered_good = tested[best]
        if covered_bad < LEAST_COVERED or covered_bad < RELIABLE * (covered_bad + covered_good):
            break
        rules.append(starts[int(best)])
    return rules


def judge(df: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the text statistics, ``base_failed`` and ``kept`` for every row.

    ``labels`` has ``doc_id`` and ``quality``; rows without a label, or with a
    null one, teach nothing, and of several labels the lower one counts.
    """
    statistics = written(text_statistics(df, keep), "statistics")
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("good"))
    ids = statistics.where(~base_failed()).select("doc_id", *[c for c in statistics.columns if c not in keep])
    rules = learn_rules(written(ids.join(known, "doc_id"), "labelled-statistics"))
    failed = statistics.withColumn("base_failed", base_failed())
    return failed.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document and whether the rules keep it."""
    return judge(documents.select("doc_id", "text"), labels, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
