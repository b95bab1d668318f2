"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept.  All but the last return the columns of ``documents``.

``docs`` needs ``doc_id`` and ``text``.  Any other columns, whatever their names,
come back as they were, but for ``n_chars``, which follows the text.  An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm import bpe, line_dedup, near_duplicates, packing, quality, rules
from hopgraph.llm.storage import written
from hopgraph.sources.tables import read_table

LAST_ID = 2**63 - 1


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no name can clash with an operator's."""
    others = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(docs.columns)]
    rest = F.struct(*(o for o, c in zip(others, docs.columns) if c not in ("doc_id", "text")), F.lit(0).alias("end"))
    return docs.select("doc_id", "text", rest.alias("carried"))


def _unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_carried`` put together."""

    def own(i: int, name: str) -> Column:
        return F.col(name) if name in ("doc_id", "text") else F.col("carried")[f"c{i}"].alias(name)

    return df.select(*(own(i, c) for i, c in enumerate(columns)))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that neither the base limits nor the learned rules reject.

    A null or empty text has too few words and goes.  Repeated rows are judged alike.
    """
    carried = _carried(docs)
    judged = rules.judge(carried, read_table(spark, tables_dir, "labels"), carried.columns)
    return _unpacked(judged.where("kept"), docs.columns)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, taught by all their labels, takes for good ones.

    Null and empty texts are scored like any other, and repeated rows alike.
    Without labels every document stays.
    """
    model = quality.learn_from_texts(docs, read_table(spark, tables_dir, "labels"))
    return _unpacked(quality.score_texts(_carried(docs), model).where("score >= 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the text.

    Every row stays.  Null texts stay null, rows with one id count as one
    document, and rows without an id come last.
    """
    kept = _unpacked(line_dedup.drop_repeated_lines(_carried(docs)), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, by ``doc_id``, null last.

    Repeated rows are near duplicates too, also without an id.  Equal texts
    without words are a group of their own; null counts as empty there.
    """
    text = F.coalesce("text", F.lit(""))
    worded = text.rlike(r"[^\x20\x09-\x0d]")
    # One number for each different pair of id and text: ids can repeat or be missing.
    key = F.xxhash64("doc_id", "text")
    rows = docs.where(worded).select(key.alias("doc_id"), F.col("doc_id").alias("own"), "text")
    owners = rows.groupBy("doc_id").agg(F.min("own").alias("own"), F.count(F.lit(1)).alias("times"))
    groups = near_duplicates.near_duplicate_groups(rows.select("doc_id", "text")).select("doc_id", "component_id").distinct()
    placed = written(groups.join(owners, "doc_id"), "near-duplicates")
    order = F.struct(F.coalesce("own", F.lit(LAST_ID)), F.col("doc_id"))
    firsts = placed.groupBy("component_id").agg(F.min_by(F.struct("doc_id", "times"), order).alias("first")).select("first.*")
    repeated = firsts.where("times > 1").select(F.col("doc_id").alias("key"))
    later = placed.join(firsts, "doc_id", "left_anti").select(F.col("doc_id").alias("key"))
    whole = F.struct(*(docs[f"`{c}`"] for c in docs.columns))
    keyed = docs.where(worded).select(key.alias("key"), whole.alias("whole"))
    single = keyed.join(later.unionByName(repeated), "key", "left_anti").select("whole.*")
    one_of_repeated = keyed.join(repeated, "key").groupBy("key").agg(F.first("whole").alias("whole")).select("whole.*")
    first = F.min_by(whole, F.coalesce("doc_id", F.lit(LAST_ID)))
    wordless = docs.where(~worded).groupBy(text.alias("key")).agg(first.alias("whole")).select("whole.*")
    return single.unionByName(one_of_repeated).unionByName(wordless)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 ids: a row for each piece of a document.

    Every row of ``docs`` is packed; a null or empty text gives its end id alone.
    """
    return packing.pack(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are written before the next one reads them."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
