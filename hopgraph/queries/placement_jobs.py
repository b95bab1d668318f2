"""Jobs over placements: version history, publishing, shared paths, routes, reach, name matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators.distinct_counts import combined_counts, distinct_sketches
from hopgraph.plans.graph import materialize
from hopgraph.plans.iterate import RoundStore
from hopgraph.plans.routes import likeliest_routes as routes_to
from hopgraph.plans.shared_paths import shared_paths
from hopgraph.queries.common import placement_graph, placements
from hopgraph.session import scratch_folder
from hopgraph.sources import versions
from hopgraph.sources.directory import match_employers, nearest_employers
from hopgraph.sources.placements import WHITE_SPACE, merge_placement_changes, truncated_histories
from hopgraph.sources.published import PublishedTables
from hopgraph.sources.tables import read_table


def placement_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every placement with its validity period, to query or audit any past table."""
    return versions.placement_versions(placements(spark, tables_dir), read_table(spark, tables_dir, "placement_changes"))


def publish_placements_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the corrected placements with directory employers; set unusable ones aside.

    ``out_dir`` gets a new version of two tables, replaced together: ``placements``
    and ``set_aside``, whose rows say why: ``unknown_student``, or ``no_employer``
    where the directory has no match and the name is missing or blank.  Returns the
    published placements.
    """
    out = PublishedTables(spark, out_dir or scratch_folder(spark, "published-placements"))
    current = merge_placement_changes(placements(spark, tables_dir), read_table(spark, tables_dir, "placement_changes"))
    students = read_table(spark, tables_dir, "students").select("student_id", F.lit(True).alias("_known")).distinct()
    matched = match_employers(current, read_table(spark, tables_dir, "employers")).join(students, "student_id", "left")
    blank = F.coalesce(F.regexp_like("employer_name", F.lit(rf"^{WHITE_SPACE}*$")), F.lit(True))
    reasons = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_student")),
        F.when(F.col("matched").isNull() & blank, F.lit("no_employer")),
    ))
    judged = RoundStore(spark, purpose="judged-placements").save(0, matched.withColumn("reasons", reasons))
    columns = ["placement_id", "student_id", "term_code", "term_start"]
    usable = judged.where(F.size("reasons") == 0).select(
        *columns, F.col("matched.employer_id").alias("employer_id"), F.coalesce("matched.name", "employer_name").alias("employer_name")
    )
    set_aside = judged.where(F.size("reasons") > 0).select(*columns, "employer_id", "employer_name", "reasons")
    return out.read("placements", out.publish(placements=usable, set_aside=set_aside))


def employer_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest directory employers for every placement name that equals none."""
    return nearest_employers(placements(spark, tables_dir), read_table(spark, tables_dir, "employers"))


def employer_student_reach(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """About how many different students each employer had in each year, and up to it.

    ``summary_dir`` gets one sketch for each employer and year.  The counts come
    from these alone, as those for any other set of years can.
    """
    summary_dir = summary_dir or scratch_folder(spark, "student-reach")
    rows = placements(spark, tables_dir).where(F.col("employer_name").isNotNull())
    yearly = distinct_sketches(rows.withColumn("year", F.year("term_start")), ["employer_name", "year"], "student_id")
    yearly.write.parquet(summary_dir)
    stored = spark.read.parquet(summary_dir)
    keys = ["employer_name", "year"]
    later = stored.select("employer_name", F.col("year").alias("to"))
    to_date = stored.join(later, "employer_name").where(F.col("year") <= F.col("to")).drop("year").withColumnRenamed("to", "year")
    return combined_counts(stored, keys, "students").join(combined_counts(to_date, keys, "students_to_date"), keys)


def shared_career_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered employer sequences that at least one history in 500 holds."""
    return shared_paths(truncated_histories(placements(spark, tables_dir)), RoundStore(spark, purpose="shared-paths"))


def likeliest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest chain of up to five moves from every employer to the ten most visited ones."""
    store = RoundStore(spark, purpose="routes")
    g = materialize(placement_graph(spark, tables_dir), store)
    visited = g.visits.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    targets = visited.orderBy(F.col("n").desc(), "item").limit(10).select(F.col("item").alias("target"))
    transitions = store.table("transitions", lambda: g.transitions.select("src", "dst", "p"))
    return routes_to(transitions, store.table("targets", lambda: targets), store)
