"""The placement feed: dedupe, validation, corrections and per-student histories.

The feed is dirty: re-sent exact copies, late rows, null or blank employer
names, unknown students, and a correction feed of inserts, updates and
deletes.  These functions turn it into clean tables and into the ordered
employer histories every graph job starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.sequences import KEEP_LAST, last_n_visits, sequences_from_visits

PLACEMENT_COLUMNS = [
    "placement_id",
    "student_id",
    "term_code",
    "term_start",
    "employer_id",
    "employer_name",
    "role_title",
    "work_city",
    "recorded_at",
    "source",
]

# A history is ordered by the start of the work term, then by placement id.
HISTORY_ORDER = ("term_start", "placement_id")

# Columns a correction (insert or update) replaces.
CHANGED_COLUMNS = ["student_id", "term_code", "term_start", "employer_id", "employer_name"]

# Recognised correction operations, compared trimmed and lower-cased.
CHANGE_OPS = ["insert", "update", "delete"]

# Unicode white space (the White_Space property), as Java regex sees it.
WHITE_SPACE = r"(?U)\s"


def dedupe_placements(placements: DataFrame) -> DataFrame:
    """One row per placement_id; rows sharing an id are exact copies."""
    return placements.select(*PLACEMENT_COLUMNS).dropDuplicates(["placement_id"])


def history_visits(placements: DataFrame, n: int = KEEP_LAST) -> DataFrame:
    """``(student_id, pos, item)`` for the last ``n`` placements of each student.

    Exact repeated rows count once and null employer names are dropped;
    names stay verbatim.
    """
    return last_n_visits(
        placements,
        key="student_id",
        order_by=HISTORY_ORDER,
        item="employer_name",
        n=n,
        distinct_rows=True,
    )


def truncated_histories(placements: DataFrame, n: int = KEEP_LAST) -> DataFrame:
    """``(student_id, items)``: the last ``n`` employers of each student, oldest first."""
    return sequences_from_visits(history_visits(placements, n), "student_id")


def full_histories(placements: DataFrame) -> DataFrame:
    """``(student_id, employers)``: every remaining placement, in history order.

    A history is a student's own record and the listing holds it whole, so
    it is collected per student; exact copies are removed inside the same
    aggregation (``array_distinct``), which needs only one shuffle.
    """
    rows = placements.select("student_id", *HISTORY_ORDER, "employer_name").where(
        F.col("employer_name").isNotNull()
    )
    entry = F.struct(*HISTORY_ORDER, "employer_name")
    return rows.groupBy("student_id").agg(
        F.transform(
            F.array_sort(F.array_distinct(F.collect_list(entry))), lambda e: e["employer_name"]
        ).alias("employers")
    )


def history_lengths(placements: DataFrame) -> DataFrame:
    """``(length, students)``: how many students have each untruncated history length."""
    rows = (
        placements.select("student_id", *HISTORY_ORDER, "employer_name")
        .where(F.col("employer_name").isNotNull())
        .dropDuplicates()
    )
    lengths = rows.groupBy("student_id").agg(F.count(F.lit(1)).alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("students"))


def quarantine_placements(placements: DataFrame, students: DataFrame) -> DataFrame:
    """``(placement_id, student_id, reason)`` for every rule a placement breaks.

    Rules: ``null_employer``, ``blank_employer`` (empty or only Unicode white
    space), ``unknown_student`` and ``resent`` (the id occurs on several rows).
    """
    per_id = placements.groupBy("placement_id").agg(
        F.first("student_id").alias("student_id"),
        F.first("employer_name", ignorenulls=False).alias("employer_name"),
        F.count(F.lit(1)).alias("copies"),
    )
    known = students.select("student_id").distinct()
    checked = per_id.join(
        known.withColumn("_known", F.lit(True)), on="student_id", how="left"
    )
    blank = F.regexp_like(F.col("employer_name"), F.lit(rf"^{WHITE_SPACE}*$"))
    reasons = F.array(
        F.when(F.col("employer_name").isNull(), F.lit("null_employer")),
        F.when(F.col("employer_name").isNotNull() & blank, F.lit("blank_employer")),
        F.when(F.col("_known").isNull(), F.lit("unknown_student")),
        F.when(F.col("copies") > 1, F.lit("resent")),
    )
    return checked.select(
        "placement_id", "student_id", F.explode(F.array_compact(reasons)).alias("reason")
    )


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Correction rows with ``op`` trimmed and lower-cased; unknown ops dropped."""
    op = F.lower(F.trim(F.col("op")))
    return changes.withColumn("op", op).where(op.isin(*CHANGE_OPS))


def winning_changes(changes: DataFrame) -> DataFrame:
    """The last change of each placement by ``(changed_at, change_id)``.

    ``max_by`` is an ordinary aggregate with a partial step, so a placement
    with many changes never gathers them in one place; exact repeated
    deliveries are harmless because the maximum is idempotent.
    """
    norm = normalized_changes(changes)
    order_key = F.struct("changed_at", "change_id")
    payload = F.struct(
        F.col("changed_at"), F.col("change_id"), F.col("op"), *[F.col(c) for c in CHANGED_COLUMNS]
    )
    return norm.groupBy("placement_id").agg(F.max_by(payload, order_key).alias("w")).select(
        "placement_id", "w.*"
    )


def apply_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert the winning changes into one-row-per-placement ``base``.

    Deletes remove the placement; inserts and updates replace the changed
    columns and keep ``role_title``, ``work_city`` and ``source`` from the
    base row (null when the placement is new).
    """
    kept = [c for c in base.columns if c not in CHANGED_COLUMNS and c != "placement_id"]
    b = base.alias("b")
    w = winners.alias("w")
    joined = b.join(w, F.col("b.placement_id") == F.col("w.placement_id"), "full_outer")
    has_change = F.col("w.placement_id").isNotNull()
    out = joined.where(~(has_change & (F.col("w.op") == "delete"))).select(
        F.coalesce(F.col("w.placement_id"), F.col("b.placement_id")).alias("placement_id"),
        *[
            F.when(has_change, F.col(f"w.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
            for c in CHANGED_COLUMNS
        ],
        *[F.col(f"b.{c}").alias(c) for c in kept],
    )
    return out


MERGED_COLUMNS = [
    "placement_id",
    "student_id",
    "term_code",
    "term_start",
    "employer_id",
    "employer_name",
    "role_title",
    "work_city",
    "source",
]


def merge_placement_changes(placements: DataFrame, changes: DataFrame) -> DataFrame:
    """The current placement table: the deduplicated feed with every correction applied."""
    base = dedupe_placements(placements).select(*MERGED_COLUMNS)
    return apply_changes(base, winning_changes(changes)).select(*MERGED_COLUMNS)


def placements_as_of(placements: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The placement table as it stood at ``as_of``: rows recorded by then,
    with the changes made by then applied."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    base = dedupe_placements(placements.where(F.col("recorded_at") <= ts)).select(*MERGED_COLUMNS)
    winners = winning_changes(changes.where(F.col("changed_at") <= ts))
    cols = [
        "placement_id",
        "student_id",
        "term_code",
        "term_start",
        "employer_id",
        "employer_name",
        "role_title",
        "source",
    ]
    return apply_changes(base, winners).select(*cols)


def unmatched_employer_names(placements: DataFrame, employers: DataFrame) -> DataFrame:
    """Names in the feed that equal no directory name or alias exactly.

    The directory is small and fixed in size, but it is still joined as a
    table; AQE broadcasts it when its measured size allows.
    """
    known = employers.select(F.col("name").alias("employer_name")).unionByName(
        employers.select(F.explode("aliases").alias("employer_name"))
    ).distinct()
    rows = dedupe_placements(placements).where(F.col("employer_name").isNotNull())
    unmatched = rows.join(known, on="employer_name", how="left_anti")
    return unmatched.groupBy("employer_name").agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_distinct("student_id").alias("students"),
    )


def name_normal_form(col: str):
    """Trim, collapse inner runs of white space to one space, then lower-case."""
    trimmed = F.regexp_replace(F.col(col), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " "))


def case_variant_groups(placements: DataFrame) -> DataFrame:
    """Employer names that differ only by letter case or white space.

    After the dedupe every placement is one row, so counts are plain
    partial-aggregated counts; only the few raw spellings of one normal
    form are collected into a list.
    """
    rows = dedupe_placements(placements).where(F.col("employer_name").isNotNull())
    normed = rows.select("employer_name", name_normal_form("employer_name").alias("norm_name"))
    per_raw = normed.groupBy("norm_name", "employer_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_raw.groupBy("norm_name").agg(
        F.array_sort(F.collect_list("employer_name")).alias("variants"),
        F.sum("n").alias("placements"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.where(F.col("_spellings") >= 2).select("norm_name", "variants", "placements")


def resolve_employer_names(placements: DataFrame, employers: DataFrame) -> DataFrame:
    """The feed with ``employer_name`` replaced by the directory's canonical name.

    A row resolves by its ``employer_id`` when the directory holds that id,
    otherwise by an exact match of its name with a directory name or alias
    that points to a single employer; anything else keeps its name
    verbatim.  Rows left without a name are dropped.  The directory is
    joined as a table; AQE broadcasts it when its measured size allows.
    """
    by_id = employers.select("employer_id", F.col("name").alias("_by_id"))
    spellings = employers.select(F.col("name").alias("_spelling"), F.col("name").alias("_canon")).unionByName(
        employers.select(F.explode("aliases").alias("_spelling"), F.col("name").alias("_canon"))
    )
    unique = spellings.groupBy("_spelling").agg(
        F.count_distinct("_canon").alias("_n"), F.min("_canon").alias("_by_name")
    ).where(F.col("_n") == 1).drop("_n")
    joined = placements.join(by_id, "employer_id", "left").join(
        unique, placements["employer_name"] == unique["_spelling"], "left"
    )
    resolved = F.coalesce("_by_id", "_by_name", "employer_name")
    return joined.withColumn("employer_name", resolved).where(resolved.isNotNull()).select(*placements.columns)
