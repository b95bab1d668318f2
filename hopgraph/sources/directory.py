"""The employer directory: which employer a placement names, exactly or nearly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.sources.placements import WHITE_SPACE

#: A spelling fits a name within so many edits, and at most one edit for every five characters.
MOST_EDITS = 2
CHARACTERS_PER_EDIT = 5


def spellings(employers: DataFrame) -> DataFrame:
    """``(employer_id, name, spelling, alias)``: the directory name and every alias of each employer."""
    names = employers.select("employer_id", "name", F.col("name").alias("spelling"), F.lit(False).alias("alias"))
    aliases = employers.select("employer_id", "name", F.explode("aliases").alias("spelling"), F.lit(True).alias("alias"))
    return names.unionByName(aliases).where(F.col("spelling").isNotNull())


def match_employers(placements: DataFrame, employers: DataFrame) -> DataFrame:
    """Placements with ``matched(employer_id, name)`` from the directory, null where nothing matches.

    The id counts first, then an equal directory name, then an equal alias; of
    several employers the one with the smallest id.  The directory is joined as a
    table; it is broadcast where its measured size allows.
    """
    employer = F.struct("employer_id", "name")
    by_id = employers.groupBy("employer_id").agg(F.min(employer).alias("_by_id"))
    by_name = spellings(employers).groupBy(F.col("spelling").alias("employer_name")).agg(
        F.min_by(employer, F.struct("alias", "employer_id")).alias("_by_name")
    )
    found = placements.join(by_id, "employer_id", "left").join(by_name, "employer_name", "left")
    return found.select(*placements.columns, F.coalesce("_by_id", "_by_name").alias("matched"))


def normal_form(name: str | Column) -> Column:
    """Lower case, ``&`` for ``&amp;``, single spaces and none at the ends."""
    plain = F.replace(F.lower(name), F.lit("&amp;"), F.lit("&"))
    return F.trim(F.regexp_replace(plain, rf"{WHITE_SPACE}+", " "))


def _cut(size: Column, part: Column) -> Column:
    """How many characters of a form of this size lie before one of its ``MOST_EDITS + 1`` parts."""
    return F.floor(size * part / (MOST_EDITS + 1)).cast("int")


def _segments(forms: DataFrame) -> DataFrame:
    """``(form, size, part, text)``: each form in ``MOST_EDITS + 1`` parts.

    So many edits can't touch every part, so one part at least lies unchanged, and
    at most so many places off, in any form within reach.
    """
    size = F.char_length("form").alias("size")
    parts = forms.select("form", size, F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("part"))
    start, end = _cut(F.col("size"), F.col("part")), _cut(F.col("size"), F.col("part") + 1)
    return parts.select("form", "size", "part", F.substring("form", start + 1, end - start).alias("text"))


def _probes(typed: DataFrame) -> DataFrame:
    """``(typed, size, part, text)``: segments of other forms that would show that they may be within reach."""
    near = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    sizes = typed.select("typed", F.explode(near).alias("longer"))
    sizes = sizes.select("typed", (F.char_length("typed") + F.col("longer")).alias("size")).where("size > 0")
    parts = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("part"))
    start, end = _cut(F.col("size"), F.col("part")), _cut(F.col("size"), F.col("part") + 1)
    places = parts.select("*", (end - start).alias("length"), F.explode(F.transform(near, lambda off: start + off)).alias("at"))
    inside = (F.col("at") >= 0) & (F.col("at") + F.col("length") <= F.char_length("typed"))
    return places.where(inside).select("typed", "size", "part", F.substring("typed", F.col("at") + 1, F.col("length")).alias("text"))


def nearest_employers(names: DataFrame, employers: DataFrame) -> DataFrame:
    """``(employer_name, employer_id, directory_name, distance)`` for names that equal no spelling.

    ``names`` has a column ``employer_name``; repeats and nulls don't matter.  Names
    are compared in normal form by the fewest single-character edits; each gets the
    employers with the nearest fitting spelling, all of them on a tie, or no row.
    Forms are only compared if they share a segment, which misses no fit.
    """
    directory = spellings(employers).withColumn("form", normal_form("spelling"))
    unmatched = names.select("employer_name").where(F.col("employer_name").isNotNull()).distinct().join(
        directory.select(F.col("spelling").alias("employer_name")), "employer_name", "left_anti"
    ).withColumn("typed", normal_form("employer_name"))
    known = directory.where("form <> ''").select("form").distinct()
    typed = unmatched.where("typed <> ''").select("typed").distinct()
    pairs = _probes(typed).join(_segments(known), ["size", "part", "text"]).select("typed", "form").distinct()
    longer = F.greatest(F.char_length("typed"), F.char_length("form"))
    fits = pairs.withColumn("distance", F.levenshtein("typed", "form", MOST_EDITS)).where(
        (F.col("distance") >= 0) & (F.col("distance") * CHARACTERS_PER_EDIT <= longer)
    )
    per_employer = fits.join(directory, "form").groupBy("typed", "employer_id").agg(
        F.min("distance").alias("distance"), F.min("name").alias("directory_name")
    )
    least = fits.groupBy("typed").agg(F.min("distance").alias("distance"))
    return unmatched.join(per_employer.join(least, ["typed", "distance"]), "typed").select(
        "employer_name", "employer_id", "directory_name", "distance"
    )
