"""Publishing, name matches, student reach and routes: what the reference SQL doesn't show."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from hopgraph.operators.distinct_counts import combined_counts
from hopgraph.queries import placement_jobs, placement_jobs_sql
from hopgraph.sources.directory import nearest_employers
from hopgraph.sources.published import PublishedTables
from hopgraph.sources.versions import placement_versions
from tests.conftest import assert_same_rows, duck


def test_readers_see_whole_versions_only(spark, tmp_path):
    out = PublishedTables(spark, str(tmp_path / "out"))
    assert out.version() == 0
    assert out.publish(good=spark.range(2), bad=spark.range(1)) == 1
    broken = spark.range(3).selectExpr("raise_error('the job stops here') as id")
    with pytest.raises(Exception, match="the job stops here"):
        out.publish(good=spark.range(5), bad=broken)
    assert out.version() == 1 and out.read("good").count() == 2
    assert out.publish(good=spark.range(7), bad=spark.range(0)) == 2
    assert (out.read("good").count(), out.read("bad").count(), out.read("good", 1).count()) == (7, 0, 2)


def test_every_placement_is_published_or_set_aside_with_a_reason(spark, sf0001, tmp_path):
    from hopgraph.queries.histories import merge_placement_changes

    published = placement_jobs.publish_placements_job(spark, sf0001, str(tmp_path / "out"))
    aside = PublishedTables(spark, str(tmp_path / "out")).read("set_aside")
    reasons = {r[0] for r in aside.selectExpr("explode(reasons)").collect()}
    assert reasons == {"unknown_student", "no_employer"}
    ids = published.select("placement_id").union(aside.select("placement_id"))
    current = merge_placement_changes(spark, sf0001).select("placement_id")
    assert ids.count() == current.count() and ids.exceptAll(current).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_employers_equal_comparing_all_pairs(spark):
    rnd = random.Random(5)
    names = ["Acme", "Acme Labs", "Söhne & Co", "Globex Holdings", "Globex Holding", "株式会社サンプル", "AB", "x" * 40]
    directory = [(i, n, [n.upper(), None] if i % 2 else None) for i, n in enumerate(names)]

    def typo(name: str) -> str:  # made-up misspellings
        letters = list(name)
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(letters) + 1)
            letters[at : at + rnd.randint(0, 1)] = rnd.choice(["", "e", "ö", " "])
        return "".join(letters)

    typed = {typo(n) for n in names for _ in range(40)} | {"söhne  &amp; co ", "", "  ", "ab", "Acme"}
    spellings = [(i, n, s) for i, n, aliases in directory for s in [n, *(aliases or [])] if s]
    known = {s for _, _, s in spellings}

    def form(name: str) -> str:
        return " ".join(name.lower().replace("&amp;", "&").split())

    expected = set()
    for name in typed - known:
        fits = {}
        for i, canonical, spelling in spellings:
            a, b = form(name), form(spelling)
            d = _edits(a, b)
            if a and b and d <= 2 and 5 * d <= max(len(a), len(b)):
                fits[i] = min(fits.get(i, (9,)), (d, canonical))
        expected |= {(name, i, n, d) for i, (d, n) in fits.items() if d == min(fits.values())[0]}
    rows = spark.createDataFrame([(n,) for n in [*typed, *typed, None]], "employer_name string")
    employers = spark.createDataFrame(directory, "employer_id long, name string, aliases array<string>")
    got = nearest_employers(rows, employers).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {d for *_, d in expected} == {0, 1, 2}


def test_student_reach_is_close_and_its_summary_serves_any_years(spark, sf001, tmp_path):
    summary = str(tmp_path / "summary")
    got = placement_jobs.employer_student_reach(spark, sf001, summary).toPandas()
    counts = duck(sf001).execute("""
        WITH y AS (SELECT DISTINCT employer_name, year(term_start) AS year, student_id FROM placements WHERE employer_name IS NOT NULL)
        SELECT a.employer_name, a.year, count(DISTINCT b.student_id) FILTER (b.year = a.year) AS n, count(DISTINCT b.student_id) AS to_date
        FROM (SELECT DISTINCT employer_name, year FROM y) a JOIN y b ON b.employer_name = a.employer_name AND b.year <= a.year
        GROUP BY ALL""").df()
    both = got.merge(counts, on=["employer_name", "year"])
    assert len(both) == len(got) == len(counts)
    for found, exact in ((both.students, both.n), (both.students_to_date, both.to_date)):
        assert ((found - exact).abs() <= (exact * 0.1).clip(lower=2)).all()
    odd_years = combined_counts(spark.read.parquet(summary).where("year % 2 = 1"), ["employer_name"], "n").toPandas()
    exact = duck(sf001).execute("""SELECT employer_name, count(DISTINCT student_id) AS e FROM placements
        WHERE employer_name IS NOT NULL AND year(term_start) % 2 = 1 GROUP BY ALL""").df()
    both = odd_years.merge(exact, on="employer_name")
    assert len(both) == len(exact) and ((both.n - both.e).abs() <= (both.e * 0.1).clip(lower=2)).all()


def test_routes_have_the_probability_of_their_moves(spark, sf0001):
    from hopgraph.queries.walk_jobs import transition_table

    got = placement_jobs.likeliest_routes(spark, sf0001).toPandas()
    assert_same_rows(got[["item", "target", "p"]], duck(sf0001).execute(placement_jobs_sql.LIKELIEST_ROUTES_SQL).df())
    share = {(r["src"], r["dst"]): r["p"] for r in transition_table(spark, sf0001).collect()}
    for item, target, p, route in got.itertuples(index=False):
        assert route[0] == item and route[-1] == target and 2 <= len(route) <= 6
        product = 1.0
        for move in zip(route, route[1:]):
            product *= share[move]
        assert abs(product - p) < 1e-9


def test_versions_of_one_placement(spark):
    def at(day):
        return datetime(2020, 1, day)

    feed = "placement_id long, recorded_at timestamp_ntz, student_id long, term_code string, term_start timestamp_ntz, employer_id long, employer_name string"
    log = "change_id long, op string, changed_at timestamp_ntz, " + feed.replace("recorded_at timestamp_ntz, ", "")
    placements = spark.createDataFrame([(1, at(3), 7, "t", at(1), None, "A")] * 2 + [(2, at(9), 7, "t", at(1), None, "late")], feed)
    changes = spark.createDataFrame(
        [
            (1, "UPDATE ", at(5), 1, 7, "t", at(1), None, "A"),  # nothing changes
            (2, "update", at(6), 1, 7, "t", at(1), None, "lost"),  # the next one is made at the same moment
            (3, "update", at(6), 1, 7, "t", at(1), None, "a"),
            (4, "delete", at(7), 1, 7, None, None, None, None),
            (5, "insert", at(8), 1, 7, "t", at(1), None, "a"),
            (6, "check", at(9), 1, 7, "t", at(1), None, "ignored"),
            (7, "delete", at(2), 2, 7, None, None, None, None),
        ],
        log,
    )
    got = placement_versions(placements, changes).orderBy("valid_from").collect()
    assert [(r["placement_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["employer_name"]) for r in got] == [
        (1, 3, 6, "A"), (1, 6, 7, "a"), (1, 8, None, "a")
    ]
