"""Jobs over the chain of observed next-employer moves: walks and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgraph.plans import prediction as pred
from hopgraph.plans import walks as wk
from hopgraph.plans.graph import materialize
from hopgraph.plans.iterate import RoundStore
from hopgraph.queries.common import placement_graph
from hopgraph.session import scratch_folder
from hopgraph.sources.text_formats import write_report


def transition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-employer transition probabilities pooled over all positions."""
    return placement_graph(spark, tables_dir).transitions


def _written_graph(spark: SparkSession, tables_dir: str, purpose: str):
    """The placement graph over sequences written once, with the job's state folder."""
    store = RoundStore(spark, None, purpose)
    return store, materialize(placement_graph(spark, tables_dir), store)


def _distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, g = _written_graph(spark, tables_dir, "step-distribution")
    return wk.step_distribution(g.starts, g.transitions, state_dir=store.folder)


def step_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact probability of standing at each employer at each of six steps."""
    return _distribution(spark, tables_dir)


def expected_step_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers ranked within each step by exact occupancy probability."""
    return wk.ranked_steps(_distribution(spark, tables_dir))


def expected_step_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most likely employers at each step."""
    return wk.top_steps(_distribution(spark, tables_dir))


def expected_step_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-term report lines of the ten most likely employers, also written to one text file."""
    report = wk.step_report(spark, wk.top_steps(_distribution(spark, tables_dir)))
    write_report(report, out_dir or scratch_folder(spark, "expected-step-report"))
    return report


def random_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,000 seeded walks of up to six positions."""
    store, g = _written_graph(spark, tables_dir, "random-walks")
    return wk.random_walks(spark, g.starts, g.transitions, state_dir=store.folder)


def step_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walkers per step and employer over 10,000 seeded walks."""
    return wk.step_occupancy(random_walks(spark, tables_dir))


def sample_walk_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 10,000 start employers drawn with replacement, seed 42."""
    return wk.sample_starts(spark, placement_graph(spark, tables_dir).starts)


def next_employer_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's most likely next employer under the first-order model."""
    g = placement_graph(spark, tables_dir)
    return pred.next_item_prediction(g.sequences, g.moves, g.key)


def next_employer_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the first-order model on each student's held-out last move."""
    g = placement_graph(spark, tables_dir)
    return pred.holdout_accuracy(g.moves, g.key)


def top_next_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most common next employers of every employer."""
    return pred.top_next(placement_graph(spark, tables_dir).transitions, 5)


def employer_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the next term is at the same employer."""
    return pred.return_rate(placement_graph(spark, tables_dir).moves)


def term_top_employers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent employers at each kept position."""
    return pred.position_top(placement_graph(spark, tables_dir).visits, 10)
