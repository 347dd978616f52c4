"""Published results kept current from stored tables, without the raw exports.

Layout under a root ``out``::

    out/unmerged/{questions,answers,corpus}/   curated tables as the cleaning job wrote them
    out/post_state/                            latest state per changed post
    out/curated/{questions,answers,corpus}/    the curated tables after all changes so far
    out/results/<name>/                        one table per published result

The curated tables are always derived from the unmerged ones and the states, so
feeds may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens.operators import updates
from forumlens.plans.etl import RESULT_NAMES, RESULT_VIEWS_QUERY, publish_result
from forumlens.plans.maintenance import upsert_states
from forumlens.sources.tables import read_table, register_results, write_curated


def start_tables(questions: DataFrame, answers: DataFrame, corpus: DataFrame, out: str) -> None:
    """Store curated tables that later changes are applied to."""
    write_curated({"questions": questions, "answers": answers, "corpus": corpus}, f"{out}/unmerged")


def apply_changes(spark: SparkSession, feed: DataFrame, out: str) -> None:
    """Merge a change feed into the states and derive the curated tables from them.

    Removed questions go, with their answers and corpus rows, and so do removed
    answers; other rows take a changed score. Answers that become equal are
    stored once.
    """
    states = upsert_states(spark, feed, out)
    removed = states.where("deleted").select(F.col("post_id").alias("id"))
    stored = {name: read_table(spark, f"{out}/unmerged", name) for name in ("questions", "answers", "corpus")}
    answers = stored["answers"].join(removed.withColumnRenamed("id", "question_id"), "question_id", "left_anti")
    write_curated({
        "questions": updates.apply_post_states(stored["questions"], states),
        "answers": updates.apply_post_states(answers, states).distinct(),
        "corpus": stored["corpus"].join(removed, "id", "left_anti").select(stored["corpus"].columns),
    }, f"{out}/curated")


def refresh_results(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Apply a change feed, rerun each analysis as its own step, and answer the dashboard's question."""
    apply_changes(spark, feed, out)
    for name in RESULT_NAMES:
        publish_result(spark, f"{out}/curated", f"{out}/results", name)
    register_results(spark, f"{out}/results", RESULT_NAMES)
    return spark.sql(RESULT_VIEWS_QUERY)
