"""The change feed: latest state per post, and merging it into curated tables.

The latest state of a post is a maximum over a struct that encodes the
preference order (time, then score with null lowest, then deleted first, then
the latest closing time with null last). A maximum is commutative,
associative and idempotent, so repeated rows, late rows and re-applied
batches cannot change the answer, and it aggregates partially on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

STATE_COLUMNS = ["updated_at", "score", "closed_at", "deleted"]


def _preference(df: DataFrame) -> F.Column:
    # Field order is the tie-break order; struct comparison puts nulls first,
    # which makes a null score and a null closing time the least preferred.
    return F.struct(F.col("updated_at").alias("t"), F.col("score").alias("s"),
                    F.col("deleted").alias("d"), F.col("closed_at").alias("c"))


def latest_post_state(post_updates: DataFrame, *within: str) -> DataFrame:
    """One row per post with a timed change: the preferred latest change.

    ``within`` names further columns, such as a period, of which each value has a row of its own.
    """
    best = (post_updates.where(F.col("updated_at").isNotNull() & F.col("post_id").isNotNull())
            .groupBy("post_id", *within).agg(F.max(_preference(post_updates)).alias("_b")))
    return best.select("post_id", *within, F.col("_b.t").alias("updated_at"), F.col("_b.s").alias("score"),
                       F.col("_b.c").alias("closed_at"), F.col("_b.d").alias("deleted"))


def merge_states(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert: the preferred state per post over a stored state table and new changes."""
    cols = ["post_id"] + STATE_COLUMNS
    return latest_post_state(stored.select(*cols).unionByName(changes.select(*cols)))


def apply_post_states(posts: DataFrame, states: DataFrame) -> DataFrame:
    """Curated questions or answers after the change feed: removed posts out, new scores in.

    Rows without a state are unchanged; states of other posts add nothing.
    """
    s = states.select(F.col("post_id").alias("id"), F.col("score").alias("_new_score"),
                      F.col("deleted").alias("_deleted"))
    merged = posts.join(s, "id", "left")
    return (merged.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
            .withColumn("score", F.coalesce("_new_score", "score")).select(posts.columns))


# Reference SQL (DuckDB).

LATEST_POST_STATE_SQL = """
SELECT post_id, updated_at, score, closed_at, deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC,
        score DESC NULLS LAST, deleted DESC, closed_at DESC NULLS LAST) AS rn
    FROM post_updates WHERE updated_at IS NOT NULL AND post_id IS NOT NULL)
WHERE rn = 1"""

MERGE_POST_UPDATES_SQL = """
WITH top_tags AS (
    SELECT tag, count(*) AS n_rows FROM tags WHERE tag IS NOT NULL AND tag <> ''
    GROUP BY tag ORDER BY n_rows DESC, tag LIMIT 10
), curated_questions AS (
    SELECT q.id, q.owner_id, q.created_at, q.score, t.tag
    FROM questions q JOIN tags t ON t.question_id = q.id
    WHERE t.tag IN (SELECT tag FROM top_tags)
), states AS (""" + LATEST_POST_STATE_SQL + """
)
SELECT c.id, c.owner_id, c.created_at, coalesce(s.score, c.score) AS score, c.tag
FROM curated_questions c LEFT JOIN states s ON s.post_id = c.id
WHERE NOT coalesce(s.deleted, false)"""
