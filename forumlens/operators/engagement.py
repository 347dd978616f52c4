"""Engagement: scores and counts of questions and answers per tag, and leaders.

The combined table merges the question and answer statistics in a single
aggregation over the union of both inputs (one shuffle of partial
aggregates) instead of four aggregates joined by full outer joins.
Per-tag leader boards use ``row_number() <= k``, which Spark plans with a
partial group limit before the shuffle, so a hot tag ships only its local
top k from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumlens.functions import utc_year
from forumlens.operators.curation import CURATION_CTES, with_ctes
from forumlens.operators.response import MIN_SCORE

ANONYMOUS = "NA"


def question_stats_by_tag(curated_questions: DataFrame) -> DataFrame:
    """Mean score (null if none) and number of curated question rows per tag."""
    return curated_questions.groupBy("tag").agg(
        F.avg("score").alias("avg_question_score"), F.count("id").alias("total_questions"))


def answer_stats_by_tag(curated_answers: DataFrame) -> DataFrame:
    """Mean score (null if none) and number of curated answer rows per tag; no score threshold."""
    return curated_answers.groupBy("tag").agg(
        F.avg("score").alias("avg_answer_score"), F.count("question_id").alias("total_answers"))


def engagement_by_tag(curated_questions: DataFrame, curated_answers: DataFrame) -> DataFrame:
    """Per tag found in either input: mean scores and row counts; missing values are 0."""
    nothing = F.lit(None).cast("bigint")
    q = curated_questions.select("tag", F.col("score").alias("q_score"), nothing.alias("a_score"),
                                 F.col("id").isNotNull().cast("int").alias("is_q"),
                                 F.lit(0).alias("is_a"))
    a = curated_answers.select("tag", nothing.alias("q_score"), F.col("score").alias("a_score"),
                               F.lit(0).alias("is_q"),
                               F.col("question_id").isNotNull().cast("int").alias("is_a"))
    return q.unionByName(a).groupBy("tag").agg(
        F.coalesce(F.avg("q_score"), F.lit(0.0)).alias("avg_question_score"),
        F.coalesce(F.avg("a_score"), F.lit(0.0)).alias("avg_answer_score"),
        F.sum("is_q").cast("bigint").alias("total_questions"),
        F.sum("is_a").cast("bigint").alias("total_answers"))


def answers_per_question_by_tag(curated_questions: DataFrame, curated_answers: DataFrame) -> DataFrame:
    """Distinct questions, distinct answers and their ratio per tag of the curated questions."""
    ids = (curated_questions.select("tag", F.lit("q").alias("kind"), "id")
           .unionByName(curated_answers.select("tag", F.lit("a").alias("kind"), "id"))
           .where(F.col("id").isNotNull()).distinct())
    counts = ids.groupBy("tag").agg(
        F.count_if(F.col("kind") == "q").alias("n_questions"),
        F.count_if(F.col("kind") == "a").alias("n_answers"))
    return (counts.where(F.col("n_questions") > 0)
            .select("tag", "n_questions", "n_answers",
                    (F.col("n_answers") / F.col("n_questions")).alias("answers_per_question")))


def top_answerers_by_tag(curated_answers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known answerers with most curated answer rows per tag (ties by owner id)."""
    counts = (curated_answers
              .where(F.col("owner_id").isNotNull() & (F.col("owner_id") != ANONYMOUS))
              .groupBy("tag", "owner_id").agg(F.count(F.lit(1)).alias("n_answers")))
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("n_answers"), "owner_id"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("tag", "rank", "owner_id", "n_answers"))


def top_answerers_by_year(curated_answers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known answerers with most curated answer rows per tag and UTC year of the answer."""
    counts = (curated_answers
              .where(F.col("owner_id").isNotNull() & (F.col("owner_id") != ANONYMOUS)
                     & F.col("created_at").isNotNull())
              .groupBy("tag", utc_year("created_at").alias("year"), "owner_id")
              .agg(F.count(F.lit(1)).alias("n_answers")))
    rank = F.row_number().over(Window.partitionBy("tag", "year").orderBy(F.desc("n_answers"), "owner_id"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("tag", "year", "rank", "owner_id", "n_answers"))


def first_answer_owner_share(curated_answers: DataFrame, first_answers: DataFrame,
                             k: int = 10, min_score: int = MIN_SCORE) -> DataFrame:
    """Per tag: first good answers, and how many the tag's ``k`` most active answerers wrote.

    A first answer is matched to the good answers given at its instant, already
    limited to the few top answerers; several at once count as one.
    """
    top = F.broadcast(top_answerers_by_tag(curated_answers, k).select("tag", "owner_id"))  # k rows a tag
    theirs = (curated_answers.where(F.col("score") >= min_score).join(top, ["tag", "owner_id"], "left_semi")
              .select("question_id", "tag", F.col("created_at").alias("answered_at"), F.lit(1).alias("_by_top"))
              .distinct())
    return (first_answers.join(theirs, ["question_id", "tag", "answered_at"], "left")
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n_first_answers"),
                                F.count("_by_top").alias("n_by_top_answerers"))
            .withColumn("share", F.col("n_by_top_answerers") / F.col("n_first_answers")))


def top_questions_by_tag(curated_questions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring question ids per tag (a question's best row; ties by id)."""
    best = (curated_questions.where(F.col("score").isNotNull())
            .groupBy("tag", "id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("tag", "rank", "id", "score")


def closure_rate_by_tag(curated_questions: DataFrame, questions: DataFrame) -> DataFrame:
    """Per tag: distinct questions, closed ones, closed share and mean hours to closure.

    Per id, the earliest creation and closing times over all its question
    rows; ids whose closing precedes the creation, or without a creation
    time, are left out of the mean.
    """
    per_id = (questions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("created_at").alias("created"), F.min("closed_at").alias("closed")))
    hours = (F.unix_seconds("closed") - F.unix_seconds("created")) / 3600.0
    ids = curated_questions.select("tag", "id").distinct().join(per_id, "id")
    return (ids.groupBy("tag").agg(
                F.count(F.lit(1)).alias("n_questions"),
                F.count_if(F.col("closed").isNotNull()).alias("n_closed"),
                F.avg(F.when(hours >= 0, hours)).alias("avg_hours_to_close"))
            .select("tag", "n_questions", "n_closed",
                    (F.col("n_closed") / F.col("n_questions")).alias("closed_share"),
                    "avg_hours_to_close"))


def answerer_retention_by_year(curated_answers: DataFrame) -> DataFrame:
    """Per tag and UTC year: known answerers, and how many of them answer the tag again next year.

    ``(tag, year, n_answerers, n_returning, retention)``. Answerers are first
    reduced to distinct (tag, year, owner) rows (partial aggregation keeps the
    hot account to one row per task), then matched to the next year with an
    equi-join on (tag, owner, year), never by pairing users.
    """
    active = (curated_answers
              .where(F.col("owner_id").isNotNull() & (F.col("owner_id") != ANONYMOUS)
                     & F.col("created_at").isNotNull())
              .select("tag", utc_year("created_at").alias("year"), "owner_id").distinct())
    later = active.select("tag", "owner_id", (F.col("year") - 1).alias("year"),
                          F.lit(1).alias("_back"))
    joined = active.join(later, ["tag", "owner_id", "year"], "left")
    return (joined.groupBy("tag", "year")
            .agg(F.count(F.lit(1)).alias("n_answerers"), F.count("_back").alias("n_returning"))
            .withColumn("retention", F.col("n_returning") / F.col("n_answerers")))


# Reference SQL (DuckDB).

QUESTION_STATS_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, avg(score) AS avg_question_score, count(id) AS total_questions
FROM curated_questions GROUP BY tag""")

ANSWER_STATS_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, avg(score) AS avg_answer_score, count(question_id) AS total_answers
FROM curated_answers GROUP BY tag""")

ENGAGEMENT_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT coalesce(q.tag, a.tag) AS tag,
       coalesce(q.avg_question_score, 0.0) AS avg_question_score,
       coalesce(a.avg_answer_score, 0.0) AS avg_answer_score,
       coalesce(q.total_questions, 0) AS total_questions,
       coalesce(a.total_answers, 0) AS total_answers
FROM (SELECT tag, avg(score) AS avg_question_score, count(id) AS total_questions
      FROM curated_questions GROUP BY tag) q
FULL OUTER JOIN (SELECT tag, avg(score) AS avg_answer_score, count(question_id) AS total_answers
                 FROM curated_answers GROUP BY tag) a ON a.tag = q.tag""")

ANSWERS_PER_QUESTION_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT q.tag, q.n_questions, coalesce(a.n_answers, 0) AS n_answers,
       coalesce(a.n_answers, 0) / q.n_questions AS answers_per_question
FROM (SELECT tag, count(DISTINCT id) AS n_questions FROM curated_questions GROUP BY tag) q
LEFT JOIN (SELECT tag, count(DISTINCT id) AS n_answers FROM curated_answers GROUP BY tag) a
  ON a.tag = q.tag""")

TOP_ANSWERERS_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, CAST(rank AS INTEGER) AS rank, owner_id, n_answers FROM (
  SELECT tag, owner_id, count(*) AS n_answers,
         row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, owner_id) AS rank
  FROM curated_answers WHERE owner_id IS NOT NULL AND owner_id <> 'NA'
  GROUP BY tag, owner_id) WHERE rank <= 10""")

TOP_ANSWERERS_BY_YEAR_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, year, CAST(rank AS INTEGER) AS rank, owner_id, n_answers FROM (
  SELECT tag, year, owner_id, count(*) AS n_answers,
         row_number() OVER (PARTITION BY tag, year ORDER BY count(*) DESC, owner_id) AS rank
  FROM (SELECT *, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year FROM curated_answers)
  WHERE owner_id IS NOT NULL AND owner_id <> 'NA' AND year IS NOT NULL
  GROUP BY tag, year, owner_id) WHERE rank <= 10""")

FIRST_ANSWER_OWNER_SHARE_SQL = with_ctes(*CURATION_CTES, body="""
SELECT f.tag, count(*) AS n_first_answers, count(*) FILTER (by_top) AS n_by_top_answerers,
       count(*) FILTER (by_top) / count(*) AS share
FROM (SELECT g.question_id, g.tag, bool_or(t.owner_id IS NOT NULL) AS by_top
      FROM (SELECT *, min(created_at) OVER (PARTITION BY question_id, tag) AS first_at
            FROM curated_answers WHERE score >= 3) g
      LEFT JOIN (""" + "SELECT tag, owner_id FROM (SELECT tag, owner_id, row_number() OVER (PARTITION BY tag "
      "ORDER BY count(*) DESC, owner_id) AS rank FROM curated_answers WHERE owner_id IS NOT NULL "
      "AND owner_id <> 'NA' GROUP BY tag, owner_id) WHERE rank <= 10" + """) t
        ON t.tag = g.tag AND t.owner_id = g.owner_id
      WHERE g.created_at = g.first_at GROUP BY g.question_id, g.tag) f
GROUP BY f.tag""")

TOP_QUESTIONS_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT tag, id, max(score) AS score,
         row_number() OVER (PARTITION BY tag ORDER BY max(score) DESC, id) AS rank
  FROM curated_questions WHERE score IS NOT NULL GROUP BY tag, id) WHERE rank <= 5""")

CLOSURE_RATE_BY_TAG_SQL = with_ctes(*CURATION_CTES, body="""
SELECT tag, count(*) AS n_questions, count(closed) AS n_closed,
       count(closed) / count(*) AS closed_share,
       avg(CASE WHEN epoch(closed) - epoch(created) >= 0
                THEN (epoch(closed)::BIGINT - epoch(created)::BIGINT) / 3600.0 END) AS avg_hours_to_close
FROM (SELECT DISTINCT tag, id FROM curated_questions) c
JOIN (SELECT id, min(created_at) AS created, min(closed_at) AS closed
      FROM questions WHERE id IS NOT NULL GROUP BY id) p USING (id)
GROUP BY tag""")

ANSWERER_RETENTION_BY_YEAR_SQL = with_ctes(*CURATION_CTES, body="""
SELECT a.tag, a.year, count(*) AS n_answerers, count(b.owner_id) AS n_returning,
       count(b.owner_id) / count(*) AS retention
FROM (SELECT DISTINCT tag, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year, owner_id
      FROM curated_answers
      WHERE owner_id IS NOT NULL AND owner_id <> 'NA' AND created_at IS NOT NULL) a
LEFT JOIN (SELECT DISTINCT tag, CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year, owner_id
           FROM curated_answers
           WHERE owner_id IS NOT NULL AND owner_id <> 'NA' AND created_at IS NOT NULL) b
  ON b.tag = a.tag AND b.owner_id = a.owner_id AND b.year = a.year + 1
GROUP BY a.tag, a.year""")
