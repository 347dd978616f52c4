"""Response time: how fast each topic gets its first good answer.

A good answer scores at least ``min_score`` (3). The question time of a pair
(question id, tag) is the earliest creation time of that id, so the first
answer per pair is a minimum over valid tagged answers. A minimum ignores
repeated rows, so the plan skips the de-duplication of the curated answers
and aggregates straight after the tag join, on the partitioning that join
already produced (question id): no extra shuffle until the per-tag means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumlens.functions import hours_between, utc_year
from forumlens.operators.curation import CURATION_CTES, tagged_valid_answers, with_ctes

MIN_SCORE = 3


def question_answer_pairs(curated_questions: DataFrame, curated_answers: DataFrame) -> DataFrame:
    """Each curated question row with each curated answer of the same question and tag.

    Joining on the tag as well as the id keeps one match per tag (an answer
    with k top tags meets its question k times, not k squared). The score is
    the answer's.
    """
    q = curated_questions.select(F.col("id").alias("question_id"), "tag",
                                 F.col("created_at").alias("asked_at"))
    a = curated_answers.select("question_id", "tag", F.col("created_at").alias("answered_at"), "score")
    return q.join(a, ["question_id", "tag"]).select(
        "question_id", "tag", "asked_at", "answered_at", "score")


def qualifying_answers(answers: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Answers scoring at least ``min_score``; a null score never qualifies."""
    return answers.where(F.col("score") >= min_score)


def first_answers(questions: DataFrame, answers: DataFrame, tag_rows: DataFrame,
                  min_score: int = MIN_SCORE) -> DataFrame:
    """Per question and top tag: first good answer time and hours it took.

    ``(question_id, tag, asked_at, answered_at, answer_hours)``; pairs without
    a good answer are absent. Ties at the earliest instant give one row.
    """
    tagged = tagged_valid_answers(qualifying_answers(answers, min_score), questions, tag_rows)
    earliest = tagged.groupBy("question_id", "tag").agg(
        F.min("asked_at").alias("asked_at"), F.min("created_at").alias("answered_at"))
    return earliest.select("question_id", "tag", "asked_at", "answered_at",
                           hours_between("asked_at", "answered_at").alias("answer_hours"))


def answer_speed(first: DataFrame) -> DataFrame:
    """Mean hours to the first good answer per tag: ``(tag, avg_answer_hours)``."""
    return first.groupBy("tag").agg(F.avg("answer_hours").alias("avg_answer_hours"))


def answer_speed_by_year(first: DataFrame) -> DataFrame:
    """Mean hours to the first good answer per tag and UTC year asked."""
    return (first.groupBy("tag", utc_year("asked_at").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_questions"),
                 F.avg("answer_hours").alias("avg_answer_hours")))


def answer_speed_by_hour(first: DataFrame) -> DataFrame:
    """Mean hours to the first good answer per tag and UTC hour of the day the question was asked.

    ``(tag, hour, n_questions, avg_answer_hours)``: when in the day a question
    gets the quickest help.
    """
    hour = (F.floor(F.unix_seconds("asked_at") / 3600) % 24).cast("int")
    return (first.groupBy("tag", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_questions"),
                 F.avg("answer_hours").alias("avg_answer_hours")))


def unanswered_share_by_tag(curated_questions: DataFrame, first: DataFrame) -> DataFrame:
    """Per tag: distinct questions, those with a first good answer, and the unanswered share."""
    asked = curated_questions.groupBy("tag").agg(F.countDistinct("id").alias("n_questions"))
    answered = first.groupBy("tag").agg(F.count(F.lit(1)).alias("n_answered"))
    joined = asked.join(answered, "tag", "left").fillna(0, ["n_answered"])
    return joined.select("tag", "n_questions", "n_answered",
                         (1 - F.col("n_answered") / F.col("n_questions")).alias("unanswered_share"))


def approx_latency_quantiles(first: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile hours to the first good answer per tag.

    A mergeable quantile sketch per tag: each value is an observed
    ``answer_hours`` whose rank is within ``1/accuracy`` of the exact rank.
    """
    q = F.percentile_approx("answer_hours", [0.5, 0.9], accuracy)
    return (first.groupBy("tag").agg(q.alias("_q"))
            .select("tag", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))


# Reference SQL (DuckDB).

FIRST_ANSWERS_CTE = """first_answers AS (
    SELECT f.id AS question_id, a.tag, f.first_asked_at AS asked_at, a.answered_at,
           (epoch(a.answered_at)::BIGINT - epoch(f.first_asked_at)::BIGINT) / 3600.0 AS answer_hours
    FROM (SELECT question_id, tag, min(created_at) AS answered_at
          FROM curated_answers WHERE score >= 3 GROUP BY question_id, tag) a
    JOIN first_times f ON f.id = a.question_id
)"""

RESPONSE_CTES = CURATION_CTES + (FIRST_ANSWERS_CTE,)

QUESTION_ANSWER_PAIRS_SQL = with_ctes(*CURATION_CTES, body="""
SELECT q.id AS question_id, q.tag, q.created_at AS asked_at, a.created_at AS answered_at, a.score
FROM curated_questions q JOIN curated_answers a ON a.question_id = q.id AND a.tag = q.tag""")

FIRST_ANSWERS_SQL = with_ctes(*RESPONSE_CTES, body="SELECT * FROM first_answers")

ANSWER_SPEED_SQL = with_ctes(*RESPONSE_CTES, body="""
SELECT tag, avg(answer_hours) AS avg_answer_hours FROM first_answers GROUP BY tag""")

ANSWER_SPEED_BY_YEAR_SQL = with_ctes(*RESPONSE_CTES, body="""
SELECT tag, CAST(year(asked_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS n_questions, avg(answer_hours) AS avg_answer_hours
FROM first_answers GROUP BY 1, 2""")

UNANSWERED_SHARE_BY_TAG_SQL = with_ctes(*RESPONSE_CTES, body="""
SELECT q.tag, q.n_questions, coalesce(a.n_answered, 0) AS n_answered,
       1 - coalesce(a.n_answered, 0) / q.n_questions AS unanswered_share
FROM (SELECT tag, count(DISTINCT id) AS n_questions FROM curated_questions GROUP BY tag) q
LEFT JOIN (SELECT tag, count(*) AS n_answered FROM first_answers GROUP BY tag) a ON a.tag = q.tag""")



def first_answers_from_curated(curated_questions: DataFrame, curated_answers: DataFrame,
                               min_score: int = MIN_SCORE) -> DataFrame:
    """:func:`first_answers` computed from stored curated tables.

    The question time of a pair is the earliest non-null time of its curated
    rows; both sides are aggregated to one row per (question id, tag) before
    they are joined.
    """
    asked = (curated_questions.where(F.col("created_at").isNotNull())
             .groupBy(F.col("id").alias("question_id"), "tag")
             .agg(F.min("created_at").alias("asked_at")))
    answered = (qualifying_answers(curated_answers, min_score)
                .groupBy("question_id", "tag").agg(F.min("created_at").alias("answered_at")))
    return asked.join(answered, ["question_id", "tag"]).select(
        "question_id", "tag", "asked_at", "answered_at",
        hours_between("asked_at", "answered_at").alias("answer_hours"))

ANSWER_SPEED_BY_HOUR_SQL = with_ctes(*RESPONSE_CTES, body="""
SELECT tag, CAST(hour(asked_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS n_questions, avg(answer_hours) AS avg_answer_hours
FROM first_answers GROUP BY 1, 2""")
