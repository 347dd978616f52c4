"""One profile per known user: what they wrote, earned and are good at."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumlens.operators.contribution import known_users
from forumlens.operators.curation import FIRST_TIMES_CTE, with_ctes


def _posts(rows: DataFrame, kind: str) -> DataFrame:
    """One row per post of a kind and owner, with its best score and its first and last time."""
    return (known_users(rows).where("id is not null").groupBy("owner_id", "id")
            .agg(F.max("score").alias("score"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
            .withColumn("kind", F.lit(kind)))


def user_profiles(questions: DataFrame, valid_answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Posts, votes, active period and main subject of every known user.

    ``main_tag`` is the tag of most of the different questions that the user answered
    (ties: the smaller tag). All tags count here, not only the most used ones.
    """
    posts = _posts(questions, "question").unionByName(_posts(valid_answers, "answer"))
    question, answer = F.col("kind") == "question", F.col("kind") == "answer"
    score = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("score"))), F.lit(0)).cast("long")
    totals = posts.groupBy("owner_id").agg(
        F.count_if(question).alias("n_questions"), F.count_if(answer).alias("n_answers"),
        score(question).alias("question_score"), score(answer).alias("answer_score"),
        F.min("first").alias("first_post_at"), F.max("last").alias("last_post_at"))
    answered = known_users(valid_answers).where("id is not null").select("owner_id", "question_id").distinct()
    named = tags.where("tag is not null and tag != ''").select("question_id", "tag").distinct()
    subjects = (answered.join(named, "question_id").groupBy("owner_id", "tag").agg(F.count("*").alias("n"))
                .groupBy("owner_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "tag")).alias("best")))
    return totals.join(subjects, "owner_id", "left").select(*totals.columns, F.col("best.tag").alias("main_tag"))


USER_PROFILES_SQL = with_ctes(FIRST_TIMES_CTE, """valid AS (
    SELECT a.* FROM answers a JOIN first_times f ON f.id = a.question_id AND f.first_asked_at < a.created_at
    WHERE a.id IS NOT NULL AND a.owner_id <> 'NA'
)""", """posts AS (
    SELECT 'q' AS kind, owner_id, id, max(score) AS score, min(created_at) AS first, max(created_at) AS last
    FROM questions WHERE id IS NOT NULL AND owner_id <> 'NA' GROUP BY owner_id, id
    UNION ALL
    SELECT 'a', owner_id, id, max(score), min(created_at), max(created_at) FROM valid GROUP BY owner_id, id
)""", """subjects AS (
    SELECT owner_id, tag, row_number() OVER (PARTITION BY owner_id ORDER BY count(DISTINCT v.question_id) DESC, tag) AS place
    FROM valid v JOIN tags t ON t.question_id = v.question_id WHERE tag <> '' GROUP BY owner_id, tag
)""", body="""
SELECT p.owner_id, count(*) FILTER (kind = 'q') AS n_questions, count(*) FILTER (kind = 'a') AS n_answers,
       coalesce(sum(score) FILTER (kind = 'q'), 0)::BIGINT AS question_score,
       coalesce(sum(score) FILTER (kind = 'a'), 0)::BIGINT AS answer_score,
       min(first) AS first_post_at, max(last) AS last_post_at, any_value(s.tag) AS main_tag
FROM posts p LEFT JOIN subjects s ON s.owner_id = p.owner_id AND s.place = 1
GROUP BY p.owner_id""")
