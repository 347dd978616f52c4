"""The cleaning job: rank tags, attach top tags to posts, validate answers.

Grain: a curated table has one row per post and *top* tag, so a question with
k top tags has k rows (its id is not unique there).

Plan notes for large inputs:

* The top-tag table has at most ``n`` rows, a proven bound, so it is the one
  side that is always broadcast; everything else is left to the planner and
  adaptive execution (sort-merge joins on the question id, runtime broadcast
  of small sides, skew splitting).
* The answer validity rule needs only the earliest creation time of each
  question id, so questions are aggregated to one row per id before the join:
  the join never multiplies answers, and its exchange on the question id is
  reused by the tag join and the de-duplication that follow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

TOP_N = 10


def top_tags(tags: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most used tags: ``(tag, n_rows, rank)``.

    Every tags row counts, repeated rows and rows of missing questions
    included; null and empty tags never count. Ties go to the smaller tag in
    binary order. Tags compare exactly (case and white space matter).
    The ranking is a distributed top-k (each partition keeps its best ``n``).
    """
    counted = (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
               .groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows")))
    best = counted.orderBy(F.desc("n_rows"), F.asc("tag")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("tag")))
    return best.select("tag", "n_rows", rank.alias("rank"))


def project_posts(posts: DataFrame, keep_body: bool = False) -> DataFrame:
    """Drop title, closing time and (unless ``keep_body``) body from raw posts."""
    keep = [c for c in posts.columns if c not in ("title", "closed_at", "body")]
    return posts.select(*keep, *(["body"] if keep_body and "body" in posts.columns else []))


def filter_tags(tags: DataFrame, keep: list[str]) -> DataFrame:
    """Tags rows whose tag is in ``keep`` (exact, case-sensitive; null never matches).

    For a literal list the filter is pushed into the Parquet scan.
    """
    return tags.where(F.col("tag").isin(list(keep)))


def restrict_to_top_tags(df: DataFrame, top: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``tag`` is in the top-tag table (broadcast: at most n rows)."""
    return df.join(F.broadcast(top.select("tag")), "tag", "left_semi")


def top_tag_rows(tags: DataFrame, top: DataFrame) -> DataFrame:
    """Tags rows whose tag is a top tag: ``(question_id, tag)``, repeats kept."""
    return restrict_to_top_tags(tags.select("question_id", "tag"), top).select("question_id", "tag")


def question_first_times(questions: DataFrame) -> DataFrame:
    """Earliest non-null creation time of each question id: ``(id, first_asked_at)``."""
    return (questions.where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("id").agg(F.min("created_at").alias("first_asked_at")))


def answers_after_question(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers posted strictly after the earliest time of their question, with that time.

    Adds ``asked_at``. An answer with a null time or question id, an answer to
    a missing question and one at the same second as its question are dropped.
    "Some question row is earlier" equals "the earliest question row is
    earlier", so the join side has one row per id and never multiplies rows.
    """
    first = question_first_times(questions).select(
        F.col("id").alias("_qid"), F.col("first_asked_at").alias("asked_at"))
    joined = answers.join(first, (answers["question_id"] == first["_qid"])
                          & (first["asked_at"] < answers["created_at"]), "inner")
    return joined.drop("_qid")


def valid_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Raw answers posted strictly after their question; repeats stay, columns unchanged."""
    return answers_after_question(answers, questions).select(*answers.columns)


def curated_questions(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """One row per questions row and top-tag row of that id; repeats multiply."""
    tagged = tag_rows.select(F.col("question_id").alias("id"), "tag")
    return (project_posts(questions).select("id", "owner_id", "created_at", "score")
            .join(tagged, "id")
            .select("id", "owner_id", "created_at", "score", "tag"))


def tagged_corpus(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Curated question rows with the body in place of owner, time and score: ``(id, body, tag)``."""
    tagged = tag_rows.select(F.col("question_id").alias("id"), "tag")
    return questions.select("id", "body").join(tagged, "id").select("id", "body", "tag")


def tagged_valid_answers(answers: DataFrame, questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Valid answers paired with every top-tag row of their question, before de-duplication.

    Keeps ``asked_at`` (the question's earliest time) for the response-time
    reports. Duplicate-insensitive consumers (minimum times) use this
    directly; :func:`curated_answers` removes repeated rows.
    """
    valid = answers_after_question(
        answers.select("id", "owner_id", "created_at", "question_id", "score"), questions)
    return valid.join(tag_rows, "question_id").select(
        "id", "owner_id", "created_at", "question_id", "score", "tag", "asked_at")


def curated_answers(answers: DataFrame, questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Valid answers with each top tag of their question; rows equal in all columns once."""
    return (tagged_valid_answers(answers, questions, tag_rows)
            .select("id", "owner_id", "created_at", "question_id", "score", "tag")
            .distinct())


@dataclass
class Curated:
    top: DataFrame
    tag_rows: DataFrame
    questions: DataFrame
    answers: DataFrame
    corpus: DataFrame


def curate(questions: DataFrame, answers: DataFrame, tags: DataFrame, n: int = TOP_N) -> Curated:
    """The whole cleaning job as lazy plans: three raw tables to three curated ones."""
    top = top_tags(tags, n)
    rows = top_tag_rows(tags, top)
    return Curated(top=top, tag_rows=rows,
                   questions=curated_questions(questions, rows),
                   answers=curated_answers(answers, questions, rows),
                   corpus=tagged_corpus(questions, rows))


# Reference SQL (DuckDB, over the raw tables registered under their names).
# Each query below is built from these common definitions.

TOP_TAGS_CTE = """top_tags AS (
    SELECT tag, count(*) AS n_rows
    FROM tags WHERE tag IS NOT NULL AND tag <> ''
    GROUP BY tag ORDER BY n_rows DESC, tag LIMIT 10
)"""

CURATED_QUESTIONS_CTE = """curated_questions AS (
    SELECT q.id, q.owner_id, q.created_at, q.score, t.tag
    FROM questions q JOIN tags t ON t.question_id = q.id
    WHERE t.tag IN (SELECT tag FROM top_tags)
)"""

FIRST_TIMES_CTE = """first_times AS (
    SELECT id, min(created_at) AS first_asked_at FROM questions
    WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id
)"""

CURATED_ANSWERS_CTE = """curated_answers AS (
    SELECT DISTINCT a.id, a.owner_id, a.created_at, a.question_id, a.score, t.tag
    FROM answers a
    JOIN first_times f ON f.id = a.question_id AND f.first_asked_at < a.created_at
    JOIN tags t ON t.question_id = a.question_id
    WHERE t.tag IN (SELECT tag FROM top_tags)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


CURATION_CTES = (TOP_TAGS_CTE, CURATED_QUESTIONS_CTE, FIRST_TIMES_CTE, CURATED_ANSWERS_CTE)

TOP_TAGS_SQL = with_ctes(TOP_TAGS_CTE, body="""
SELECT tag, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, tag) AS INTEGER) AS rank
FROM top_tags""")

CURATED_QUESTIONS_SQL = with_ctes(*CURATION_CTES, body="SELECT * FROM curated_questions")

CURATED_ANSWERS_SQL = with_ctes(*CURATION_CTES, body="SELECT * FROM curated_answers")

TAGGED_CORPUS_SQL = with_ctes(TOP_TAGS_CTE, body="""
SELECT q.id, q.body, t.tag
FROM questions q JOIN tags t ON t.question_id = q.id
WHERE t.tag IN (SELECT tag FROM top_tags)""")

VALID_ANSWERS_SQL = with_ctes(FIRST_TIMES_CTE, body="""
SELECT a.* FROM answers a
JOIN first_times f ON f.id = a.question_id AND f.first_asked_at < a.created_at""")
