"""Posts as plain-text documents, for work on language rather than on votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from forumlens.functions import strip_spaces
from forumlens.operators.curation import CURATION_CTES, with_ctes

# Character references in bodies; the ampersand comes last, so that none is decoded twice.
REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def plain_text(body: Column | str) -> Column:
    """A body without its markup: tags go, character references are decoded, code and line breaks stay."""
    text = F.regexp_replace(body, "<[A-Za-z/!][^>]*>", "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return strip_spaces(text)


def post_documents(questions: DataFrame, valid_answers: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """One document per question with a top tag and per valid answer to one: ``(source, post_id, text, n_chars)``.

    Posts without any text have none. If rows of a post differ, its document is the least text in binary order.
    """
    asked = questions.where("id is not null").select("id").distinct().withColumnRenamed("id", "question_id")
    curated = tag_rows.select("question_id").distinct().join(asked, "question_id")
    rows = (questions.select(F.lit("question").alias("source"), "id", F.col("id").alias("question_id"), "body")
            .unionByName(valid_answers.select(F.lit("answer").alias("source"), "id", "question_id", "body")))
    return (rows.where("id is not null").join(curated, "question_id", "left_semi")
            .select("source", F.col("id").alias("post_id"), plain_text("body").alias("text")).where("text != ''")
            .groupBy("source", "post_id").agg(F.min("text").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def store_documents(documents: DataFrame, path: str) -> DataFrame:
    """Number the documents and store them, replacing an earlier table; returns the stored one.

    Numbers are unique, and stay as they are once stored.
    """
    (documents.select(F.monotonically_increasing_id().alias("doc_id"), "source", "post_id", "text", "n_chars")
     .write.mode("overwrite").parquet(path))
    return documents.sparkSession.read.parquet(path)


# All columns but doc_id, which is any unique number.
POST_DOCUMENTS_SQL = with_ctes(*CURATION_CTES, """posts AS (
    SELECT 'question' AS source, id AS post_id, body FROM questions WHERE id IN (SELECT id FROM curated_questions)
    UNION ALL
    SELECT 'answer', a.id, a.body FROM answers a
    JOIN first_times f ON f.id = a.question_id AND f.first_asked_at < a.created_at
    WHERE a.question_id IN (SELECT id FROM curated_questions)
)""", """texts AS (
    SELECT source, post_id, regexp_replace(replace(replace(replace(replace(replace(
        regexp_replace(body, '<[A-Za-z/!][^>]*>', '', 'g'),
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
        '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS text
    FROM posts WHERE post_id IS NOT NULL
)""", body="""
SELECT source, post_id, min(text) AS text, length(min(text)) AS n_chars
FROM texts WHERE text <> '' GROUP BY source, post_id""")
