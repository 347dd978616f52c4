"""What people ask about: the title terms that set a tag's questions apart from all others.

Questions are joined with their own tags and terms only. How often a term occurs outside a
tag is its count over all questions less its count inside, so no term is paired with other tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from forumlens.operators.curation import CURATION_CTES, with_ctes

TERM = "[\\p{L}\\p{Nd}#+]+"


def terms(text: Column | str) -> Column:
    """Lower-cased runs of letters, digits, ``#`` and ``+``, in order and with repeats."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), 0), F.lower)


def distinctive_terms_by_tag(questions: DataFrame, tag_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` terms per top tag whose share of questions inside it most exceeds that outside.

    ``(tag, rank, term, tag_share, other_share)``. A question with several titles has the terms of all.
    """
    titled = questions.where("id is not null and title is not null").select("id", terms("title").alias("terms"))
    ids = titled.select("id").distinct()
    tagged = ids.join(tag_rows.select(F.col("question_id").alias("id"), "tag").distinct(), "id")
    found = titled.select("id", F.explode("terms").alias("term")).distinct()
    everywhere = found.groupBy("term").agg(F.count("*").alias("n_all"))
    inside = found.join(tagged, "id").groupBy("tag", "term").agg(F.count("*").alias("n_tag"))
    # One row per top tag, each with the number of all questions.
    sizes = tagged.groupBy("tag").agg(F.count("*").alias("size")).withColumn("total", ids.agg(F.count("*")).scalar())
    others = F.col("total") - F.col("size")
    shares = (inside.join(everywhere, "term").join(F.broadcast(sizes), "tag")
              .select("tag", "term", (F.col("n_tag") / F.col("size")).alias("tag_share"),
                      F.when(others > 0, (F.col("n_all") - F.col("n_tag")) / others).otherwise(0.0).alias("other_share")))
    # Differences that are equal but for rounding are ties.
    order = Window.partitionBy("tag").orderBy(F.desc(F.round(F.col("tag_share") - F.col("other_share"), 12)), "term")
    return (shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("tag", "rank", "term", "tag_share", "other_share"))


DISTINCTIVE_TERMS_BY_TAG_SQL = with_ctes(*CURATION_CTES, """found AS (
    SELECT DISTINCT id, lower(unnest(regexp_extract_all(title, '[\\p{L}\\p{Nd}#+]+'))) AS term
    FROM questions WHERE id IS NOT NULL AND title IS NOT NULL
)""", """ids AS (
    SELECT DISTINCT id FROM questions WHERE id IS NOT NULL AND title IS NOT NULL
)""", """tagged AS (
    SELECT DISTINCT c.id, c.tag FROM curated_questions c JOIN ids USING (id)
)""", """shares AS (
    SELECT s.tag, f.term, count(*) FILTER (t.id IS NOT NULL) / any_value(s.size) AS tag_share,
           CASE WHEN any_value(s.size) = (SELECT count(*) FROM ids) THEN 0.0
                ELSE count(*) FILTER (t.id IS NULL) / ((SELECT count(*) FROM ids) - any_value(s.size)) END AS other_share
    FROM found f CROSS JOIN (SELECT tag, count(*) AS size FROM tagged GROUP BY tag) s
    LEFT JOIN tagged t ON t.id = f.id AND t.tag = s.tag
    GROUP BY s.tag, f.term HAVING count(*) FILTER (t.id IS NOT NULL) > 0
)""", body="""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(tag_share - other_share, 12) DESC, term)::INTEGER AS rank,
       term, tag_share, other_share
FROM shares QUALIFY rank <= 10""")
