"""Data-quality rules for the raw exports, with quarantine and clean copies.

The checks work on *versions*: distinct rows with the number of copies each
has (``groupBy`` over all columns, with partial aggregation). A row repeated
a million times is one version with ``copies = 1000000``, so repeated rows
never pile up in one task, and every rule is a column expression or an
equi-join on a key aggregated to one row per key.

Rule names per table:

* questions: null_id, null_created_at, closed_before_created, repeated_row, conflicting_id
* answers: null_id, null_created_at, null_question_id, orphan_question,
  not_after_question, repeated_row, conflicting_id
* tags: null_question_id, blank_tag, untrimmed_tag, orphan_question, repeated_row
* post_updates: null_updated_at, unknown_post, repeated_row

``repeated_row`` counts the copies beyond the first; every other rule counts
all copies of a version it applies to. ``conflicting_id`` marks every row of
an id whose rows differ in any column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from forumlens.functions.text import ASCII_SPACE, strip_spaces

REPEATED = "repeated_row"


def versions(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies (``_copies``); nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _rules(named: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]))


def repeated_ids(posts: DataFrame) -> DataFrame:
    """Non-null ids found in more than one row, with their number of rows (``_n_rows``)."""
    return (posts.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("_n_rows")).where(F.col("_n_rows") > 1))


def _conflicting(posts: DataFrame, repeated: DataFrame | None) -> DataFrame:
    """Versions of ``posts`` with ``_conflict``: the id is non-null and has more than one version.

    Such an id has more rows than any of its versions has copies. Counting rows per id
    reads ids alone, where counting versions would compare all whole rows once more.
    """
    return (versions(posts).join(repeated_ids(posts) if repeated is None else repeated, "id", "left")
            .withColumn("_conflict", F.coalesce(F.col("_n_rows") > F.col("_copies"), F.lit(False)))
            .drop("_n_rows"))


def _question_times(questions: DataFrame) -> DataFrame:
    """One row per question id: ``(_qid, _first_at)``, the earliest non-null time (or null)."""
    return (questions.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min("created_at").alias("_first_at")).withColumnRenamed("id", "_qid"))


def _known_ids(*tables: DataFrame) -> DataFrame:
    ids = None
    for t in tables:
        part = t.where(F.col("id").isNotNull()).select(F.col("id").alias("_known"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def question_rules(questions: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Versions of questions with their rules; ``repeated`` may give their :func:`repeated_ids`, if already stored."""
    ver = _conflicting(questions, repeated)
    return ver.withColumn("_rules", _rules([
        ("null_id", F.col("id").isNull()),
        ("null_created_at", F.col("created_at").isNull()),
        ("closed_before_created", F.col("closed_at") < F.col("created_at")),
        ("conflicting_id", F.col("_conflict")),
    ])).drop("_conflict")


def answer_rules(answers: DataFrame, questions: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Versions of answers with their rules; ``repeated`` may give their :func:`repeated_ids`, if already stored."""
    ver = _conflicting(answers, repeated)
    times = _question_times(questions)
    joined = ver.join(times, ver["question_id"] == times["_qid"], "left")
    parent = F.col("_qid").isNotNull()
    return joined.withColumn("_rules", _rules([
        ("null_id", F.col("id").isNull()),
        ("null_created_at", F.col("created_at").isNull()),
        ("null_question_id", F.col("question_id").isNull()),
        ("orphan_question", F.col("question_id").isNotNull() & ~parent),
        ("not_after_question", parent & ~F.coalesce(F.col("_first_at") < F.col("created_at"), F.lit(False))),
        ("conflicting_id", F.col("_conflict")),
    ])).drop("_conflict", "_qid", "_first_at")


def tag_rules(tags: DataFrame, questions: DataFrame) -> DataFrame:
    ver = versions(tags)
    known = _known_ids(questions)
    joined = ver.join(known, ver["question_id"] == known["_known"], "left")
    blank = F.col("tag").isNull() | F.col("tag").rlike(f"^{ASCII_SPACE}*\\z")
    return joined.withColumn("_rules", _rules([
        ("null_question_id", F.col("question_id").isNull()),
        ("blank_tag", blank),
        ("untrimmed_tag", ~blank & (strip_spaces("tag") != F.col("tag"))),
        ("orphan_question", F.col("question_id").isNotNull() & F.col("_known").isNull()),
    ])).drop("_known")


def post_update_rules(post_updates: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    ver = versions(post_updates)
    known = _known_ids(questions, answers)
    joined = ver.join(known, ver["post_id"] == known["_known"], "left")
    return joined.withColumn("_rules", _rules([
        ("null_updated_at", F.col("updated_at").isNull()),
        ("unknown_post", F.col("post_id").isNotNull() & F.col("_known").isNull()),
    ])).drop("_known")


@dataclass
class Checked:
    """Per table: every offending row with its ``rules``, and clean rows."""
    quarantine: DataFrame
    clean: DataFrame


def split_checked(checked: DataFrame) -> Checked:
    """Offending rows go to quarantine; clean copies keep one row per clean version.

    Rows that are equal break the same rules, and all but the first are repeated as well.
    So a version whose only fault is repetition is clean once and quarantined for its extra copies.
    """
    cols = [c for c in checked.columns if not c.startswith("_")]
    rows = (checked.where((F.size("_rules") > 0) | (F.col("_copies") > 1))
            .select(*cols, "_rules", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")))
    rules = F.when(F.col("_copy") > 1, F.array_append("_rules", F.lit(REPEATED))).otherwise(F.col("_rules"))
    return Checked(quarantine=rows.select(*cols, rules.alias("rules")).where(F.size("rules") > 0),
                   clean=checked.where(F.size("_rules") == 0).select(*cols))


def rule_counts(table_name: str, quarantine: DataFrame) -> DataFrame:
    """``(table_name, rule, n_rows)`` from quarantined rows."""
    return (quarantine.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), "rule", "n_rows"))


def answer_reasons(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Every raw answer row (repeats kept, body dropped) with why it is kept or dropped.

    Reasons, first that applies: null_parent, orphan, null_time,
    no_parent_time, before_question, same_instant, otherwise valid.
    """
    times = _question_times(questions)
    a = answers.select("id", "owner_id", "created_at", "question_id", "score")
    joined = a.join(times, a["question_id"] == times["_qid"], "left")
    reason = (F.when(F.col("question_id").isNull(), "null_parent")
              .when(F.col("_qid").isNull(), "orphan")
              .when(F.col("created_at").isNull(), "null_time")
              .when(F.col("_first_at").isNull(), "no_parent_time")
              .when(F.col("created_at") < F.col("_first_at"), "before_question")
              .when(F.col("created_at") == F.col("_first_at"), "same_instant")
              .otherwise("valid"))
    return joined.select("id", "owner_id", "created_at", "question_id", "score", reason.alias("reason"))


def orphan_tags(tags: DataFrame, questions: DataFrame) -> DataFrame:
    """Tag assignments whose question id matches no questions row, with their row counts."""
    known = questions.where(F.col("id").isNotNull()).select(F.col("id").alias("question_id")).distinct()
    return (tags.where(F.col("question_id").isNotNull())
            .join(known, "question_id", "left_anti")
            .groupBy("question_id", "tag").agg(F.count(F.lit(1)).alias("n_rows")))


def duplicate_ids(df: DataFrame, table_name: str) -> DataFrame:
    """Non-null ids found in more than one row: rows and distinct versions per id."""
    per_id = (versions(df).where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")))
    return per_id.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), "id", "n_rows", "n_versions")


def duplicate_posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    return duplicate_ids(questions, "questions").unionByName(duplicate_ids(answers, "answers"))


def tag_spelling_variants(tags: DataFrame) -> DataFrame:
    """Tags written in more than one way once trimmed and lower-cased.

    ``(canonical, spelling, n_rows)`` for every spelling of such a canonical
    form; the per-spelling counts are aggregated before the spellings of one
    canonical form are compared.
    """
    spellings = (tags.where(F.col("tag").isNotNull()).groupBy("tag")
                 .agg(F.count(F.lit(1)).alias("n_rows"))
                 .withColumn("canonical", F.lower(strip_spaces("tag")))
                 .where(F.col("canonical") != ""))
    ways = spellings.groupBy("canonical").agg(F.count(F.lit(1)).alias("_ways"))
    return (spellings.join(ways.where(F.col("_ways") > 1), "canonical")
            .select("canonical", F.col("tag").alias("spelling"), "n_rows"))


# Reference SQL (DuckDB).

SPACE_CLASS = "[ \\t\\n\\r\\f\\v]"

QUARANTINE_INVALID_ANSWERS_SQL = """
SELECT a.id, a.owner_id, a.created_at, a.question_id, a.score,
       CASE WHEN a.question_id IS NULL THEN 'null_parent'
            WHEN q.id IS NULL THEN 'orphan'
            WHEN a.created_at IS NULL THEN 'null_time'
            WHEN q.first_at IS NULL THEN 'no_parent_time'
            WHEN a.created_at < q.first_at THEN 'before_question'
            WHEN a.created_at = q.first_at THEN 'same_instant'
            ELSE 'valid' END AS reason
FROM answers a LEFT JOIN (SELECT id, min(created_at) AS first_at FROM questions
                          WHERE id IS NOT NULL GROUP BY id) q ON q.id = a.question_id"""

ORPHAN_TAGS_SQL = """
SELECT question_id, tag, count(*) AS n_rows FROM tags
WHERE question_id IS NOT NULL
  AND question_id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL)
GROUP BY question_id, tag"""

DUPLICATE_POSTS_SQL = """
SELECT 'questions' AS table_name, id, count(*) AS n_rows,
       count(DISTINCT (id, owner_id, created_at, closed_at, score, title, body)) AS n_versions
FROM questions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'answers', id, count(*),
       count(DISTINCT (id, owner_id, created_at, question_id, score, body))
FROM answers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

TAG_SPELLING_VARIANTS_SQL = f"""
WITH s AS (
    SELECT tag AS spelling, count(*) AS n_rows,
           lower(regexp_replace(tag, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')) AS canonical
    FROM tags WHERE tag IS NOT NULL GROUP BY tag
)
SELECT canonical, spelling, n_rows FROM s
WHERE canonical <> '' AND canonical IN (
    SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)"""

RAW_POST_VALIDATION_SQL = f"""
WITH qv AS (
    SELECT id, owner_id, created_at, closed_at, score, title, body, count(*) AS copies
    FROM questions GROUP BY ALL
), av AS (
    SELECT id, owner_id, created_at, question_id, score, body, count(*) AS copies
    FROM answers GROUP BY ALL
), tv AS (
    SELECT question_id, tag, count(*) AS copies FROM tags GROUP BY ALL
), pv AS (
    SELECT post_id, updated_at, score, closed_at, deleted, count(*) AS copies
    FROM post_updates GROUP BY ALL
), qt AS (
    SELECT id, min(created_at) AS first_at FROM questions WHERE id IS NOT NULL GROUP BY id
), known AS (
    SELECT id FROM questions WHERE id IS NOT NULL
    UNION SELECT id FROM answers WHERE id IS NOT NULL
), flags AS (
    SELECT 'questions' AS table_name, 'null_id' AS rule, sum(copies) AS n FROM qv WHERE id IS NULL
    UNION ALL SELECT 'questions', 'null_created_at', sum(copies) FROM qv WHERE created_at IS NULL
    UNION ALL SELECT 'questions', 'closed_before_created', sum(copies) FROM qv WHERE closed_at < created_at
    UNION ALL SELECT 'questions', 'repeated_row', sum(copies - 1) FROM qv WHERE copies > 1
    UNION ALL SELECT 'questions', 'conflicting_id', sum(copies) FROM qv
        WHERE id IN (SELECT id FROM qv WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'answers', 'null_id', sum(copies) FROM av WHERE id IS NULL
    UNION ALL SELECT 'answers', 'null_created_at', sum(copies) FROM av WHERE created_at IS NULL
    UNION ALL SELECT 'answers', 'null_question_id', sum(copies) FROM av WHERE question_id IS NULL
    UNION ALL SELECT 'answers', 'orphan_question', sum(copies) FROM av
        WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM qt)
    UNION ALL SELECT 'answers', 'not_after_question', sum(av.copies) FROM av JOIN qt ON qt.id = av.question_id
        WHERE NOT coalesce(qt.first_at < av.created_at, false)
    UNION ALL SELECT 'answers', 'repeated_row', sum(copies - 1) FROM av WHERE copies > 1
    UNION ALL SELECT 'answers', 'conflicting_id', sum(copies) FROM av
        WHERE id IN (SELECT id FROM av WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'tags', 'null_question_id', sum(copies) FROM tv WHERE question_id IS NULL
    UNION ALL SELECT 'tags', 'blank_tag', sum(copies) FROM tv
        WHERE tag IS NULL OR regexp_matches(tag, '^{SPACE_CLASS}*$')
    UNION ALL SELECT 'tags', 'untrimmed_tag', sum(copies) FROM tv
        WHERE NOT regexp_matches(tag, '^{SPACE_CLASS}*$')
          AND regexp_replace(tag, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g') <> tag
    UNION ALL SELECT 'tags', 'orphan_question', sum(copies) FROM tv
        WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM qt)
    UNION ALL SELECT 'tags', 'repeated_row', sum(copies - 1) FROM tv WHERE copies > 1
    UNION ALL SELECT 'post_updates', 'null_updated_at', sum(copies) FROM pv WHERE updated_at IS NULL
    UNION ALL SELECT 'post_updates', 'unknown_post', sum(copies) FROM pv
        WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM known)
    UNION ALL SELECT 'post_updates', 'repeated_row', sum(copies - 1) FROM pv WHERE copies > 1
)
SELECT table_name, rule, CAST(n AS BIGINT) AS n_rows FROM flags WHERE n > 0"""

STREAM_VALIDATE_ANSWERS_SQL = ("SELECT reason, count(*) AS n_rows FROM ("
                               + QUARANTINE_INVALID_ANSWERS_SQL + ") GROUP BY reason")
