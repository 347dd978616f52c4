"""How long questions wait for a good answer, with those that still wait.

The mean answer time leaves out questions without an answer, so it looks better the
more of them there are. A survival curve counts them as waiting for as long as they
have been open: at every wait after which some question was answered, it gives the share
that waits longer.

Sums over a tag's waits run in two levels, days first and then the seconds of a day, so
no task sorts all questions of a common tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumlens.operators.curation import with_ctes
from forumlens.operators.response import RESPONSE_CTES

DAY = 86_400


def answer_wait_curve(curated_questions: DataFrame, first_answers: DataFrame, questions: DataFrame,
                      answers: DataFrame) -> DataFrame:
    """``(tag, wait_seconds, n_waiting, n_answered, share_waiting)`` for every wait that ended in an answer.

    Questions without a good answer wait until the latest time in ``questions`` or ``answers``.
    """
    end = questions.select("created_at").unionByName(answers.select("created_at")).agg(F.max("created_at")).scalar()
    asked = (curated_questions.where("created_at is not null").groupBy(F.col("id").alias("question_id"), "tag")
             .agg(F.min("created_at").alias("asked")))
    answered = first_answers.select("question_id", "tag", "answered_at")
    until = F.coalesce("answered_at", "latest")
    waits = (asked.join(answered, ["question_id", "tag"], "left").withColumn("latest", end)
             .groupBy("tag", (F.unix_seconds(until) - F.unix_seconds("asked")).alias("wait_seconds"))
             .agg(F.count("*").alias("n"), F.count("answered_at").alias("n_answered")))
    waits = waits.withColumn("day", F.floor(F.col("wait_seconds") / DAY))

    here = Window.partitionBy("tag", "day")
    longest_first = here.orderBy(F.desc("wait_seconds"))
    days = Window.partitionBy("tag").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = waits.groupBy("tag", "day").agg(F.sum("n").alias("n")).select(
        "tag", "day", (F.sum("n").over(days) - F.col("n")).alias("later"))
    ended = (waits.withColumn("waiting", F.sum("n").over(longest_first)).join(later, ["tag", "day"])
             .where("n_answered > 0")
             .select("tag", "day", "wait_seconds", (F.col("waiting") + F.col("later")).alias("n_waiting"), "n_answered"))

    # A product of shares is a sum of logarithms, which two levels can add up.
    left = F.when(F.col("n_answered") == F.col("n_waiting"), F.lit(float("-inf"))).otherwise(
        F.log1p(-F.col("n_answered") / F.col("n_waiting")))
    ended = ended.withColumn("left", left)
    days = Window.partitionBy("tag").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ended.groupBy("tag", "day").agg(F.sum("left").alias("left")).select(
        "tag", "day", F.coalesce(F.sum("left").over(days), F.lit(0.0)).alias("earlier"))
    return (ended.withColumn("left", F.sum("left").over(here.orderBy("wait_seconds"))).join(earlier, ["tag", "day"])
            .select("tag", "wait_seconds", "n_waiting", "n_answered",
                    F.exp(F.col("left") + F.col("earlier")).alias("share_waiting")))


def median_wait(curve: DataFrame, top: DataFrame) -> DataFrame:
    """Per top tag, the shortest wait that at most half of its questions exceed: ``(tag, median_wait_seconds)``."""
    reached = (curve.where(F.round("share_waiting", 12) <= 0.5).groupBy("tag")
               .agg(F.min("wait_seconds").alias("median_wait_seconds")))
    return top.select("tag").join(reached, "tag", "left")


ANSWER_WAIT_CURVE_SQL = with_ctes(*RESPONSE_CTES, """waits AS (
    SELECT q.tag, f.answered_at IS NOT NULL AS answered,
           epoch(coalesce(f.answered_at, (SELECT max(created_at) FROM (
               SELECT created_at FROM questions UNION ALL SELECT created_at FROM answers))))::BIGINT
           - epoch(q.asked)::BIGINT AS wait_seconds
    FROM (SELECT id, tag, min(created_at) AS asked FROM curated_questions WHERE created_at IS NOT NULL GROUP BY id, tag) q
    LEFT JOIN first_answers f ON f.question_id = q.id AND f.tag = q.tag
)""", """counted AS (
    SELECT tag, wait_seconds, count(*) FILTER (answered) AS n_answered,
           sum(count(*)) OVER (PARTITION BY tag ORDER BY wait_seconds DESC)::BIGINT AS n_waiting
    FROM waits GROUP BY tag, wait_seconds
)""", body="""
SELECT tag, wait_seconds, n_waiting, n_answered,
       product(1 - n_answered / n_waiting) OVER (PARTITION BY tag ORDER BY wait_seconds) AS share_waiting
FROM counted WHERE n_answered > 0""")
