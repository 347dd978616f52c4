"""Engagement per tag as it stood at the end of every month.

Posts are not copied into every month. Each post is cut into the periods between
its changes, and periods are summed per tag, first and last month right away, so
what is spread over the months grows with the calendar and not with the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from forumlens.functions import utc_date
from forumlens.operators.curation import CURATION_CTES, with_ctes
from forumlens.operators.updates import latest_post_state


def month_number(ts: Column | str) -> Column:
    """UTC calendar months since year 0."""
    date = utc_date(ts)
    return F.year(date) * 12 + F.month(date) - 1


def month_end_states(post_updates: DataFrame) -> DataFrame:
    """Per changed post, its state at the end of each month with a change, oldest first: ``(post_id, states)``."""
    changes = post_updates.withColumn("month", month_number("updated_at"))
    return (latest_post_state(changes, "month").groupBy("post_id")
            .agg(F.sort_array(F.collect_list(F.struct("month", "score", "deleted"))).alias("states")))


def _periods(posts: DataFrame, histories: list[str]) -> DataFrame:
    """One row per post and period without a change, removed posts left out.

    ``histories`` names the columns with month-end states that matter: the post's
    own first, then those of posts it goes with. ``until`` is the first month after
    the period, null for the last one.
    """
    created = F.array("created")
    months = F.array_sort(F.array_distinct(F.transform(
        F.flatten(F.array(created, *(F.coalesce(F.col(h)["month"], created) for h in histories))),
        lambda m: F.greatest(m, F.col("created")))))
    cut = posts.withColumn("months", months)
    period = F.transform("months", lambda m, i: F.struct(m.alias("since"), F.get("months", i + 1).alias("until")))
    cut = cut.withColumn("period", F.explode(period)).select("*", "period.since", "period.until")
    state = [F.try_element_at(F.filter(h, lambda s: s["month"] <= F.col("since")), F.lit(-1)) for h in histories]
    removed = [F.coalesce(s["deleted"], F.lit(False)) for s in state]
    return cut.withColumn("new_score", state[0]["score"]).where(~F.greatest(*removed, F.lit(False)))


def engagement_history_by_tag(curated_questions: DataFrame, curated_answers: DataFrame,
                              post_updates: DataFrame) -> DataFrame:
    """Mean scores and counts of questions and answers per tag at the end of every month.

    A month shows the posts created by its end, with the scores that the feed had
    given them by then. Removed posts are left out, and so are the answers of
    removed questions; both return if a later change restores them. Answers that
    a new score makes equal count once. The last month is that of the latest post
    or change; posts without a creation time never count.
    """
    states = month_end_states(post_updates)
    tally = [F.count("*").alias("n"), F.count("score").alias("n_scored"), F.sum("score").alias("total")]
    created = month_number("created_at").alias("created")
    questions = (curated_questions.where("created_at is not null").groupBy("id", "tag", created).agg(*tally)
                 .join(states.select(F.col("post_id").alias("id"), F.col("states").alias("own")), "id", "left")
                 .select("tag", "created", "n", "n_scored", "total", F.col("n").alias("n_changed"), "own"))
    answers = (curated_answers.groupBy("id", "owner_id", "created_at", "question_id", "tag").agg(*tally)
               .join(states.select(F.col("post_id").alias("id"), F.col("states").alias("own")), "id", "left")
               .join(states.select(F.col("post_id").alias("question_id"), F.col("states").alias("asked")),
                     "question_id", "left")
               .select("tag", created, "n", "n_scored", "total", F.lit(1).cast("long").alias("n_changed"), "own", "asked"))

    def summed(periods: DataFrame, kind: str) -> DataFrame:
        changed = F.col("new_score").isNotNull()
        return (periods.groupBy("tag", "since", "until").agg(
            F.sum(F.when(changed, F.col("n_changed")).otherwise(F.col("n"))).alias("n"),
            F.sum(F.when(changed, F.col("n_changed")).otherwise(F.col("n_scored"))).alias("n_scored"),
            F.sum(F.when(changed, F.col("n_changed") * F.col("new_score")).otherwise(F.col("total"))).alias("total"))
            .withColumn("kind", F.lit(kind)))

    sums = summed(_periods(questions, ["own"]), "q").unionByName(summed(_periods(answers, ["own", "asked"]), "a"))
    last = (curated_questions.select(F.col("created_at").alias("at"))
            .unionByName(curated_answers.select(F.col("created_at").alias("at")))
            .unionByName(post_updates.select(F.col("updated_at").alias("at")))
            .agg(month_number(F.max("at"))))
    of = lambda kind, column: F.sum(F.when(F.col("kind") == kind, F.col(column)))
    mean = lambda kind: F.coalesce(F.try_divide(of(kind, "total"), of(kind, "n_scored")), F.lit(0.0))
    number = lambda kind: F.coalesce(of(kind, "n"), F.lit(0)).cast("long")
    month = F.explode(F.sequence("since", F.coalesce(F.col("until") - 1, last.scalar())))
    return (sums.withColumn("at", month).groupBy("tag", "at").agg(
        mean("q").alias("avg_question_score"), mean("a").alias("avg_answer_score"),
        number("q").alias("total_questions"), number("a").alias("total_answers"))
        .select("tag", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
                "avg_question_score", "avg_answer_score", "total_questions", "total_answers"))


# Reference SQL (DuckDB): every month looks at all posts and changes anew.

ENGAGEMENT_HISTORY_BY_TAG_SQL = with_ctes(*CURATION_CTES, """times AS (
    SELECT created_at AS time FROM curated_questions UNION ALL SELECT created_at FROM curated_answers
    UNION ALL SELECT updated_at FROM post_updates
)""", """months AS (
    SELECT unnest(range(min(year(time) * 12 + month(time) - 1), max(year(time) * 12 + month(time)))) AS m FROM times
)""", """states AS (
    SELECT m, post_id, score, deleted FROM (
        SELECT m, u.*, row_number() OVER (PARTITION BY m, post_id ORDER BY updated_at DESC,
            score DESC NULLS LAST, deleted DESC, closed_at DESC NULLS LAST) AS rn
        FROM months JOIN post_updates u ON year(updated_at) * 12 + month(updated_at) - 1 <= m)
    WHERE rn = 1
)""", """questions_then AS (
    SELECT months.m, q.tag, coalesce(s.score, q.score) AS score
    FROM months JOIN curated_questions q ON year(created_at) * 12 + month(created_at) - 1 <= months.m
    LEFT JOIN states s ON s.m = months.m AND s.post_id = q.id
    WHERE NOT coalesce(s.deleted, false)
)""", """answers_then AS (
    SELECT DISTINCT months.m, a.id, a.owner_id, a.created_at, a.question_id, coalesce(s.score, a.score) AS score, a.tag
    FROM months JOIN curated_answers a ON year(created_at) * 12 + month(created_at) - 1 <= months.m
    LEFT JOIN states s ON s.m = months.m AND s.post_id = a.id
    LEFT JOIN states p ON p.m = months.m AND p.post_id = a.question_id
    WHERE NOT coalesce(s.deleted, false) AND NOT coalesce(p.deleted, false)
)""", body="""
SELECT tag, (m // 12)::INTEGER AS year, (m % 12 + 1)::INTEGER AS month,
       coalesce(avg(q_score), 0) AS avg_question_score, coalesce(avg(a_score), 0) AS avg_answer_score,
       sum(is_q)::BIGINT AS total_questions, sum(1 - is_q)::BIGINT AS total_answers
FROM (SELECT m, tag, score AS q_score, NULL AS a_score, 1 AS is_q FROM questions_then
      UNION ALL SELECT m, tag, NULL, score, 0 FROM answers_then)
GROUP BY tag, m""")
