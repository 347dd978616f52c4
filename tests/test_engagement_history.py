"""Engagement at the end of every month, on posts and changes made up for the test."""

import datetime

from forumlens import schemas
from forumlens.operators.engagement import engagement_by_tag
from forumlens.operators.engagement_history import engagement_history_by_tag

from support import data_dir, spark_rows


def day(month, day=5):
    return datetime.datetime(2015 + (month - 1) // 12, (month - 1) % 12 + 1, day)


def history(spark, questions, answers, changes):
    found = engagement_history_by_tag(spark.createDataFrame(questions, schemas.CURATED_QUESTIONS),
                                      spark.createDataFrame(answers, schemas.CURATED_ANSWERS),
                                      spark.createDataFrame(changes, schemas.POST_UPDATES))
    return {(r.tag, r.year, r.month): tuple(r)[3:] for r in found.collect()}


def test_months_show_posts_as_they_stood(spark):
    questions = [("1", "u", day(11), 2, "sql"), ("1", "u", day(11), 2, "sql"), ("2", "u", None, 9, "sql"),
                 ("3", "u", day(12), None, "css")]
    # Two versions of answer 11 differ in score only, so a new score makes them one.
    answers = [("11", "v", day(11, 9), "1", 4, "sql"), ("11", "v", day(11, 9), "1", 6, "sql"),
               ("12", "v", day(12, 9), "1", None, "sql")]
    changes = [("11", day(12, 1), 1, None, False), ("11", day(12, 2), 3, None, False), ("11", day(12, 2), 3, None, False),
               ("1", day(13), 7, None, True), ("1", day(14), None, None, False), ("11", day(14), None, None, False),
               ("3", day(1), 5, None, False), ("3", None, 8, None, True), ("gone", day(16), 1, None, True)]
    css = {("css", 2015, 12): (5.0, 0.0, 1, 0)} | {("css", 2016, m): (5.0, 0.0, 1, 0) for m in range(1, 5)}
    assert history(spark, questions, answers, changes) == css | {
        ("sql", 2015, 11): (2.0, 5.0, 2, 2),
        ("sql", 2015, 12): (2.0, 3.0, 2, 2),
        # Removed in January with its answers, restored in February with the scores it came with.
        ("sql", 2016, 2): (2.0, 5.0, 2, 3), ("sql", 2016, 3): (2.0, 5.0, 2, 3), ("sql", 2016, 4): (2.0, 5.0, 2, 3)}


def test_without_posts_or_changes(spark):
    assert history(spark, [], [], []) == {}
    assert history(spark, [], [], [("1", day(1), 1, None, False)]) == {}
    assert history(spark, [("1", "u", day(3), 2, "sql")], [], []) == {("sql", 2015, 3): (2.0, 0.0, 1, 0)}


def test_last_month_equals_the_refreshed_tables(spark):
    from pyspark.sql import functions as F
    from forumlens.operators.updates import apply_post_states, latest_post_state
    from forumlens.plans.forum import Forum
    forum = Forum(spark, data_dir("sf0.01"))
    questions, states = forum.curated_questions.where("created_at is not null"), latest_post_state(forum.post_updates)
    gone = states.where("deleted").select(F.col("post_id").alias("question_id"))
    answers = apply_post_states(forum.curated_answers.join(gone, "question_id", "left_anti")
                                .select(forum.curated_answers.columns), states).distinct()
    months = engagement_history_by_tag(questions, forum.curated_answers, forum.post_updates)
    last = months.agg(F.max(F.struct("year", "month")).alias("m")).first().m
    got = months.where((F.col("year") == last.year) & (F.col("month") == last.month)).drop("year", "month")
    assert spark_rows(got) == spark_rows(engagement_by_tag(apply_post_states(questions, states), answers))
