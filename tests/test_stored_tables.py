"""Stored tables: path checks, feeds in any order, published results and refreshed analyses."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from forumlens import published, schemas
from forumlens.functions.text import normalize_whitespace, strip_spaces
from forumlens.operators import trends
from forumlens.plans import maintenance, refresh
from forumlens.plans.etl import publish_result
from forumlens.sources.tables import path_exists

from support import data_dir, spark_rows

DAY = [datetime.datetime(2015, 1, d) for d in range(1, 9)]


def feed(spark, *changes):
    return spark.createDataFrame(list(changes), schemas.RAW["post_updates"])


def test_stored_states_survive_on_another_default_file_system(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.elsewhere.link./kept", f"file://{folder}")
    conf.set("fs.defaultFS", "viewfs://elsewhere/")
    try:
        assert not path_exists(spark, "/kept/table")
        maintenance.upsert_states(spark, feed(spark, ("1", DAY[0], 5, None, False)), "/kept/table")
        maintenance.upsert_states(spark, feed(spark, ("2", DAY[0], 6, None, False)), "/kept/table")
        assert path_exists(spark, "/kept/table")
        assert {r.post_id for r in maintenance.read_states(spark, "/kept/table").collect()} == {"1", "2"}
    finally:
        conf.set("fs.defaultFS", before)


def test_path_checks_do_not_hide_errors(spark):
    with pytest.raises(Exception):
        path_exists(spark, "unknown-store://bucket/table")


def test_feeds_merge_alike_in_any_order(spark):
    # Questions and changes made up for the test.
    questions = spark.createDataFrame([("1", "u", DAY[0], 10, "sql"), ("2", "u", DAY[0], 10, "sql")],
                                      schemas.CURATED_QUESTIONS)
    older = [("1", DAY[1], 3, None, True), ("2", DAY[1], 5, None, False)]
    newer = [("1", DAY[2], 4, None, False), ("2", DAY[2], None, None, False)]

    def merged(*feeds):
        out = tempfile.mkdtemp(prefix="merge-")
        maintenance.store_curated_questions(questions, out)
        for changes in feeds:
            result = maintenance.merge_feed_into_curated(spark, feed(spark, *changes), out)
        return {r.id: r.score for r in result.collect()}

    for feeds in ((older + newer,), (older, newer), (newer, older), (older, newer, older)):
        assert merged(*feeds) == {"1": 4, "2": 10}


def test_only_ascii_white_space_goes_from_the_ends(spark):
    texts = ["foo \u2028", "foo \u0085", " foo \n", "\u2028 foo", "a \t b", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(normalize_whitespace("t")).collect()] == [
        "foo \u2028", "foo \u0085", "foo", "\u2028 foo", "a b", "", None]
    assert [r[0] for r in df.select(strip_spaces("t")).collect()][:3] == ["foo \u2028", "foo \u0085", "foo"]


def test_tags_without_dated_questions_get_zeros(spark):
    monthly = spark.createDataFrame([("a", 2015, 1, 2), ("a", 2015, 3, 1), ("b", None, None, 4)],
                                    "tag string, year int, month int, n_questions long")
    got = {(r.tag, r.month): r.n_questions for r in trends.monthly_tag_usage_filled(monthly).collect()}
    assert got == {("a", 1): 2, ("a", 2): 0, ("a", 3): 1, ("b", 1): 0, ("b", 2): 0, ("b", 3): 0}


def test_published_results_replace_their_tables(spark):
    out = tempfile.mkdtemp(prefix="results-")
    first = spark_rows(published.top_tags_by_year(spark, data_dir("sf0.01"), out))
    again = published.top_tags_by_year(spark, data_dir("sf0.01"), out)
    assert spark_rows(again) == first and first
    order = [(-r.year if r.year else 0, -r.n_questions) for r in spark.read.parquet(f"{out}/top_tags_by_year").collect()]
    assert order == sorted(order)


def test_refreshed_analyses_read_stored_tables_only(spark):
    # Posts made up for the test: question 2 and answer 12 are removed, answer 11 scores less later.
    questions = spark.createDataFrame([(i, "u", DAY[0], 1, "sql") for i in ("1", "2")], schemas.CURATED_QUESTIONS)
    answers = spark.createDataFrame([(i, "v", DAY[1], q, 5, "sql") for i, q in (("11", "1"), ("12", "1"), ("21", "2"))],
                                    "id string, owner_id string, created_at timestamp, question_id string, score long, tag string")
    corpus = questions.select("id", F.lit("text").alias("body"), "tag")
    out = tempfile.mkdtemp(prefix="refresh-")
    refresh.start_tables(questions, answers.select(schemas.CURATED["answers"].names), corpus, out)
    changes = feed(spark, ("2", DAY[3], 0, None, True), ("12", DAY[3], 0, None, True), ("11", DAY[3], 3, None, False))
    for _ in range(2):
        row = refresh.refresh_results(spark, changes, out).collect()
        assert [(r.tag, r.total_questions, r.total_answers, r.avg_answer_score, r.avg_answer_hours) for r in row] == [
            ("sql", 1, 1, 3.0, 24.0)]
    assert publish_result(spark, f"{out}/curated", f"{out}/results", "answer_speed").first().avg_answer_hours == 24.0


def test_leaders_of_each_year_and_their_first_answers(spark):
    from forumlens.operators import engagement
    # Answers made up for the test: b answers first in both years, a answers more often in 2015.
    rows = [("1", "a", datetime.datetime(2015, 1, 2), "q1", 5, "sql"), ("2", "a", datetime.datetime(2015, 1, 3), "q2", 5, "sql"),
            ("3", "b", datetime.datetime(2015, 1, 1), "q1", 4, "sql"), ("4", "b", datetime.datetime(2016, 1, 1), "q3", 3, "sql"),
            ("5", "NA", datetime.datetime(2016, 1, 1), "q4", 9, "sql")]
    answers = spark.createDataFrame(rows, "id string, owner_id string, created_at timestamp, question_id string, score long, tag string")
    got = [tuple(r) for r in engagement.top_answerers_by_year(answers).orderBy("year", "rank").collect()]
    assert got == [("sql", 2015, 1, "a", 2), ("sql", 2015, 2, "b", 1), ("sql", 2016, 1, "b", 1)]
    first = answers.groupBy("question_id", "tag").agg(F.min("created_at").alias("answered_at"))
    assert [tuple(r) for r in engagement.first_answer_owner_share(answers, first, k=1).collect()] == [("sql", 4, 1, 0.25)]
