"""Conflicting ids in the raw exports: found exactly, and without comparing whole rows twice."""

import re

import pytest

from forumlens import jobs, schemas
from forumlens.operators import quality

from support import data_dir


@pytest.fixture
def posts(spark, tmp_path):
    # Posts made up for the test. Id 1 has two versions, one of them twice; id 2 comes twice unchanged; two posts have no id.
    named = [("1", "a"), ("1", "a"), ("1", None), ("2", "b"), ("2", "b"), ("3", None), (None, "c"), (None, "d")]
    tables = {"questions": [(i, "u", None, None, 1, "title", body) for i, body in named],
              "answers": [(i, "u", None, "3", 1, body) for i, body in named]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rules(spark, folder, name):
    questions, table = (spark.read.schema(schemas.RAW[t]).parquet(f"{folder}/{t}.parquet") for t in ("questions", name))
    return quality.question_rules(table) if name == "questions" else quality.answer_rules(table, questions)


@pytest.mark.parametrize("name", ["questions", "answers"])
def test_conflicting_ids(spark, posts, name):
    checked = rules(spark, posts, name)
    found = {(r.id, r.body, r._copies) for r in checked.where("array_contains(_rules, 'conflicting_id')").collect()}
    assert found == {("1", "a", 2), ("1", None, 1)}
    assert checked.count() == 6


@pytest.mark.parametrize("name", ["questions", "answers"])
def test_whole_rows_are_read_once(spark, posts, name):
    assert len(re.findall(r"FileScan parquet \[[^]]*\bbody#", plan(rules(spark, posts, name)))) == 1


def test_few_repeated_ids_are_joined_without_a_shuffle(spark, tmp_path, monkeypatch):
    plans, question_rules = [], quality.question_rules

    def seen(*args):
        plans.append(plan(checked := question_rules(*args)))
        return checked

    monkeypatch.setattr(quality, "question_rules", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the questions, more than their repeated ids
    try:
        jobs.raw_post_validation(spark, data_dir("sf0.01"), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
