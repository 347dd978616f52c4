"""The six published results as jobs over raw tables.

Each function computes one result from the tables under ``root``, replaces its
table under ``out`` (a fresh folder by default), sorted the way its readers expect,
and returns the stored table. The plans behind them are in :mod:`forumlens.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens import jobs
from forumlens.plans.etl import store_result
from forumlens.session import work_dir


def _publish(spark: SparkSession, result: DataFrame, out: str | None, name: str) -> DataFrame:
    return store_result(spark, result, out or work_dir(spark, "results"), name)


def answer_speed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, jobs.answer_speed(spark, root), out, "answer_speed")


def engagement_by_tag(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, jobs.engagement_by_tag(spark, root), out, "engagement_by_tag")


def top_tags_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, jobs.top_tags_by_year(spark, root), out, "top_tags_by_year")


def monthly_tag_usage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, jobs.monthly_tag_usage(spark, root), out, "monthly_tag_usage")


def question_user_percentiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, jobs.question_user_percentiles(spark, root), out, "question_user_percentiles")


def answer_user_percentiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _publish(spark, jobs.answer_user_percentiles(spark, root), out, "answer_user_percentiles")
