"""The forum's raw tables under one root folder, with the curated plans built on them.

``Forum(spark, root)`` scans ``<root>/questions.parquet`` and its siblings
lazily and builds each curated plan once per object, so a report that needs
curated questions and answers shares one top-tag ranking and one set of
scans. Nothing is cached or collected here: every attribute is a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import curation, response
from forumlens.sources.tables import read_forum_table


class Forum:
    def __init__(self, spark: SparkSession, root: str, top_n: int = curation.TOP_N):
        self.spark = spark
        self.root = root
        self.top_n = top_n

    @cached_property
    def questions(self) -> DataFrame:
        return read_forum_table(self.spark, self.root, "questions")

    @cached_property
    def answers(self) -> DataFrame:
        return read_forum_table(self.spark, self.root, "answers")

    @cached_property
    def tags(self) -> DataFrame:
        return read_forum_table(self.spark, self.root, "tags")

    @cached_property
    def post_updates(self) -> DataFrame:
        return read_forum_table(self.spark, self.root, "post_updates")

    @cached_property
    def trend_coefficients(self) -> DataFrame:
        return read_forum_table(self.spark, self.root, "trend_coefficients")

    @cached_property
    def top(self) -> DataFrame:
        return curation.top_tags(self.tags, self.top_n)

    @cached_property
    def tag_rows(self) -> DataFrame:
        return curation.top_tag_rows(self.tags, self.top)

    @cached_property
    def curated_questions(self) -> DataFrame:
        return curation.curated_questions(self.questions, self.tag_rows)

    @cached_property
    def curated_answers(self) -> DataFrame:
        return curation.curated_answers(self.answers, self.questions, self.tag_rows)

    @cached_property
    def corpus(self) -> DataFrame:
        return curation.tagged_corpus(self.questions, self.tag_rows)

    @cached_property
    def first_answers(self) -> DataFrame:
        return response.first_answers(self.questions, self.answers, self.tag_rows)
