"""Topics of question bodies, learned without looking at tags, and their shares by year."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from forumlens.functions import utc_year
from forumlens.operators.terms import terms

TOPICS, SHOWN = 10, 10
VOCABULARY = 5_000
COMMON = 0.25  # share of documents beyond which a term is in too many to tell topics apart
PASSES = 30


def question_topics_by_year(documents: DataFrame, questions: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``(topic, year, n_questions, share, terms)``: how much of each year's questions is about each topic.

    ``documents`` has ``post_id`` and ``text``. The vocabulary keeps the ``VOCABULARY`` most frequent terms,
    without those in more than a quarter of all documents (unless all are). A document without any of them belongs to all
    topics alike. Questions without a time teach topics but have no year.
    """
    spark = documents.sparkSession
    docs = documents.select("post_id", terms("text").alias("terms")).where(F.size("terms") > 0).persist()
    try:
        if docs.isEmpty():
            return spark.createDataFrame([], "topic int, year int, n_questions long, share double, terms array<string>")
        n = docs.count()
        rarest = (docs.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
                  .agg(F.min("count")).first()[0])
        counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=VOCABULARY,
                                  maxDF=float(max(COMMON * n, rarest))).fit(docs)
        counted = counter.transform(docs)
        model = LDA(k=topics, maxIter=PASSES, optimizer="online", subsamplingRate=min(1.0, 20_000 / n), seed=11).fit(counted)
        weights = model.topicsMatrix().toArray()
        weights = weights / weights.sum(axis=0)
        # A term is strong in a topic if it is frequent there and more so than in others.
        strength = weights * np.log(weights / weights.mean(axis=1, keepdims=True))
        strongest = [(topic, [counter.vocabulary[i] for i in np.argsort(-strength[:, topic])[:SHOWN]])
                     for topic in range(topics)]
        shares = vector_to_array("topicDistribution")
        total = F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
        even = F.array_repeat(F.lit(1.0 / topics), topics)
        asked = (questions.where("id is not null and created_at is not null").groupBy(F.col("id").alias("post_id"))
                 .agg(F.min("created_at").alias("asked")))
        yearly = (model.transform(counted)
                  .select("post_id", F.when(total > 0, F.transform(shares, lambda s: s / total)).otherwise(even).alias("shares"))
                  .join(asked, "post_id").select(utc_year("asked").alias("year"), F.posexplode("shares").alias("topic", "share"))
                  .groupBy("topic", "year").agg(F.count("*").alias("n_questions"), F.avg("share").alias("share")))
        named = spark.createDataFrame(strongest, "topic int, terms array<string>")
        found = yearly.join(F.broadcast(named), "topic").select(
            (F.col("topic") + 1).alias("topic"), "year", "n_questions", "share", "terms")
        return found.checkpoint()
    finally:
        docs.unpersist()
