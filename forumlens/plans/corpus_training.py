"""Train a tag model from the stored corpus alone, round by round.

The cleaning job stores question texts with their tags. Training needs nothing else, so it can
run where the raw exports aren't, as often as wanted. Each round goes on from the last
one's weights, is measured on all splits, and adds a row to the log; the model is saved at the end.
"""

from __future__ import annotations

import logging
import time

import numpy as np
from pyspark.sql import SparkSession, functions as F

from forumlens.ml import rounds, tagging
from forumlens.sources.tables import read_table

ROUNDS = 5
LOG = ("round int, n_examples long, loss double, accuracy double, seconds double, "
       "validation_micro_f1 double, test_micro_f1 double")

log = logging.getLogger(__name__)


def train_from_corpus(spark: SparkSession, curated_root: str, out: str, n_rounds: int = ROUNDS) -> rounds.LinearTagger | None:
    """Fit a model on the ``corpus`` table under ``curated_root``; replaces ``out/model`` and ``out/log``.

    Without a training example there is no model, and the log is empty.
    """
    corpus = read_table(spark, curated_root, "corpus")
    labels = [r.tag for r in corpus.select("tag").distinct().orderBy("tag").collect()]
    tagging.examples(tagging.label_sets(corpus)).write.mode("overwrite").parquet(f"{out}/examples")
    docs = spark.read.parquet(f"{out}/examples")
    train = F.col("split") == "train"
    n_examples = docs.where(train).count()
    if not n_examples:
        spark.createDataFrame([], LOG).write.mode("overwrite").parquet(f"{out}/log")
        return None
    features = tagging.featurizer().fit(docs.where(train))
    examples = rounds.store_examples(docs, features, labels, f"{out}/features")
    model = rounds.LinearTagger(features, labels, np.zeros((tagging.NUM_FEATURES + 1, len(labels))))
    for number in range(1, n_rounds + 1):
        start = time.perf_counter()
        model.weights = rounds.learn_round(examples.where(train), model.weights, n_examples, rounds.RATE / number ** 0.5)
        quality = rounds.evaluate(examples, model.weights)
        held_out = [quality.get(split, {}).get("micro_f1", 0.0) for split in ("validation", "test")]
        row = (number, n_examples, quality["train"]["loss"], quality["train"]["accuracy"], time.perf_counter() - start, *held_out)
        log.info("round %d: %d examples, loss %.4f, accuracy %.4f, %.1f s, micro F1 %.4f (validation), %.4f (test)", *row)
        model.log.append(row)
    model.save(spark, f"{out}/model")
    spark.createDataFrame(model.log, LOG).coalesce(1).write.mode("overwrite").parquet(f"{out}/log")
    return model
