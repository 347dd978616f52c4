"""Document quality from learned subword embeddings.

Every word, pair of neighbouring words and short run of characters has a small
learned vector, found by hashing. A document is the average of its vectors, and
a softmax over that average gives the class. The vectors and the output layer
are trained together by stochastic gradient descent in numpy. A word that
repeats the one before it counts as one common pair, whatever the word.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from forumlens.llm.batches import column_of
from forumlens.llm.samples import labelled_sample
from forumlens.llm.shingles import mix, word_hashes

SLOTS = 1 << 18
WIDTH = 8
GRAMS = (3, 5)  # bytes in a character n-gram
SAMPLE = 2_500  # documents of each class, about, that a model is fitted on
EPOCHS = 5
RATE = 0.2


def features(text: str | None) -> np.ndarray:
    """Slots of all words, word pairs and character n-grams of a text, with repeats."""
    data = (text or "").encode("utf-8", "replace")
    _, words = word_hashes(data)
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(3) + words[:-1])
    found = [words, mix(pairs + np.uint64(7))]
    codes = np.frombuffer(data, np.uint8).astype(np.uint64)
    for n in GRAMS:
        rolled = np.zeros(max(0, len(codes) - n + 1), np.uint64)
        for i in range(n):
            rolled = rolled << np.uint64(8) | codes[i:i + len(rolled)]
        found.append((rolled + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(found) >> np.uint64(46)).astype(np.int32)


@dataclass
class QualityModel:
    """Vectors per slot, output weights and biases of the two classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def evidence(self) -> np.ndarray:
        """What each slot adds to the margin of class 1; averaging these equals averaging vectors first."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)


def fit(sample: list[tuple[str, int]], seed: int = 1) -> QualityModel:
    """Train on (text, class 0 or 1) pairs; without any, every score is one half."""
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.1, (SLOTS, WIDTH)).astype(np.float32),
                         rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32))
    if not sample:
        model.weights[:] = 0
        return model
    # A text has more slots than characters, so they wait in a file, and memory holds those of one text.
    with tempfile.TemporaryFile() as kept:
        docs = []
        for text, label in sample:
            slots, uses = np.unique(features(text), return_counts=True)
            docs.append((kept.tell(), len(slots), int(label)))
            kept.write(slots.tobytes() + (uses / max(1, uses.sum())).astype(np.float32).tobytes())
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in rng.permutation(len(docs)):
                start, n, label = docs[i]
                kept.seek(start)
                data = kept.read(8 * n)
                slots, share = np.frombuffer(data, np.int32, n), np.frombuffer(data, np.float32, n, 4 * n)
                mean = share @ model.vectors[slots]
                scores = mean @ model.weights + model.bias
                error = np.exp(scores - scores.max())
                error /= error.sum()
                error[label] -= 1
                towards = model.weights @ error
                model.weights -= rate * np.outer(mean, error)
                model.bias -= 0.1 * rate * error
                # Shares are small, so vectors take longer steps than the output layer.
                model.vectors[slots] -= (rate * 40) * np.outer(share, towards)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> QualityModel:
    """Fit on a bounded sample of ``docs`` whose ``quality`` in ``labels`` is 0 or 1."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label in (0, 1)")
    return fit(labelled_sample(docs, known, per_class))


def quality_score(spark: SparkSession, model: QualityModel) -> Callable:
    """Column function that gives the probability that a text is of class 1."""
    learned = spark.sparkContext.broadcast((model.evidence(), float(model.bias[1] - model.bias[0])))

    def build():
        evidence, bias = learned.value

        def work(texts):
            found = [features(t) for t in texts]
            margins = np.array([evidence[f].mean(dtype=np.float64) if len(f) else 0.0 for f in found]) + bias
            return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
        return work

    return column_of(build, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that each whole text is of class 1: ``doc_id``, ``score``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    get the score that the biases alone give. Rows are independent, so repeated
    rows and null ids come back as they are.
    """
    return docs.select("doc_id", quality_score(docs.sparkSession, model)("text").alias("score"))
