"""A tag classifier that learns in rounds, each going on from the last one's weights.

In a round every task starts from the same weights, follows the gradients of its own
examples in small steps, and returns how far it went. The changes are summed over the
cluster, weighted by examples, and give the next round's weights. So a round reads the
examples once, and what reaches the driver is one row per feature, however many examples
there are. The order of examples and their spread over tasks don't change between runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

STEP_ROWS = 8  # examples whose gradients make one step
RATE = 4.0
CALM = 0.01  # keeps the steps of rare features small: their few gradients say little
EXAMPLES_PER_TASK = 50_000


@dataclass
class LinearTagger:
    """Features and, for each of them and the constant, one weight per label."""

    features: PipelineModel
    labels: list[str]
    weights: np.ndarray
    log: list[tuple] = field(default_factory=list)

    def predict(self, docs: DataFrame) -> DataFrame:
        """``(id, predicted)``: the sorted tags whose probability is above one half."""
        weights, labels = self.weights, self.labels
        order = sorted(range(len(labels)), key=labels.__getitem__)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in _slices(batch, 1024):
                    hits = inputs(part.column(1), len(weights)) @ weights > 0
                    tags = [[labels[i] for i in order if hit[i]] for hit in hits]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tags, pa.list_(pa.string()))],
                                                     names=["id", "predicted"])

        return self.features.transform(docs).select("id", "features").mapInArrow(run, "id string, predicted array<string>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Replace the model stored at ``path``."""
        self.features.write().overwrite().save(f"{path}/features")
        rows = [(i, tag, self.weights[:, i].tolist()) for i, tag in enumerate(self.labels)]
        (spark.createDataFrame(rows, "place int, tag string, weights array<double>")
         .coalesce(1).write.mode("overwrite").parquet(f"{path}/weights"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearTagger:
        rows = spark.read.parquet(f"{path}/weights").orderBy("place").collect()
        return LinearTagger(PipelineModel.load(f"{path}/features"), [r.tag for r in rows],
                            np.array([r.weights for r in rows]).T)


def store_examples(docs: DataFrame, features: PipelineModel, labels: list[str], path: str) -> DataFrame:
    """Store ``(split, truth, features)`` of every example in ``docs``, in an order that mixes them well."""
    truth = F.array(*[F.array_contains("tags", tag).cast("double") for tag in labels])
    tasks = max(1, -(-docs.count() // EXAMPLES_PER_TASK))
    (features.transform(docs).select(F.xxhash64("id").alias("place"), "id", "split", truth.alias("truth"), "features")
     .repartition(tasks, "place").sortWithinPartitions("place", "id").select("split", "truth", "features")
     .write.mode("overwrite").parquet(path))
    return docs.sparkSession.read.parquet(path)


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def inputs(vectors: pa.StructArray, width: int) -> np.ndarray:
    """Sparse and dense vectors as the rows of a matrix, whose last column is the constant one."""
    kind, _, indices, values = vectors.flatten()
    lengths = values.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    columns[(kind.to_numpy() == 0)[rows]] = indices.flatten().to_numpy()
    found = np.zeros((len(vectors), width))
    found[rows, columns] = values.flatten().to_numpy()
    found[:, -1] = 1
    return found


def _truth(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _learn(weights: np.ndarray, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, squares, n = weights.copy(), np.full(weights.shape, CALM), 0
        for batch in batches:
            for part in _slices(batch, STEP_ROWS):
                x, truth = inputs(part.column(1), len(weights)), _truth(part.column(0))
                gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ now, -30, 30))) - truth) / len(x)
                squares += gradient * gradient
                now -= rate * gradient / np.sqrt(squares)
                n += len(x)
        moved = np.flatnonzero((now != weights).any(axis=1))
        change = (now - weights)[moved] * n
        yield pa.RecordBatch.from_arrays([pa.array(moved, pa.int32()), *[pa.array(c) for c in change.T]],
                                         names=["feature", *[f"label{i}" for i in range(weights.shape[1])]])
    return run


def learn_round(examples: DataFrame, weights: np.ndarray, n_examples: int, rate: float = RATE) -> np.ndarray:
    """The weights after one more pass over ``examples``, which has ``truth`` and ``features``."""
    names = [f"label{i}" for i in range(weights.shape[1])]
    changes = (examples.select("truth", "features")
               .mapInArrow(_learn(weights, rate), "feature int," + ",".join(f"{name} double" for name in names))
               .groupBy("feature").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
    weights = weights.copy()
    weights[changes["feature"].to_numpy()] += np.stack([changes[name].to_numpy() for name in names], axis=1) / n_examples
    return weights


def evaluate(examples: DataFrame, weights: np.ndarray) -> dict[str, dict[str, float]]:
    """Per split: examples, mean log loss and accuracy over all pairs of example and label, and micro F1."""
    measures = ["n", "loss", "right", "tp", "wrong"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, 1024):
                truth, splits = _truth(part.column(1)), part.column(0)
                scores = inputs(part.column(2), len(weights)) @ weights
                hit = scores > 0
                loss = np.maximum(scores, 0) - scores * truth + np.log1p(np.exp(-np.abs(scores)))
                found = [np.ones(len(truth)), loss.sum(axis=1), (hit == truth).sum(axis=1).astype(float),
                         (hit * truth).sum(axis=1), (hit != truth).sum(axis=1).astype(float)]
                yield pa.RecordBatch.from_arrays([splits, *map(pa.array, found)], names=["split", *measures])

    rows = (examples.select("split", "truth", "features")
            .mapInArrow(run, "split string," + ",".join(f"{m} double" for m in measures))
            .groupBy("split").agg(*[F.sum(m).alias(m) for m in measures]).collect())
    pairs = lambda r: r.n * weights.shape[1]
    return {r.split: {"n": int(r.n), "loss": r.loss / pairs(r), "accuracy": r.right / pairs(r),
                      "micro_f1": 2 * r.tp / (2 * r.tp + r.wrong) if r.tp else 0.0} for r in rows}
