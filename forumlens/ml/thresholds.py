"""A decision threshold of its own for every tag.

With one threshold for all, a tag that few questions have is hardly ever predicted. Scores
of the validation split are counted in narrow bins, so the best threshold of a tag is read off
running totals of a small table, however many examples there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BINS = 1000


def _f1(hits: Column, predicted: Column, true: Column) -> Column:
    return F.coalesce(F.try_divide(2.0 * hits, (predicted + true).cast("double")), F.lit(0.0))


def choose_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """The threshold with the highest F1 per tag on the validation split, and what it gives on both.

    ``scored`` has ``split``, ``tags`` (truth) and ``probabilities`` (``tag`` and ``score``). Returns
    ``(tag, threshold, validation_f1, test_f1, validation_f1_at_half, test_f1_at_half)``, one row per
    tag of ``labels``. Of equally good thresholds the one nearest to one half counts, then the lower.
    """
    pairs = (scored.select("split", "tags", F.explode("probabilities").alias("p"))
             .select("split", F.col("p.tag").alias("tag"), F.array_contains("tags", F.col("p.tag")).alias("true"),
                     # Bin b holds the scores above b / BINS and up to the next border.
                     F.greatest(F.ceil(F.col("p.score") * BINS) - 1, F.lit(0)).cast("int").alias("bin")))
    counts = pairs.groupBy("tag", "bin").agg(*[
        F.count_if((F.col("split") == split) & what).alias(f"{split}_{name}")
        for split in ("validation", "test") for name, what in (("n", F.lit(True)), ("true", F.col("true")))])
    # A row for every bin, so that each border is a candidate.
    grid = labels.select("tag", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1))).alias("bin"))
    full = grid.join(counts, ["tag", "bin"], "left").fillna(0)
    whole = Window.partitionBy("tag")
    above = whole.orderBy(F.desc("bin"))
    f1 = {split: _f1(F.sum(f"{split}_true").over(above), F.sum(f"{split}_n").over(above), F.sum(f"{split}_true").over(whole))
          for split in ("validation", "test")}
    rated = full.select("tag", "bin", *[f1[split].alias(split) for split in f1])
    half = F.col("bin") == BINS // 2
    best = F.max_by(F.struct("bin", "validation", "test"),
                    F.struct("validation", -F.abs(F.col("bin") - BINS // 2), -F.col("bin")))
    at_half = [F.max(F.when(half, F.col(split))).alias(f"{split}_half") for split in f1]
    return rated.groupBy("tag").agg(best.alias("best"), *at_half).select(
        "tag", (F.col("best.bin") / BINS).alias("threshold"), F.col("best.validation").alias("validation_f1"),
        F.col("best.test").alias("test_f1"), F.col("validation_half").alias("validation_f1_at_half"),
        F.col("test_half").alias("test_f1_at_half"))
