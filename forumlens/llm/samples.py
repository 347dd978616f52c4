"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

SCALE = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> list[tuple[str, object]]:
    """About ``most`` (text, label) pairs of each label at most, in a stable order.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``, with few
    different labels. Which rows are taken depends on a hash of their ids alone;
    their texts are whole. Null labels are left out.
    """
    labels = labels.where("label is not null").select("doc_id", "label").distinct()
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return []
    share = reduce(lambda found, item: found.when(F.col("label") == item[0], min(1.0, most / item[1]) * SCALE),
                   counts.items(), F)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCALE)) < share)
    # Broadcast: about ``most`` ids of each label, however many there are in all.
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
             .select("doc_id", "text", "label"))
    return [(r.text, r.label) for r in sorted(found.collect(), key=lambda r: (str(r.doc_id), r.text))]
