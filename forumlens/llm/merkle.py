"""Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each of them.

Rows of a part (such as a language) are leaves in the order of their ids. Every
eight nodes in a row become their parent, until one is left; the tops of all parts
become the leaves of one last tree, whose top is the root. Anyone who holds the root
can check a single row with that row's siblings alone.

The tree is built by pivots: conditional aggregates put the children of a parent
into eight columns. All columns joined give the parent's digest; all but a child's
own give the siblings for its proof. On the way back down, each level is joined to
the one above by parent, so a task never holds more than eight children of one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from forumlens.session import work_dir

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values that are marked with their lengths, so that no two rows give the same bytes."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def manifest(docs: DataFrame, part: str = "lang", order: str = "doc_id", fields: tuple[str, ...] = FIELDS,
             received: dict[str, str] | None = None) -> DataFrame:
    """Digests and proof of every row of ``docs``.

    ``part`` names the text column whose values get a tree each, ``order`` the column
    that orders the leaves, ``fields`` the columns that a leaf covers. Returns ``order``,
    ``leaf``, ``subroot`` (top of the part's tree), ``root`` and ``path``, the siblings
    left and right of the row's branch at every level from the leaf up.

    To check a copy of the rows, give in ``received`` the columns of ``docs`` that hold what
    arrived, by the field they stand for. Two more columns then tell the result: ``folded_root``,
    which the row as received leads to, and ``verified``, whether that is the root.

    Null values count in a leaf as such. Rows without a part have a tree of their own,
    which comes first; rows without an id come first in their tree. Rows that repeat an id
    are ordered by their leaves, and equal rows are leaves of their own. Other columns
    are ignored; an empty table gives no rows.
    """
    # Parts are named by a text that is never null and sorts as they do.
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    arrived = [(received or {}).get(field, field) for field in fields]
    row = [F.col(order).alias("id"), *([leaf_digest(*map(F.col, arrived)).alias("arrived")] if received else [])]
    leaves = _stored(docs.select(named.alias("tree"), F.col(order).alias("id"),
                                 leaf_digest(*map(F.col, fields)).alias("digest"), F.struct(*row).alias("row")), "digests")
    levels, subroots = _grow(_placed(leaves, ["id", "digest"]))
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                           F.struct(F.col("tree").alias("part")).alias("row"))
    upper, root = _grow(_placed(tops, ["id"]))
    start = root.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    parts = _descend(start, upper, "root").select(
        F.col("row.part").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("digest").alias("subroot"))
    proofs = _descend(parts, levels, "root", "subroot")
    found = [F.col("row.id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path"]
    if not received:
        return proofs.select(*found)
    return (proofs.select(*found, folded(F.col("row.arrived"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """A table in the shared folder: Spark knows its size, and lost executors don't make it anew."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each tree from 0 in the given order, and note how many the tree has.

    Nodes are sorted over all tasks, so a tree may be far larger than a task. A
    node's place is its place in the task plus the nodes of its tree in earlier tasks.
    """
    keys = ["tree", *order]
    rows = _stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("at", 33)
    runs = rows.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = _stored(runs.select("tree", "task", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                               F.sum("n").over(whole).alias("size")), "runs")
    return (rows.withColumn("task", task).join(runs, ["tree", "task"])
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Pivot nodes into their parents until every tree has one: all levels from the leaves up, and the tops.

    A tree that has only one node left hands it on unhashed while larger trees go on.
    """
    levels = []
    most = None
    while most is None or most > 1:
        slot = F.col("place") % FANOUT
        child = F.struct("digest", *(["row"] if "row" in nodes.columns else []))
        level = _stored(nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), "size")
                        .agg(*[F.max(F.when(slot == i, child)).alias(f"slot{i}") for i in range(FANOUT)]), "level")
        levels.append(level)
        digests = [F.col(f"slot{i}.digest") for i in range(FANOUT)]
        nodes = level.select(
            "tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"),
            F.when(F.col("size") == 1, digests[0]).otherwise(F.sha2(F.concat_ws("", *digests), 256)).alias("digest"))
        most = nodes.agg(F.max("size")).first()[0] or 0
    return levels, nodes


def _descend(tops: DataFrame, levels: list[DataFrame], *keep: str) -> DataFrame:
    """Hand the paths of ``tops`` down to the lowest level, each child adding its own siblings in front."""
    nodes = tops
    for level in reversed(levels):
        digests = [F.col(f"slot{i}.digest") for i in range(FANOUT)]
        children = [F.struct(
            F.lit(i).alias("slot"), F.col(f"slot{i}").alias("node"),
            F.struct(F.concat_ws("", *digests[:i]).alias("left"), F.concat_ws("", *digests[i + 1:]).alias("right")).alias("beside"))
            for i in range(FANOUT)]
        nodes = (level.join(nodes, ["tree", "place"])
                 .select("tree", "place", "size", "path", *keep, F.explode(F.array(*children)).alias("child"))
                 .where("child.node is not null")
                 .select("tree", (F.col("place") * FANOUT + F.col("child.slot")).alias("place"), *keep, "child.node.*",
                         F.when(F.col("size") == 1, F.col("path"))
                         .otherwise(F.concat(F.array("child.beside"), F.col("path"))).alias("path")))
    return nodes
