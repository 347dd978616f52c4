"""The manifest against a tree built in plain Python, and checks of rows that were changed."""

import hashlib

from pyspark.sql import functions as F

from forumlens.llm.merkle import folded, manifest, proof_digest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The top of a tree, and every leaf's siblings from the bottom up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, held in enumerate(below):
            run = range(i // 8 * 8, min(i // 8 * 8 + 8, len(nodes)))
            for k in held:
                proofs[k] += "".join(nodes[j] for j in run if j != i)
        below = [sum(below[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return (nodes or [None])[0], proofs


def expected(rows):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: tree([leaf(r) for r in parts[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted((str(row[0]), leaf(row), trees[name][0], root, sha(own + up))
                  for name, up in zip(names, above) for row, own in zip(parts[name], trees[name][1]))


def found(docs):
    rows = manifest(docs).withColumn("proof", proof_digest(F.col("path")))
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in rows.collect())


def test_manifest_matches_a_plain_tree(spark):
    # One part of several levels with a last run of one, one of exactly eight, a lone leaf and ten small ones.
    sizes = {"de": 65 * 8 + 1, "en": 8, None: 1, "": 2} | {f"x{i}": 1 for i in range(10)}
    rows, number = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            number += 7
            rows.append((number % 1000, "s", lang, number, f"text {number} é"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    assert found(docs.repartition(5)) == expected(rows)


def test_manifest_of_odd_rows(odd, empty):
    rows = [tuple(r) for r in odd.select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert found(odd) == expected(rows)
    assert manifest(empty).collect() == []


def test_only_changed_rows_fail(spark):
    docs = spark.createDataFrame([(i, "s", "en", 4, f"T{i}") for i in range(100)],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    copy = docs.withColumn("arrived_text", F.when(F.col("doc_id") == 42, "t42").otherwise(F.col("text")))
    checked = manifest(copy, received={"text": "arrived_text"})
    assert [r.doc_id for r in checked.where("not verified").collect()] == [42]
    assert checked.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
