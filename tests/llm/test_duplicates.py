"""Duplicates against brute force, and what odd rows give."""

import random
import re

import pytest

from forumlens.llm import components, near_duplicates as near
from forumlens.llm.components import connected_components
from forumlens.llm.exact_duplicates import exact_duplicates
from forumlens.llm.near_duplicates import linked_pairs, near_duplicates
from pyspark.sql import functions as F


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(pairs, nodes):
    leader = {n: n for n in nodes}

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        leader[b] = a
    return {n: find(n) for n in nodes}


def edited_texts(seed=4):
    """Families of texts with a few words changed, some of them chained to each other."""
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((6, 30, 120)))]
        for _ in range(rng.choice((1, 3, 12))):
            words = [w if rng.random() > 0.015 else f"x{rng.randrange(5000)}" for w in words]
            texts.append(" ".join(words))
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [3, 512])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = edited_texts()
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(links, sets)
    assert len(set(want.values())) < len(want)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 4).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_work_on_a_family_of_near_copies_grows_with_its_size(spark, monkeypatch):
    compared = []
    links = near._links
    monkeypatch.setattr(near, "BLOCK", 10)
    monkeypatch.setattr(near, "_links", lambda docs, places, *a: compared.append(places.count()) or links(docs, places, *a))
    words = [f"w{i}" for i in range(300)]
    for n in (100, 400):
        docs = spark.createDataFrame([(i, " ".join(words[:i % 300] + [f"x{i}"] + words[i % 300 + 1:])) for i in range(n)],
                                     "doc_id long, text string")
        assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert sum(compared[2:]) <= 5 * sum(compared[:2])


def test_blocks_of_a_family_link_only_across(spark):
    text = " ".join(map(str, range(50)))
    assert linked_pairs([(0, 1, text), (0, 2, text), (1, 3, text)], 5, 80) == [(1, 3), (2, 3)]


def test_near_duplicates_of_odd_rows(odd, empty):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert got == {(1, 1, True), (6, 1, False), (None, None, False)} | {(i, i, True) for i in (2, 3, 4, 5, 7, 8)}
    assert near_duplicates(empty).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)}


def test_stars_are_not_rewritten(spark, monkeypatch):
    monkeypatch.setattr(components, "_to_smallest", None)
    links = [(1, 2), (3, 1), (2, 1), (5, 9), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 9: 5}


def test_exact_duplicates_of_odd_rows(odd, empty):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd, keep="largest").collect()}
    assert got == {(1, 6, 3, False), (6, 6, 3, True), (2, 3, 2, False), (3, 3, 2, True), (None, None, 1, True),
                   (4, 4, 1, True), (5, 5, 1, True), (7, 7, 1, True), (8, 8, 1, True)}
    assert exact_duplicates(empty).collect() == []


def test_texts_that_share_a_hash_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "x")], "doc_id long, text string")
    got = exact_duplicates(docs, hashed=lambda text: F.encode(F.length(text).cast("string"), "utf-8"))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got.collect()} == {(1, 1, 2), (3, 1, 2), (2, 2, 1), (4, 4, 1)}
    docs = spark.createDataFrame([(None, "ab"), (2, "cd"), (5, "xyz"), (5, "uvw")], "doc_id long, text string")
    got = exact_duplicates(docs, hashed=lambda text: F.encode(F.length(text).cast("string"), "utf-8"))
    assert [r.group_size for r in got.collect()] == [1] * 4
