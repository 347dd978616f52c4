"""Batch-by-batch curation equals curating everything at once.

The rows are made up for the test. Batch two makes a tag enter the top set
and pushes another out, and brings an answer whose question only arrives
with batch three.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forumlens import schemas
from forumlens.operators import curation
from forumlens.plans import incremental, maintenance
from forumlens.plans.incremental import apply_batch
from forumlens.sources import buckets

from support import spark_rows

T = "2015-01-0{}T0{}:00:00Z"


def batches(spark):
    def q(rows):
        return spark.createDataFrame(
            [(i, o, _t(spark, d, h), None, s, "title", "body") for i, o, d, h, s in rows],
            schemas.QUESTIONS)

    def a(rows):
        return spark.createDataFrame(
            [(i, o, _t(spark, d, h), p, s, "body") for i, o, d, h, p, s in rows], schemas.ANSWERS)

    def t(rows):
        return spark.createDataFrame(rows, schemas.TAGS)

    one = {"questions": q([("1", "u1", 1, 1, 5), ("2", "u2", 1, 2, 1)]),
           "answers": a([("10", "u3", 1, 3, "1", 4), ("11", "u3", 1, 1, "2", 4)]),
           "tags": t([("1", "x"), ("2", "y"), ("2", "x")])}
    two = {"questions": q([("4", "u1", 2, 1, 2)]),
           "answers": a([("12", "u4", 3, 5, "3", 9), ("13", "u4", 2, 3, "1", 3)]),
           "tags": t([("3", "z"), ("4", "z"), ("4", "z"), ("1", "z")])}
    three = {"questions": q([("3", "u2", 3, 1, 7), ("3", "u2", 3, 1, 7)]),
             "answers": a([("14", "NA", 3, 2, "3", 1)]),
             "tags": t([("3", "w"), ("3", "w"), ("3", "w"), ("3", "w"), ("3", "w")])}
    return [one, two, three]


def _t(spark, day, hour):
    import datetime
    return datetime.datetime(2015, 1, day, hour, tzinfo=datetime.timezone.utc)


def union(parts, name):
    out = parts[0][name]
    for p in parts[1:]:
        out = out.unionByName(p[name])
    return out


def test_batches_equal_one_run(spark):
    parts = batches(spark)
    store = tempfile.mkdtemp(prefix="incremental-")
    for n in range(1, 4):
        got = apply_batch(spark, parts[n - 1], store, str(n), n=2)
        seen = parts[:n]
        want = curation.curate(union(seen, "questions"), union(seen, "answers"), union(seen, "tags"), n=2)
        assert spark_rows(got) == spark_rows(want.answers)
    again = apply_batch(spark, parts[2], store, "3", n=2)
    assert spark_rows(again) == spark_rows(want.answers)


def test_rows_without_keys_repeats_and_empty_batches(spark):
    # Rows made up for the test: ids, times and tags are missing or come twice; the last batch is empty.
    one, two, _ = batches(spark)
    odd = {"questions": [(None, "u1", None, None, 1, None, None), ("1", None, None, None, None, None, None)],
           "answers": [(None, None, _t(spark, 4, 1), "1", None, None), ("15", "u1", _t(spark, 4, 1), None, 1, None)],
           "tags": [(None, "x"), ("1", None), ("1", ""), ("5", "x"), ("1", "x")]}
    two = {name: two[name].unionByName(spark.createDataFrame(rows * 2, schemas.RAW[name])) for name, rows in odd.items()}
    parts, store = [one, two, {name: df.where("false") for name, df in one.items()}], tempfile.mkdtemp(prefix="incremental-")
    for n in range(1, 4):
        apply_batch(spark, parts[n - 1], store, str(n), n=2)
        want = curation.curate(*(union(parts[:n], name) for name in ("questions", "answers", "tags")), n=2)
        for name in ("questions", "answers", "corpus"):
            rows = getattr(want, name).where(f"{incremental.QUESTION_ID[name]} is not null")
            assert spark_rows(incremental.stored_curated(spark, store, name)) == spark_rows(rows)


def test_tags_are_read_once_a_batch(spark, monkeypatch):
    one, two, _ = batches(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    one["tags"] = spark.createDataFrame(one["tags"].rdd.map(counted), schemas.TAGS)
    store, curated, curate = tempfile.mkdtemp(prefix="incremental-"), [], incremental._curate_ids
    monkeypatch.setattr(incremental, "_curate_ids", lambda *args: curated.append(curate(*args)) or curated[-1])
    apply_batch(spark, one, store, "1", n=2)
    apply_batch(spark, two, store, "2", n=2)
    assert read.value == 3
    assert len(curated) == 2
    assert not [f for tables in curated for df in tables.values() for f in df.inputFiles() if "/raw/tags/" in f]


def test_interrupted_write_is_rebuilt(spark):
    parts = batches(spark)
    store = tempfile.mkdtemp(prefix="incremental-")
    apply_batch(spark, parts[0], store, "1", n=2)
    os.remove(os.path.join(store, "curated", "answers", "_SUCCESS"))
    got = apply_batch(spark, parts[1], store, "2", n=2)
    want = curation.curate(union(parts[:2], "questions"), union(parts[:2], "answers"),
                           union(parts[:2], "tags"), n=2)
    assert spark_rows(got) == spark_rows(want.answers)


def test_untouched_buckets_keep_their_files(spark):
    folder = tempfile.mkdtemp(prefix="buckets-")
    # Questions made up for the test, enough for every bucket; then one is removed and one scores more.
    posts = spark.range(2000).selectExpr("string(id) as id", "'u' as owner_id", "timestamp'2015-01-01' as created_at",
                                         "id as score", "'sql' as tag")
    table = maintenance.store_curated_questions(posts, folder)
    files = lambda: {f"{d}/{f}" for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    feed = spark.createDataFrame([("7", _t(spark, 2, 1), None, None, True), ("8", _t(spark, 2, 1), 99, None, False)],
                                 schemas.POST_UPDATES)
    merged = {r.id: r.score for r in maintenance.merge_feed_into_curated(spark, feed, folder).collect()}
    assert merged == {str(i): 99 if i == 8 else i for i in range(2000) if i != 7}
    changed = {os.path.basename(os.path.dirname(f)) for f in before ^ files()}
    assert changed == {f"bucket={n}" for n in buckets.touched_buckets(feed, "post_id")}


def test_emptied_buckets_and_writes_cut_short(spark):
    folder = tempfile.mkdtemp(prefix="buckets-") + "/t"
    rows = spark.createDataFrame([("1", "x"), ("2", "y"), (None, "z")], "id string, tag string")
    read = lambda: {tuple(r) for r in buckets.read_buckets(spark, folder, rows.schema, "id").collect()}
    assert not buckets.is_whole(spark, folder)
    buckets.write_buckets(rows.where("false"), folder, "id")
    assert read() == set() and buckets.is_whole(spark, folder)
    buckets.write_buckets(rows, folder, "id")
    assert read() == {("1", "x"), ("2", "y")}
    buckets.replace_buckets(rows.where("false"), folder, "id", buckets.touched_buckets(rows.where("tag = 'x'"), "id"))
    assert read() == {("2", "y")}
    failing = rows.withColumn("tag", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        buckets.replace_buckets(failing, folder, "id", buckets.touched_buckets(rows, "id"))
    assert not buckets.is_whole(spark, folder)
