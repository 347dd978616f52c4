"""Training in rounds, thresholds, dense features, topics and post documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens import jobs
from forumlens.ml.rounds import LinearTagger
from forumlens.ml.thresholds import choose_thresholds
from forumlens.ml.topics import question_topics_by_year
from forumlens.operators import corpus
from forumlens.operators.quality import question_rules, rule_counts, split_checked
from forumlens.plans.corpus_training import LOG, train_from_corpus
from forumlens.sources.tables import write_curated

from support import data_dir, duck, rows, spark_rows

SUBJECTS = {"java": "class thread heap compiler object", "sql": "table join index query column",
            "css": "margin colour border layout font"}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A stored corpus of made-up questions on three subjects, some of them on two."""
    rng, texts = random.Random(1), []
    for i in range(900):
        tags = rng.sample(sorted(SUBJECTS), 1 + (i % 5 == 0))
        words = rng.choices(" ".join(SUBJECTS[t] for t in tags).split(), k=12) + rng.choices("the a how do i what of".split(), k=12)
        rng.shuffle(words)
        texts += [(str(i), " ".join(words), tag) for tag in tags]
    root = str(tmp_path_factory.mktemp("corpus"))
    write_curated({"corpus": spark.createDataFrame(texts, "id string, body string, tag string")}, root)
    return root


def test_rounds_go_on_from_each_other(spark, stored, tmp_path):
    model = train_from_corpus(spark, stored, str(tmp_path))
    log = spark.read.parquet(f"{tmp_path}/log").orderBy("round").collect()
    assert [r.round for r in log] == [1, 2, 3, 4, 5]
    losses = [r.loss for r in log]
    assert losses == sorted(losses, reverse=True) and all(r.seconds > 0 for r in log)
    assert log[-1].test_micro_f1 > 0.95 and log[-1].validation_micro_f1 > 0.95 and log[-1].accuracy > 0.95
    assert {r.n_examples for r in log} == {spark.read.parquet(f"{tmp_path}/examples").where("split = 'train'").count()}
    docs = spark.read.parquet(f"{tmp_path}/examples")
    before = {r.id: r.predicted for r in model.predict(docs).collect()}
    after = {r.id: r.predicted for r in LinearTagger.load(spark, f"{tmp_path}/model").predict(docs).collect()}
    assert before == after and len(before) == 900
    assert sum(before[r.id] == r.tags for r in docs.collect()) > 850


def test_an_empty_corpus_gives_an_empty_log(spark, tmp_path):
    write_curated({"corpus": spark.createDataFrame([], "id string, body string, tag string")}, str(tmp_path))
    train_from_corpus(spark, str(tmp_path), str(tmp_path / "out"))
    log = spark.read.parquet(str(tmp_path / "out/log"))
    assert log.count() == 0 and log.schema == spark.createDataFrame([], LOG).schema


def test_thresholds_are_the_best_on_validation(spark):
    rng = random.Random(5)
    examples = []
    for i in range(400):
        true = rng.random() < 0.3
        examples.append(("validation" if i % 2 else "test", ["a"] if true else [], [("a", rng.betavariate(2 + 2 * true, 6)), ("b", 0.2)]))
    scored = spark.createDataFrame(examples, "split string, tags array<string>, probabilities array<struct<tag:string,score:double>>")
    found = {r.tag: r for r in choose_thresholds(scored, spark.createDataFrame([("a",), ("b",), ("c",)], "tag string")).collect()}

    def f1(split, threshold):
        pairs = [(p[0][1] > threshold, bool(t)) for s, t, p in examples if s == split]
        hits = sum(a and b for a, b in pairs)
        return 2 * hits / max(1, sum(a + b for a, b in pairs))

    a = found["a"]
    assert a.validation_f1 == pytest.approx(max(f1("validation", i / 1000) for i in range(1000)))
    assert (a.validation_f1, a.test_f1) == pytest.approx((f1("validation", a.threshold), f1("test", a.threshold)))
    assert (a.validation_f1_at_half, a.test_f1_at_half) == pytest.approx((f1("validation", 0.5), f1("test", 0.5)))
    assert all(found[t].threshold == 0.5 and found[t].test_f1 == 0 for t in "bc")


def test_planted_topics_are_found(spark):
    rng = random.Random(2)
    kinds = [[f"{name}{i}" for i in range(30)] for name in ("fish", "car", "moon")]
    docs = [(str(i), " ".join(rng.choices(kinds[i % 3], k=15))) for i in range(300)] + [("x", "!!"), ("y", "rare")]
    asked = [(str(i), f"{2010 + i % 3}-05-01 00:00:00") for i in range(300)] + [("1", "2020-01-01 00:00:00"), ("y", None)]
    questions = spark.createDataFrame(asked, "id string, at string").select("id", F.to_timestamp("at").alias("created_at"))
    found = question_topics_by_year(spark.createDataFrame(docs, "post_id string, text string"), questions, topics=3).collect()
    main = {r.year: r for r in sorted(found, key=lambda r: r.share)}
    assert set(main) == {2010, 2011, 2012} and all(r.n_questions == 100 and r.share > 0.9 for r in main.values())
    for year, kind in zip((2010, 2011, 2012), kinds):
        assert len(main[year].terms) == 10 and set(main[year].terms) <= set(kind)
        assert sum(r.share for r in found if r.year == year) == pytest.approx(1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_post_documents_match_sql(spark, scale):
    found = jobs.corpus_from_posts(spark, data_dir(scale))
    assert found.select("doc_id").distinct().count() == found.count()
    assert spark_rows(found.drop("doc_id")) == rows(duck(data_dir(scale)).sql(corpus.POST_DOCUMENTS_SQL).fetchall())


def test_plain_text_of_markup(spark):
    bodies = {"<p>a &lt;b&gt; &amp;lt;</p>\n": "a <b> &lt;", "1 < 2 <3 <a": "1 < 2 <3 <a", "<!-- x > y -->": "y -->",
              " <br/>\t": "", "&amp;amp; &#39;q&quot;": "&amp; 'q\""}
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", corpus.plain_text("body").alias("text"))
    assert {r.body: r.text for r in found.collect()} == bodies


def test_every_offending_row_is_quarantined(spark):
    questions = spark.createDataFrame(
        [("1", "x"), ("1", "x"), ("1", "x"), ("2", "y"), (None, "z"), (None, "z")], "id string, title string").withColumn(
        "created_at", F.current_timestamp()).withColumn("closed_at", F.lit(None).cast("timestamp"))
    checked = split_checked(question_rules(questions))
    assert sorted((str(r.id), sorted(r.rules)) for r in checked.quarantine.collect()) == [
        ("1", ["repeated_row"]), ("1", ["repeated_row"]), ("None", ["null_id"]), ("None", ["null_id", "repeated_row"])]
    assert sorted(r.id for r in checked.clean.collect()) == ["1", "2"]
    assert {r.rule: r.n_rows for r in rule_counts("questions", checked.quarantine).collect()} == {"repeated_row": 3, "null_id": 2}
