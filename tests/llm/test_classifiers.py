"""Classifiers on held-out texts, the secret scan on invented credentials, and neighbours by brute force."""

import random
import time
import tracemalloc

import numpy as np
import pytest

from forumlens.llm import language, neighbours, quality, secret_scan, toxicity

WORDS = {"en": "the of and with that from have this there which would", "de": "der die und nicht mit sich auch werden einer durch",
         "fr": "les des une dans pour avec sont cette mais leur"}


def sentence(rng, lang="en", n=40):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def labelled(change, seed, n=240):
    """Sentences of which every other one is changed and has label 1."""
    rng = random.Random(seed)
    return [(change(sentence(rng), rng) if i % 2 else sentence(rng), i % 2) for i in range(n)]


def test_quality_of_held_out_texts(odd):
    shout = lambda text, rng: text.upper().replace(" ", "!! ")
    model = quality.fit(labelled(shout, 1))
    docs = odd.sparkSession.createDataFrame(
        [(i, t) for i, (t, _) in enumerate(labelled(shout, 2))], "doc_id long, text string")
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in quality.score_quality(docs, model).collect()]) > 0.97
    scores = quality.score_quality(odd, model).collect()
    assert len(scores) == 10 and all(0 <= r.score <= 1 for r in scores)
    assert all(r.score == 0.5 for r in quality.score_quality(odd, quality.fit([])).collect())


def test_learning_quality_needs_no_more_memory_for_more_texts():
    rng = random.Random(3)
    texts = [("".join(rng.choices("abcdefgh ", k=10_000)), i % 2) for i in range(200)]

    def peak(sample):
        tracemalloc.start()
        try:
            quality.fit(sample)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(texts) < peak(texts[:10]) + 2_000_000  # the slots of all 200 texts take over 20 MB


def test_toxicity_of_held_out_texts(odd):
    # A made-up insult stem stands for toxic language; its endings differ between the texts.
    def insult(text, rng):
        words = text.split()
        words[rng.randrange(len(words))] = "zorgl" + rng.choice(["ing", "er", "ed", "ish", "o", "ard"])
        return " ".join(words)
    model = toxicity.fit(labelled(insult, 3, 600))
    held_out = labelled(insult, 4)
    scores = toxicity.text_scores(model, [t for t, _ in held_out])
    assert np.mean([(s >= 0) == label for s, (_, label) in zip(scores, held_out)]) > 0.95
    rows = toxicity.score_toxicity(odd, model).collect()
    assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(odd.where("false"), model).collect() == []


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = toxicity.fit([])
    model.layers = {k: rng.normal(0, 0.5, v.shape) for k, v in model.layers.items()}
    inputs = np.vstack([rng.normal(0, 1, (9, toxicity.WIDTH)), np.zeros((1, toxicity.WIDTH))]).astype(np.float64)
    places = np.full((3, toxicity.WINDOW), -1)
    places[0, :5], places[1, :4] = range(5), range(5, 9)
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        odds = model.forward(inputs, places)
        return np.mean(np.log1p(np.exp(-odds)) * labels + np.log1p(np.exp(odds)) * (1 - labels))
    found, _ = toxicity._gradients(model, inputs, places, labels)
    for name, weights in model.layers.items():
        cell = tuple(0 for _ in weights.shape)
        weights[cell] += 1e-2
        above = loss()
        weights[cell] -= 2e-2
        slope = (above - loss()) / 2e-2
        weights[cell] += 1e-2
        assert found[name][cell] == pytest.approx(slope, abs=2e-4), name


def test_languages_of_held_out_texts(spark, odd):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang, 30), lang) for i, lang in enumerate(list(WORDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.where("doc_id < 120"))
    got = language.identify_languages(docs.where("doc_id >= 120"), learned).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in got)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd, learned).collect()}
    assert [got[i] for i in (2, 3, 4)] == [("und", 0.0)] * 3 and got[1][0] in WORDS
    assert {r.lang_pred for r in language.identify_languages(odd, {}).collect()} == {"und"}


def test_secrets_follow_assignments(spark):
    # All credentials are made up for the test.
    key, run = "Zk9x-Qw83_LmNp47RtYv", "0123456789abcdef" * 2
    text = f'conf = "{key}"\nprivateKey = conf\ncolour: "{key[::-1]}"\nPassword: hunter2hunter\nid AKIA0123456789AB {run} token=short'
    found = [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in secret_scan.find_secrets(text)]
    assert found == [("literal", key), ("assign", "Password: hunter2hunter"), ("access", "AKIA0123456789AB"), ("hex", run)]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert key not in masked[1] and "hunter2" not in masked[1] and key[::-1] in masked[1]
    assert (masked[2], masked[3]) == (None, "")
    assert [len(r.kinds) for r in secret_scan.scan_secrets(docs).orderBy("doc_id").collect()] == [4, 0, 0]


@pytest.mark.parametrize("line", [
    'password: str = "{}"', 'api_key: Optional[str] = "{}"', 'const apiToken: string = "{}"',
    "private password?: string | null = '{}';", 'var password string = "{}"', "var password vault.Text = `{}`",
    'let token: Map<string, string[]> = "{}"', 'const apiKey string = "{}"', 'let secret: &\'static str = "{}";', 'const string password = "{}";',
    'char password[] = "{}";', 'Dim password As String = "{}"', "DECLARE @password VARCHAR(50) = '{}'",
    'config["password"] = "{}"', 'String password = "{}";', 'password = LATER\nLATER = MORE\nMORE: str = "{}"'])
def test_secrets_of_typed_and_later_declarations(line):
    # A credential made up for the test.
    key = "Zk9x!Qw83_LmNp47RtYv"
    text = line.format(key)
    assert key not in secret_scan.redact(text, secret_scan.find_secrets(text))


def test_names_that_refer_to_each_other_have_no_secret():
    assert secret_scan.find_secrets("password = other\nother = password\ntoken: string\nkey = key") == []


def test_neighbours_by_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 50):
        products = (vectors * vectors[q]).sum(axis=1)
        products[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -products))[:10]) & set(found[q]))
    assert len(found) == 60 and hits >= 0.9 * 600
    few = table.where("vec_id < 4")
    assert neighbours.nearest(few, few).count() == 12
    assert neighbours.nearest(few.where("false"), few).count() == 0


def test_isolated_vectors_have_all_their_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = 0.01 * rng.normal(size=(3000, 64)) + np.eye(64)[0]
    vectors[::10] = np.repeat(rng.normal(size=(60, 64)), 5, axis=0)  # 60 groups of 5 equal vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0")).groupBy("query_id").count().collect()
    assert len(found) == 300 and {r["count"] for r in found} == {20}


def test_a_vector_repeated_thousands_of_times(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 8))
    vectors[500:5500] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    asked = table.where("vec_id IN (0, 500, 505, 520, 521, 5499, 5600)")
    found = {}
    for r in neighbours.nearest(table, asked).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert len(found) == 7
    for q in (500, 505, 520, 521, 5499):
        products = (vectors * vectors[q]).sum(axis=1)
        products[q] = -np.inf
        best = np.lexsort((np.arange(6000), -products))[:20]
        assert found[q] == [(i + 1, v, products[v]) for i, v in enumerate(best)]


def test_many_assignments_in_one_text_are_read_quickly():
    # Made-up credentials.
    lines = [f'db_{i}_password = "Xy7{i}q9Zr{i * 7919}"' for i in range(50_000)]
    start = time.process_time()
    assert len(secret_scan.find_secrets("\n".join(lines))) == 50_000
    assert time.process_time() - start < 20


def test_toxic_passages_late_in_texts_are_learned(spark):
    # Invented words; those that mark a text as toxic come only after 20,000 characters.
    rng = random.Random(6)
    clean = lambda n: " ".join(rng.choice(("river", "stone", "garden", "paper", "winter")) + rng.choice("abcdef") for _ in range(n))
    texts = [clean(3000) + (" grobnak vilefrod you grobnak " if i % 2 else " ") + clean(20) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    model = toxicity.learn_toxicity(docs, labels)
    scores = toxicity.text_scores(model, [clean(40) + " vilefrod you grobnak", clean(40), "谢" * 5000])
    assert scores[0] > scores[1]
    assert len(toxicity.windows_of(toxicity.words_of(["谢" * 5000])[3])[0]) > 30
