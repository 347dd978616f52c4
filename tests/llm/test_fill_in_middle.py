"""Fill-in-the-middle examples against slices of the text, and back again."""

import hashlib
import re

from hypothesis import given, strategies as st

from forumlens.llm import fill_in_middle as fim


def example(doc_id, text, plain=10, suffix_first=20):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return len(units), "plain", None, None, text
    p, m, s = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_match_slices_and_restore(spark, odd, empty):
    # Texts made up for the test; some hold sentinels or parts of them.
    texts = ["ab cd, ef", "<P", "<P>", "a<M>b", "<", "S> <S", "中文 é🙂z", "word", "1 2 3"] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    want = sorted((str(r.doc_id), *example(r.doc_id, r.text)) for r in docs.collect())
    made = fim.fill_in_middle(docs)
    assert {r.form for r in made.collect()} == {"plain", "psm", "spm"}
    assert sorted(((str(r[0]), *r[1:]) for r in made.collect()), key=str) == sorted(want, key=str)
    back = made.select("doc_id", fim.restored_text("output", "form").alias("text"))
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.fillna("", ["text"]).collect()))
    digests = fim.fill_in_middle(docs, digests=True).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((str(r.doc_id), r.output_sha256) for r in digests) == sorted((w[0], sha(w[-1])) for w in want)
    assert sorted(r.restored_sha256 for r in digests) == sorted(sha(r.text or "") for r in docs.collect())
    assert fim.fill_in_middle(empty).collect() == []


@given(st.text(alphabet="<PSM>ab é"), st.data())
def test_cut_pieces_restore_the_text(text, data):
    first, second = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    for form in fim.FORMS:
        if not re.search("<[PSM]>", text):
            output = "".join(fim.walk(fim.arrange(text, form, first, second), text))
            assert "".join(fim.walk(fim.restore(output, form), output)) == text


def test_units_across_blocks(monkeypatch):
    monkeypatch.setattr(fim, "BLOCK", 3)
    text = "abcdefg h1ij  klm🙂n"
    units, found = re.findall("[A-Za-z]+|[^A-Za-z]", text), fim.Units(text)
    assert len(found) == len(units)
    assert [found.start(i) for i in range(len(units) + 1)] == [len("".join(units[:i])) for i in range(len(units) + 1)]
