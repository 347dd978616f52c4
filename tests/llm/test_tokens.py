"""Encoding against the tokenizers library, packing laws and chat round trips."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forumlens.llm import bpe, chat_format, packing

PIECES = list("aaabcde tTsS'’ıİßΣσςéñ中文🙂٣½²_-.,!?\x1c\x85 ​́") + [
    "<|endoftext|>", "'ll", "'RE", "aaaa", "ing", "\n\t", "1234", "<|EndOfText|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library(library):
    model, rng = bpe.vocabulary(bpe.read_definition(None)), random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(15)))
        assert np.frombuffer(model.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_odd_texts_round_trip(odd, empty, library):
    rows = bpe.decode(bpe.encode(odd)).collect()
    texts = defaultdict(list)
    for r in odd.collect():
        texts[r.doc_id].append(library.encode(r.text or "", add_special_tokens=False).ids)
    assert len(rows) == 10 and all(r.ids in texts[r.doc_id] for r in rows)
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in rows)
    assert bpe.encode(empty).collect() == []


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_plans_are_close_to_the_bound(n):
    lengths = np.clip(np.random.default_rng(n).lognormal(4, 1, n), 1, 500).astype(int)
    places = packing.plan(dict(zip(*(v.tolist() for v in np.unique(lengths, return_counts=True)))), 500)
    assert max(p[4] + p[2] // p[3] for p in places) <= -(-lengths.sum() // 500) + 1


def test_thousands_of_empty_texts_share_sequences():
    places = packing.plan({1: 5000}, 4096)
    assert sum(p[2] for p in places) == 5000 and max(p[4] + p[2] // p[3] for p in places) == 2


def test_few_awkward_lengths_reach_the_bound():
    histogram = {170: 27, 134: 25, 66: 30, 97: 3, 93: 16, 121: 22, 75: 8, 221: 27}
    places = packing.plan(histogram, 997)
    assert max(p[4] + p[2] // p[3] for p in places) == 21 == -(-sum(k * n for k, n in histogram.items()) // 997)


def fewest_sequences(lengths, capacity):
    """By trying every order: per set of pieces, the fewest sequences and the least use of the last one."""
    best = [(0, capacity)]
    for chosen in range(1, 1 << len(lengths)):
        before = [(*best[chosen ^ 1 << i], n) for i, n in enumerate(lengths) if chosen >> i & 1]
        best.append(min((k, used + n) if used + n <= capacity else (k + 1, n) for k, used, n in before))
    return best[-1][0]


def test_small_plans_take_the_fewest_sequences():
    rng = random.Random(4)
    for _ in range(150):
        lengths = [rng.randint(1, rng.choice([25, 35, 50])) for _ in range(rng.randint(1, 10))]
        places = packing.plan(Counter(lengths), 50)
        assert max(p[4] + p[2] // p[3] for p in places) == fewest_sequences(lengths, 50), lengths
        assert sum(p[2] for p in places) == len(lengths)


@pytest.mark.parametrize("histogram, fewest", [
    ({21: 3, 38: 9, 53: 1}, 5), ({22: 6, 33: 5, 51: 7, 49: 4, 38: 3}, 10), ({55: 2, 26: 5, 25: 6, 21: 4}, 5)])
def test_search_goes_back_to_fillings_it_has_taken(histogram, fewest):
    places = packing.plan(histogram, 100)
    assert fewest == -(-sum(length * n for length, n in histogram.items()) // 100)
    assert max(p[4] + p[2] // p[3] for p in places) == fewest


def test_search_skips_exchanged_fillings():
    histogram = {17: 4, 22: 6, 19: 8, 60: 8, 27: 4, 51: 5, 57: 2, 37: 6, 14: 9}
    places = packing.plan(histogram, 100, steps=2000)
    assert max(p[4] + p[2] // p[3] for p in places) == 17 == -(-sum(k * n for k, n in histogram.items()) // 100)


def test_packing_leaves_no_gap(odd, empty):
    rows = packing.pack(odd, capacity=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert sorted(r.start for r in rows if r.doc_id == 7) == list(range(0, 40_001, 64))
    assert {r.length for r in rows if r.doc_id in (2, 3, 4)} == {1}
    assert packing.pack(empty).collect() == []


def test_conversations_read_back(spark):
    # Turns made up for the test: they hold the template's own marks.
    nasty = r"a\\<|end|><|turn|>assistant<|text|> \<| <"
    turns = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (1, 1, "assistant", ""), (1, 2, "user", None),
             (2, 5, "assistant", " é🙂 \n"), (2, None, None, "first"), (None, 1, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.roles, r.texts, r.learned) for r in
           chat_format.read_back(chat_format.format_conversations(table)).collect()}
    assert got == {1: (["user", "assistant", "assistant", "user"], [nasty, "", nasty, ""], [nasty]),
                   2: (["", "assistant"], ["first", " é🙂 \n"], [" é🙂 \n"]), None: (["assistant"], ["x"], ["x"])}
    assert chat_format.format_conversations(table.where("false")).collect() == []


def test_text_without_spaces_is_not_remembered(spark):
    model = bpe.Vocabulary(bpe.read_definition(None))
    texts = ["".join(chr(0x4E00 + (i * 31 + j * 7) % 20_000) for j in range(400)) for i in range(50)]
    assert all(map(model.encode, texts))
    assert sum(map(len, model.known)) < 32 * len(texts)
