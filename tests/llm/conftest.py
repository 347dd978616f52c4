"""Rows that every operator must take: odd texts, nulls, repeated rows and clashing column names."""

import pytest

# Texts made up for the tests.
ODD = [(1, "the cat sat on the mat and looked at the dog"), (2, ""), (3, None), (4, " \t\n"), (5, "word"),
       (6, "the cat sat on the mat and looked at the dog"), (6, "the cat sat on the mat and looked at the dog"),
       (None, "nobody knows the number of this one"), (7, "long " * 40_000), (8, "ÉÀ   中文 🙂 \x1c <|endoftext|>")]


@pytest.fixture(scope="session")
def odd(spark):
    rows = [(i, t, None if t is None else "en", "s", 0, "x", 1, True, 0.5) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "hash string, node long, kept boolean, score double")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
