"""Language identification by compression.

A compressor that has just read English packs English best. Each language gets
a dictionary of raw text; a text is compressed with every dictionary, and the
smallest result names its language. Where the runner-up comes close, the answer
is marked unreliable.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from itertools import chain

import zstandard
from pyspark.sql import DataFrame, functions as F

from forumlens.llm.batches import map_columns
from forumlens.llm.samples import labelled_sample

UNKNOWN = "und"
DICTIONARY = 1 << 15  # bytes of text per language
CHUNK = 2_000  # characters compressed at a time, so that the dictionary counts throughout a text
PASSAGE, GROUP = 80, 5  # characters of a passage in a dictionary, and of the letter groups that it is chosen by
MARGIN = 0.01  # a language must beat the runner-up by this share of the size


def learn_languages(docs: DataFrame, texts_per_language: int = 400) -> dict[str, bytes]:
    """Raw-content dictionaries from documents with a known ``lang``.

    Takes about ``texts_per_language`` of them for each language, reads them whole
    and keeps the passages that stand best for all of their text.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), texts_per_language)
    by_language: dict[str, list[str]] = {}
    for text, lang in sample:
        by_language.setdefault(lang, []).append(text.lower())
    return {lang: typical_passages(texts) for lang, texts in sorted(by_language.items())}


def typical_passages(texts: list[str], size: int = DICTIONARY) -> bytes:
    """Passages of the texts, ``size`` bytes at most, that hold their most frequent letter groups.

    The texts are cut into passages, and these into as many equal shares as there is
    room for. Each share gives the passage whose letter groups are the most frequent ones
    that no passage before it has.
    """
    groups = lambda passage: {passage[i:i + GROUP] for i in range(len(passage) - GROUP + 1)}
    passages = [text[i:i + PASSAGE] for text in texts for i in range(0, len(text), PASSAGE)]
    counts = Counter(chain.from_iterable(map(groups, passages)))
    room = max(1, size // PASSAGE)
    share, chosen = -(-len(passages) // room), []
    for i in range(0, len(passages), max(1, share)):
        best = max(passages[i:i + share], key=lambda passage: sum(map(counts.__getitem__, groups(passage))))
        for group in groups(best):
            counts[group] = 0
        chosen.append(best)
    return "".join(chosen).encode("utf-8", "replace")[-size:]


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for lang, data in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Languages differ in short letter groups, so matches of three bytes must count.
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, window_log=18, min_match=3, strategy=zstandard.STRATEGY_BTOPT, write_content_size=0)
        dictionary.precompute_compress(compression_params=settings)
        found.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)))
    return found


def compressed_sizes(text: str, dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[int, str]]:
    """Compressed size under each language, smallest first."""
    text = text.lower()
    chunks = [text[i:i + CHUNK].encode("utf-8", "replace") for i in range(0, len(text), CHUNK)]
    return sorted((sum(len(c.compress(chunk)) for chunk in chunks), lang) for lang, c in _compressors(dictionaries))


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, bool]:
    """Language, score from 0 to 1 and reliability of one text."""
    if not dictionaries or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    sizes = compressed_sizes(text, dictionaries)
    smallest = sizes[0][0]
    weights = [math.exp((smallest - size) / (MARGIN * smallest + 1)) for size, _ in sizes]
    reliable = len(sizes) == 1 or sizes[1][0] - smallest >= MARGIN * smallest
    return sizes[0][1], weights[0] / sum(weights), reliable


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score``, ``reliable``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null texts, texts
    without a letter and all texts when nothing was learned are ``und`` with score
    0. Ties go to the first language in alphabetical order. Rows are independent,
    so repeated rows and null ids come back as they are.
    """
    learned = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def build():
        return lambda ids, texts: (ids, *map(list, zip(*[identify(t, learned.value) for t in texts])))

    return map_columns(docs.select("doc_id", "text"), build,
                       "doc_id long, lang_pred string, score double, reliable boolean")
