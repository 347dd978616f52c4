"""Fill-in-the-middle examples: texts cut in three and put in another order.

A model that sees the end of a text before its middle learns to fill gaps. No text
is copied to do this. A document is a piece table: a list of descriptors (buffer, start,
end) over two buffers that never change, its text and the sentinels. Cutting splits
descriptors, an arrangement puts them in another order, and the inverse order restores
the text. Texts and digests are made by walking the descriptors.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from forumlens.llm.batches import map_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
# Parts in the order in which each form shows them, each after its sentinel. Parts: 0 prefix, 1 middle, 2 suffix.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKS = {0: PREFIX, 1: MIDDLE, 2: SUFFIX}
BLOCK = 1 << 20  # characters of a text that are looked at together


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of a buffer: 0 is the text, 1 the sentinels."""

    buffer: int
    start: int
    end: int


@dataclass(frozen=True)
class Settings:
    """How documents are chosen and cut: ``seed`` and percentages of texts that stay plain or show the suffix first."""

    seed: int = 1
    plain: int = 10
    suffix_first: int = 20


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """Split a piece table after ``at`` characters; at most one descriptor becomes two."""
    left, right = [], []
    for piece in pieces:
        inside = min(max(at, 0), piece.end - piece.start)
        if inside:
            left.append(piece._replace(end=piece.start + inside))
        if piece.start + inside < piece.end:
            right.append(piece._replace(start=piece.start + inside))
        at -= piece.end - piece.start
    return left, right


def arrange(text: str, form: str, first: int, second: int) -> list[Piece]:
    """The piece table of a text that is cut at two places and shown in a form."""
    prefix, rest = cut([Piece(0, 0, len(text))], first)
    middle, suffix = cut(rest, second - first)
    if form not in FORMS:
        return prefix + middle + suffix
    parts, table = (prefix, middle, suffix), []
    for part in FORMS[form]:
        start = SENTINELS.index(MARKS[part])
        table += [Piece(1, start, start + len(MARKS[part])), *parts[part]]
    return table


def restore(output: str, form: str) -> list[Piece]:
    """The piece table, over ``output`` itself, of the text that was arranged into it."""
    if form not in FORMS:
        return [Piece(0, 0, len(output))]
    parts, end = {}, len(output)
    for part in reversed(FORMS[form]):
        # Parts hold no sentinel, so the last one found is always the one in front of the part.
        start = output.rindex(MARKS[part], 0, end)
        parts[part] = Piece(0, start + len(MARKS[part]), end)
        end = start
    return [parts[part] for part in sorted(parts)]


def walk(pieces: list[Piece], text: str):
    """The characters behind a piece table, in blocks of bounded size."""
    buffers = text, SENTINELS
    for buffer, start, end in pieces:
        for i in range(start, end, BLOCK):
            yield buffers[buffer][i:min(end, i + BLOCK)]


def digest(pieces: list[Piece], text: str) -> str:
    found = hashlib.sha256()
    for characters in walk(pieces, text):
        found.update(characters.encode("utf-8", "surrogatepass"))
    return found.hexdigest()


class Units:
    """Where the units of a text start: runs of the letters A-Z in either case, and all other characters alone."""

    def __init__(self, text: str):
        self.text = text
        self.up_to = list(accumulate(len(self._starts(i)) for i in range(0, len(text), BLOCK)))

    def _starts(self, i: int) -> np.ndarray:
        before = self.text[i - 1:i] if i else " "
        codes = np.frombuffer((before + self.text[i:i + BLOCK]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = ((codes | 32) >= 97) & ((codes | 32) <= 122) & (codes < 128)
        return np.flatnonzero(~(letter[1:] & letter[:-1])) + i

    def __len__(self) -> int:
        return self.up_to[-1] if self.up_to else 0

    def start(self, unit: int) -> int:
        """Where a unit starts, counted from 0; the end of the text after the last one."""
        if unit >= len(self):
            return len(self.text)
        block = bisect_left(self.up_to, unit + 1)
        return int(self._starts(block * BLOCK)[unit - (self.up_to[block - 1] if block else 0)])


def plan(doc_id, text: str, settings: Settings) -> tuple[int, str, int, int]:
    """Units of a text, its form, and the characters before which its middle starts and ends."""
    units = Units(text)
    name = f"{settings.seed}:{'' if doc_id is None else doc_id}"
    drawn = hashlib.sha256(name.encode()).hexdigest()
    a, b, chance, turn = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or any(mark in text for mark in MARKS.values()) or chance % 100 >= 100 - settings.plain:
        return len(units), "plain", 0, 0
    return len(units), "spm" if turn % 100 < settings.suffix_first else "psm", units.start(first), units.start(second)


def fill_in_middle(docs: DataFrame, settings: Settings = Settings(), digests: bool = False) -> DataFrame:
    """Turn every document into a training example with its middle last.

    Reads ``doc_id`` and ``text``; other columns are ignored. Cuts fall between units and
    depend on the id alone, so a rerun cuts alike. Returns one row per row of ``docs``: ``doc_id``,
    ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (null for plain texts) and ``output``.
    With ``digests``, SHA-256 digests take the place of ``output``: ``output_sha256`` and
    ``restored_sha256``, that of the text rebuilt from the output.

    Texts that are empty, null or hold a sentinel stay plain, as does a share of all others.
    Rows that repeat an id are cut at the same shares of their texts; a null id counts as an empty name.
    """
    last = "output_sha256 string,restored_sha256 string" if digests else "output string"

    def build():
        def run(ids, names, texts):
            rows = []
            for doc_id, name, text in zip(ids, names, texts):
                text = text or ""
                n, form, first, second = plan(name, text, settings)
                pieces = arrange(text, form, first, second)
                output = "".join(walk(pieces, text))
                shown = (digest(pieces, text), digest(restore(output, form), output)) if digests else (output,)
                cuts = (None, None) if form == "plain" else (first, second - first)
                rows.append((doc_id, n, form, *cuts, *shown))
            return list(zip(*rows))
        return run

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("doc_id").cast("string").alias("name"), "text")
    return map_columns(ids, build, f"doc_id long,n long,form string,prefix_chars long,middle_chars long,{last}")


@F.pandas_udf(StringType())
def restored_text(output: pd.Series, form: pd.Series) -> pd.Series:
    """The text that an example was made from."""
    return pd.Series(["".join(walk(restore(o, f), o)) for o, f in zip(output, form)], dtype=object)
