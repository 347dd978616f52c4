"""Find credentials in text by reading its assignments.

Source code, configuration and prose around them name their secrets: a literal
matters because of what it is assigned to. The scan lexes a text into name-literal
pairs, follows names that are assigned to other names, and scores each literal by
how sensitive its target is and how random it looks; of a literal with several lines
the most random one counts. Three fixed shapes are always reported as well:
assignments to the commonest names, access-key ids and long hexadecimal runs.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from forumlens.llm.assignments import read_pairs
from forumlens.llm.batches import column_of, map_columns

KINDS = ("assign", "access", "hex", "literal")  # the first three are the fixed shapes
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Parts of names, and how strongly each says that the value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
             "credentials": 3, "private": 2, "access": 1, "auth": 2, "bearer": 2, "key": 1, "api": 1, "signature": 1, "salt": 1}
PLAIN = {"true", "false", "null", "none", "example", "changeme", "undefined", "string", "required", "optional"}
LEAST = 4.0  # name and literal together must score this much


class Secret(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int
    value_start: int
    value_end: int


def name_score(name: str) -> int:
    """How sensitive the parts of a name are, whether joined by case, dots, dashes or underscores."""
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return sum(SENSITIVE.get(part.lower(), 0) for part in parts)


def literal_score(value: str) -> float:
    """0 for words and placeholders, up to about 4 for long random strings."""
    if len(value) < 8 or " " in value or value.lower() in PLAIN or value.startswith(("$", "%", "<", "{")):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return entropy * min(1.0, len(value) / 16) if kinds > 1 else 0.0


def assigned_literals(text: str) -> list[Secret]:
    """Literals whose names, or the names they are passed on to, are sensitive enough."""
    pairs = list(read_pairs(text))
    latest: dict[str, int] = {}
    first: dict[str, int] = {}
    source: list[int | None] = []  # the pair that defines the constant on the right
    for i, pair in enumerate(pairs):
        source.append(latest.get(pair.value) if pair.bare else None)
        latest[pair.name] = i
        first.setdefault(pair.name, i)
    ends: dict[int, int] = {}
    reach: dict[int, int] = {}
    for i, pair in enumerate(pairs):
        path, at = [], i
        while at not in ends:
            ends[at] = at  # names that only refer to each other end where they meet
            path.append(at)
            following = source[at]
            if following is None and pairs[at].bare:  # a constant defined further on
                following = first.get(pairs[at].value)
            if following is None:
                break
            at = following
        end = ends[at]
        ends.update(dict.fromkeys(path, end))
        reach[end] = max(reach.get(end, 0), name_score(pair.name))
    found = {pairs[i][1:3] for i, score in reach.items() if score > 1
             and (random := max(map(literal_score, map(str.strip, pairs[i].value.splitlines())), default=0))
             and score + random >= LEAST}
    kept, reached = [], 0
    for start, end in sorted(found, key=lambda span: (span[0], -span[1])):
        if end > reached:  # else it is a part of the literal before
            kept.append(Secret(start, 3, end, start, end))
            reached = end
    return kept


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of a whole text in order; a literal inside a fixed shape is reported once."""
    if not text:
        return []
    found = [Secret(m.start(), 2, m.end(), *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [Secret(m.start(), 1, m.end(), *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if "=" in text or ":" in text or "</" in text:
        found += [Secret(m.start(), 0, m.end(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found.sort()
        starts, reach = [f.start for f in found], list(accumulate((f.end for f in found), max))
        covered = lambda s: (i := bisect_right(starts, s.start)) and reach[i - 1] >= s.end
        found += [s for s in assigned_literals(text) if not covered(s)]
    return sorted(found)


def redact(text: str, secrets: list[Secret], mark: str = "[secret]") -> str:
    """The text with the value of every secret replaced; overlapping values are replaced together."""
    parts, at = [], 0
    for start, end in sorted((s.value_start, s.value_end) for s in secrets):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id``, parallel arrays ``kinds``, ``starts``
    and ``ends``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Places count code
    points and ends are exclusive. Null and empty texts have no secrets. Rows are independent, so repeated rows and null ids come back
    as they are.
    """
    def build():
        def work(ids, texts):
            found = [find_secrets(t) for t in texts]
            return (ids, [[KINDS[s.kind] for s in f] for f in found], [[s.start for s in f] for f in found],
                    [[s.end for s in f] for f in found])
        return work

    return map_columns(docs.select("doc_id", "text"), build,
                       "doc_id long, kinds array<string>, starts array<int>, ends array<int>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the values of all secrets in ``text`` replaced; nothing else changes."""
    masked = column_of(lambda: lambda texts: [redact(t, find_secrets(t)) if t else t for t in texts], "string")
    return docs.withColumn("text", masked("text"))
