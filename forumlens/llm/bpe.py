"""Exact byte-pair encoding by dynamic programming over prefixes.

Greedy merging has a useful property: every prefix of a word has exactly one
possible last token, the one that is compatible with the last token of what
comes before it. So a word is encoded from left to right: an automaton lists
the vocabulary tokens that end at each position, a pair test picks the one that
greedy merging would leave there, and back-pointers from the end give the ids.

Two neighbouring tokens are compatible if no merge could ever cross their
border. While merges run in rank order, only the right edge of the left token
and the left edge of the right one touch the border; each edge piece lives from
the merge that made it to the merge that swallows it. A crossing merge is
possible only while both of its pieces are alive.

Text is normalised (NFC, lower case, white space dropped) and cut into words by
the rules of the vocabulary file; words repeat a lot, so each task keeps the
ids of the words it has met.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, functions as F

from forumlens.llm.batches import map_columns

WORDS_KEPT = 300_000  # words remembered by one Python worker, about 150 bytes each
LONGEST_KEPT = 32  # characters of a word that is remembered; longer ones, as in text without spaces, are rarely met again
END = "￿"  # stands for the end-of-word suffix, one character wide


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Vocabulary:
    """A word-level BPE vocabulary file, ready to encode and decode."""

    def __init__(self, definition: str, words_kept: int = WORDS_KEPT):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.tokens = {i: t for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = str.maketrans({chr(b): c for b, c in byte_symbols().items()})
        self._index(ids, model["merges"])
        self.words_kept = words_kept
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def _index(self, ids: dict[str, int], merges: list) -> None:
        self.ranks, made = {}, {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = ids[left], ids[right]
            self.ranks[a << 32 | b] = rank
            made.setdefault(ids[left + right], (a, b, rank))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            shown = token[:-len(self.suffix)] + END if token.endswith(self.suffix) else token
            # A token longer than one symbol that no merge makes can never appear.
            if i in made or len(shown.rstrip(END)) == 1:
                self.automaton.add_word(shown, (len(shown), i))
        self.automaton.make_automaton()
        self.made = made
        self.left_edges = {i: self.edge(i, 0) for i in ids.values()}
        self.right_edges = {i: self.edge(i, 1) for i in ids.values()}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Pieces that touch the token's left (0) or right (1) border, each with the rank that ends it."""
        pieces, piece, until = [], token, float("inf")
        while piece is not None:
            pieces.append((piece, until))
            left_right_rank = self.made.get(piece)
            piece, until = (left_right_rank[side], left_right_rank[2]) if left_right_rank else (None, 0)
        return pieces

    def compatible(self, left: int, right: int) -> bool:
        """Whether greedy merging leaves these two neighbours apart."""
        for a, a_ends in self.right_edges[left]:
            for b, b_ends in self.left_edges[right]:
                rank = self.ranks.get(a << 32 | b)
                # Equal merges run from left to right: one inside the left token comes first.
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word given in byte symbols."""
        size = len(word) + 1
        last, begins = [None] * size + [None], [0] * (size + 1)
        pairs = self.pairs
        for end, (length, token) in self.automaton.iter(word + END):
            end += 1
            if last[end] is None:
                start = end - length
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    pair = before << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.compatible(before, token)
                    if not fits:
                        continue
                last[end], begins[end] = token, start
        found, at = [], size
        while at:
            found.append(last[at])
            at = begins[at]
        found.reverse()
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as packed little-endian unsigned 32-bit numbers; null counts as empty."""
        if not text:
            return b""
        if "<|" in text and (parts := self.specials.split(text))[1:]:
            return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special
                            else self.encode(part) for part in parts)
        # White space always parts words; only these control characters are such to Python alone.
        pieces = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        known = self.known
        try:
            return b"".join([known[piece] for piece in pieces])
        except KeyError:
            if len(known) > self.words_kept:
                # Words met first are mostly the frequent ones; the later half goes.
                for word in list(islice(reversed(known), len(known) // 2)):
                    del known[word]
            if len(self.pairs) > self.words_kept:
                self.pairs.clear()
        found = []
        for piece in pieces:
            if (ids := known.get(piece)) is None:
                ids = self._encode_piece(piece)
                if len(piece) <= LONGEST_KEPT:
                    known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def _encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        found = []
        for word in self.words.findall(piece.lower()):
            if (ids := self.known.get(word)) is None:
                shown = word.encode().decode("latin-1").translate(self.symbols)
                ids = array("I", self.encode_word(shown)).tobytes()
                if len(word) <= LONGEST_KEPT:
                    self.known[word] = ids
            found.append(ids)
        return b"".join(found)


@lru_cache(maxsize=2)
def vocabulary(definition: str, words_kept: int = WORDS_KEPT) -> Vocabulary:
    """The vocabulary of a file's content, built once per process."""
    return Vocabulary(definition, words_kept)


def read_definition(path: str | None) -> str:
    """Content of a vocabulary file; by default the word-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Token ids of whole texts: ``doc_id`` and ``ids`` (array<int>).

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have no ids. Rows are independent, so repeated rows and null ids come
    back as they are. Names of special tokens in a text become those tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(vocabulary_path))

    def build():
        model = vocabulary(definition.value)
        return lambda ids, texts: (ids, [np.frombuffer(model.encode(t), np.int32) for t in texts])

    return map_columns(docs.select("doc_id", "text"), build, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Text of the ids from :func:`encode`: its columns and ``decoded``; null ids count as none.

    The vocabulary names no decoder, so tokens are parted by single spaces.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(vocabulary_path))

    def build():
        tokens = vocabulary(definition.value).tokens
        return lambda ids, lists: (ids, lists, [" ".join([tokens[i] for i in (() if x is None else x.tolist())]) for x in lists])

    return map_columns(encoded.select("doc_id", "ids"), build, "doc_id long, ids array<int>, decoded string")


def round_trip_digests(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode(encoded, vocabulary_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
