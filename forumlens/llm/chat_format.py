"""Format conversations for training, with a loss mask over assistant turns.

A conversation is rendered as one string and tokenised once. Three control
tokens mark where a turn, its text and its end begin; the same strings inside a
role or text are escaped, so formatting can be undone exactly. The tokeniser
returns the characters that each token covers. Which tokens count for the loss
follows from laying these spans over the sorted spans of assistant texts, by
binary search.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F
from tokenizers import AddedToken, Tokenizer

from forumlens.llm.batches import map_columns

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"  # role whose texts count for the loss


def escape(text: str) -> str:
    """Make sure that no control string occurs in a text."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap a span; both are sorted, so each token meets one candidate."""
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    at = np.searchsorted(ends, offsets[:, 0], side="right")  # first span that ends after the token starts
    return (at < len(ends)) & (offsets[:, 1] > starts[np.minimum(at, len(ends) - 1)])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False, special=True) for t in (TURN, TEXT, END)])
    return tokenizer


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One training example per conversation: ``conv_id``, ``formatted``, ``ids``, ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, ties by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty. Rows with a null
    ``conv_id`` form one conversation. An empty text has no tokens, so nothing of
    it is learned. The tokeniser must be lossless (byte-level).
    """
    definition = turns.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def build():
        tokenizer = _tokenizer(definition.value)

        def work(ids, roles, texts):
            rendered = [render(list(zip(*both))) for both in zip(roles, texts)]
            encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            masks = [loss_mask(np.array(e.offsets).reshape(-1, 2), spans) for e, (_, spans) in zip(encoded, rendered)]
            return ids, [text for text, _ in rendered], [e.ids for e in encoded], masks
        return work

    return map_columns(ordered.select("conv_id", "rows.role", "rows.text"), build,
                       "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>")


def read_back(examples: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Undo the formatting: ``conv_id``, ``formatted``, ``roles``, ``texts`` and ``learned``.

    ``learned`` holds the unescaped text of every run of tokens under the loss mask.
    """
    definition = examples.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def build():
        tokenizer = _tokenizer(definition.value)

        def work(conv_ids, formatted, ids, masks):
            roles, texts, learned = [], [], []
            for text, tokens, mask in zip(formatted, ids, masks):
                turns = [turn.split(TEXT) for turn in text.split(TURN)[1:]]
                roles.append([unescape(role) for role, _ in turns])
                texts.append([unescape(body.removesuffix(END)) for _, body in turns])
                edges = np.flatnonzero(np.diff(np.array(mask, np.int8), prepend=0, append=0)).reshape(-1, 2)
                learned.append([unescape(tokenizer.decode(tokens[a:b].tolist(), skip_special_tokens=False)) for a, b in edges])
            return conv_ids, formatted, roles, texts, learned
        return work

    return map_columns(examples.select("conv_id", "formatted", "ids", "loss_mask"), build,
                       "conv_id long, formatted string, roles array<string>, texts array<string>, learned array<string>")


def example_digests(examples: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Counts and digests of what can be read back from the examples of :func:`format_conversations`."""
    turns = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_back(examples, tokenizer_path).select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
