"""Toxicity scores from a small recurrent network that reads whole texts in windows.

Each word enters as a learned vector of the word itself plus the average vector
of its character n-grams, so unseen forms of a known stem still count. A
bidirectional gated recurrent layer reads the words of a window, attention pools
its states, and a logistic output scores the window. Windows overlap by half, so
no phrase is cut in all of them; a text is as toxic as its worst window.

Labels say which texts are toxic, not where. Training therefore starts from all
windows of a text with the text's label, and then keeps the windows that the
network itself finds worst: those of toxic texts teach what to find, those of
clean texts what to leave alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from forumlens.llm.batches import map_columns
from forumlens.llm.samples import labelled_sample
from forumlens.llm.shingles import mix, word_hashes

WINDOW, STEP = 32, 16  # words
GRAMS = (4, 6)  # bytes in a character n-gram, the space before a word included
SLOTS = 1 << 17
WIDTH, STATE = 12, 8
SAMPLE = 2_000  # documents of each class, about, that the network is fitted on
LONG, RUN = 32, 8  # characters of a word that is read in runs, as text without spaces is, and of a run
PASSES = 9  # over the chosen windows
BATCH, STEPS = 128, 80  # windows in a step; a small sample is learned in at least so many smaller steps a pass

LONG_WORD, RUNS = re.compile(rf"(?<!\S)\S{{{LONG},}}"), re.compile(rf".{{1,{RUN}}}", re.S)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, character slots, first character slot of each word, and words per text."""
    data = [b" " + (t or "").encode("utf-8", "replace").lower() + b" " for t in texts]
    joined = b"".join(data)
    starts, hashes = word_hashes(joined)
    long = starts[np.diff(starts, append=len(joined)) > LONG]
    if len(long):
        for i in np.unique(np.searchsorted(np.cumsum([len(d) for d in data]), long, side="right")):
            parted = LONG_WORD.sub(lambda word: " ".join(RUNS.findall(word[0])), texts[i])
            data[i] = b" " + parted.encode("utf-8", "replace").lower() + b" "
        joined = b"".join(data)
        starts, hashes = word_hashes(joined)
    counts = np.diff(np.searchsorted(starts, np.cumsum([0] + [len(d) for d in data])))
    codes = np.frombuffer(joined, np.uint8).astype(np.uint64)
    codes[codes < 33] = 32
    # Runs start at the space before a word or inside it; those that reach past its end are cut off there.
    blank = codes == 32
    heads = np.zeros(len(codes), bool)
    heads[starts - 1] = True
    inside = np.flatnonzero(~blank | heads)
    grams = []
    for n in GRAMS:
        rolled, alive = np.zeros(len(inside), np.uint64), np.ones(len(inside), bool)
        for i in range(n):
            at = np.minimum(inside + i, len(codes) - 1)
            rolled = np.where(alive, rolled << np.uint64(8) | codes[at], rolled)
            if i:
                alive &= ~blank[at]
        grams.append(mix(rolled * np.uint64(8) + np.uint64(n)) >> np.uint64(47))
    slots = np.stack(grams, axis=1).reshape(-1).astype(np.int32)
    first = np.searchsorted(inside, starts - 1) * len(GRAMS)
    return (hashes >> np.uint64(47)).astype(np.int32), slots, first, counts


def _joined(parts: list[tuple]) -> tuple[np.ndarray, ...]:
    """The results of :func:`words_of` for several groups of texts as those of one."""
    words, chars, first, counts = zip(*parts)
    before = np.cumsum([0, *map(len, chars)])
    return (np.concatenate(words), np.concatenate(chars),
            np.concatenate([f + b for f, b in zip(first, before)]), np.concatenate(counts))


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of all windows (-1: none) and the text of each; a text without words has one empty window."""
    begins = np.cumsum(counts) - counts
    per_text = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    places = (nth * STEP)[:, None] + np.arange(WINDOW)
    return np.where(places < counts[text][:, None], places + begins[text][:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Word and character tables, and by direction the input, recurrent, attention and output weights."""

    words: np.ndarray
    chars: np.ndarray
    layers: dict[str, np.ndarray]

    def inputs(self, word: np.ndarray, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Input vector of every word, and a last row of zeros for places without one."""
        found = np.zeros((len(word) + 1, WIDTH), np.float32)
        if len(word):
            sizes = np.diff(np.append(first, len(chars)))
            found[:-1] = self.words[word] + np.add.reduceat(self.chars[chars], first, axis=0) / sizes[:, None]
        return found

    def forward(self, inputs: np.ndarray, places: np.ndarray, keep: bool = False):
        """Score (log odds) of every window; with ``keep`` also what the backward pass needs."""
        p, n, there = self.layers, len(places), (places >= 0)
        gates = (inputs @ p["input"] + p["input_bias"]).reshape(-1, 2, 3 * STATE)
        states = np.zeros((WINDOW, 2, n, STATE), np.float32)
        state, kept = np.zeros((2, n, STATE), np.float32), []
        for t in range(WINDOW):
            ends = (places[:, t], places[:, WINDOW - 1 - t])
            x = np.stack([gates[ends[0], 0], gates[ends[1], 1]])
            mask = np.stack([there[:, t], there[:, WINDOW - 1 - t]])[..., None]
            h = state @ p["recurrent"]
            zr = _sigmoid(x[..., :2 * STATE] + h[..., :2 * STATE])
            z, r = zr[..., :STATE], zr[..., STATE:]
            new = np.tanh(x[..., 2 * STATE:] + r * h[..., 2 * STATE:])
            if keep:
                kept.append((state, z, r, new, h[..., 2 * STATE:], mask))
            state = np.where(mask, new + z * (state - new), state)
            states[t, 0], states[WINDOW - 1 - t, 1] = state[0], state[1]
        both = np.concatenate([states[:, 0], states[:, 1]], axis=2)
        weight = np.where(there.T, np.exp(np.clip(both @ p["attention"], -30, 30)), 0)
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        scores = pooled @ p["output"] + p["output_bias"][0]
        return (scores, both, weight, pooled, kept) if keep else scores


def _gradients(model: ToxicityModel, inputs: np.ndarray, places: np.ndarray, labels: np.ndarray):
    """Gradients of the mean log loss for the layers and for the input vectors."""
    p, n = model.layers, len(places)
    scores, both, weight, pooled, kept = model.forward(inputs, places, keep=True)
    error = ((_sigmoid(scores) - labels) / n).astype(np.float32)
    found = {"output": pooled.T @ error, "output_bias": np.array([error.sum()])}
    to_pooled = error[:, None] * p["output"]
    to_weight = weight * (np.einsum("tnh,nh->tn", both, to_pooled) - np.einsum("nh,nh->n", pooled, to_pooled))
    found["attention"] = np.einsum("tn,tnh->h", to_weight, both)
    to_states = weight[..., None] * to_pooled + to_weight[..., None] * p["attention"]
    found["recurrent"] = np.zeros_like(p["recurrent"])
    to_gates = np.zeros((WINDOW, n, 2, 3 * STATE), np.float32)
    to_state = np.zeros((2, n, STATE), np.float32)
    backward = p["recurrent"].transpose(0, 2, 1)
    for t in range(WINDOW - 1, -1, -1):
        before, z, r, new, h_new, mask = kept[t]
        to_state = to_state + np.stack([to_states[t, :, :STATE], to_states[WINDOW - 1 - t, :, STATE:]])
        live = to_state * mask
        to_new = live * (1 - z) * (1 - new * new)
        to_zr = np.concatenate([live * (before - new) * z * (1 - z), to_new * h_new * r * (1 - r)], axis=2)
        to_h = np.concatenate([to_zr, to_new * r], axis=2)
        found["recurrent"] += before.transpose(0, 2, 1) @ to_h
        to_gates[t, :, 0, :2 * STATE], to_gates[t, :, 0, 2 * STATE:] = to_zr[0], to_new[0]
        to_gates[WINDOW - 1 - t, :, 1, :2 * STATE], to_gates[WINDOW - 1 - t, :, 1, 2 * STATE:] = to_zr[1], to_new[1]
        to_state = np.where(mask, live * z, to_state) + to_h @ backward
    read = places.T.reshape(-1)
    flat = to_gates.reshape(len(read), -1)
    found["input"], found["input_bias"] = inputs[read].T @ flat, flat.sum(axis=0)
    to_inputs = np.zeros_like(inputs)
    _add_rows(to_inputs, read, flat @ p["input"].T)
    return found, to_inputs[:-1]


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row; repeated rows add up."""
    cells = (rows[:, None] % len(table)) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), cells.reshape(-1), values.astype(table.dtype).reshape(-1))


def _choose(labels: np.ndarray, text: np.ndarray, scores: np.ndarray | None, rng) -> np.ndarray:
    """Windows to learn from: at first any few of each text, then the worst, and some others of clean texts."""
    chance = rng.random(len(text))
    order = np.lexsort((chance if scores is None else -scores, text))
    nth = np.arange(len(text)) - np.searchsorted(text[order], text[order])
    if scores is None:
        return order[nth < 8]
    size = np.bincount(text)[text[order]]
    return order[np.where(labels[order] > 0, nth < np.maximum(1, size // 10),
                          (nth < 3) | (chance < 3 / size))]


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Train on (text, 0 or 1) pairs; without any, every score is one half.

    A sixth of the texts is set aside to place the border between the classes:
    the worst of many windows scores higher than a single one does.
    """
    aside = sample[::6]
    model = _train([pair for i, pair in enumerate(sample) if i % 6], seed=3)
    if len({label for _, label in aside}) > 1:
        scores = np.concatenate([text_scores(model, [t for t, _ in aside[i:i + 32]]) for i in range(0, len(aside), 32)])
        model.layers["output_bias"] -= border(scores, np.array([label for _, label in aside]))
    return model


def border(scores: np.ndarray, labels: np.ndarray) -> float:
    """Score with the fewest texts on its wrong side, by share of their class; clean texts count double."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order] > 0
    missed = np.concatenate([[0], np.cumsum(labels)]) / labels.sum()
    flagged = 1 - np.concatenate([[0], np.cumsum(~labels)]) / (~labels).sum()
    best = np.flatnonzero((wrong := missed + 2 * flagged) <= wrong.min() + 1e-9)
    edges = np.concatenate([scores[:1] - 1, scores, scores[-1:] + 1])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def _train(sample: list[tuple[str, int]], seed: int) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, size=0.3: rng.normal(0, size, shape).astype(np.float32)
    model = ToxicityModel(draw(SLOTS, WIDTH, size=0.01), draw(SLOTS, WIDTH, size=0.01), {
        "input": draw(WIDTH, 6 * STATE), "input_bias": np.zeros(6 * STATE, np.float32),
        "recurrent": draw(2, STATE, 3 * STATE), "attention": np.zeros(2 * STATE, np.float32),
        "output": draw(2 * STATE) * bool(sample), "output_bias": np.zeros(1, np.float32)})
    if not sample:
        return model
    words, chars, first, counts = _joined([words_of([text for text, _ in sample[i:i + 32]])
                                           for i in range(0, len(sample), 32)])
    places, text = windows_of(counts)
    labels = np.array([label for _, label in sample], np.float32)[text]
    squares = {name: np.zeros_like(w) for name, w in model.layers.items()}
    means = {name: np.zeros_like(w) for name, w in model.layers.items()}
    tables = [np.full(SLOTS, 1e-6, np.float32) for _ in range(2)]
    sizes, step = np.diff(np.append(first, len(chars))), 0
    for turn in range(PASSES):
        scores = _score_all(model, words, chars, first, places) if turn > 1 else None
        chosen = rng.permutation(_choose(labels, text, scores, rng))
        rate = 1 - turn / PASSES
        for batch in np.array_split(chosen, min(len(chosen), max(STEPS, -(-len(chosen) // BATCH)))):
            used, local = np.unique(places[batch], return_inverse=True)
            local = local.reshape(-1, WINDOW) - (used[0] < 0)
            used = used[used >= 0]
            size = sizes[used]
            starts = np.cumsum(size) - size
            grams = chars[np.repeat(first[used] - starts, size) + np.arange(size.sum())]
            inputs = model.inputs(words[used], grams, starts)
            layers, to_inputs = _gradients(model, inputs, local, labels[batch])
            step += 1
            for name, g in layers.items():
                means[name] += 0.1 * (g - means[name])
                squares[name] += 0.01 * (g * g - squares[name])
                scale = np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-7
                model.layers[name] -= (0.01 * rate * means[name] / (1 - 0.9 ** step) / scale).astype(np.float32)
            spread = np.repeat(to_inputs / size[:, None], size, axis=0)
            for table, total, slots, g in ((model.words, tables[0], words[used], to_inputs),
                                           (model.chars, tables[1], grams, spread)):
                np.add.at(total, slots, (g * g).mean(axis=1))
                _add_rows(table, slots, -0.1 * rate * g / np.sqrt(total[slots])[:, None])
    return model


def _score_all(model: ToxicityModel, words, chars, first, places, size: int = 2048) -> np.ndarray:
    """Scores of all windows, a few at a time; neighbouring windows share the words they read."""
    ends, scores = np.append(first, len(chars)), []
    for i in range(0, len(places), size):
        part = places[i:i + size]
        low, high = (part[part >= 0].min(), part.max() + 1) if part.max() >= 0 else (0, 0)
        inputs = model.inputs(words[low:high], chars[ends[low]:ends[high]], first[low:high] - ends[low])
        scores.append(model.forward(inputs, np.where(part >= 0, part - low, -1)))
    return np.concatenate(scores)


def text_scores(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Log odds that each whole text is toxic: those of its worst window."""
    words, chars, first, counts = words_of(texts)
    places, text = windows_of(counts)
    scores = _score_all(model, words, chars, first, places).astype(np.float64)
    return np.maximum.reduceat(scores, np.searchsorted(text, np.arange(len(texts))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` whose ``toxic`` in ``labels`` is 0 or 1."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).where("label in (0, 1)")
    return fit(labelled_sample(docs, known, per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` from 0 to 1.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    get the score of a window without words. Rows are independent, so repeated
    rows and null ids come back as they are.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        def work(ids, texts):
            found = [_sigmoid(text_scores(learned.value, texts[i:i + 32])) for i in range(0, len(texts), 32)]
            return ids, np.concatenate(found) if found else []
        return work

    return map_columns(docs.select("doc_id", "text"), build, "doc_id long, score double")
