"""Text quality by attention over passages, learned from labels of whole documents."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.llm.common import as_strings
from flowlab.llm.learning import learning_rows, minimise, sigmoid

PASSAGE_WORDS = 64
_SYMBOL, _DIGIT = re.compile(r"[^\w\s]"), re.compile(r"\d")
N_FEATURES = 10


def passage_features(words: list[str]) -> tuple[float, ...]:
    """What a passage looks like, not what it says: shares of repeats, capitals, symbols and so on."""
    n = len(words)
    if not n:
        return (0.0,) * (N_FEATURES - 1) + (1.0,)
    joined = "".join(words)
    size = len(joined)
    return (
        len(set(words)) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        min(len(_SYMBOL.findall(joined)) / size, 1.0),
        len(_DIGIT.findall(joined)) / size,
        min(size / n, 20.0) / 10,
        joined.count("|") / n,
        joined.count(".") / n,
        min(n / PASSAGE_WORDS, 1.0),
        0.0,
    )


def passages(text: str) -> list[tuple[float, ...]]:
    """Features of each run of ``PASSAGE_WORDS`` words; an empty text is one empty passage."""
    words = text.split()
    return [passage_features(words[k:k + PASSAGE_WORDS]) for k in range(0, max(len(words), 1), PASSAGE_WORDS)]


@dataclass(frozen=True)
class QualityModel:
    """Passage encoder, gated attention and a classifier on the weighted passages."""

    centre: np.ndarray
    scale: np.ndarray
    parts: tuple[np.ndarray, ...]

    def score(self, bags: list[list[tuple[float, ...]]]) -> np.ndarray:
        """Probability of good quality for each document, given its passages."""
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        x = (np.array([p for bag in bags for p in bag], float) - self.centre) / self.scale
        return sigmoid(_forward(list(self.parts), x, starts)[-1])


def _forward(parts: list[np.ndarray], x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    encode, shift, what, gate, attend, weigh, bias = parts
    h = np.tanh(x @ encode + shift)
    t, s = np.tanh(h @ what), sigmoid(h @ gate)
    e = (t * s) @ attend
    sizes = np.diff(np.r_[starts, len(x)])
    a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
    a /= np.repeat(np.add.reduceat(a, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    return h, t, s, a, z, sizes, z @ weigh + bias


def fit_attention(x: np.ndarray, starts: np.ndarray, labels: np.ndarray, hidden: int = 12, steps: int = 300,
                  rate: float = 0.02, ridge: float = 1e-4, seed: int = 7) -> tuple[np.ndarray, ...]:
    """Parameters that predict the label of each bag of rows of ``x``; ``starts`` has each bag's first row."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
    start = [draw(x.shape[1], hidden), np.zeros(hidden), draw(hidden, 8), draw(hidden, 8), draw(8), draw(hidden),
             np.array(0.0)]

    def gradient(parts: list[np.ndarray]) -> list[np.ndarray]:
        encode, shift, what, gate, attend, weigh, bias = parts
        h, t, s, a, z, sizes, f = _forward(parts, x, starts)
        df = (sigmoid(f) - labels) / len(labels)
        dz = np.repeat(df[:, None] * weigh, sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dg = de[:, None] * attend
        dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ what.T + ds @ gate.T) * (1 - h * h)
        found = [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ ds, (t * s).T @ de, z.T @ df, np.array(df.sum())]
        return [g + ridge * p for g, p in zip(found, parts)]

    return tuple(minimise(gradient, start, steps, rate))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label: str = "quality", most: int = 4000) -> QualityModel:
    """Learn from at most ``most`` labelled documents outside the held-out fold.

    With no labelled document, or with one class only, all scores lean to that
    class, or to good quality.
    """
    @F.arrow_udf("array<array<double>>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([passages(t) for t in as_strings(texts)], pa.list_(pa.list_(pa.float64())))

    rows = learning_rows(docs, labels, label, None, most, id_column, text_column)
    sample = rows.select(encode("text").alias("bag"), "label").toArrow()
    bags, y = [np.array(b) for b in sample["bag"].to_pylist()], sample["label"].to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        zero = np.zeros(1)
        lean = np.array(3.0 if not len(y) or y[0] else -3.0)
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES),
                            (np.zeros((N_FEATURES, 1)), zero, np.zeros((1, 1)), np.zeros((1, 1)), zero, zero, lean))
    x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    return QualityModel(centre, scale, fit_attention((x - centre) / scale, starts, y))


def quality_column(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        batch = as_strings(texts)
        out = [model.score([passages(t) for t in batch[k:k + 256]]) for k in range(0, len(batch), 256)]
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return scores(text)
