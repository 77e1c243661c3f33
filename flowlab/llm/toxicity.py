"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlab.llm.common import as_strings, held_out
from flowlab.llm.learning import learning_rows, minimise, sigmoid

_WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)  # letters of a word's beginning that count as features beside the whole word
CACHED_WORDS = 500_000


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def word_features(word: str) -> list[int]:
    """Hashes of the whole word and of its beginnings, the last two bits zero."""
    parts = [word + " ", *(word[:k] for k in STEMS if len(word) >= k)]
    return [xxh64_intdigest(p) >> 3 << 2 for p in parts]


def with_levels(features: Iterable[int]) -> list[int]:
    """Each feature once for every word of a text that has it, up to four; the last two bits count them."""
    return sorted(f | level for f, n in Counter(features).items() for level in range(min(n, 4)))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over how many words of a text have each word feature."""

    weights: dict[int, float]
    bias: float

    @cached_property
    def features(self) -> frozenset[int]:
        return frozenset(f & ~3 for f in self.weights)

    def score(self, text: str, known: dict[str, tuple[int, ...]]) -> float:
        """Probability that ``text`` is toxic; ``known`` keeps the features of words seen before."""
        words = words_of(text)
        for w in words:
            if w not in known:
                known[w] = tuple(f for f in word_features(w) if f in self.features)
        found = with_levels(chain.from_iterable(map(known.__getitem__, words)))
        return float(sigmoid(np.float64(self.bias + sum(self.weights.get(f, 0.0) for f in found))))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 250,
                            rate: float = 0.05, ridge: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    The risk of a negative is what unlabelled rows cost as negatives, less the
    share ``prior`` of it that positives among them cause. That estimate can't
    truly be below zero; where it falls there, the model has begun to fit single
    rows, and the step goes up that part of the risk instead of down.
    """
    def gradient(at: list[np.ndarray]) -> list[np.ndarray]:
        w, b = at
        p, u = positive @ w.astype(np.float32) + b, unlabelled @ w.astype(np.float32) + b
        as_negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        up = sigmoid(u) / len(u), -prior * sigmoid(p) / len(p)
        if as_negative < 0:
            up, down = (-up[0], -up[1]), np.zeros(len(p))
        else:
            down = -prior * sigmoid(-p) / len(p)
        at_p, at_u = (up[1] + down).astype(np.float32), up[0].astype(np.float32)
        return [at_p @ positive + at_u @ unlabelled + ridge * w, np.array(at_p.sum() + at_u.sum())]

    w, b = minimise(gradient, [np.zeros(positive.shape[1]), np.array(np.log(prior / (1 - prior)))], steps, rate)
    return w, float(b)


def _select(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """Features whose share of texts differs most surely between the two samples."""
    names, times = np.unique(np.concatenate(positive), return_counts=True)
    names, times = names[times >= 3], times[times >= 3]
    if not len(names):
        return names
    other = np.concatenate(unlabelled)
    at = np.searchsorted(names, other).clip(max=len(names) - 1)
    others = np.bincount(at[names[at] == other], minlength=len(names))
    a, b = times / len(positive), others / len(unlabelled)
    z = (a - b) / np.sqrt(a * (1 - a) / len(positive) + (b * (1 - b) + 1 / len(unlabelled)) / len(unlabelled) + 1e-12)
    keep = np.flatnonzero((z > 3) & (a > 1.5 * b))
    return names[keep[np.argsort(-z[keep], kind="stable")][:most]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label: str = "toxic", most_positive: int = 2000, most_unlabelled: int = 4000,
                 most_features: int = 1000) -> ToxicityModel:
    """Learn from at most so many confirmed toxic texts and so many others, whose labels are never used.

    The class prior is the toxic share of the labelled rows outside the
    held-out fold. Without a toxic example every text gets a score near zero.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col(id_column)))
    prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0

    @F.arrow_udf("array<long>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([with_levels(f for w in words_of(t) for f in word_features(w)) for t in as_strings(texts)],
                        pa.list_(pa.int64()))

    def sample(value: int | None, most: int) -> list[np.ndarray]:
        rows = learning_rows(docs, labels, label, value, most, id_column, text_column)
        found = rows.select(features("text").alias("f")).toArrow()["f"].combine_chunks()
        return np.split(found.values.to_numpy(), found.offsets.to_numpy()[1:-1]) if len(found) else []

    positive = sample(1, most_positive)
    unlabelled = sample(None, most_unlabelled) if positive else []
    if not positive or not unlabelled:
        return ToxicityModel({}, -5.0)
    names = np.sort(_select(positive, unlabelled, most_features))

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(names)), np.float32)
        for k, x in enumerate(rows):
            out[k, np.searchsorted(names, np.intersect1d(names, x, assume_unique=True))] = 1
        return out

    weights, bias = fit_positive_unlabelled(matrix(positive), matrix(unlabelled), float(np.clip(prior, 0.001, 0.9)))
    return ToxicityModel(dict(zip(names.tolist(), weights.tolist())), bias)


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""
    known: dict[str, tuple[int, ...]] = {}

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        out = []
        for t in as_strings(texts):
            if len(known) > CACHED_WORDS:
                known.clear()
            out.append(model.score(t, known))
        return pa.array(out, pa.float64())

    return scores(text)
