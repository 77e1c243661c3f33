"""What the numpy classifiers share: bounded training samples and the optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.common import held_out


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, value: int | None, most: int,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text, label) of at most ``most`` labelled documents outside the held-out fold.

    The sample takes the smallest id hashes, so it is the same on every run.
    ``value`` keeps one class. Rows without a label, an id or a text are left out.
    """
    rows = labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label"))
    rows = rows.where(F.col("_id").isNotNull() & ~held_out(F.col("_id")))
    rows = rows.where(F.col("label").isNotNull() if value is None else F.col("label") == value)
    chosen = F.broadcast(rows.orderBy(F.xxhash64("_id"), "_id").limit(most))
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("text")).where("text is not null")
    return texts.join(chosen, F.col("_doc") == F.col("_id")).select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def minimise(gradient: Callable[[list[np.ndarray]], list[np.ndarray]], start: list[np.ndarray], steps: int,
             rate: float) -> list[np.ndarray]:
    """Adam: follow ``gradient`` from ``start`` with a falling step width."""
    at = [x.astype(float) for x in start]
    mean, square = [np.zeros_like(x) for x in at], [np.zeros_like(x) for x in at]
    for t in range(1, steps + 1):
        step = rate * (1 - 0.9 * t / steps)
        for x, g, m, s in zip(at, gradient(at), mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            x -= step * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    return at
