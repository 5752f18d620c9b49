"""A quality classifier: a factorisation machine over hashed words and text structure.

A text becomes a sparse vector: its words, hashed into buckets, and one bin for
each structure statistic (length, share of upper case, symbols, repeated words
and so on).  The machine scores ``bias + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``;
the pairs take linear time, as ``((sum v_i x_i)^2 - sum v_i^2 x_i^2) / 2``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quotestream.llm.hashing import slices, word_hashes

WORD_BUCKETS = 1 << 15
BINS = 12
FACTORS = 8


def _byte_classes() -> np.ndarray:
    """One row for each class of UTF-8 bytes that the structure statistics count."""
    rows = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b"|", b"!?", b"#$%&*@^~_=+<>\\/{}[]", b".,;:'\"()-"]
    classes = np.zeros((len(rows) + 1, 256))
    for i, row in enumerate(rows):
        classes[i, list(row)] = 1
    classes[-1, 128:] = 1
    return classes


_CLASSES = _byte_classes()


def features(texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Each text's word buckets, their weights (of length 1 together), and its structure statistics."""
    data = [(t or "").encode() for t in texts]
    hashes, sizes = word_hashes(data)
    words = np.split((hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), np.cumsum(sizes)[:-1])
    buckets, weights, stats = [], [], []
    for text, hashed in zip(data, words, strict=True):
        n, size = len(hashed), len(text)
        used, counts = np.unique(hashed, return_counts=True)
        buckets.append(used)
        weights.append(np.sqrt(counts / max(n, 1)))
        shares = _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(size, 1)
        repeats = np.count_nonzero(hashed[1:] == hashed[:-1]) / max(n, 1)
        top = counts.max() / n if n else 0.0
        stats.append(np.append(shares, [np.log1p(size), size / (n + 1), repeats, top, len(used) / (n + 1)]))
    return buckets, weights, np.array(stats)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class FactorMachine:
    """A fitted machine; ``edges`` are the bin limits of each structure statistic."""

    edges: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def rows(self, words: list[np.ndarray], weights: list[np.ndarray], stats: np.ndarray) -> tuple[list, list]:
        """Feature numbers and values of each text."""
        offsets = WORD_BUCKETS + BINS * np.arange(len(self.edges))
        share = np.full(len(self.edges), 1 / np.sqrt(len(self.edges)))
        bins = offsets + (self.edges < stats[:, :, None]).sum(2)
        index = [np.append(w, b) for w, b in zip(words, bins, strict=True)]
        return index, [np.append(w, share) for w in weights]

    def margins(self, index: np.ndarray, value: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and its summed factors; ``lengths`` are the features per text."""
        starts = np.cumsum(lengths) - lengths
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled**2, starts)
        single = np.add.reduceat(self.linear[index] * value, starts)
        return self.bias + single + 0.5 * (sums**2 - squares).sum(1), sums

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        index, value = self.rows(*features(texts))
        lengths = np.array([len(i) for i in index])
        return _logistic(self.margins(np.concatenate(index), np.concatenate(value), lengths)[0])


def train(texts: list[str | None], labels: np.ndarray, steps: int = 400, rate: float = 0.1, seed: int = 5) -> FactorMachine:
    """Fit on rows in memory by AdaGrad, both labels weighing the same.

    With rows of one label only, every score says that label; with none, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    n_stats = features([""])[2].shape[1]
    size = WORD_BUCKETS + BINS * n_stats
    model = FactorMachine(np.zeros((n_stats, BINS - 1)), 0.0, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    if len(labels) == 0 or labels.min() == labels.max():
        model.factors[:] = 0
        model.bias = 0.0 if len(labels) == 0 else (30.0 if labels[0] else -30.0)
        return model
    found = features(texts)
    model.edges = np.quantile(found[2], np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    indexes, values = model.rows(*found)
    seen_linear, seen_factors, seen_bias = np.full(size, 1e-4), np.full((size, FACTORS), 1e-4), 1e-4
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-64 * steps // len(texts)))])
    for batch in np.split(order[: 64 * steps], steps):
        lengths = np.array([len(indexes[i]) for i in batch])
        index, value = (np.concatenate([x[i] for i in batch]) for x in (indexes, values))
        margin, sums = model.margins(index, value, lengths)
        error = (_logistic(margin) - labels[batch]) * weight[batch] / len(batch)
        of_row = np.repeat(np.arange(len(batch)), lengths)
        used, place = np.unique(index, return_inverse=True)
        pull = error[of_row] * value
        linear = np.bincount(place, pull, len(used)) + 1e-6 * model.linear[used]
        pairs = pull[:, None] * (sums[of_row] - model.factors[index] * value[:, None])
        factors = np.stack([np.bincount(place, pairs[:, k], len(used)) for k in range(FACTORS)], 1) + 1e-6 * model.factors[used]
        seen_linear[used] += linear**2
        seen_factors[used] += factors**2
        seen_bias += error.sum() ** 2
        model.linear[used] -= rate * linear / np.sqrt(seen_linear[used])
        model.factors[used] -= rate * factors / np.sqrt(seen_factors[used])
        model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 4000,
) -> FactorMachine:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id, in one task.

    Only the fit is bounded; scoring reads every document.  Rows without a
    label or an id are left out.  The fitted machine, about 2 MB, comes back.
    """
    chosen = (
        labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
        .where("label_id IS NOT NULL AND label IS NOT NULL")
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(max_rows)
    )
    # The sample has a fixed bound, so it may go to every task.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("id", "text", "label")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *batches])
        rows = rows.sort_values(["id", "label"], kind="stable")
        model = train(list(rows["text"]), rows["label"].to_numpy(float))
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    fitted = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else train([], np.zeros(0))


def quality_score(model: FactorMachine, text: Column) -> Column:
    """Probability of label 1 for a whole text, from 0 to 1; null counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [model.scores(list(part)) for part in slices(texts, texts)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return score(text)
