"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics come from whole texts.  Trees are grown in numpy on binned values of
a bounded labelled sample and stored as flat arrays, one entry for each node of
a complete binary tree, so that all documents of a batch walk all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .corpus import text_slices

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BINS = 64


def _classes() -> np.ndarray:
    """Byte classes whose shares are statistics: each punctuation mark, then groups of bytes."""
    groups = [[byte] for byte in PUNCTUATION]
    groups += [range(65, 91), range(97, 123), range(48, 58), [32], [10], range(128, 256), [*range(9), *range(11, 32), 127]]
    table = np.zeros((256, len(groups)), np.float64)
    for at, group in enumerate(groups):
        table[list(group), at] = 1
    return table


CLASSES = _classes()


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a slice."""
    sizes = np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(len(sizes)) * 256, sizes) + data, minlength=256 * len(sizes)).reshape(-1, 256)
    counts[:, 10] -= 1  # the line feed that ends every text
    length = np.maximum(sizes - 1, 1)
    raw, lines, words = data.tobytes(), np.empty(len(sizes)), np.ones(len(sizes))
    for at, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = raw[start:stop - 1].split(b"\n")
        lines[at] = len(set(own)) / len(own)
        if own := raw[start:stop].split():
            words[at] = len(set(own)) / len(own)
    spaces = counts[:, 32] + counts[:, 10]
    return np.column_stack([counts @ CLASSES / length[:, None], np.log1p(sizes - 1), length / (spaces + 1), lines, words,
                            (counts > 0).sum(axis=1)]).astype(np.float32)


@dataclass
class TreeModel:
    """Complete trees of one depth: ``feature`` and ``limit`` by tree and inner node, ``value`` by tree and leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        trees = np.arange(len(self.feature))
        inner, node = self.feature.shape[1], np.zeros((len(x), len(trees)), np.int64)
        while inner:
            right = np.take_along_axis(x, self.feature[trees, node], axis=1) > self.limit[trees, node]
            node, inner = 2 * node + 1 + right, inner // 2
        return 1 / (1 + np.exp(-self.start - self.value[trees, node - self.feature.shape[1]].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 2.0) -> TreeModel:
    """Boost logistic loss; each split maximises the gain over histograms of binned values."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[:, i], x[:, i]) for i in range(x.shape[1])], axis=1)
    share = np.clip(y.mean(), 0.001, 0.999)
    start = float(np.log(share / (1 - share)))
    inner, width = (1 << depth) - 1, x.shape[1]
    model = TreeModel(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)))
    sums, rows, columns = np.full(len(y), start), np.arange(len(y)), np.arange(width) * BINS
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-sums))
        slope, bend, node = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * (width * BINS) + columns + binned).ravel()
            left = [np.bincount(cell, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for v in (slope, bend)]
            total = [v[:, :, -1:] for v in left]
            score = lambda g, h: g * g / (h + ridge)
            gain = score(*left) + score(total[0] - left[0], total[1] - left[1]) - score(*total)
            gain[(left[1] < 1) | (total[1] - left[1] < 1)] = 0
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            split = gain[np.arange(nodes), best] > 1e-6
            model.feature[tree, first:first + nodes] = feature
            model.limit[tree, first:first + nodes] = np.where(split, cuts[cut, feature], np.inf)
            own = node - first
            node = 2 * node + 1 + (split[own] & (binned[rows, feature[own]] > cut[own]))
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        model.value[tree] = value
        sums += value[leaf]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", rows: int = 20_000) -> TreeModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids.

    Rows without an id or a label teach nothing; a null text is an empty one.
    If no row is left, every text gets 0.5.
    """
    statistics = F.arrow_udf(lambda texts: pa.array(_statistics(texts).tolist(), pa.list_(pa.float32())), "array<float>")
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")) \
        .where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id") \
        .select("label", statistics("text").alias("x")).limit(2 * rows).toPandas()
    if sample.empty:
        return TreeModel(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1), np.float32), np.zeros((0, 2)))
    return fit_trees(np.stack(sample["x"].to_numpy()), sample["label"].to_numpy(np.float64))


def _statistics(texts: pa.Array) -> np.ndarray:
    parts = [text_statistics(data, offsets) for _, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
    return np.concatenate(parts) if parts else np.zeros((0, CLASSES.shape[1] + 5), np.float32)


def quality_of(model: TreeModel, text: Column) -> Column:
    """Probability (0 to 1) that each whole text has label 1; a null text is an empty one."""
    return F.arrow_udf(lambda texts: pa.array(model.predict(_statistics(texts)), pa.float64()), "double")(text)
