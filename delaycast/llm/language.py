"""Language identification with a small convolutional network over bytes.

The network embeds bytes, applies filters of several widths, keeps each filter's
largest answer in a window of fixed length and ends in a softmax.  It is trained
in numpy on labelled excerpts.  A document's prediction is the mean over all
windows of its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 6
CHUNK = 512
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights: byte embedding, filters (zero beyond each one's width), softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter at each place of each window."""
        width = max(WIDTHS)
        values = self.embedding[windows].reshape(len(windows), -1)
        count, step = windows.shape[1] - width + 1, EMBEDDING * values.itemsize
        return np.ascontiguousarray(np.lib.stride_tricks.as_strided(
            values, (len(windows), count, width * EMBEDDING), (values.strides[0], step, values.itemsize)))

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), CHUNK):
            patches = self.patches(windows[at:at + CHUNK])
            answers = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)
            out[at:at + CHUNK] = _softmax(np.maximum(answers.max(axis=1) + self.bias, 0) @ self.weights + self.offset)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text of a slice, zero-filled at its end, and their counts."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    room = np.concatenate([[0], np.cumsum(counts * WINDOW)])
    spread = np.zeros(room[-1], np.uint8)
    spread[np.arange(len(data)) + np.repeat(room[:-1] - offsets[:-1], sizes)] = data
    return spread.reshape(-1, WINDOW), counts


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, seed: int = 5) -> LanguageModel:
    """Train on windows of bytes by Adam; half of the windows are shortened at random each time."""
    rng, width, count = np.random.default_rng(seed), max(WIDTHS), FILTERS * len(WIDTHS)
    used = np.zeros((width, EMBEDDING, count), np.float32)
    for at, own in enumerate(WIDTHS):
        used[:own, :, at * FILTERS:(at + 1) * FILTERS] = 1
    used = used.reshape(width * EMBEDDING, count)
    model = LanguageModel(
        languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.4, used.shape) * used).astype(np.float32), np.zeros(count, np.float32),
        rng.normal(0, 0.2, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    names = ("embedding", "filters", "bias", "weights", "offset")
    moments = {name: [np.zeros_like(getattr(model, name)), np.zeros_like(getattr(model, name))] for name in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            chosen = order[at:at + 64]
            batch = windows[chosen].copy()
            ends = np.where(rng.random(len(batch)) < 0.5, rng.integers(8, WINDOW, len(batch)), WINDOW)
            batch[np.arange(WINDOW) >= ends[:, None]] = 0
            patches = model.patches(batch)
            answers = patches @ model.filters
            best = answers.argmax(axis=1)
            rows = np.arange(len(batch))[:, None]
            top = answers[rows, best, np.arange(count)] + model.bias
            hidden = np.maximum(top, 0)
            wrong = _softmax(hidden @ model.weights + model.offset)
            wrong[np.arange(len(batch)), labels[chosen]] -= 1
            wrong /= len(batch)
            back = (wrong @ model.weights.T) * (top > 0)
            under = patches[rows, best]
            bytes_under = batch[rows[:, :, None], best[:, :, None] + np.arange(width)]
            to_bytes = (back[:, :, None] * model.filters.T).reshape(-1, EMBEDDING)
            embedding = np.stack([np.bincount(bytes_under.ravel(), to_bytes[:, i], 256) for i in range(EMBEDDING)], axis=1)
            gradients = (embedding, np.einsum("bf,bfp->pf", back, under) * used, back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0))
            step += 1
            for name, gradient in zip(names, gradients):
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                change = first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
                getattr(model, name).__isub__((0.004 * change).astype(np.float32))
    return model


def train_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                         per_language: int = 600, excerpt: int = 1000) -> LanguageModel | None:
    """Fit on at most ``per_language`` rows of each language, chosen by a hash of the text.

    Of each chosen text, ``excerpt`` characters from a hashed place are used.
    Rows without a text or a language teach nothing.  Returns None if no row is left.
    """
    text, lang = F.col(text_column), F.col(language_column)
    start = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - excerpt, F.lit(1))) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    rows = labelled.where(text.isNotNull() & lang.isNotNull() & (F.length(text) > 0)) \
        .select(lang.alias("lang"), F.xxhash64(text).alias("hash"), text.substr(start.cast("int"), F.lit(excerpt)).alias("text")) \
        .withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "text").toPandas()
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    batch = pa.RecordBatch.from_pydict({"text": pa.array(rows["text"], pa.string())})
    parts = [(*_windows(data, offsets), len(offsets) - 1) for _, data, offsets in text_slices(batch, "text")]
    labels = np.repeat(np.searchsorted(languages, rows["lang"]), np.concatenate([counts for _, counts, _ in parts]))
    return fit(np.concatenate([windows for windows, _, _ in parts]), labels, languages)


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and score 0, and so do
    all texts without a model.  A very long text is judged by all its windows.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    names = pa.array([*model.languages, UNKNOWN])

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            windows, counts = _windows(data, offsets)
            sums = np.add.reduceat(model.predict(windows), np.cumsum(counts) - counts, axis=0) / counts[:, None]
            best.append(sums.argmax(axis=1))
            scores.append(np.clip(sums.max(axis=1), 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(scores))], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
