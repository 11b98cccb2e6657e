"""A small causal self-attention model of token classes, trained and applied in numpy.

The model forecasts the class of the next token.  Its logits are the logarithm
of the class's share after the current class, counted beforehand, plus what one
layer of causal self-attention over the tokens before adds.  Texts are read in
overlapping windows: each forecasts ``STRIDE`` tokens and also reads up to
``WINDOW - STRIDE`` tokens before them, so every token is forecast once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

WINDOW = 48
STRIDE = 32
WIDTH = 16
BATCH = 64
_HIDDEN = np.float32(-1e9)


@dataclass
class AttentionModel:
    """``follow[a, b]``: log share of class b after class a; the last row is what starts a text."""

    follow: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            rng = np.random.Generator(np.random.PCG64(7))
            rows, classes = self.follow.shape
            shapes = {"token": (rows, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                      "value": (WIDTH, WIDTH), "out": (WIDTH, classes), "now": (WIDTH, classes)}
            self.weights = {name: rng.normal(0, WIDTH ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
            self.weights["out"][:] = self.weights["now"][:] = 0


def windows(classes: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows.

    ``classes`` holds the texts' token classes one after the other.  Returns
    for each window the classes read (``start`` before a text, -1 where there
    is nothing), the classes to forecast (-1: none) and their positions.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    target = first[:, None] + np.arange(STRIDE)
    at = np.where(target < lengths[text][:, None], offsets[text][:, None] + target, -1)
    place = first[:, None] + np.arange(STRIDE - WINDOW, STRIDE)  # of the token read; forecasts the one after it
    inside = (place > 0) & (place <= lengths[text][:, None])
    read = np.where(inside, classes[np.where(inside, offsets[text][:, None] + place - 1, 0)], np.where(place == 0, start, -1))
    return read, np.where(at >= 0, classes[at], -1), at


_LATER = np.where(np.arange(WINDOW)[None, :] > np.arange(WINDOW - STRIDE, WINDOW)[:, None], _HIDDEN, np.float32(0))


def _attend(w: dict[str, np.ndarray], read: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["token"][read] + w["place"]
    q = x[:, WINDOW - STRIDE:] @ w["query"]
    k, v = x @ w["key"], x @ w["value"]
    a = (q * np.float32(WIDTH ** -0.5)) @ k.transpose(0, 2, 1)
    a += _LATER
    early = np.flatnonzero(read[:, 0] < 0)
    a[early] += np.where(read[early] < 0, _HIDDEN, np.float32(0))[:, None, :]
    np.exp(a, out=a)
    a /= a.sum(2, keepdims=True)
    return x, q, k, v, a


def forecast(model: AttentionModel, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log probability of every token's class, given the tokens before it."""
    read, target, at = windows(classes, offsets, len(model.follow) - 1)
    found = np.zeros(len(classes), np.float32)
    after = model.follow + model.weights["token"] @ model.weights["now"]
    ones = np.ones(after.shape[1], np.float32)
    for i in range(0, len(read), BATCH):
        part = slice(i, i + BATCH)
        _, _, _, v, a = _attend(model.weights, read[part])
        logits = (a @ v).reshape(-1, WIDTH) @ model.weights["out"]
        logits += after[read[part, WINDOW - STRIDE:].reshape(-1)]
        real = target[part].reshape(-1) >= 0
        own = logits[np.arange(len(logits)), target[part].reshape(-1)]
        np.exp(logits, out=logits)
        found[at[part].reshape(-1)[real]] = (own - np.log(logits @ ones))[real]
    return found


def _gradients(model: AttentionModel, read: np.ndarray, target: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
    w, late = model.weights, slice(WINDOW - STRIDE, None)
    x, q, k, v, a = _attend(w, read)
    flat = lambda array: array.reshape(-1, WIDTH)
    known = np.hstack([flat(a @ v), w["token"][read[:, late].reshape(-1)]])  # what the logits come from
    weights = np.vstack([w["out"], w["now"]])
    p = known @ weights
    p += model.follow[read[:, late].reshape(-1)]
    np.exp(p, out=p)
    real, total = target.reshape(-1) >= 0, p.sum(1)
    hit = np.flatnonzero(real), target.reshape(-1)[real]
    loss = -float(np.log(p[hit] / total[real]).sum())
    share = np.float32(1 / max(1, real.sum()))
    p *= (real * share / total)[:, None]
    p[hit] -= share
    g = dict(zip(("out", "now"), np.split(known.T @ p, 2)))
    d_mixed, d_now = (part.reshape(q.shape) for part in np.hsplit(p @ weights.T, 2))
    d_a = d_mixed @ v.transpose(0, 2, 1)
    d_v = a.transpose(0, 2, 1) @ d_mixed
    d_a = a * (d_a - (a * d_a).sum(2, keepdims=True)) * np.float32(WIDTH ** -0.5)
    d_q, d_k = d_a @ k, d_a.transpose(0, 2, 1) @ q
    g |= {"query": flat(x[:, late]).T @ flat(d_q), "key": flat(x).T @ flat(d_k), "value": flat(x).T @ flat(d_v)}
    d_x = d_k @ w["key"].T + d_v @ w["value"].T
    d_x[:, late] += d_q @ w["query"].T
    d_x[read < 0] = 0
    g["place"] = d_x.sum(0)
    d_x[:, late] += d_now
    g["token"] = np.stack([np.bincount(read.reshape(-1) % len(w["token"]), d_x[..., i].reshape(-1), len(w["token"]))
                           for i in range(WIDTH)], 1).astype(np.float32)
    return g, loss


def train(model: AttentionModel, parts: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
    """One pass of Adam over the windows of all parts, in place; returns their number.

    Each part holds what its windows read and forecast; only one is in memory at a time.
    """
    first = {name: np.zeros_like(value) for name, value in model.weights.items()}
    second = {name: np.zeros_like(value) for name, value in model.weights.items()}
    step = count = 0
    for read, target in parts:
        count += len(read)
        for i in range(0, len(read), BATCH):
            step += 1
            gradients, _ = _gradients(model, read[i:i + BATCH], target[i:i + BATCH])
            for name, value in model.weights.items():
                g = gradients[name]
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g ** 2 - second[name])
                value -= np.float32(rate) * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
    return count
