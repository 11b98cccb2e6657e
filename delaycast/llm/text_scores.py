"""Log probability of every document under a language model of the corpus.

The model mixes two forecasts of each word in equal parts: what a causal
self-attention model (`attention`) gives the word's subwords after the text
before it, and the word's share of all training words.  A word that was never
seen has the share of a single occurrence among them.

What is learnt comes from all training texts.  Words are counted by Spark.  The
counts also give the subwords' frequencies, their classes and the classes' order
inside words.  The attention weights are fitted to every word of the texts, a
part of them in each of a few rounds: all tasks fit their own rows, and the
weights are averaged.

Only the most frequent words, ``FREQUENT`` at most, are sent to every task.
Occurrences of the others are joined with the table of counts; as each of them
is rare, that join has no hot key.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .attention import AttentionModel, forecast, train, windows
from .corpus import keep, sum_cells
from .tokens import WORD_PATTERN

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
END = b"\n"  # ends every text; no word holds it
CLASSES = 192
RARE_CLASSES = 16
FREQUENT = 1 << 17
ROUNDS = 3
LEARNING_RATES = (0.01, 0.006, 0.003)
STRETCH = 64  # words
WORDS_A_TASK = 250_000  # at least, so that a task's weights settle before they are averaged
LONGEST_PIECE = 256  # bytes of a word that are encoded at once
PART_BYTES = 1 << 20
CACHE_ENTRIES = 300_000
WORDS_AT_ONCE = 100_000


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Subwords and their ids from a rank file."""
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Subwords:
    """Subword ids of single words; the id after the last one ends a text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.end = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("subwords", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, word: bytes) -> list[int]:
        if word == END:
            return [self.end]
        if len(word) <= LONGEST_PIECE:
            return self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace"))
        pieces = (word[i:i + LONGEST_PIECE].decode("utf-8", "replace") for i in range(0, len(word), LONGEST_PIECE))
        return [i for n, piece in enumerate(pieces) for i in self.encoding.encode_ordinary(piece if n else " " + piece)]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Whole texts with A-Z in lower case; null is empty."""
    for text in pc.fill_null(batch.column("text").cast(pa.large_binary()), b""):
        yield text.as_py().lower()


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """A text's words and its end; a very long text in parts of about ``PART_BYTES``."""
    at = 0
    while len(text) - at > PART_BYTES and (space := _SPACE.search(text, at + PART_BYTES)):
        yield text[at:space.start()].split()
        at = space.end()
    yield [*text[at:].split(), END]


def count_words(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``word`` (binary), ``count`` over all texts and subword ``ids``; text ends are words too."""
    def count(batches):
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in _texts(batch):
                for part in _parts(text):
                    found.update(part)
                if len(found) > CACHE_ENTRIES:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    def encode(batches):
        subwords = Subwords(ranks)
        for batch in batches:
            ids = pa.array(map(subwords.encode, batch.column("word").to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], ["word", "count", "ids"])

    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")) \
        .mapInArrow(encode, "word binary, count long, ids array<int>")


def _counts(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])


def _word_cells(size: int, cells):
    """For `sum_cells`: add each word's count to the cells that belong to it.

    ``cells(ids, lengths)`` gives, for the words' joined ids, the cells and the
    number of the word that each belongs to.
    """
    def add(batch):
        ids, counts = batch.column("ids"), batch.column("count").to_numpy()
        at, word = cells(ids.flatten().to_numpy(), ids.value_lengths().to_numpy())
        return np.bincount(at, counts[word], size).astype(np.int64)

    return add


@dataclass
class TextModel:
    """All that a task needs to score texts, apart from the counts of rare words."""

    ranks: dict[bytes, int]
    classes: np.ndarray      # of each subword id
    share: np.ndarray        # natural log of the id's share of its class
    attention: AttentionModel
    frequent: dict[bytes, int]
    words: int               # in the training texts, ends included
    distinct: int


def _frequent_words(counts: DataFrame) -> dict[bytes, int]:
    """The most frequent words: all from the least count on that leaves at most ``FREQUENT``."""
    step = F.floor(F.log2("count") * 16)
    bins = counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    total, least = 0, None
    for row in bins:
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["step"]
    return {} if least is None else dict(zip(*map(pa.ChunkedArray.to_pylist, counts.where(step >= least).select("word", "count").toArrow().columns)))


def _classes(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each frequent id is a class of its own; the others form classes of about equal frequency."""
    order, single = np.argsort(-times, kind="stable"), CLASSES - RARE_CLASSES
    classes = np.zeros(len(times), np.int64)
    classes[order[:single]] = np.arange(single)
    mass = np.cumsum(times[order[single:]] + 1.0)
    classes[order[single:]] = single + np.minimum(mass / mass[-1] * RARE_CLASSES, RARE_CLASSES - 1).astype(np.int64)
    total = np.bincount(classes, times + 1.0, CLASSES)
    return classes, np.log((times + 1.0) / total[classes]).astype(np.float32)


def _following(counts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Log share of each class after each class; words are taken as independent of the word before."""
    edge, width = CLASSES, CLASSES + 1  # the edge stands between words

    def pairs(ids, lengths):
        ends = np.cumsum(lengths + 1)
        path = np.full(ends[-1] + 1 if len(ends) else 1, edge)
        inside = np.ones(len(path), bool)
        inside[0] = inside[ends] = False
        path[inside] = classes[ids]
        return path[:-1] * width + path[1:], np.repeat(np.arange(len(lengths)), lengths + 1)

    found = sum_cells(counts, _word_cells(width * width, pairs), width * width).reshape(width, width)
    first = (found[edge, :edge] + 1 / edge) / (found[edge, :edge].sum() + 1)
    follow = found[:, :edge] + found[:, edge:] * first
    usual = (follow.sum(0) + 1) / (follow.sum() + edge)
    return np.log((follow + 20 * usual) / (follow.sum(1, keepdims=True) + 20)).astype(np.float32)


def _stretches(texts: DataFrame, ranks: dict[bytes, int], classes: np.ndarray) -> DataFrame:
    """Token classes of all texts in stretches of words, and the round that fits each."""
    def take(batches):
        subwords, found = Subwords(ranks), {}
        for batch in batches:
            rounds, stretches = [], []
            for text in _texts(batch):
                turn = crc32(text)
                for words in _parts(text):
                    for number, at in enumerate(range(0, len(words), STRETCH)):
                        rounds.append((turn + number) % ROUNDS)
                        stretch = []
                        for word in words[at:at + STRETCH]:
                            if word not in found:
                                found[word] = classes[subwords.encode(word)].tolist()
                            stretch += found[word]
                        stretches.append(stretch)
                if len(found) > CACHE_ENTRIES:
                    found.clear()
            yield pa.RecordBatch.from_arrays([pa.array(rounds, pa.int32()), pa.array(stretches, pa.list_(pa.int16()))], ["round", "classes"])

    return texts.mapInArrow(take, "round int, classes array<short>")


def _fit(model: AttentionModel, stretches: DataFrame) -> AttentionModel:
    """Fit the weights in every task and average them, in a few rounds."""
    names = list(model.weights)
    for number, rate in enumerate(LEARNING_RATES):
        def fit(batches, model=model, rate=rate):
            def parts():
                for batch in batches:
                    lists = batch.column("classes")
                    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
                    read, target, _ = windows(lists.flatten().to_numpy().astype(np.int64), offsets, CLASSES)
                    order = np.random.Generator(np.random.PCG64(len(read))).permutation(len(read))
                    yield read[order], target[order]

            own = AttentionModel(model.follow, {name: value.copy() for name, value in model.weights.items()})
            count = train(own, parts(), rate)
            if count:
                flat = np.concatenate([own.weights[name].reshape(-1) for name in names]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * count),
                                                  pa.array(np.full(len(flat), count))], ["place", "weight", "windows"])

        rows = stretches.where(F.col("round") == number).mapInArrow(fit, "place long, weight double, windows long") \
            .groupBy("place").agg((F.sum("weight") / F.sum("windows")).alias("weight")).orderBy("place").collect()
        if rows:
            flat, at, weights = np.array([row["weight"] for row in rows], np.float32), 0, {}
            for name in names:
                value = model.weights[name]
                weights[name] = flat[at:at + value.size].reshape(value.shape)
                at += value.size
            model = AttentionModel(model.follow, weights)
    return model


def fit_text_model(texts: DataFrame, counts: DataFrame, ranks: dict[bytes, int]) -> TextModel:
    """Learn from all ``texts``; ``counts`` is their written `count_words`."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    size = max(ranks.values()) + 2
    own = lambda ids, lengths: (ids, np.repeat(np.arange(len(lengths)), lengths))
    classes, share = _classes(sum_cells(counts, _word_cells(size, own), size))
    start = AttentionModel(_following(counts, classes))
    tasks = max(1, min(shuffle_partitions(texts.sparkSession), total[0] // WORDS_A_TASK))
    attention = _fit(start, keep(_stretches(texts, ranks, classes).repartition(tasks), "stretches"))
    return TextModel(ranks, classes, share, attention, _frequent_words(counts), *total)


class _Vocabulary(dict):
    """Word numbers, given out when first asked for, with each word's subword ids and count."""

    def __init__(self, model: TextModel):
        self.model, self.encode = model, Subwords(model.ranks).encode
        self.start_anew()

    def start_anew(self) -> None:
        self.clear()
        self.ids, self.ends, self.counts = array("i"), array("q", [0]), array("q")

    def __missing__(self, word: bytes) -> int:
        self.ids.extend(self.encode(word))
        self.ends.append(len(self.ids))
        self.counts.append(self.model.frequent.get(word, 0))
        number = self[word] = len(self)
        return number


def _word_scores(vocabulary: _Vocabulary, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Log probability by the attention model, and frequent words' count, of each word."""
    if len(vocabulary) > CACHE_ENTRIES:
        vocabulary.start_anew()
    numbers = np.fromiter(map(vocabulary.__getitem__, chain.from_iterable(texts)), np.int64)
    ends, model = np.array(vocabulary.ends), vocabulary.model
    lengths = (ends[1:] - ends[:-1])[numbers]
    stops = np.cumsum(lengths)
    ids = np.array(vocabulary.ids)[np.repeat(ends[numbers] - stops + lengths, lengths) + np.arange(stops[-1])]
    bounds = np.concatenate([[0], stops[np.cumsum([len(words) for words in texts]) - 1]])
    logs = forecast(model.attention, model.classes[ids], bounds) + model.share[ids]
    return np.add.reduceat(logs, stops - lengths, dtype=np.float64), np.array(vocabulary.counts)[numbers]


def score_texts(docs: DataFrame, model: TextModel, counts: DataFrame,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document; one row for each, with the id column and the scores.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; each text has one more token, its end.  ``n_known`` of the
    ``n_tokens`` occur in the training texts.  ``base_score`` adds up the log10
    shares of all tokens with add-one smoothing, ``score`` is the model's log10
    probability of the text.  ``counts`` is the written table of `count_words`
    that the model was fitted with.

    A null or blank text is an end only.  A very long text is read in parts of
    about ``PART_BYTES``, each as if the text began there.  Repeated rows and
    rows without an id are scored each on its own.  Other columns are ignored.
    """
    smooth = model.words + model.distinct + 1

    def score(batches):
        vocabulary = _Vocabulary(model)
        for batch in batches:
            ids, rows, parts, held = batch.column("id"), [], [], 0
            totals, rare = np.zeros((4, batch.num_rows)), []
            for row, text in enumerate(_texts(batch)):
                for part in filter(None, _parts(text)):
                    rows.append(row)
                    parts.append(part)
                    held += len(part)
                    if held >= WORDS_AT_ONCE:
                        _add_scores(vocabulary, rows, parts, totals, rare)
                        rows, parts, held = [], [], 0
            if parts:
                _add_scores(vocabulary, rows, parts, totals, rare)
            row, word, log = map(np.concatenate, zip(*rare)) if rare else (np.zeros(0, int), np.zeros(0, object), np.zeros(0))
            at = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            words = pa.StructArray.from_arrays([pa.array(word, pa.binary()), pa.array(log)], ["word", "log"])
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x.astype(np.int64)) for x in totals[:2]), pa.array(totals[2] / np.log(10)), pa.array(totals[3] / np.log(10)),
                 pa.ListArray.from_arrays(at, words)], ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scored = keep(texts.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double, "
                                          "rare array<struct<word:binary,log:double>>")
                  .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    share = F.log((F.coalesce("count", F.lit(0)) + 1) / smooth)
    mixed = F.greatest("log", share) + F.log1p(F.exp(-F.abs(F.col("log") - share))) - float(np.log(2))
    rest = scored.select("row", F.inline("rare")).join(counts.select("word", "count"), "word", "left").groupBy("row").agg(
        F.count("count").alias("more_known"), (F.sum(share) / float(np.log(10))).alias("more_base"),
        (F.sum(mixed) / float(np.log(10))).alias("more_score"))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", "more_score"))


def _add_scores(vocabulary: _Vocabulary, rows: list[int], parts: list[list[bytes]], totals: np.ndarray, rare: list) -> None:
    """Add the parts' tokens, known tokens and log scores to their rows' totals; rare words are put aside."""
    model = vocabulary.model
    logs, counts = _word_scores(vocabulary, parts)
    row = np.repeat(rows, [len(part) for part in parts])
    known = counts > 0
    share = np.log((counts + 1) / (model.words + model.distinct + 1))
    for total, value in zip(totals, (1, known, known * share, known * (np.logaddexp(logs, share) - np.log(2)))):
        total += np.bincount(row, np.broadcast_to(value, row.shape), len(total))
    words = np.fromiter(chain.from_iterable(parts), object, len(row))
    rare.append((row[~known], words[~known], logs[~known]))
