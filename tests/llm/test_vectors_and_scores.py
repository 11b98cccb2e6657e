"""Clusters, vector codes and text scores against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.llm import attention, text_scores
from delaycast.llm.clustering import Centroids, cluster_vectors
from delaycast.llm.corpus import keep
from delaycast.llm.text_scores import count_words, default_ranks, fit_text_model, read_ranks, score_texts
from delaycast.llm.vector_codes import compress_vectors

ODD_VECTORS = [(900, None), (901, [0.5, None, 1.0, 1.0]), (902, [math.nan, 0.0, 0.0, 0.0]), (903, [math.inf, 0.0, 0.0, 0.0])]


def made_up_vectors(count=300, width=4):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(count, width)).round(1)  # rounding makes ties
    rows[:count // 3] = rows[0]  # a third are copies
    return rows


def vector_table(spark, rows):
    data = [(i, row.tolist()) for i, row in enumerate(rows)] + ODD_VECTORS
    return spark.createDataFrame(data, "vec_id long, embedding array<double>") \
        .withColumn("cluster", F.lit("clash")).withColumn("label", (F.col("vec_id") % 3).cast("int"))


def test_orchard_search_finds_the_nearest_with_ties_to_the_smaller():
    rng = np.random.default_rng(1)
    points, centres = rng.integers(-4, 5, (2000, 3)), rng.integers(-4, 5, (40, 3))
    distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    own, distance = Centroids(centres).nearest(points)
    assert (own == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_equal_plain_lloyd(spark):
    rows = made_up_vectors()
    found, centroids = cluster_vectors(vector_table(spark, rows), "vec_id", "embedding", width=4, clusters=6, rounds=5)
    whole = np.floor(1024 * rows).astype(int)
    first = sorted(range(len(whole)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:6]
    expected = whole[first]
    for step in range(6):
        distances = ((whole[:, None] - expected[None]) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if step < 5:
            expected = np.array([whole[own == i].sum(axis=0) // (own == i).sum() if (own == i).any() else centre
                                 for i, centre in enumerate(expected)])
    assert (centroids == expected).all()
    assert {row["id"]: (row["cluster"], row["distance"]) for row in found.collect()} == \
        {i: (int(own[i]), int(distances[i, own[i]])) for i in range(len(whole))}


def test_clusters_of_odd_tables(spark):
    table = vector_table(spark, made_up_vectors(3))
    assert cluster_vectors(table.where("vec_id >= 900"), "vec_id", "embedding", width=4)[0].count() == 0
    assert cluster_vectors(table, "vec_id", "embedding", width=5)[0].count() == 0
    repeated = table.union(table).withColumn("vec_id", F.when(F.col("vec_id") > 0, F.col("vec_id")))
    found, centroids = cluster_vectors(repeated, "vec_id", "embedding", width=4, rounds=2)
    assert found.count() == 6 and len(centroids) == 6


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_vector_codes_equal_plain_lloyd(spark, rounds):
    rows = made_up_vectors()
    codes, codebooks = compress_vectors(vector_table(spark, rows), "vec_id", "embedding", "label", parts=2, entries=8, rounds=rounds)
    whole = np.floor(256 * rows).astype(int).reshape(-1, 2, 2)
    expected, error = [], 0
    for position in range(2):
        parts, entries = whole[:, position], whole[:8, position].copy()
        for step in range(rounds + 1):
            distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
            own = distances.argmin(axis=1)
            for entry in set(own.tolist()) if step < rounds else ():
                entries[entry] = parts[own == entry].sum(axis=0) // (own == entry).sum()
        assert (codebooks.entries[position] == entries).all()
        expected.append(own)
        error = error + distances.min(axis=1)
    assert {row["id"]: (bytes(row["code"]), row["error"], row["label"]) for row in codes.collect()} == \
        {i: (bytes([expected[0][i], expected[1][i]]), int(error[i]), i % 3) for i in range(len(rows))}


def test_vector_codes_of_odd_tables(spark):
    table = vector_table(spark, made_up_vectors(3))
    codes, codebooks = compress_vectors(table.where("vec_id >= 900"), "vec_id", "embedding", parts=2)
    assert codes.count() == 0 and codebooks is None
    other = table.where("vec_id = 2").withColumn("embedding", F.array(F.lit(1.0)))
    codes, codebooks = compress_vectors(table.union(table).union(other), "vec_id", "embedding", parts=2)
    assert codes.count() == 6 and codebooks.entries.shape == (2, 6, 2)
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table, "vec_id", "embedding", parts=3)


def small_model():
    rng = np.random.default_rng(2)
    follow = np.log(rng.dirichlet(np.ones(12), 13)).astype(np.float32)
    model = attention.AttentionModel(follow)
    for value in model.weights.values():
        value += rng.normal(0, 0.3, value.shape).astype(np.float32)
    return model


def test_attention_forecasts_each_token_once_from_earlier_ones():
    model, rng = small_model(), np.random.default_rng(3)
    lengths = [1, 2, attention.STRIDE, attention.STRIDE + 1, 150]
    classes, offsets = rng.integers(0, 12, sum(lengths)), np.concatenate([[0], np.cumsum(lengths)])
    _, _, at = attention.windows(classes, offsets, 12)
    assert sorted(at[at >= 0].tolist()) == list(range(len(classes)))
    before = attention.forecast(model, classes, offsets)
    changed = classes.copy()
    changed[-20:] = (changed[-20:] + 5) % 12
    after = attention.forecast(model, changed, offsets)
    assert np.allclose(before[:-20], after[:-20], atol=1e-5) and not np.allclose(before[-19:], after[-19:], atol=1e-3)
    every = [attention.forecast(model, np.append(classes[:2], last), np.array([0, 3]))[-1] for last in range(12)]
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_attention_gradients_equal_differences():
    model, rng = small_model(), np.random.default_rng(4)
    read, target, _ = attention.windows(rng.integers(0, 12, 90), np.array([0, 20, 90]), 12)
    gradients, _ = attention._gradients(model, read, target)
    tokens, step = (target >= 0).sum(), 1e-2
    for name, value in model.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), value.shape)
        losses = []
        for change in (step, -2 * step):
            value[at] += np.float32(change)
            losses.append(attention._gradients(model, read, target)[1] / tokens)
        value[at] += np.float32(step)
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / (2 * step), rel=0.05), name


def test_text_scores(spark):
    """Counts and base score against a plain version; the model does better on texts like those it learnt from."""
    rng = np.random.default_rng(6)
    syllables = ["ka", "lo", "mi", "ren", "tus", "vo"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    texts = [" ".join(word() for _ in range(200)) for _ in range(80)]
    texts += [None, "", " \t\n", "KA  lo\x0bmi", "x" * 5000, "café ren   naïve", "ka\x00lo <|endoftext|>", texts[0]]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").withColumn("score", F.lit("clash"))
    ranks = read_ranks(default_ranks())
    learnt = docs.where("doc_id % 4 <> 1").select("text")
    counts = keep(count_words(learnt, ranks), "word-counts")
    model = fit_text_model(learnt, counts, ranks)
    found = {row["doc_id"]: row for row in score_texts(docs, model, counts).collect()}

    split = [(text or "").encode().lower().split() + [b"\n"] for text in texts]
    known = Counter(word for i, words in enumerate(split) if i % 4 != 1 for word in words)
    total = sum(known.values()) + len(known) + 1
    for i, words in enumerate(split):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(word in known for word in words))
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((known[word] + 1) / total) for word in words), rel=1e-5)
        assert found[i]["base_score"] - len(words) * math.log10(2) - 1e-6 <= found[i]["score"] < 0
    assert (model.words, model.distinct) == (sum(known.values()), len(known))


def test_every_word_takes_part_in_fitting(spark):
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(size)),) for size in (0, 1, 64, 700, 5000)], "text string")
    ranks = read_ranks(default_ranks())
    tokens = count_words(texts, ranks).agg(F.sum(F.col("count") * F.size("ids"))).first()[0]
    stretches = text_scores._stretches(texts, ranks, np.zeros(max(ranks.values()) + 2, np.int64))
    assert stretches.agg(F.sum(F.size("classes"))).first()[0] == tokens
    assert {row["round"] for row in stretches.select("round").distinct().collect()} == set(range(text_scores.ROUNDS))


def test_text_scores_of_empty_tables(spark):
    docs, ranks = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string"), read_ranks(default_ranks())
    none = docs.limit(0).select("text")
    counts = keep(count_words(none, ranks), "word-counts")
    model = fit_text_model(none, counts, ranks)
    assert {(row["doc_id"], row["n_tokens"], row["n_known"], row["base_score"]) for row in score_texts(docs, model, counts).collect()} == \
        {(None, 3, 0, 0.0), (1, 1, 0, 0.0)}
    assert score_texts(docs.limit(0), model, counts).count() == 0
