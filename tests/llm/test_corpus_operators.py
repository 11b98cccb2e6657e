"""Joins, shards, conversations and neighbours against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from delaycast.llm import jaccard_join
from delaycast.llm.jaccard_join import jaccard_components
from delaycast.llm.neighbours import nearest_neighbours, usable_vectors
from delaycast.llm.quotations import build_conversations
from delaycast.llm.sharding import shard_by_size


def made_up_documents():
    """Groups of near copies, exact copies, texts that share a passage, and odd rows."""
    rng = random.Random(8)
    fresh = lambda count: [f"w{rng.randrange(10**6)}" for _ in range(count)]
    texts, passage = [None, "", " \t", "one two", "One  two", "a b c d e"], fresh(30)
    for _ in range(6):
        base = fresh(120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
        texts += [" ".join(fresh(20) + passage) for _ in range(5)]
    return texts + texts[10:14]


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    return {at: (len(own), group[at]) for at, own in enumerate(sets)}


def test_jaccard_groups_equal_brute_force(spark):
    texts = made_up_documents()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, words=4, percent=85).collect()}
    assert found == brute_force(texts, 4, 85)


def test_jaccard_groups_in_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 4)
    monkeypatch.setattr(jaccard_join, "GROUP_TEXTS", 3)
    texts = made_up_documents()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, words=4, percent=85).collect()}
    assert found == brute_force(texts, 4, 85)


def test_jaccard_join_writes_each_region_row_once(spark, monkeypatch):
    rng, written = random.Random(3), []
    base = [f"w{at}" for at in range(120)]
    texts = [" ".join(word if rng.random() > 0.02 else f"x{rng.randrange(10**6)}" for word in base) for _ in range(200)]
    keep = jaccard_join.keep

    def counted(df, *args, **kwargs):
        kept = keep(df, *args, **kwargs)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(jaccard_join, "keep", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, words=4, percent=85).collect()}
    assert found == brute_force(texts, 4, 85)
    assert sum(written) < 30 * len(texts)  # a text of this length is in 19 regions at most


def test_long_texts_of_different_sketch_lengths_link(spark):
    words = [f"w{at}" for at in range(1100)]
    texts = [" ".join(words[:size]) for size in (1100, 1020, 600, 540, 265, 250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, words=4, percent=85).collect()}
    assert found == brute_force(texts, 4, 85)
    assert [found[at][1] for at in range(6)] == [0, 0, 2, 2, 4, 4]


def test_jaccard_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, "A b c d e f")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in jaccard_components(docs).collect()), key=str) == [(3, 3), (3, 3), (5, 3), (None, None)]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_shards_are_even_gapless_and_keep_copies(spark):
    rows = spark.range(4000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1500).alias("key"),  # a third of the rows has one key
        (F.pmod(F.xxhash64("id"), F.lit(90)) + 10).alias("size"), F.lit("clash").alias("slot"))
    found = shard_by_size(rows, "size", "key", shards=8).toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(found) == 4000 and len(sums) == 8 and sums.max() < 1.05 * sums.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found[found.key != 0].groupby("key").shard.nunique().max() == 1
    assert shard_by_size(rows.limit(0), "size", "key").count() == 0


def test_neighbours_of_all_visited_cells_are_exact(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 8))
    x[100:200] = x[0]  # many copies of one vector
    rows = [(at, [float(v) for v in row]) for at, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")
    found = nearest_neighbours(vectors, vectors.where("id % 50 = 0"), neighbours=5, centroids=8, visited=1.0).orderBy("query_id", "rank").collect()
    for query in range(0, 400, 50):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        best = [at for at in np.lexsort((np.arange(400), distance)) if at != query][:5]
        assert [r.id for r in found if r.query_id == query] == best
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_conversations_from_quotations(spark):
    # Made-up mails; the third quotes the second, which quotes the first.
    rows = [(1, "Shall we meet?\nOn Monday."), (2, "Yes.\n> Shall we meet?\n> On Monday."),
            (3, "Fine.\n> Yes.\n> > Shall we meet?\n>> On Monday."), (4, "> An unknown text\nWell."), (5, None), (None, "Lost.")]
    found = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text)
             for r in build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None, 0, "Shall we meet?\nOn Monday."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Fine."), 4: (4, None, 0, "Well."),
                     5: (5, None, 0, ""), None: (None, None, 0, "Lost.")}


def test_replies_to_repeated_texts_stay_in_their_conversation(spark):
    # Made-up chats that run side by side; "Ok." and "Hello" occur in both.
    rows = [(1, "Hello"), (2, "Lunch?\n> Hello"), (3, "Hello"), (4, "Tea?\n> Hello"),
            (5, "Ok.\n> Lunch?\n> > Hello"), (6, "Ok.\n> Tea?\n> > Hello"),
            (7, "At noon.\n> Ok.\n> > Lunch?\n> > > Hello"), (8, "At five.\n> Ok.\n> > Tea?\n> > > Hello"), (9, "Sure.\n> Ok.")]
    found = {r.message_id: (r.conversation_id, r.parent_id)
             for r in build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (1, 2), 6: (3, 4), 7: (1, 5), 8: (3, 6), 9: (3, 6)}


def test_a_text_held_by_most_messages_links_to_the_nearest(spark):
    # Made-up chats of two messages with the same greeting.
    rows = spark.range(4000).select(F.col("id").alias("message_id"), F.when(F.col("id") % 2 == 0, "Hello").otherwise(
        F.concat(F.lit("Answer "), "id", F.lit("\n> Hello"))).alias("text"))
    found = build_conversations(rows)
    assert found.where("message_id % 2 = 1 and parent_id = message_id - 1").count() == 2000
    assert found.where("parent_id is null").count() == 2000
