"""Operators on texts, on small made-up rows with odd cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.llm import block_codec, decontamination, language, licenses, packing, quality, token_files, tokens

LETTERS = "abcdefghijklmnop"


def words(rng, count, letters=LETTERS):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def definition():
    return tokens.read_tokenizer(tokens.default_tokenizer())


def odd_texts():
    """Made-up texts: null, empty, white space runs, special marks, repeated and very long ones."""
    rng = random.Random(4)
    return [None, "", " ", "\n\n  a  b\t", "naïve café — 漢字", "<|endoftext|>", "it's  we'll", words(rng, 9), words(rng, 9).upper(),
            "same", "same", words(rng, 30_000)]


def expected_ids(definition, end):
    encoder = tokens.Tokenizer.from_str(definition)
    encoder.encode_special_tokens = True
    return [encoder.encode(text or "", add_special_tokens=False).ids + [end] for text in odd_texts()]


def table(spark, texts=None):
    rows = list(enumerate(odd_texts() if texts is None else texts))
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))


def test_block_codec_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [7], np.zeros(600), rng.integers(0, 2**32, 999), np.r_[rng.integers(0, 99, 700), 2**32 - 1]):
        values = np.array(values, np.uint32)
        coded = block_codec.encode(values)
        assert (block_codec.decode(*coded, len(values)) == values).all()
        for at in range(0, len(values), block_codec.BLOCK):
            own = values[at:at + block_codec.BLOCK]
            assert (block_codec.decode_block(*coded, at // block_codec.BLOCK)[:len(own)] == own).all()


def test_token_files_round_trip(spark, scratch, definition):
    token_files.write_token_files(table(spark), scratch + "/tokens", definition, end_id=2)
    found = {r.id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, scratch + "/tokens").collect()}
    start = 0
    for at, ids in enumerate(expected_ids(definition, 2)):
        assert found[at] == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packed_pieces_rebuild_each_document(spark, definition):
    rows = packing.pack_documents(table(spark), definition, end_id=1, longest=64).orderBy("doc_id", "start").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length for r in rows)
    for at, ids in enumerate(expected_ids(definition, 1)):
        assert b"".join(bytes(r.ids) for r in rows if r.doc_id == at) == np.array(ids, "<u4").tobytes()
    assert packing.pack_documents(table(spark, []), definition, 1).count() == 0


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(words(rng, 40, "abcdefgh" if at % 2 else "efghijkl"), "xx" if at % 2 else "yy") for at in range(300)]
    model = language.train_language_model(spark.createDataFrame(rows[:200] + [(None, "xx"), ("text", None)], "text string, lang string"))
    asked = spark.createDataFrame([*rows[200:], (None, "und"), ("", "und"), ("12 !?", "und")], "text string, lang string")
    found = asked.select("lang", language.language_of(model, F.col("text")).alias("p")).select("lang", "p.*", F.col("p.lang").alias("own")).collect()
    assert sum(r[0] == r.own for r in found) >= 0.95 * len(found)
    assert all(r.own == "und" and r.score == 0 for r in found if r[0] == "und")


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    good = [words(rng, 50) for _ in range(200)]
    bad = [words(rng, 50).upper().replace(" ", "!! ") for _ in range(200)]  # made-up shouting
    docs = table(spark, [text for pair in zip(good, bad) for text in pair] + [None, ""])
    labels = docs.where("doc_id < 400").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    model = quality.train_quality_model(docs, labels.where("doc_id < 200"))
    found = docs.select("doc_id", quality.quality_of(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 402
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found if 200 <= r.doc_id < 400]) > 0.95


def test_licence_notices_in_long_and_odd_texts(spark):
    rng = random.Random(3)
    long = words(rng, 5000)
    texts = [f"{long}\nReleased under the MIT license!\n{long}", "LICENSED under the Apache License version 2.0", long, None, "",
             "Released under the MIT License. " * 2]
    found = table(spark, texts).select("doc_id", licenses.licences_in(F.col("text")).alias("x")).orderBy("doc_id").collect()
    assert [[y.licence for y in r.x] for r in found] == [["MIT"], ["Apache-2.0"], [], [], [], ["MIT", "MIT"]]
    assert (found[0].x[0].first_word, found[0].x[0].last_word) == (5000, 5004)


def test_licences_that_differ_in_a_word(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
              " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.\n")
    gnu = {"GPL-3.0": ("", "3"), "GPL-2.0": ("", "2"), "LGPL-3.0": ("Lesser ", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "AGPL-3.0": ("Affero ", "3")}
    texts = {name: header.format(*words) for name, words in gnu.items()} | {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
               " provided that the above copyright notice and this permission notice appear in all copies.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License."}
    unknown = header.format("", "9")
    rows = table(spark, [*texts.values(), "".join(texts.values()), texts["GPL-3.0"] * 2, unknown])
    found = [[y.licence for y in r.x] for r in rows.select("doc_id", licenses.licences_in(F.col("text")).alias("x")).orderBy("doc_id").collect()]
    assert found == [*([name] for name in texts), list(texts), ["GPL-3.0"] * 2, []]


def test_edit_distance_against_the_plain_recurrence():
    rng = random.Random(5)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(low, 30))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for at, char in enumerate(pattern):
            new = [at + 1]
            for place, other in enumerate(text):
                new.append(min(row[place + 1] + 1, new[-1] + 1, row[place] + (char != other)))
            row = new
        assert decontamination.best_match(pattern, text) == (min(row), row.index(min(row)))


def test_benchmark_items_with_edits(spark):
    rng = random.Random(6)
    item, other = words(rng, 30), words(rng, 30)
    edited = item[:40] + "x" + item[41:90] + item[92:]
    texts = [f"{words(rng, 900)}. {item.upper()}! {words(rng, 9)}", f"{words(rng, 9)} {edited}", words(rng, 900), None, "", item[:60]]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, other), (9, None), (None, "x"), (10, "?")], "item_id long, text string")
    found = table(spark, texts).select("doc_id", decontamination.benchmark_items_in(F.col("text"), benchmark).alias("x")).orderBy("doc_id").collect()
    assert [[y.item_id for y in r.x] for r in found] == [[7], [7], [], [], [], []]
    assert found[0].x[0].distance == 0 and 0 < found[1].x[0].distance <= 3


def test_ids_crc_of_text_encoder(definition):
    encoder = tokens.TextEncoder(definition)
    for text, ids in zip(odd_texts(), expected_ids(definition, 0)):
        assert zlib.crc32(encoder.encode(text)) == zlib.crc32(np.array(ids[:-1], "<u4").tobytes())
