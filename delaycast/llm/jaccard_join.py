"""Exact Jaccard similarity join of documents by pivots and triangle windows.

The number of shingles that only one of two sets has is a metric, and the
Jaccard threshold bounds it for each pair.  The join works in three steps:

1. Regions.  Each document enters the regions of its first shingles in one
   global order, as many as a partner within the radius cannot all miss, so any
   two linked documents meet in at least one region.  Shingles that many
   documents share come last in that order, which keeps regions small.
2. Windows.  Each region picks a pivot and sorts its members by their distance
   to it.  By the triangle inequality partners lie in a narrow window of that
   order.  Distances here are those of short parity sketches, which never
   exceed the true ones, so no partner is lost; a pair whose sketches are too
   far apart is dropped unread.  Pairs that pass are tested again with longer
   sketches, which grow with the sets.
3. Links.  Every document is compared over its whole text with one likely
   partner, the same for most members of a group, which joins groups of near
   copies with one comparison for each member.  Only pairs that could still
   connect two components are compared after that, all of them in the end.

Equal shingle sets are merged before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import keep, list_array, small, text_slices
from .shingles import byte_map, mix, shingle

COMMON_SAMPLE = 20_000
COMMON_IN = 3
PARITY_LONGS = 8
SETS_AT_ONCE = 512
TEXTS_AT_ONCE = 1000
TEXT_BYTES = 1 << 19
BLOCK_ROWS = 10_000
PAIRS_AT_ONCE = 500_000
GROUP_TEXTS = 1000


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Rows, sorted distinct shingles, their offsets and a hash of each set."""
    table = byte_map()
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text", TEXT_BYTES):
            found = shingle(data, offsets, size, table)
            hashes, at = found.hashes, found.offsets
            for start, stop in zip(at[:-1], at[1:]):
                hashes[start:stop].sort()
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            new[at[:-1][np.diff(at) > 0]] = True
            at = np.concatenate([[0], np.cumsum(new)])[at]
            hashes = hashes[new]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            yield rows, hashes, at, mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles in at least ``COMMON_IN`` of about ``COMMON_SAMPLE`` sampled documents.

    They only set the order of shingles, which any choice leaves exact.
    """
    def emit(batches):
        for _, hashes, _, _ in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["shingle"])

    share = COMMON_SAMPLE / max(1, texts.count())
    sample = texts.select("text") if share >= 1 else texts.select("text").sample(share, 7)
    counts = sample.mapInArrow(emit, "shingle long").groupBy("shingle").count()
    return np.sort(counts.where(F.col("count") >= COMMON_IN).toPandas()["shingle"].to_numpy(np.int64)).view(np.uint64)


def _parity(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of ``64 * PARITY_LONGS`` bits."""
    bits, packed = 64 * PARITY_LONGS, [np.zeros(0, np.uint8)]
    for first in range(0, len(at) - 1, SETS_AT_ONCE):
        own = at[first:first + SETS_AT_ONCE + 1]
        cells = np.repeat(np.arange(len(own) - 1) * bits, np.diff(own)) + (hashes[own[0]:own[-1]] % np.uint64(bits)).astype(np.int64)
        packed.append(np.packbits((np.bincount(cells, minlength=bits * (len(own) - 1)) & 1).astype(np.uint8)))
    return np.concatenate(packed).view(np.int64)


def _long_parity(hashes: np.ndarray) -> bytes:
    """Parity bits of one set, twice as many as it has shingles at least, so that they tell large sets apart too."""
    bits = 64 * PARITY_LONGS
    while bits < 2 * len(hashes):
        bits *= 2
    return np.packbits((np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _signatures(texts: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Set size, set hash and first shingles of every document."""
    common = np.sort(common)

    def sign(batches):
        for rows, hashes, at, node in _sets(batches, size):
            count = np.diff(at)
            late = np.zeros(len(hashes), bool)
            if len(common):
                late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
            order = np.argsort(np.repeat(np.arange(len(count)) * 2, count) + late, kind="stable")
            first = np.where(count > 0, count - -(-count * percent // 100) + 1, 0)
            taken = np.arange(len(hashes)) - np.repeat(at[:-1], count) < np.repeat(first, count)
            ends = np.concatenate([[0], np.cumsum(first)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(count), pa.array(node), list_array(hashes[order][taken].view(np.int64), ends),
                 list_array(_parity(hashes, at), np.arange(len(count) + 1) * PARITY_LONGS),
                 pa.array([_long_parity(hashes[start:stop]) for start, stop in zip(at[:-1], at[1:])], pa.binary())],
                ["id", "n", "node", "first", "parity", "long_parity"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, n long, node long, first array<long>, parity array<long>, long_parity binary")


def _regions(sets: DataFrame) -> DataFrame:
    """Regions with two members at least; large ones are cut into blocks, of which each two meet in one region."""
    rows = sets.select("node", F.explode("first").alias("region")) \
        .withColumn("members", F.count("*").over(Window.partitionBy("region"))).where("members > 1") \
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS)).withColumn("block", F.expr("pmod(xxhash64(node), blocks)")) \
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return rows.select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"), "node")


def _whole_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by region so that none cuts a region."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        regions = batch.column("region").to_numpy()
        cut = int(np.searchsorted(regions, regions[-1])) if len(regions) else 0
        if cut or (held and len(regions) and held[-1].column("region")[-1].as_py() != regions[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        if len(regions):
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _distance(sketches: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches[one] ^ sketches[other]).sum(axis=1, dtype=np.int64)


def _window_pairs(regions: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, smaller nodes and doubt of the pairs that may link and are in different components.

    Doubt is zero for a pair that most likely links and grows with its estimated distance.
    """
    node, root, n = (regions.column(name).to_numpy() for name in ("node", "root", "n"))
    sketches = regions.column("parity").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_LONGS)
    names = regions.column("region").to_numpy()
    new = np.concatenate([[True], names[1:] != names[:-1]])
    region = np.cumsum(new) - 1
    near = _distance(sketches, np.arange(len(node)), np.flatnonzero(new)[region])
    bits = 64 * PARITY_LONGS
    place = region * 2 * bits + near
    order = np.argsort(place, kind="stable")
    node, root, n, sketches, place, near, region = (x[order] for x in (node, root, n, sketches, place, near, region))
    reach = np.minimum(near + n * (100 - percent) // percent + 1, 2 * bits - 1)
    partners = np.searchsorted(place, region * 2 * bits + reach, side="right") - np.arange(len(node)) - 1
    ends = np.cumsum(partners)
    first = 0
    while first < len(node):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
        count = partners[first:last]
        one = np.repeat(np.arange(first, last), count)
        other = one + 1 + np.arange(len(one)) - np.repeat(ends[first:last] - count - done, count)
        may = (root[one] != root[other]) & (100 * np.minimum(n[one], n[other]) >= percent * np.maximum(n[one], n[other]))
        one, other = one[may], other[may]
        apart, most = _distance(sketches, one, other), (100 - percent) * (n[one] + n[other])
        may = (100 + percent) * apart <= most
        one, other, apart, most = one[may], other[may], apart[may], most[may]
        likely = -bits / 2 * np.log(np.maximum(1 - 2 * apart / bits, 1e-9))
        doubt = np.clip(20 * (100 + percent) * likely / np.maximum(most, 1) - 18, 0, 99).astype(np.int64)
        yield np.maximum(node[one], node[other]), np.minimum(node[one], node[other]), doubt
        first = last


def _candidates(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs to compare: ``every`` one that may link two components, or the most likely one of each node."""
    def emit(batches):
        for regions in _whole_regions(batches):
            for node, pivot, doubt in _window_pairs(regions, percent):
                if not every:
                    order = np.lexsort((pivot, doubt, node))
                    order = order[np.concatenate([[True], np.diff(node[order]) != 0])[:len(order)]]
                    node, pivot, doubt = node[order], pivot[order], doubt[order]
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(pivot), pa.array(doubt)], ["node", "pivot", "doubt"])

    pairs = members.select("region", "node", "root", "n", "parity").repartition("region").sortWithinPartitions("region", "node") \
        .mapInArrow(emit, "node long, pivot long, doubt long")
    if every:
        return pairs.select("node", "pivot").distinct()
    return pairs.groupBy("node").agg(F.min(F.struct("doubt", "pivot")).alias("best")).select("node", "best.pivot")


def _worth_reading(pairs: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """The pairs that the long parity bits of both sets allow to link."""
    def check(batches):
        for batch in batches:
            may = []
            for n, one, other in zip(batch.column("sizes").to_pylist(), batch.column("long_parity"), batch.column("pivot_parity")):
                short, long = sorted((np.frombuffer(bits.as_buffer(), np.uint8) for bits in (one, other)), key=len)
                folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
                may.append((100 + percent) * int(np.bitwise_count(folded ^ short).sum(dtype=np.int64)) <= (100 - percent) * n)
            yield batch.select(["node", "pivot"]).filter(pa.array(may, pa.bool_()))

    own = details.select("node", "n", "long_parity")
    return pairs.join(own.toDF("pivot", "pivot_n", "pivot_parity"), "pivot").join(own, "node") \
        .select("node", "pivot", F.expr("n + pivot_n").alias("sizes"), "long_parity", "pivot_parity") \
        .mapInArrow(check, "node long, pivot long")


def _linked(texts: DataFrame, ids: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough.

    Texts travel once for each pair, to a group that starts with the pivot's text.
    """
    def compare(batches):
        pivot, pivot_set = None, None
        for batch in batches:
            for rows, hashes, at, found in _sets([batch], words):
                group, node, heads = (rows.column(name).to_pylist() for name in ("pivot", "node", "head"))
                links = []
                for row in np.flatnonzero(found == rows.column("node").to_numpy()):  # others only share the id
                    own = hashes[at[row]:at[row + 1]]
                    if heads[row]:
                        pivot, pivot_set = group[row], own
                    elif group[row] == pivot:
                        shared = int((pivot_set[np.minimum(np.searchsorted(pivot_set, own), len(pivot_set) - 1)] == own).sum())
                        if 100 * shared >= percent * (len(own) + len(pivot_set) - shared):
                            links.append((node[row], pivot))
                yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["node", "root"])

    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("parts"))
    dealt = pairs.join(sizes, "pivot").select("pivot", F.expr("pmod(xxhash64(node), parts)").alias("part"), "node")
    heads = dealt.select("pivot", "part", F.col("pivot").alias("node"), F.lit(True).alias("head")).distinct()
    wanted = keep(dealt.withColumn("head", F.lit(False)).union(heads).join(ids, "node").select("id", "pivot", "part", "node", "head"), "compared")
    return texts.join(small(wanted), "id").repartition("pivot", "part").sortWithinPartitions("pivot", "part", F.desc("head")) \
        .mapInArrow(compare, "node long, root long")


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, exactly and over whole texts.

    Texts are split at ASCII white space after lower-casing A-Z; a document's
    set holds its distinct runs of ``words`` words, or its whole sequence if it
    is shorter.  Two documents link if their sets' Jaccard similarity is at
    least ``percent`` hundredths.  Returns one row for each input row: the id
    column, ``n_shingles`` and ``component_id``, the smallest id that links
    reach, the row's own included.

    A null or blank text has no shingles and links with nothing.  A row without
    an id gets its own null ``component_id`` and links with nothing.  Rows that
    repeat an id are compared each with its own text.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = keep(_signatures(texts, words, percent, _common_shingles(texts, words)), "signatures", batch_rows=TEXTS_AT_ONCE)
    roots = _components(texts, signed.where("n > 0 and id is not null"), words, percent)

    named = signed.select("id", "n", "node").join(roots, "node", "left") \
        .withColumn("root", F.when(F.expr("n > 0 and id is not null"), F.coalesce("root", "node")))
    least = named.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return named.join(least, "root", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def _components(texts: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Component (``root``) of every set (``node``) that links to a smaller one."""
    sets = signed.groupBy("node").agg(F.first("first").alias("first"))
    details = signed.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("parity").alias("parity"),
                                         F.first("long_parity").alias("long_parity"))
    regions = keep(_regions(sets), "regions")
    details = keep(details.join(regions.select("node").distinct(), "node", "left_semi"), "region-sets")
    links, tested = signed.sparkSession.createDataFrame([], "node long, root long"), None
    for every in (False, False, True):
        members = regions.join(details.select("node", "n", "parity"), "node").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
        pairs = _candidates(members, percent, every)
        if tested is not None:
            pairs = pairs.join(tested, ["node", "pivot"], "left_anti")
        pairs = keep(pairs, "pairs")
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        likely = keep(_worth_reading(pairs, details, percent), "likely-pairs", batch_rows=TEXTS_AT_ONCE)
        found = keep(_linked(texts, details.select("node", "id"), likely, words, percent), "links", batch_rows=TEXTS_AT_ONCE)
        if not found.isEmpty():
            links = connected_components(links.union(found))
    return links
