"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a hashed key.  A bounded sample, in which a row's chance
grows with its size, gives the boundaries of many small ranges with nearly equal
totals.  Exact totals of the ranges then place each row and with it the shard
boundaries.  A range that is overfull because many rows have one key is
subdivided by a row hash.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import keep

SAMPLE_PER_RANGE = 16

#: Share of a shard from which the rows of one key are divided among shards.
SPLIT_FROM = 1 / 8


def _splitters(rows: DataFrame, shards: int, ranges_per_shard: int, total: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Quantile boundaries from a size-weighted sample, and the keys that fill whole ranges.

    The sample has about ``SAMPLE_PER_RANGE`` draws for each range, whatever the table.
    """
    ranges = shards * ranges_per_shard
    step = max(1, total // (ranges * SAMPLE_PER_RANGE))
    draws = F.expr(f"_size div {step} + if(pmod(xxhash64(_spread, 1), {step}) < _size % {step}, 1, 0)")
    sample = sorted(rows.select("_key", "_spread", draws.alias("draws")).where("draws > 0").collect())
    wanted, seen, found = max(1, sum(row.draws for row in sample) / ranges), 0, []
    for row in sample:
        if seen + row.draws >= wanted * (len(found) + 1):
            found.append((row._key, row._spread))
            seen_ranges = int((seen + row.draws) // wanted)
            found += [found[-1]] * (seen_ranges - len(found))
        seen += row.draws
    filled = Counter(key for key, _ in found)
    often = sorted(key for key, count in filled.items() if count > SPLIT_FROM * ranges_per_shard)
    return sorted({(key, spread if key in often else -1) for key, spread in found}), often


def _range_number(splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or before a row, by binary search in a constant array."""
    if not splitters:
        return F.lit(0)
    bounds = ",".join(f"struct({key}L, {spread}L)" for key, spread in splitters)
    steps = ",".join(str(1 << bit) for bit in reversed(range(len(splitters).bit_length())))
    return F.expr(f"aggregate(array({steps}), 0, (at, step) -> if(at + step <= {len(splitters)} and "
                  f"element_at(array({bounds}), least(at + step, {len(splitters)})) <= struct(_key, _spread), at + step, at))")


def shard_by_size(rows: DataFrame, size: str, key: str, shards: int = 16, ranges_per_shard: int = 64) -> DataFrame:
    """Deal rows out to ``shards`` shards in which the sums of column ``size`` are nearly equal.

    Rows that agree in column ``key`` go to one shard unless they fill more than
    an eighth of it.  Adds ``shard``
    (from 0) and ``slot``, the row's gapless place in its shard, in place of any
    columns of these names; all other columns stay.  A null size counts as 0,
    null keys agree, repeated rows all stay, and an empty table stays empty.
    """
    own = [name for name in rows.columns if name not in ("shard", "slot")]
    half_hash = F.shiftrightunsigned(F.xxhash64("_place"), 1)
    rows = keep(rows.select(F.struct(*own).alias("_row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
                            F.shiftrightunsigned(F.xxhash64(key), 1).alias("_key"), F.monotonically_increasing_id().alias("_place"))
                .withColumn("_spread", half_hash).drop("_place"), "shard-rows")
    total = max(1, rows.agg(F.sum("_size")).first()[0] or 0)
    splitters, often = _splitters(rows, shards, ranges_per_shard, total)
    rows = rows.withColumn("_range", _range_number(splitters))

    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(F.sum("_size").alias("_total")) \
        .select("_range", F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_before"))
    by_key = Window.partitionBy("_range").orderBy("_key")
    by_row = Window.partitionBy("_range").orderBy("_key", "_spread")
    until_row = F.sum("_size").over(by_row.rowsBetween(Window.unboundedPreceding, 0))
    until_key = F.sum("_size").over(by_key.rangeBetween(Window.unboundedPreceding, 0))
    before_key = F.coalesce(F.sum("_size").over(by_key.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    split = F.col("_key").isin(often) if often else F.lit(False)
    middle = F.when(split, 2 * until_row - F.col("_size")).otherwise(before_key + until_key)
    placed = rows.withColumn("_middle", middle).join(F.broadcast(totals), "_range") \
        .withColumn("shard", F.least(F.lit(shards - 1), F.expr(f"((2 * _before + _middle) * {shards}) div {2 * total}")).cast("int"))
    placed = keep(placed.select("_row", "_range", "_key", "_spread", "shard"), "shard-places")

    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_range").count() \
        .select("shard", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_key", "_spread"))
    return placed.withColumn("_place", place).join(F.broadcast(counts), ["shard", "_range"]) \
        .select("_row.*", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot"))
