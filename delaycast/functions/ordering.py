"""Running totals along a global order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
Instead the rows are range-partitioned on the ordering keys (balanced by
sampling, even when one group is huge), the partition assignment is fixed by a
reliable checkpoint, each partition computes local running sums, and the
per-partition totals (one row per partition, a proven small bound) give the
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, shuffle_partitions

_PART = "_range_part"


def running_totals(df: DataFrame, order: Sequence[str | Column], values: Sequence[str],
                   groups: Sequence[str] = (), prefix: str = "cum_",
                   partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v``: the inclusive running sum of each non-negative ``v``.

    Rows are ordered by ``groups`` then ``order``; sums restart in each group.
    The order should be total (unique keys) for a deterministic result.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    keys = [*[F.col(g) for g in groups], *[F.col(o) if isinstance(o, str) else o for o in order]]

    # The checkpoint pins which rows share a partition, so the offsets computed
    # below and the local sums agree even if a stage is recomputed.
    ranged = (df.repartitionByRange(n, *keys)
                .withColumn(_PART, F.spark_partition_id())
                .checkpoint(eager=True))

    local_w = (Window.partitionBy(_PART).orderBy(*keys)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_local_{v}") for v in values])

    totals = ranged.groupBy(_PART).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    # One row per partition: a window without partitionBy is fine at this size.
    before_w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(f"_total_{v}").over(before_w), F.lit(0)).alias(f"_offset_{v}")
                 for v in values])

    out = local.join(F.broadcast(offsets), _PART).select(
        *df.columns,
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}") for v in values])

    if groups:
        # Subtract what precedes each group's first row in the global order.
        base = out.groupBy(*groups).agg(
            *[F.min(F.col(f"{prefix}{v}") - F.col(v)).alias(f"_base_{v}") for v in values])
        out = out.join(base, list(groups)).select(
            *df.columns,
            *[(F.col(f"{prefix}{v}") - F.col(f"_base_{v}")).alias(f"{prefix}{v}") for v in values])
    return out


def global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of each row along a total order, computed in parallel."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_totals(counted, order, ["_one"], prefix="_pos", partitions=partitions)
    return out.withColumnRenamed("_pos_one", name).drop("_one")
