"""Calibrate delay scores: the late share that each score really stands for.

The calibrated value is the least-squares fit that never falls as the score
rises.  It comes from pooling neighbours whose late shares are in the wrong
order until none is left.  Scores are spread by range and pooled inside each
range; what a range has pooled stays together in the whole fit, so only the
pools are brought together for each run.  Pools of a range have rising late
shares, which are different fractions, so n rows leave about ``n ** (2 / 3)`` of
them in a range at the very most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RiskBands
from ..functions.business import risk_level
from ..session import shuffle_partitions
from .metrics import SCORE, score_histogram

BOUND_TOLERANCE = 1e-9


def pool_neighbours(cells: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(cells, late, rows)`` of each pool, for ``(late, rows)`` cells by rising score."""
    pools: list[tuple[int, int, int]] = []
    for late, rows in cells:
        pool = (1, int(late), int(rows))
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:  # share before >= share now
            pool = tuple(a + b for a, b in zip(pools.pop(), pool))
        pools.append(pool)
    return pools


def _pooled_ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to every score the lowest score of its pool inside this range, and the pool's counts."""
    rest = list(frames)
    cells = pd.concat(rest, ignore_index=True) if rest else pd.DataFrame(columns=["run_name"])
    for _, run in cells.groupby("run_name", sort=False, dropna=False):
        pools = pool_neighbours(zip(run["pos"], run["rows"]))
        sizes = [size for size, _, _ in pools]
        first = pd.Series(range(len(pools))).repeat(sizes).to_numpy()
        starts = run["score"].to_numpy()[[sum(sizes[:0]), *pd.Series(sizes).cumsum().to_numpy()[:-1]]]
        yield run.assign(pool=starts[first], pool_late=[pools[i][1] for i in first], pool_rows=[pools[i][2] for i in first])


def _pooled_run(pools: pd.DataFrame) -> pd.DataFrame:
    """The calibrated value of each pool of one run."""
    pools = pools.sort_values("pool")
    merged = pool_neighbours(zip(pools["pool_late"], pools["pool_rows"]))
    shares = [late / rows for size, late, rows in merged for _ in range(size)]
    return pools[["run_name", "pool"]].assign(calibrated_probability=shares)


def calibrate_risk(scored: DataFrame, bands: RiskBands = RiskBands()) -> DataFrame:
    """Calibrated probability and risk band of every distinct score of each run.

    Null and NaN scores are left out.  A calibrated value within
    ``BOUND_TOLERANCE`` of a band's bound counts as reaching it.
    """
    cells = score_histogram(scored.where(~F.isnan(SCORE))).select("run_name", (F.col("score") + 0.0).alias("score"), "pos", "rows")
    spread = cells.repartitionByRange(shuffle_partitions(scored.sparkSession), "run_name", "score").sortWithinPartitions("run_name", "score")
    pooled = spread.mapInPandas(_pooled_ranges, "run_name string, score double, pos long, rows long, "
                                                "pool double, pool_late long, pool_rows long").checkpoint()
    pools = pooled.where("score = pool").select("run_name", "pool", "pool_late", "pool_rows")
    values = pools.groupBy("run_name").applyInPandas(_pooled_run, "run_name string, pool double, calibrated_probability double")
    return pooled.join(values, ["run_name", "pool"]).select(
        "run_name", F.col("score").alias(SCORE), F.col("rows").alias("row_count"), F.col("pos").alias("late_rows"),
        "calibrated_probability", risk_level("score", bands).alias("risk_level"),
        risk_level(F.col("calibrated_probability") + BOUND_TOLERANCE, bands).alias("calibrated_risk_level"))
