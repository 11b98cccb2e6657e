"""How far the values that are scored have moved away from those the models learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from ..functions.ordering import running_totals


def _value_counts(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Occurrences of each value of each feature in the history and in the requests, from one pass over each.

    A categorical's ``value`` and a numeric's ``number`` are filled.
    """
    cells = [F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"), F.lit(None).cast("double").alias("number"))
             for name in CATEGORICAL_FEATURES]
    cells += [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("string").alias("value"), F.col(name).cast("double").alias("number"))
              for name in NUMERIC_FEATURES]
    sides = [df.select(F.inline(F.array(*cells)), F.lit(past).alias("past"), F.lit(1 - past).alias("new")) for df, past in ((history, 1), (requests, 0))]
    return sides[0].union(sides[1]).where("value is not null or number is not null") \
        .groupBy("feature", "value", "number").agg(F.sum("past").alias("past"), F.sum("new").alias("new"))


def _share(count: str, total: str):
    return F.when(F.col(total) > 0, F.col(count) / F.col(total))


def feature_drift(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Distance between the two distributions of every model feature, from exact counts.

    A categorical's drift is half the summed difference of its values' shares; a
    numeric's is the largest difference of the two cumulative shares.
    ``unseen_share`` is the share of requests with a value that the history never
    had, or that lies outside the history's range.  Both are null where a side
    has no values.
    """
    totals = lambda counts: counts.groupBy("feature").agg(F.sum("past").alias("history_rows"), F.sum("new").alias("request_rows"))

    counts = _value_counts(history, requests).checkpoint()
    names, numbers = counts.where("value is not null"), counts.where("number is not null")
    gap = F.abs(_share("past", "history_rows") - _share("new", "request_rows"))
    categorical = names.join(F.broadcast(totals(names)), "feature").groupBy("feature", "history_rows", "request_rows").agg(
        (F.sum(gap) / 2).alias("drift"), F.sum(F.when(F.col("past") == 0, F.col("new")).otherwise(0)).alias("unseen"))

    known = numbers.where("past > 0").groupBy("feature").agg(F.min("number").alias("least"), F.max("number").alias("most"))
    bounds = totals(numbers).join(known, "feature", "left")
    gap = F.abs(_share("cum_past", "history_rows") - _share("cum_new", "request_rows"))
    outside = (F.col("number") < F.col("least")) | (F.col("number") > F.col("most"))
    numeric = running_totals(numbers, ["number"], ["past", "new"], groups=["feature"]).join(F.broadcast(bounds), "feature") \
        .groupBy("feature", "history_rows", "request_rows").agg(
            F.max(gap).alias("drift"), F.sum(F.when(outside, F.col("new")).otherwise(0)).alias("unseen"))

    features = history.sparkSession.createDataFrame([(name,) for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES], "feature string")
    both = features.join(categorical.union(numeric), "feature", "left").fillna(0, ["history_rows", "request_rows"])
    unseen = F.when((F.col("history_rows") > 0) & (F.col("request_rows") > 0), F.col("unseen") / F.col("request_rows"))
    return both.select("feature", "history_rows", "request_rows", "drift", unseen.alias("unseen_share"))
