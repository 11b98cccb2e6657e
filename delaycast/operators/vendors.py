"""Vendors' lateness over time, from counts for each vendor and day.

Rows are counted by vendor and day before anything is ordered, so the windows
run over one row for each day that a vendor has, however large its share of the
history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import NULL_TOKENS
from ..functions.dates import utc_date, whole_days_between
from ..functions.text import normalize_category, strip_ws
from .prepare import delay_label_columns, valid_delivery_dates, with_parsed_dates

NOT_YET_DELIVERED = ("pending", *NULL_TOKENS)


def waiting_times(raw: DataFrame) -> DataFrame:
    """Share of each vendor's shipments still outstanding, by days after schedule.

    The product-limit estimate: open shipments count as at risk up to their age
    at the latest delivery in the table.  Delivered texts that are no date and
    don't mean "not yet" are left out; copies count once.
    """
    rows = with_parsed_dates(raw).select("source_id", "vendor", "delivered_date", "scheduled_at", "delivered_at")
    latest = rows.agg(F.max("delivered_at").alias("latest"))  # one row
    is_open = F.coalesce(strip_ws("delivered_date"), F.lit("")).isin(*NOT_YET_DELIVERED)
    known = rows.where(F.col("scheduled_at").isNotNull() & (F.col("delivered_at").isNotNull() | is_open)).dropDuplicates(["source_id"])
    latest_instant = F.lit(latest.first()["latest"])
    days = whole_days_between("scheduled_at", F.coalesce("delivered_at", latest_instant))
    counts = known.groupBy(normalize_category("vendor").alias("vendor"), days.alias("delay_days")).agg(
        F.count("delivered_at").alias("delivered"), F.count(F.lit(1)).alias("rows"))
    later = Window.partitionBy("vendor").orderBy(F.desc("delay_days"))
    at_risk = counts.withColumn("at_risk", F.sum("rows").over(later)).where("delivered > 0")
    earlier = Window.partitionBy("vendor").orderBy("delay_days")
    left = F.sum(F.log1p(-F.col("delivered") / F.col("at_risk"))).over(earlier)
    return at_risk.select("vendor", "delay_days", "delivered", "at_risk",
                          F.when(F.col("delivered") < F.col("at_risk"), F.exp(left)).otherwise(0.0).alias("outstanding_share"))


def track_record(raw: DataFrame) -> DataFrame:
    """Every history row with its vendor's lateness as known when its scheduled day begins.

    A shipment counts once it has been due for 24 hours.  Whether it is late is
    known by then, whenever it arrives.  Copies count once.
    """
    day = lambda column: F.unix_date(utc_date(column))
    begun = F.when(F.unix_micros("scheduled_at") > day("scheduled_at").cast("long") * 86_400_000_000, 1).otherwise(0)
    rows = valid_delivery_dates(raw).dropDuplicates(["source_id"]).select(
        "source_id", normalize_category("vendor").alias("vendor"), day("scheduled_at").alias("day"),
        (day("scheduled_at") + 1 + begun).alias("due"), (day("delivered_at") + 1).alias("arrived"), *delay_label_columns()).checkpoint()

    def events(at, due, late, closed):
        return rows.select("vendor", at.alias("day"), *[value.cast("long").alias(name) for name, value in
                                                        (("due", due), ("late", late), ("closed", closed))])

    none, one = F.lit(0), F.lit(1)
    changes = events(F.col("due"), one, F.col("delayed"), none) \
        .union(events(F.greatest("due", "arrived"), none, none, one)).union(events(F.col("day"), none, none, none))
    until = Window.partitionBy("vendor").orderBy("day")
    sums = [F.sum(name).alias(name) for name in ("due", "late", "closed")]
    record = changes.groupBy("vendor", "day").agg(*sums).select(
        "vendor", "day", *[F.sum(name).over(until).alias(name) for name in ("due", "late", "closed")])
    return rows.select("source_id", "vendor", "day").join(record, ["vendor", "day"]).select(
        "source_id", "vendor", F.col("due").alias("due_shipments"), F.col("late").alias("late_shipments"),
        F.when(F.col("due") > 0, F.col("late") / F.col("due")).alias("late_share"), (F.col("due") - F.col("closed")).alias("outstanding"))
