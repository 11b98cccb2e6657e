"""Delivery-history preparation: dates, labels, categoricals, measures, extras.

All steps are column expressions over one scan; the only shuffles are the
identity join back to the export and the de-duplication of export copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, MEASURES, UNKNOWN
from ..functions.business import shipment_cost
from ..functions.dates import parse_history_instant, parse_iso_date, utc_date, whole_days_between
from ..functions.text import finite_or_null, normalize_category, text_to_number
from ..schemas import TRAINING_TABLE
from ..sources.history import identity_column


def with_parsed_dates(raw: DataFrame) -> DataFrame:
    """Add ``scheduled_at`` and ``delivered_at``, each text parsed once per row.

    Parsing is the costliest step of preparation and its result feeds the
    filter, the calendar parts and the delay.  Produced through a one-element
    ``inline`` (a generator), the parsed columns are plain attributes to the
    optimizer: it can neither copy the parse into each consumer nor push the
    date filter below it.
    """
    parsed = F.struct(parse_history_instant("scheduled_delivery_date").alias("scheduled_at"),
                      parse_history_instant("delivered_date").alias("delivered_at"))
    return raw.select("*", F.inline(F.array(parsed)))


def _dates_valid() -> Column:
    return F.col("scheduled_at").isNotNull() & F.col("delivered_at").isNotNull()


def valid_delivery_dates(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Rows whose scheduled and delivered dates both parse, with the instants.

    When an ``Observation`` is given it receives ``input_rows`` and
    ``dropped_rows`` once an action runs over the result.
    """
    parsed = with_parsed_dates(raw)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~_dates_valid()).alias("dropped_rows"),
        )
    return parsed.filter(_dates_valid())


def calendar_columns(ts: str | Column = "scheduled_at") -> list[Column]:
    day = utc_date(ts)
    return [F.year(day).alias("scheduled_year"), F.month(day).alias("scheduled_month"),
            F.quarter(day).alias("scheduled_quarter")]


def normalized_categoricals() -> list[Column]:
    return [normalize_category(c).alias(c) for c in CATEGORICAL_FEATURES]


def coerced_measures() -> list[Column]:
    return [text_to_number(c).alias(c) for c in MEASURES]


def delay_label_columns() -> list[Column]:
    days = whole_days_between("scheduled_at", "delivered_at")
    return [days.alias("delay_days"), F.when(days > 0, 1).otherwise(0).alias("delayed")]


def prepare_history(raw: DataFrame, observation: Observation | None = None,
                    keep_instants: bool = False, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Raw export rows to the training table: 19 features and two labels.

    Rows with an unusable date are dropped; exact repeats are kept.  The
    delivered date never reaches the output, so it cannot leak into a model.
    """
    valid = valid_delivery_dates(raw, observation)
    extra = (["scheduled_at"] if keep_instants else []) + [
        F.col(c).alias(f"raw_{c}") for c in keep_raw]
    return valid.select(
        "source_id", *normalized_categoricals(), *coerced_measures(), *calendar_columns(),
        *delay_label_columns(), *extra)


def label_distribution(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("delayed").agg(F.count(F.lit(1)).alias("row_count"))


def ratio_columns() -> list[Column]:
    """Value and weight per unit, freight per kilogram and per value.

    Zero quantity, value or weight counts as missing wherever it appears;
    zero freight stays 0.
    """
    q = F.nullif(F.col("line_item_quantity"), F.lit(0.0))
    v = F.nullif(F.col("line_item_value"), F.lit(0.0))
    w = F.nullif(F.col("weight"), F.lit(0.0))
    f = F.col("freight_cost")
    return [(v / q).alias("value_per_unit"), (w / q).alias("weight_per_unit"),
            (f / w).alias("freight_per_kg"), (f / v).alias("freight_value_ratio")]


def ratio_features(prepared: DataFrame) -> DataFrame:
    """The four ratio features of every prepared row."""
    return prepared.select("source_id", *ratio_columns())


def with_ratio_features(prepared: DataFrame) -> DataFrame:
    return prepared.select("*", *ratio_columns())


def prepare_scoring_input(requests: DataFrame, key: str = "request_id",
                          extra: list[str | Column] | tuple = ()) -> DataFrame:
    """Requests mapped to the 19 model features; no row is dropped.

    A scheduled date that is not a real ``yyyy-MM-dd`` day leaves the three
    calendar features null (the model fills them with training medians).
    """
    day = parse_iso_date("scheduled_delivery_date", trim=True)
    return requests.select(
        key,
        *extra,
        *normalized_categoricals(),
        *[finite_or_null(c).alias(c) for c in MEASURES],
        F.year(day).alias("scheduled_year"),
        F.month(day).alias("scheduled_month"),
        F.quarter(day).alias("scheduled_quarter"),
    )


def complete_late_shipments(prepared: DataFrame) -> DataFrame:
    """Late rows with every attribute present and freight in [1, 50000].

    Input categoricals are normalised, so null and blank already read Unknown.
    """
    cats_known = [F.col(c) != UNKNOWN for c in CATEGORICAL_FEATURES]
    measures_present = [F.col(c).isNotNull() for c in MEASURES]
    keep = F.col("delayed") == 1
    for test in cats_known + measures_present:
        keep = keep & test
    keep = keep & F.col("freight_cost").between(1.0, 50000.0)
    carried = [c for c in prepared.columns if c.startswith("raw_")]
    return prepared.filter(keep).select(
        "source_id", *CATEGORICAL_FEATURES, *MEASURES, "delay_days", *carried)


def export_identity(raw: DataFrame) -> DataFrame:
    """One row per export id with its raw scheduled-date text.

    Rows sharing an id are copies, so keeping one per id loses nothing.
    """
    id_col = identity_column(raw.columns)
    return (raw.select(F.col(id_col).cast("long").alias("source_id"), "scheduled_delivery_date")
               .dropDuplicates(["source_id"]))


def attach_source_identity(prepared: DataFrame, raw: DataFrame) -> DataFrame:
    """Prepared rows with their export id, raw scheduled text and its UTC day.

    A prepared row without a source row fails the job inside the tasks, so no
    separate counting pass is needed.
    """
    ident = export_identity(raw).withColumn("_found", F.lit(True))
    joined = prepared.select("source_id", "delay_days").join(ident, "source_id", "left")
    checked_text = F.when(
        F.col("_found").isNull(),
        F.raise_error(F.concat(F.lit("prepared row has no source row: "),
                               F.col("source_id").cast("string"))),
    ).otherwise(F.col("scheduled_delivery_date"))
    return joined.select(
        "source_id",
        checked_text.alias("scheduled_delivery_date"),
        utc_date(parse_history_instant("scheduled_delivery_date")).alias("scheduled_date"),
        "delay_days",
    )


def top_late_shipments(complete_late: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most delayed complete late shipments, copies counted once.

    ``complete_late`` carries each row's export id and its raw scheduled-date
    text (``raw_scheduled_delivery_date``), the identity of the export row it
    came from.  Copies share an id, so they are removed first (partial
    aggregation absorbs a hot id); the top ``k`` is then taken per partition
    and merged.
    """
    distinct = complete_late.dropDuplicates(["source_id"])
    top = distinct.orderBy(F.desc("delay_days"), F.asc("source_id")).limit(k)
    # At most k rows remain, so ranking them in one partition is fine.
    order = Window.orderBy(F.desc("delay_days"), F.asc("source_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "source_id",
        utc_date(parse_history_instant("raw_scheduled_delivery_date")).alias("scheduled_date"),
        "country", "vendor", "shipment_mode", "product_group", "delay_days",
        shipment_cost("line_item_value", "freight_cost").alias("actual_cost"),
    )


def conform_training_table(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRAINING_TABLE])


def vendor_scorecard(prepared: DataFrame) -> DataFrame:
    """Delivery record of each vendor; the quantiles of its delays are exact.

    Spark counts each vendor's distinct whole-day delays before the shuffle, so
    a vendor with a large share of the history costs a small histogram.
    """
    late = F.col("delayed") == 1
    return prepared.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(late).alias("late_shipments"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"), F.avg("delay_days").alias("mean_delay_days"),
        F.percentile("delay_days", 0.5).alias("median_delay_days"),
        F.percentile("delay_days", 0.9).alias("p90_delay_days"),
        F.sum(F.when(late, F.coalesce("line_item_value", F.lit(0.0))).otherwise(0.0)).alias("late_value"))
