"""Cleaning rules of delivery history on hand-made rows (odd values on purpose)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from delaycast.config import CATEGORICAL_FEATURES, MEASURES
from delaycast.functions.dates import parse_history_instant
from delaycast.functions.text import clean_header_name, text_to_number
from delaycast.operators import prepare as ops
from delaycast.schemas import RAW_HISTORY
from delaycast.sources.history import MissingColumnsError, require_columns


def raw_row(source_id, scheduled, delivered, **over):
    values = {c: "x" for c in CATEGORICAL_FEATURES}
    values.update({m: "1" for m in MEASURES})
    values.update(over)
    return Row(source_id=source_id, **{c: values[c] for c in CATEGORICAL_FEATURES},
               **{m: values[m] for m in MEASURES},
               scheduled_delivery_date=scheduled, delivered_date=delivered)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_HISTORY)


def test_dates_drop_bad_rows_and_count_them(spark):
    from pyspark.sql import Observation

    rows = [raw_row(1, "2021-03-01", "2021-03-05"), raw_row(2, "31/02/2021", "2021-03-05"),
            raw_row(3, "2021-13-40", "2021-03-05"), raw_row(4, " 03/01/2021 ", "2021-03-01 10:00:00"),
            raw_row(5, "Date Not Captured", None), raw_row(6, "2021-02-29", "2021-03-01")]
    obs = Observation("dates")
    valid = ops.valid_delivery_dates(frame(spark, rows), obs).select("source_id", "scheduled_at").collect()
    assert sorted(r.source_id for r in valid) == [1, 4]
    assert obs.get["dropped_rows"] == 4
    assert {r.source_id: r.scheduled_at for r in valid}[4] == dt.datetime(2021, 3, 1)


def test_delay_days_use_elapsed_time(spark):
    rows = [raw_row(1, "2021-03-01", "2021-03-01"),
            raw_row(2, "2021-03-01 23:00:00", "2021-03-02 01:00:00"),
            raw_row(3, "2021-03-01 01:00:00", "2021-03-01 00:00:00"),
            raw_row(4, "2021-03-01", "2021-03-03")]
    got = {r.source_id: (r.delay_days, r.delayed)
           for r in ops.prepare_history(frame(spark, rows)).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (-1, 0), 4: (2, 1)}


def test_categoricals_are_stripped_and_blanks_become_unknown(spark):
    # made-up values: tab, no-break space, ideographic space and an upper-cased variant
    rows = [raw_row(1, "2021-03-01", "2021-03-02", country=None, shipment_mode="\tAir\u00a0",
                    vendor="  ", brand="\u00a0Generic\u3000", managed_by="AIR")]
    r = ops.prepare_history(frame(spark, rows)).first()
    assert (r.country, r.shipment_mode, r.vendor, r.brand, r.managed_by) == (
        "Unknown", "Air", "Unknown", "Generic", "AIR")


def test_measures_keep_only_plain_numbers(spark):
    rows = [raw_row(i, "2021-03-01", "2021-03-02", line_item_quantity=v)
            for i, v in enumerate([" 7 ", "included", "inf", "1,000", "12d", "0", "-1.5e3", "nan"])]
    got = {r.source_id: r.line_item_quantity for r in ops.prepare_history(frame(spark, rows)).collect()}
    assert got == {0: 7.0, 1: None, 2: None, 3: None, 4: None, 5: 0.0, 6: -1500.0, 7: None}


def test_ratio_features_treat_zero_as_missing(spark):
    df = spark.createDataFrame([(1, 2.0, 0.0, 4.0, 0.0)],
                               "source_id long, line_item_quantity double, line_item_value double, "
                               "weight double, freight_cost double")
    r = ops.ratio_features(df).first()
    assert (r.value_per_unit, r.weight_per_unit, r.freight_per_kg, r.freight_value_ratio) == (
        None, 2.0, 0.0, None)


def test_complete_late_freight_bounds(spark):
    rows = [raw_row(i, "2021-03-01", "2021-03-09", freight_cost=f)
            for i, f in enumerate(["0.99", "1", "50000", "50000.01"])]
    kept = ops.complete_late_shipments(ops.prepare_history(frame(spark, rows)))
    assert sorted(r.source_id for r in kept.collect()) == [1, 2]


def test_header_repair_and_required_columns(spark):
    assert clean_header_name("\u00ef\u00bb\u00bfID") == "ID"
    assert clean_header_name("\ufeffID") == "ID"
    assert clean_header_name("  Country\t") == "Country"
    df = spark.createDataFrame([(1, "a")], "source_id long, country string")
    try:
        require_columns(df)
    except MissingColumnsError as exc:
        assert exc.missing == sorted(exc.missing) and "delivered_date" in exc.missing
        assert "country" not in exc.missing
    else:
        raise AssertionError("missing columns were not reported")


def test_scoring_input_keeps_bad_dates(spark):
    df = spark.createDataFrame(
        [(1, "2025-02-30", 1.0), (2, " 2025-02-03 ", float("nan")), (3, None, 2.0)],
        "request_id long, scheduled_delivery_date string, line_item_quantity double")
    for c in CATEGORICAL_FEATURES:
        df = df.withColumn(c, df.request_id.cast("string"))
    for m in MEASURES[1:]:
        df = df.withColumn(m, df.line_item_quantity)
    got = {r.request_id: (r.scheduled_year, r.scheduled_quarter, r.line_item_quantity)
           for r in ops.prepare_scoring_input(df).collect()}
    assert got == {1: (None, None, 1.0), 2: (2025, 1, None), 3: (None, None, 2.0)}


def test_a_clock_has_no_second_60(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",)], "text string")
    parsed = [r[0] for r in rows.select(F.unix_micros(parse_history_instant("text"))).collect()]
    assert parsed[0] is None and parsed[1] is not None


def test_each_text_is_trimmed_once_for_its_value():
    for value in (parse_history_instant("text"), text_to_number("text")):
        assert str(value).count("trim(") == 1
