"""Ingest of raw exports: CSV folders with damaged headers, tokens, missing columns."""

from __future__ import annotations

import os
import pathlib

import pytest

from delaycast.config import REQUIRED_HISTORY_COLUMNS
from delaycast.operators import prepare as ops
from delaycast.sources.history import MissingColumnsError, MissingIdentityError, ingest_history


def write_csv(folder: str, name: str, header: list[str], rows: list[list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for row in rows:
            fh.write(",".join(row) + "\n")


def test_csv_folder_with_damaged_headers(spark, scratch):
    # made-up export rows; headers carry byte-order marks and spaces on purpose
    header = ["\u00ef\u00bb\u00bfID"] + [f" {c} " for c in REQUIRED_HISTORY_COLUMNS[:-1]] + ["\ufeffdelivered_date"]
    row = ["7"] + ["Air"] * 12 + ["10", "N/A", "5", "NA", "2021-03-01", "2021-03-04"]
    write_csv(scratch + "/exports", "part-1.csv", header, [row])
    write_csv(scratch + "/exports", "part-2.csv", header, [["8"] + row[1:]])
    raw = ingest_history(spark, scratch + "/exports", fmt="csv")
    assert raw.columns == ["source_id", *REQUIRED_HISTORY_COLUMNS]
    got = {r.source_id: (r.line_item_value, r.freight_cost) for r in raw.collect()}
    assert got == {7: (None, None), 8: (None, None)}
    prepared = ops.prepare_history(raw).collect()
    assert [r.delay_days for r in prepared] == [3, 3]


def test_missing_columns_are_listed_sorted(spark, scratch):
    header = ["ID", "country", "vendor"]
    write_csv(scratch + "/bad", "part.csv", header, [["1", "x", "y"]])
    with pytest.raises(MissingColumnsError) as info:
        ingest_history(spark, scratch + "/bad", fmt="csv")
    assert info.value.missing == sorted(set(REQUIRED_HISTORY_COLUMNS) - {"country", "vendor"})


def test_no_identity_column_fails(spark, scratch):
    write_csv(scratch + "/noid", "part.csv", list(REQUIRED_HISTORY_COLUMNS), [["x"] * 18])
    with pytest.raises(MissingIdentityError):
        ingest_history(spark, scratch + "/noid", fmt="csv")


def test_missing_path_fails(spark, scratch):
    with pytest.raises(Exception):
        ingest_history(spark, scratch + "/nothing-here")


def test_csv_files_with_other_column_orders_are_refused(spark, scratch):
    columns = ["ID", *REQUIRED_HISTORY_COLUMNS]
    folder = pathlib.Path(scratch) / "exports"
    folder.mkdir()
    for name, header in (("a", columns), ("b", [columns[0], *reversed(columns[1:])])):
        (folder / f"{name}.csv").write_text(",".join(header) + "\n" + ",".join(["1"] * len(header)) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        ingest_history(spark, str(folder), "csv").collect()
