"""Readers for the inbound tables, always with their declared schema.

A tables folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Selecting columns after the read lets Catalyst prune the
scan to the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INBOUND_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one inbound table with its fixed schema."""
    return spark.read.schema(INBOUND_TABLES[name]).parquet(table_path(tables_dir, name))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_history")


def shipment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shipment_requests")


def forecast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_log")


def decision_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "decision_requests")


def outcome_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outcome_reports")


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


def scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_holdout")
