"""Scalar business rules shared by the prescription, ledger and scoring jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import RiskBands
from .text import col_


def shipment_cost(value: str | Column = "line_item_value",
                  freight: str | Column = "freight_cost") -> Column:
    """Line value plus freight; freight counts only when it is a number above 0.

    Null, NaN and negative freight count as 0.  A null or NaN value gives
    null; an infinite value stays infinite.
    """
    v, f = col_(value), col_(freight)
    # NaN compares above every number in Spark, so it is excluded explicitly.
    freight_part = F.when(~F.isnan(f) & (f > 0), f).otherwise(F.lit(0.0))
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double")).otherwise(v + freight_part)


def risk_level(probability: str | Column = "delay_probability",
               bands: RiskBands = RiskBands()) -> Column:
    """HIGH at >= 0.70, MEDIUM at >= 0.40, else LOW; null or NaN gives null."""
    p = col_(probability)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(p >= F.lit(bands.high), F.lit("HIGH"))
        .when(p >= F.lit(bands.medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
