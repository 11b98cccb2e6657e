"""Raw delivery-history exports: header repair, required columns, all-text ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import REQUIRED_HISTORY_COLUMNS
from ..functions.text import clean_header_name, null_tokens_to_null


class MissingColumnsError(ValueError):
    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


class MissingIdentityError(ValueError):
    pass


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename columns with byte-order marks and outer white space removed."""
    return df.toDF(*[clean_header_name(c) for c in df.columns])


def column_presence(columns: list[str],
                    required: tuple[str, ...] = REQUIRED_HISTORY_COLUMNS) -> list[tuple[int, str, bool]]:
    present = set(columns)
    return [(i + 1, name, name in present) for i, name in enumerate(required)]


def require_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_HISTORY_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every missing column in sorted order."""
    missing = [name for _, name, ok in column_presence(df.columns, required) if not ok]
    if missing:
        raise MissingColumnsError(missing)
    return df


def identity_column(columns: list[str]) -> str:
    """First column whose name ends in ``id`` (any case): the export row id."""
    for name in columns:
        if name.lower().endswith("id"):
            return name
    raise MissingIdentityError("the export has no id column (a header ending in 'ID')")


def ingest_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load raw history exports from a file or folder as text.

    Types are never inferred: CSV is read as strings, Parquet with its stored
    types, then every required column is cast to string and the id to long.
    Headers are repaired, all missing required columns are reported together,
    and exact missing-value tokens become null.  A missing path fails, and so
    does a CSV folder whose files order their columns differently.
    """
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False).option("enforceSchema", False)
    raw = clean_headers(reader.format(fmt).load(path))
    require_columns(raw)
    id_col = identity_column(raw.columns)
    return raw.select(
        F.col(id_col).cast(T.LongType()).alias("source_id"),
        *[null_tokens_to_null(F.col(c).cast(T.StringType())).alias(c)
          for c in REQUIRED_HISTORY_COLUMNS],
    )
