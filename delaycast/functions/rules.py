"""Ordered validation rules: the name of the first rule a row breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """``rules`` are (broken, name) pairs in priority order; null when none is broken.

    A rule whose test is null counts as not broken, so tests must be written
    null-safe (see :func:`delaycast.functions.text.is_finite`).
    """
    chain = None
    for broken, name in rules:
        test = F.coalesce(broken, F.lit(False))
        chain = F.when(test, F.lit(name)) if chain is None else chain.when(test, F.lit(name))
    return chain.otherwise(F.lit(None).cast("string"))
