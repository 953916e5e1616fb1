"""Bounded random samples of labelled rows for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """About ``most`` rows, never over 1.2 times as many, chosen by a seeded hash of doc_id.

    ``rows`` are counted first, so no text is read for rows outside the sample.
    """
    total = rows.select("doc_id").count()
    scale = 1 << 30
    share = min(scale, most * scale // max(total, 1))
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(scale)) < share).limit(most * 6 // 5)
