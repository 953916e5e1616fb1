"""Drift of price requests against the data that the price model was trained on."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lutetia.operators.compare import OPEN_BAND, ROOM_CLASSES, surface_band

# Each feature's class of a row, and the number of classes.
FEATURE_CLASSES = {
    "surface": (lambda: surface_band(F.col("surface")), OPEN_BAND[0]),
    "rooms": (lambda: F.least("rooms", F.lit(len(ROOM_CLASSES))), len(ROOM_CLASSES)),
    "district": (lambda: F.col("district"), 20),
}
LEAST_SHARE = 0.0001


def class_shares() -> list[Column]:
    """For each feature, the array of its classes' shares of the rows."""
    return [F.array(*[F.count_if(group() == k) / F.count(F.lit(1)) for k in range(1, classes + 1)]).alias(name)
            for name, (group, classes) in FEATURE_CLASSES.items()]


def stability_index(expected: Column, actual: Column, classes: int) -> Column:
    """Population stability index: the sum of (q - p) * ln(q / p) over the classes."""
    terms = []
    for k in range(classes):
        p, q = (F.greatest(shares[k], F.lit(LEAST_SHARE)) for shares in (expected, actual))
        terms.append((q - p) * F.ln(q / p))
    return reduce(add, terms)


def detect_data_drift(training: DataFrame, requests: DataFrame, limit: float = 0.2) -> DataFrame:
    """Per month and feature of the valid requests (``ts``, surface, rooms, district): index and whether it is above ``limit``."""
    expected = training.agg(*class_shares()).select(*[F.col(f).alias(f"{f}_trained") for f in FEATURE_CLASSES])
    monthly = requests.groupBy(F.trunc("ts", "month").alias("month")).agg(F.count(F.lit(1)).alias("requests"), *class_shares())
    found = F.array(*[F.struct(F.lit(f).alias("feature"), stability_index(F.col(f"{f}_trained"), F.col(f), n).alias("psi"))
                      for f, (_, n) in FEATURE_CLASSES.items()])
    return monthly.crossJoin(F.broadcast(expected)).select("month", "requests", F.explode(found).alias("x")).select(
        "month", "x.feature", "requests", "x.psi", (F.col("x.psi") > limit).alias("drifted"))
