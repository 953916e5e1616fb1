"""Exact, interpolated quantiles per group without holding a group in one task.

``PERCENTILE_CONT`` semantics: with ``n`` sorted values ``v[0..n-1]`` and
``h = (n - 1) * q``, the result is ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so one hot group (a district with a third of all sales) lands
in one task's memory. Here the work is split instead:

1. equal values of a group are counted with a map-side combined aggregation, so a
   value that many rows share is one row from then on;
2. every value gets an order-preserving bucket on a fine logarithmic scale
   (about 0.025% wide), and the counts are added up per ``(group, bucket)``;
3. running sums over each group's buckets locate the buckets that hold the
   ranks the quantiles need;
4. only the values of those few buckets are ranked exactly.

The answer is always exact; buckets only narrow the search.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GLOBAL = "__all__"
# Buckets per unit of natural logarithm, and an offset that keeps positive buckets
# above zero for every positive double (ln of the smallest one is about -745).
_PER_LN = 4096
_OFFSET = 746 * _PER_LN


def order_bucket(v: Column) -> Column:
    """A long that never decreases as ``v`` grows: fine log buckets, mirrored for negatives."""
    pos = F.floor(F.log(F.abs(v)) * _PER_LN) + _OFFSET
    return F.when(v > 0, pos).when(v < 0, -pos).otherwise(F.lit(0)).cast("long")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Mapping[str, float], sums: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``keys`` that has a non-null ``value``.

    Columns: the keys, ``n`` (non-null values), one double column per entry of
    ``quantiles`` (output name to fraction in [0, 1]) and ``sum_<c>`` for each column
    of ``sums`` over the same rows, so callers get counts and means from the same pass.
    """
    for q in quantiles.values():
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile fraction must lie in [0, 1], got {q}")
    keys = list(keys)
    group = keys or [_GLOBAL]
    base = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"),
                     *[F.col(c).cast("double").alias(f"_s_{c}") for c in sums])
    if not keys:
        base = base.withColumn(_GLOBAL, F.lit(0))
    values = (base.where(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*group, "_v")
              .agg(F.count(F.lit(1)).alias("_c"), *[F.sum(f"_s_{c}").alias(f"_s_{c}") for c in sums])
              .withColumn("_b", order_bucket(F.col("_v"))))

    per_bucket = values.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"),
                                                  *[F.sum(f"_s_{c}").alias(f"_bs_{c}") for c in sums])
    w_all = Window.partitionBy(*group)
    w_run = w_all.orderBy("_b")
    for c in sums:
        per_bucket = per_bucket.withColumn(f"sum_{c}", F.sum(f"_bs_{c}").over(w_all))
    per_bucket = (per_bucket.withColumn("n", F.sum("_bc").over(w_all))
                  .withColumn("_hi", F.sum("_bc").over(w_run))
                  .withColumn("_lo", F.col("_hi") - F.col("_bc")))

    # 1-based ranks each quantile needs: floor(h) + 1 and ceil(h) + 1.
    ranks: list[tuple[str, Column, Column, Column]] = []
    for name, q in quantiles.items():
        h = (F.col("n") - 1) * F.lit(float(q))
        ranks.append((name, h, F.floor(h) + 1, F.ceil(h) + 1))
    holds = F.lit(False)
    for _, _, r_lo, r_hi in ranks:
        for r in (r_lo, r_hi):
            holds = holds | ((r > F.col("_lo")) & (r <= F.col("_hi")))
    targets = per_bucket.where(holds).select(*group, "_b", "n", "_lo", *[f"sum_{c}" for c in sums])

    # Values of the target buckets only; the rows of a value share the ranks [_start + 1, _end].
    inside = values.select(*group, "_v", "_c", "_b").join(targets, group + ["_b"])
    w_upto = Window.partitionBy(*group, "_b").orderBy("_v")
    inside = inside.withColumn("_end", F.col("_lo") + F.sum("_c").over(w_upto)).withColumn(
        "_start", F.col("_end") - F.col("_c"))

    aggs = [F.max("n").alias("n"), *[F.max(f"sum_{c}").alias(f"sum_{c}") for c in sums]]
    for name, _, r_lo, r_hi in ranks:
        aggs.append(F.max(F.when((r_lo > F.col("_start")) & (r_lo <= F.col("_end")), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((r_hi > F.col("_start")) & (r_hi <= F.col("_end")), F.col("_v"))).alias(f"_{name}_hi"))
    picked = inside.groupBy(*group).agg(*aggs)

    cols = [*[F.col(k) for k in keys], F.col("n"), *[F.col(f"sum_{c}") for c in sums]]
    for name, h, _, _ in ranks:
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append(F.when(lo == hi, lo).otherwise(lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return picked.select(*cols)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5})
