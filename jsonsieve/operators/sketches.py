"""Approximate answers with stated error: distinct counts, heavy hitters,
sampled rates and quantiles. All are mergeable aggregates, computed with
partial aggregation before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import small_side

# Theta sketch size: 2**14 entries, exact below that, about 0.8% error above.
THETA_LG_ENTRIES = 14


def approx_distinct(df: DataFrame, by: Sequence[str], item: Column | str,
                    lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-null ``item`` per group, as ``approx_keys``.

    A theta sketch counts exactly until it holds ``2**lg_entries`` values, so
    small answers are exact and large ones are within a few per mille.
    """
    item = F.col(item) if isinstance(item, str) else item
    # The sketch passes over empty text, so every item gets a character in front.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), item.cast("string")), lg_entries)
    return df.groupBy(*by).agg(F.theta_sketch_estimate(sketch).cast("long").alias("approx_keys"))


def heavy_hitters(df: DataFrame, by: Sequence[str], item: Column, name: str,
                  report_share: float = 0.05, ignore_share: float = 0.04) -> DataFrame:
    """Items holding at least ``report_share`` of their group's rows, with counts.

    Items below ``ignore_share`` never appear; the cut is the midpoint. Counts
    are combined on the map side, so a hot item costs one row per task.
    """
    cut = (report_share + ignore_share) / 2
    counts = df.groupBy(*by, item.alias(name)).agg(F.count(F.lit(1)).alias("approx_rows"))
    totals = small_side(df.groupBy(*by).agg(F.count(F.lit(1)).alias("_total")))
    return (counts.join(totals, list(by))
            .filter(F.col("approx_rows") >= F.col("_total") * F.lit(cut))
            .select(*by, name, "approx_rows"))


def sample_size(error: float, miss_probability: float) -> int:
    """Rows needed so a sampled share is within ``error`` with the given miss chance.

    Hoeffding's inequality: ``n >= ln(2 / p) / (2 * error**2)``.
    """
    return math.ceil(math.log(2 / miss_probability) / (2 * error * error))


def sampled_share(df: DataFrame, flag: Column, error: float = 0.01,
                  miss_probability: float = 0.01, seed: int = 17) -> DataFrame:
    """Share of rows where ``flag`` holds, estimated from a Bernoulli sample.

    The sample fraction aims at 1.25 times the Hoeffding size, so the estimate
    is within ``error`` with probability at least ``1 - miss_probability``;
    small inputs are read whole. Returns ``est_share`` and ``sampled``.
    """
    need = sample_size(error, miss_probability)
    total = df.count()
    fraction = 1.0 if total == 0 else min(1.0, 1.25 * need / total)
    part = df if fraction >= 1.0 else df.sample(False, fraction, seed)
    return part.agg(F.coalesce(F.avg(flag.cast("double")), F.lit(0.0)).alias("est_share"),
                    F.count(F.lit(1)).alias("sampled"))


def size_quantiles(df: DataFrame, by: Sequence[str], size: Column,
                   quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about ``1/accuracy``) and the exact maximum."""
    q = F.percentile_approx(size, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    got = df.groupBy(*by).agg(q.alias("_q"), F.max(size).alias("max_bytes"))
    return got.select(*by, *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)],
                      F.col("max_bytes").cast("int"))
