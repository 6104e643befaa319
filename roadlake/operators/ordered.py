"""Skew-safe "previous row" lookups within a key.

A window partitioned by a hot key (one driver may hold a third of all
events) sorts that whole key inside one task. ``previous_in_key`` splits each
key further by a coarse bucket of the ordering column (for example the hour
of the event time), so every window partition is one (key, bucket). The
first row of a bucket takes its predecessor from the last row of the closest
earlier bucket of the same key, found on the much smaller per-bucket summary.
The result equals ``lag`` over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value of the previous row of the same
    ``key`` in ``order`` order (null for a key's first row).

    ``bucket`` must be non-decreasing along ``order`` within a key (a floor of the
    first ordering column), and ``order`` must be unique within a key.
    """
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.select(
        "*",
        *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in carry],
        F.row_number().over(in_bucket).alias("_rn"),
    )
    # One row per (key, bucket) with its last row (a partial aggregate over the same
    # shuffle as the window), then for each bucket the last row of the previous one.
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry]))
    lasts = b.groupBy(key, "_bucket").agg(last.alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_bucket")
    prev_bucket = lasts.select(key, "_bucket", F.lag("_last").over(by_key).alias("_prev"))
    # Each row joins its bucket's carry-over (one row per bucket, so the join never
    # multiplies rows); the first row of a bucket takes it, the others their lag.
    joined = local.join(prev_bucket, [key, "_bucket"], "left")
    first = F.col("_rn") == 1
    return joined.select(
        *[c for c in df.columns],
        *[F.when(first, F.col(f"_prev._v_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry],
    )
