"""Approximate aggregates for dashboards over the full tables.

Distinct counts use theta sketches: mergeable, so each task builds partial
sketches and only those are shuffled (a group holding a third of all rows costs
one sketch per task), exact while a group has fewer distinct values than the
sketch's nominal entries, and within about 1/sqrt(k) relative error beyond.

Heavy groups are counted exactly: partial counts make that cheaper than sampling first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 nominal entries: exact below 16,384 distinct values, relative standard
# error under 0.8% above.
THETA_LG_ENTRIES = 14


def approx_distinct(col: str | Column, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values, as BIGINT."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_entries))).cast("long")


def heavy_groups(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows: key, rows, share.

    Every task counts its own rows per key first, so a hot key costs one row per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("total"))
    return (counts.join(total, F.col("rows") >= min_share * F.col("total"))
            .select(key, "rows", (F.col("rows") / F.col("total")).alias("share")))
