"""Integrity audits: the constraints a table declares, checked as Spark jobs.

Parquet tables do not enforce keys or NOT NULL, so each rule is a job that
returns its violations. Every audit is an aggregation with map-side partial
counts, or an anti join of distinct child values against the parent key, so a
hot key costs one partial count per task rather than one task's worth of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, or NULL: table_name, key_value, n."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.where((F.col("n") > 1) | F.col("key_value").isNull())
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "n")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      table_name: str) -> DataFrame:
    """Non-NULL child values with no parent row: table_name, column_name, missing_value, n."""
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("missing_value"))
              .agg(F.count(F.lit(1)).alias("n")))
    keys = parent.select(F.col(parent_key).alias("missing_value")).distinct()
    missing = counts.join(keys, "missing_value", "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                          "missing_value", "n")


def _unpivot_counts(counts: DataFrame, labels: list[tuple[str, ...]], label_cols: list[str],
                    value_col: str) -> DataFrame:
    """Turn one row of counts c0, c1, ... into one row per label."""
    rows = [F.struct(*[F.lit(v).alias(c) for c, v in zip(label_cols, lab)],
                     F.col(f"c{i}").cast("long").alias(value_col))
            for i, lab in enumerate(labels)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_not_null(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """NULL counts of required columns, zero included: table_name, column_name, n_null.

    One pass over the table computes every count.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    return _unpivot_counts(counts, [(table_name, c) for c in columns],
                           ["table_name", "column_name"], "n_null")


def check_length(df: DataFrame, limits: list[tuple[str, int]], table_name: str) -> DataFrame:
    """Values longer than their width in characters, zero included:
    table_name, column_name, max_chars, n_over."""
    counts = df.agg(*[F.count_if(F.char_length(F.col(c)) > w).alias(f"c{i}")
                      for i, (c, w) in enumerate(limits)])
    out = _unpivot_counts(counts, [(table_name, c, str(w)) for c, w in limits],
                          ["table_name", "column_name", "max_chars"], "n_over")
    return out.withColumn("max_chars", F.col("max_chars").cast("long"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
