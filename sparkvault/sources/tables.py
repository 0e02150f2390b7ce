"""Readers for the stored staging tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.plans.model import STAGING, STAGING_TABLE_FILES
from sparkvault.spec import TableSpec


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's declared columns, in order, with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_staging(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four staging tables by staging name: users, groups, dialogs, group_log."""
    return {spec.name: conform(read_table(spark, tables_dir, STAGING_TABLE_FILES[spec.name]), spec)
            for spec in STAGING}
