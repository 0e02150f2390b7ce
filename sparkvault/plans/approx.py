"""Approximate writer, added-member and heavy-group figures over the full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.sketches import approx_distinct, heavy_groups
from sparkvault.sources.tables import read_table


def approx_writers(dialogs: DataFrame) -> DataFrame:
    """Estimated distinct senders per non-NULL message group."""
    return (dialogs.where(F.col("message_group").isNotNull())
            .groupBy(F.col("message_group").alias("group_id"))
            .agg(approx_distinct("message_from").alias("est_writers")))


def approx_added(group_log: DataFrame, event: str = "add") -> DataFrame:
    """Estimated distinct users with the exact event per group."""
    return (group_log.where(F.col("event") == F.lit(event))
            .groupBy("group_id").agg(approx_distinct("user_id").alias("est_added")))


def approx_group_writers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct writers per group from mergeable sketches."""
    return approx_writers(read_table(spark, tables_dir, "dialogs"))


def approx_group_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated writers per estimated added member, for every group having both."""
    writers = approx_writers(read_table(spark, tables_dir, "dialogs"))
    added = approx_added(read_table(spark, tables_dir, "group_log"))
    both = writers.join(added, "group_id").where((F.col("est_writers") > 0) & (F.col("est_added") > 0))
    return both.withColumn("est_conversion",
                           F.col("est_writers").cast("double") / F.col("est_added").cast("double"))


def approx_top_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups holding at least 1% of the membership log, with their row counts."""
    log = read_table(spark, tables_dir, "group_log").select("group_id")
    return heavy_groups(log, "group_id", 0.01).select("group_id", F.col("rows").alias("est_rows"))
