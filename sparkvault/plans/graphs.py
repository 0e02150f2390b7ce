"""Who-messaged-whom and who-invited-whom graphs of the social network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.graph import chain_roots, connected_components, pagerank
from sparkvault.sources.tables import read_table


def user_message_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected messaging graph, with their sizes."""
    dialogs = read_table(spark, tables_dir, "dialogs")
    labels = connected_components(dialogs, "message_from", "message_to")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("vertex").alias("user_id"), F.col("component").alias("component_id"),
                    "component_size"))


def user_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of users over distinct directed sender-to-recipient pairs."""
    dialogs = read_table(spark, tables_dir, "dialogs")
    return pagerank(dialogs, "message_from", "message_to").select(
        F.col("vertex").alias("user_id"), "rank")


def inviters(group_log: DataFrame, event: str = "add") -> DataFrame:
    """Each invited member's inviter per group: the earliest exact add event.

    Self-invites are ignored. The earliest row is taken by event time (NULL
    times last), ties by the smaller inviter id.
    """
    adds = group_log.where((F.col("event") == F.lit(event)) & F.col("user_id_from").isNotNull()
                           & (F.col("user_id_from") != F.col("user_id")))
    order = F.struct(F.col("event_dt").isNull().alias("n"), F.col("event_dt").alias("t"),
                     F.col("user_id_from").alias("f"))
    return (adds.groupBy("group_id", "user_id")
            .agg(F.min_by("user_id_from", order).alias("parent_id")))


def invite_chain_roots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root and depth of every invited member's chain of inviters within a group."""
    log = read_table(spark, tables_dir, "group_log")
    return chain_roots(inviters(log))
