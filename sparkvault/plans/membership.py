"""Membership periods: when each user joined a group and when they left it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.sources.tables import read_staging


def membership_periods(group_log: DataFrame) -> DataFrame:
    """One row per period: user_id, group_id, joined_at, left_at (null while a member).

    Only the exact events ``add`` and ``leave`` count, a leave before an add of the same
    time. After either event it alone says whether the user is a member, so an event
    matters only when it differs from the one before it.
    """
    pair = Window.partitionBy("user_id", "group_id")
    in_time = pair.orderBy("event_dt", F.desc("event"))
    changes = (group_log.where(F.col("event").isin("add", "leave") & F.col("event_dt").isNotNull())
               .select("user_id", "group_id", "event", "event_dt").distinct()
               .withColumn("before", F.lag("event", 1, "leave").over(in_time))
               .where(F.col("event") != F.col("before")))
    return (changes.withColumn("left_at", F.lead("event_dt").over(in_time))
            .where(F.col("event") == "add")
            .select("user_id", "group_id", F.col("event_dt").alias("joined_at"), "left_at"))


def membership_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of known users in known groups."""
    staged = read_staging(spark, tables_dir)
    return (membership_periods(staged["group_log"])
            .join(staged["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .join(staged["groups"].select(F.col("id").alias("group_id")), "group_id", "left_semi")
            .select("user_id", "group_id", "joined_at", "left_at"))


# Each add that no earlier add leaves open, with the first later leave.
MEMBERSHIP_PERIODS_SQL = """
WITH ev AS (SELECT DISTINCT user_id, group_id, event, event_dt FROM group_log
            WHERE event IN ('add', 'leave') AND event_dt IS NOT NULL
              AND user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)),
spans AS (SELECT a.user_id, a.group_id, a.event_dt AS added_at, min(l.event_dt) AS left_at
          FROM ev a LEFT JOIN ev l ON l.user_id = a.user_id AND l.group_id = a.group_id
               AND l.event = 'leave' AND l.event_dt > a.event_dt
          WHERE a.event = 'add' GROUP BY ALL)
SELECT user_id, group_id, min(added_at) AS joined_at, left_at FROM spans GROUP BY user_id, group_id, left_at
"""
