"""The conversion report: distinct writers per distinct ever-added member.

Over the vault:

- writers of a group: distinct ``message_from`` of ``s_dialog_info`` rows whose
  message ``l_groups_dialogs`` links to the group that the same row names;
- added users of a group: distinct ``hk_user_id`` of ``l_user_group_activity``
  rows that ``s_auth_history`` holds an exact ``'add'`` event for;
- the report: both counts for the ten earliest-registered groups of
  ``h_groups`` (NULL times last, ties by smaller id), writers / added,
  highest first.

All satellite versions are read; distinct counts and semi joins make the result
immune to repeated link and satellite rows. The ratio is a plain fraction and can
exceed 1, since writers need not have been added.

Plan shape: the top-n groups (at most n rows, so a bounded broadcast) filter
the link tables and the messages before any shuffle. Each distinct count runs as two
aggregations, first by (group, user) and then by group, so a group holding a
third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.keys import hash_key
from sparkvault.plans.model import DEFAULT_LOAD_DT
from sparkvault.plans.vault_jobs import lazy_vault, load_vault, read_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_staging

REPORT_COLUMNS = ["group_id", "hk_group_id", "cnt_added_users",
                  "cnt_users_in_group_with_messages", "group_conversion"]


def oldest_groups(h_groups: DataFrame, n: int = 10) -> DataFrame:
    """The n earliest-registered groups: group_id, hk_group_id, registration_dt, rank.

    A top-n (each task keeps n rows, then one merge), never a full sort.
    """
    top = (h_groups.select("hk_group_id", "group_id", "registration_dt")
           .orderBy(F.asc_nulls_last("registration_dt"), F.asc("group_id"))
           .limit(n))
    rank = Window.orderBy(F.asc_nulls_last("registration_dt"), F.asc("group_id"))
    return top.select("group_id", "hk_group_id", "registration_dt",
                      F.row_number().over(rank).cast("long").alias("rank"))


def group_writers(s_dialog_info: DataFrame, l_groups_dialogs: DataFrame) -> DataFrame:
    """Distinct senders per group: hk_group_id, cnt_users_in_group_with_messages.

    A message's sender and group come from the same delivered row: each
    satellite row is paired with the link of its message to the group that row
    names. A message id delivered several times with different senders or
    groups then credits every sender to its own group only, and snapshot rows
    of messages missing from an extract (NULL group) pair with nothing.
    """
    messages = l_groups_dialogs.select("hk_message_id", "hk_group_id")
    senders = (s_dialog_info.where(F.col("message_group").isNotNull())
               .select("hk_message_id", hash_key("message_group").alias("hk_group_id"),
                       "message_from"))
    return (messages.join(senders, ["hk_message_id", "hk_group_id"])
            .groupBy("hk_group_id")
            .agg(F.count_distinct("message_from").alias("cnt_users_in_group_with_messages")))


def added_activity(s_auth_history: DataFrame, event: str = "add") -> DataFrame:
    """Activity link keys that carry the given event, compared exactly."""
    return (s_auth_history.where(F.col("event") == F.lit(event))
            .select("hk_l_user_group_activity"))


def group_added_users(l_user_group_activity: DataFrame, s_auth_history: DataFrame,
                      writers: DataFrame | None = None, event: str = "add") -> DataFrame:
    """Distinct users ever added per group: hk_group_id, cnt_added_users.

    With ``writers``, only groups that have writers are counted.
    """
    links = l_user_group_activity.select("hk_l_user_group_activity", "hk_user_id", "hk_group_id")
    if writers is not None:
        links = links.join(writers.select("hk_group_id"), "hk_group_id", "left_semi")
    return (links.join(added_activity(s_auth_history, event), "hk_l_user_group_activity", "left_semi")
            .groupBy("hk_group_id")
            .agg(F.count_distinct("hk_user_id").alias("cnt_added_users")))


def _conversion(writers: DataFrame, added: DataFrame, groups: DataFrame) -> DataFrame:
    out = (writers.join(added, "hk_group_id")
           .join(groups.select("hk_group_id", "group_id"), "hk_group_id")
           .withColumn("group_conversion",
                       F.try_divide(F.col("cnt_users_in_group_with_messages").cast("double"),
                                    F.col("cnt_added_users").cast("double"))))
    return out.select(*REPORT_COLUMNS)


def group_conversion(vault: dict[str, DataFrame], n: int = 10, event: str = "add") -> DataFrame:
    """The report for the n oldest groups, sorted by conversion, highest first."""
    oldest = F.broadcast(oldest_groups(vault["h_groups"], n))
    top_keys = oldest.select("hk_group_id")
    messages = vault["l_groups_dialogs"].join(top_keys, "hk_group_id", "left_semi")
    activity = vault["l_user_group_activity"].join(top_keys, "hk_group_id", "left_semi")
    infos = vault["s_dialog_info"].join(
        top_keys, hash_key("message_group") == F.col("hk_group_id"), "left_semi")
    writers = group_writers(infos, messages)
    added = group_added_users(activity, vault["s_auth_history"], None, event)
    return (_conversion(writers, added, oldest)
            .orderBy(F.desc("group_conversion"), F.asc("group_id")))


def group_conversion_all(vault: dict[str, DataFrame], event: str = "add") -> DataFrame:
    """The report for every group having both counts, highest ratio first."""
    writers = group_writers(vault["s_dialog_info"], vault["l_groups_dialogs"])
    added = group_added_users(vault["l_user_group_activity"], vault["s_auth_history"], None, event)
    return (_conversion(writers, added, vault["h_groups"])
            .orderBy(F.desc("group_conversion"), F.asc("group_id")))


# ------------------------------------------------------------ jobs over tables
def build_vault_store(spark: SparkSession, tables_dir: str, load_dt: dt.datetime = DEFAULT_LOAD_DT,
                      label: str = "vault") -> TableStore:
    """Load the staging tables under ``tables_dir`` into a fresh stored vault."""
    store = TableStore(spark, new_run_dir(spark, label))
    load_vault(store, read_staging(spark, tables_dir), load_dt)
    return store


def group_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vault from the staging tables, then report on the stored tables."""
    store = build_vault_store(spark, tables_dir, label="group-conversion")
    return group_conversion(read_vault(store))


def _with_group_ids(df: DataFrame, h_groups: DataFrame) -> DataFrame:
    return df.join(h_groups.select("hk_group_id", "group_id"), "hk_group_id")


def group_writers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct writers per known group: group_id, hk_group_id, count."""
    vault = lazy_vault(read_staging(spark, tables_dir), DEFAULT_LOAD_DT)
    writers = group_writers(vault["s_dialog_info"], vault["l_groups_dialogs"])
    return _with_group_ids(writers, vault["h_groups"]).select(
        "group_id", "hk_group_id", "cnt_users_in_group_with_messages")


def group_added_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ever-added known users per group that has writers."""
    vault = lazy_vault(read_staging(spark, tables_dir), DEFAULT_LOAD_DT)
    writers = group_writers(vault["s_dialog_info"], vault["l_groups_dialogs"])
    added = group_added_users(vault["l_user_group_activity"], vault["s_auth_history"], writers)
    return _with_group_ids(added, vault["h_groups"]).select("group_id", "hk_group_id", "cnt_added_users")


def oldest_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest-registered groups of the groups hub, ranked."""
    vault = lazy_vault(read_staging(spark, tables_dir), DEFAULT_LOAD_DT)
    return oldest_groups(vault["h_groups"], 10)


def group_conversion_all_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion ratio for every group that has writers and added members."""
    return group_conversion_all(lazy_vault(read_staging(spark, tables_dir), DEFAULT_LOAD_DT))


# ------------------------------------------------ reference SQL (DuckDB, for tests)
# Stated directly on the staging tables, minus the hk_group_id column, whose
# values tests check against the key functions.
_REPORT_CTES = """
WITH grp AS (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id),
writers AS (
  SELECT message_group AS group_id, count(DISTINCT message_from) AS cnt_users_in_group_with_messages
  FROM dialogs WHERE message_group IN (SELECT id FROM grp) GROUP BY message_group),
added AS (
  SELECT group_id, count(DISTINCT user_id) AS cnt_added_users
  FROM group_log
  WHERE event = 'add' AND user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM grp)
    AND group_id IN (SELECT group_id FROM writers)
  GROUP BY group_id),
oldest AS (SELECT id FROM grp ORDER BY registration_dt ASC NULLS LAST, id LIMIT 10)
"""

GROUP_WRITERS_SQL = _REPORT_CTES + """
SELECT group_id, cnt_users_in_group_with_messages::BIGINT
  AS cnt_users_in_group_with_messages FROM writers
"""

GROUP_ADDED_USERS_SQL = _REPORT_CTES + """
SELECT group_id, cnt_added_users::BIGINT AS cnt_added_users FROM added
"""

OLDEST_GROUPS_SQL = """
SELECT id AS group_id, registration_dt,
       row_number() OVER (ORDER BY registration_dt ASC NULLS LAST, id)::BIGINT AS rank
FROM (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id)
ORDER BY registration_dt ASC NULLS LAST, id LIMIT 10
"""

GROUP_CONVERSION_ALL_GROUPS_SQL = _REPORT_CTES + """
SELECT w.group_id, a.cnt_added_users::BIGINT AS cnt_added_users,
       w.cnt_users_in_group_with_messages::BIGINT AS cnt_users_in_group_with_messages,
       w.cnt_users_in_group_with_messages::DOUBLE / a.cnt_added_users AS group_conversion
FROM writers w JOIN added a USING (group_id)
ORDER BY group_conversion DESC, group_id
"""

GROUP_CONVERSION_SQL = _REPORT_CTES + """
SELECT w.group_id, a.cnt_added_users::BIGINT AS cnt_added_users,
       w.cnt_users_in_group_with_messages::BIGINT AS cnt_users_in_group_with_messages,
       w.cnt_users_in_group_with_messages::DOUBLE / a.cnt_added_users AS group_conversion
FROM writers w JOIN added a USING (group_id)
WHERE w.group_id IN (SELECT id FROM oldest)
ORDER BY group_conversion DESC, group_id
"""
