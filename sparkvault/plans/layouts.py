"""Table layouts: date partitions, calendar tiers, bucketing, and the reads they speed up."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.audit import load_dt_literal
from sparkvault.functions.calendar import calendar_tier, calendar_tier_level
from sparkvault.functions.keys import hash_key, link_key
from sparkvault.plans.model import (DEFAULT_LOAD_DT, DIALOGS, H_GROUPS, H_USERS,
                                    L_USER_GROUP_ACTIVITY, SOCIAL_VAULT, STAGING_TABLE_FILES)
from sparkvault.plans.vault_jobs import load_vault
from sparkvault.plans.vault_queries import VAULT_BUILD_SQL
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore, partition_column
from sparkvault.sources.tables import read_staging, read_table
from sparkvault.spec import Layout, TableSpec

# Reference dates of the tier layout: as first written, and a later re-tiering.
TIER_AS_OF = dt.date(2023, 9, 15)
TIER_AS_OF_LATER = dt.date(2023, 12, 31)
# The date range read back from the tiered messages table.
RANGE_LO = dt.date(2021, 12, 20)
RANGE_HI = dt.date(2023, 7, 5)
# Loads whose partitions are merged: one long ago, two of one month, a recent one.
TIERED_LOADS = [dt.datetime(2021, 6, 10), dt.datetime(2023, 6, 20), dt.datetime(2023, 6, 21), dt.datetime(2023, 9, 30)]


def write_tiered(df: DataFrame, time_col: str, as_of: dt.date, path: str,
                 sort_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` partitioned by the calendar tier of ``time_col`` for ``as_of``.

    Old dates fold into month and year partitions, so the partition count stays
    small however long the history. NULL times go to the default partition.
    """
    out = df.withColumn("tier", calendar_tier(F.to_date(time_col), as_of))
    # By range, so that a tier has few files; the time spreads a key that holds many rows.
    (out.repartitionByRange("tier", *sort_by, time_col).sortWithinPartitions("tier", *sort_by)
     .write.partitionBy("tier").parquet(path))


def read_tiered_range(spark: SparkSession, path: str, time_col: str, lo: dt.date,
                      hi: dt.date) -> DataFrame:
    """Rows of a tiered table whose date of ``time_col`` is in ``[lo, hi]``.

    Every tier value lies between the start of its date's year and the date, so
    ``tier BETWEEN trunc(lo, 'year') AND hi`` prunes partitions correctly for
    any reference date the table was tiered with.
    """
    t = spark.read.parquet(path)
    day = F.to_date(time_col)
    return t.where(F.col("tier").between(F.trunc(F.lit(lo), "year"), F.lit(hi))
                   & day.between(F.lit(lo), F.lit(hi))).drop("tier")


def calendar_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier and tier level of every distinct message date, for 2023-09-15."""
    days = read_table(spark, tables_dir, "dialogs").select(F.to_date("message_ts").alias("day")).distinct()
    return days.select("day", calendar_tier("day", TIER_AS_OF).alias("tier"),
                       calendar_tier_level("day", TIER_AS_OF).alias("level"))


def layout_date_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store messages by send date, sorted by id; rows per stored date partition."""
    store = TableStore(spark, new_run_dir(spark, "layout-dates"))
    spec = TableSpec(name="dialogs", columns=DIALOGS.columns, layout=DIALOGS.layout)
    store.create(spec)
    store.append(spec, read_staging(spark, tables_dir)["dialogs"])
    part = partition_column(spec)
    return (store.read_stored(spec).groupBy(F.col(part).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def layout_calendar_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the membership log by calendar tier, then re-tier it for a later date.

    The first table stays as it is; the second is written anew.
    """
    root = new_run_dir(spark, "layout-tiers")
    log = read_table(spark, tables_dir, STAGING_TABLE_FILES["group_log"])
    first, second = f"{root}/group_log_tiered", f"{root}/group_log_retiered"
    write_tiered(log, "event_dt", TIER_AS_OF, first, sort_by=("group_id",))
    write_tiered(spark.read.parquet(first).drop("tier"), "event_dt", TIER_AS_OF_LATER, second,
                 sort_by=("group_id",))
    out = None
    for as_of, path in ((TIER_AS_OF, first), (TIER_AS_OF_LATER, second)):
        counts = (spark.read.parquet(path).groupBy("tier").agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(as_of).alias("as_of"), "tier", "n_rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def dialogs_date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent from 2021-12-20 to 2023-07-05, read from the tiered table."""
    path = f"{new_run_dir(spark, 'dialogs-tiered')}/dialogs"
    dialogs = read_staging(spark, tables_dir)["dialogs"]
    write_tiered(dialogs, "message_ts", TIER_AS_OF, path, sort_by=("message_id",))
    return read_tiered_range(spark, path, "message_ts", RANGE_LO, RANGE_HI).select(*DIALOGS.column_names)


def _by_group(name: str, *columns: tuple[str, str]) -> TableSpec:
    keys = ("hk_group_id", "spread")
    return TableSpec(name=name, columns=(("hk_group_id", "bigint"), ("spread", "int"), *columns),
                     layout=Layout(bucket_by=keys, sort_by=keys))


USER_ACTIVITY = TableSpec(name="activity_by_user", columns=L_USER_GROUP_ACTIVITY.table.columns,
                          layout=Layout(bucket_by=("hk_user_id",), sort_by=("hk_user_id",)))
GROUP_ACTIVITY = _by_group("activity_by_group", ("user_id", "bigint"), ("user_registration_dt", "timestamp_ntz"))
SPREAD_GROUPS = _by_group("groups_by_group", ("group_id", "bigint"), ("group_registration_dt", "timestamp_ntz"))
SPREAD = 16  # buckets that the members of one group are spread over


def store_for_joins(store: TableStore) -> None:
    """Store copies of the activity link that meet each hub where it lies.

    The copy by user is joined to the users hub bucket by bucket, and the result is
    stored by group. A group can hold a large share of all rows, so its rows are spread
    over SPREAD buckets, each with its own copy of the group.
    """
    for spec in (USER_ACTIVITY, GROUP_ACTIVITY, SPREAD_GROUPS):
        store.create(spec)
    store.append(USER_ACTIVITY, store.read(L_USER_GROUP_ACTIVITY.table))
    store.append(GROUP_ACTIVITY, with_users(store))
    groups = store.read(H_GROUPS.table).withColumnRenamed("registration_dt", "group_registration_dt")
    store.append(SPREAD_GROUPS, groups.withColumn("spread", F.explode(F.array(*map(F.lit, range(SPREAD))))))


def with_users(store: TableStore) -> DataFrame:
    """The activity link with its users, joined as stored."""
    users = store.read(H_USERS.table).select("hk_user_id", "user_id", F.col("registration_dt").alias("user_registration_dt"))
    return (store.read(USER_ACTIVITY).select("hk_user_id", "hk_group_id").join(users, "hk_user_id")
            .withColumn("spread", F.pmod("hk_user_id", F.lit(SPREAD)).cast("int")))


def with_users_and_groups(store: TableStore) -> DataFrame:
    """The activity link with its users and groups, joined as stored."""
    return store.read(GROUP_ACTIVITY).join(store.read(SPREAD_GROUPS), ["hk_group_id", "spread"]).select(
        "user_id", "group_id", "user_registration_dt", "group_registration_dt")


def layout_bucketed_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity link joined to both hubs from tables bucketed alike, without a shuffle."""
    store = TableStore(spark, new_run_dir(spark, "layout-buckets"))
    load_vault(store, read_staging(spark, tables_dir), DEFAULT_LOAD_DT,
               only=["h_users", "h_groups", "l_user_group_activity"])
    store_for_joins(store)
    return with_users_and_groups(store)


def regroup_vault(store: TableStore, as_of: dt.date) -> None:
    """Merge the vault's old daily load partitions into months and years."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda spec: store.regroup(spec, lambda day: calendar_tier(day, as_of)), SOCIAL_VAULT.tables))


def vault_calendar_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and tier of a vault loaded four times, its partitions merged for 2023-10-07."""
    store = TableStore(spark, new_run_dir(spark, "vault-tiers"))
    times = F.array(*[load_dt_literal(t) for t in TIERED_LOADS])
    staged = {name: rows.withColumn("load_dt", F.explode(times)) for name, rows in read_staging(spark, tables_dir).items()}
    load_vault(store, staged, TIERED_LOADS)
    regroup_vault(store, dt.date(2023, 10, 7))
    return reduce(DataFrame.unionByName, [
        store.read_stored(t).groupBy(F.lit(t.name).alias("table_name"), F.col(partition_column(t)).alias("tier"))
        .agg(F.count(F.lit(1)).alias("n_rows")) for t in SOCIAL_VAULT.tables])


def hash_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hub key of every distinct user id."""
    ids = read_table(spark, tables_dir, "chat_users").select(F.col("id").alias("user_id")).distinct()
    return ids.withColumn("hk", hash_key("user_id"))


def hash_key_composite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link keys of every distinct (user, group) pair of the log, in both orders."""
    pairs = read_table(spark, tables_dir, "group_log").select("user_id", "group_id").distinct()
    pairs = pairs.withColumns({"hk_user": hash_key("user_id"), "hk_group": hash_key("group_id")})
    return pairs.withColumns({"hk_link": link_key("hk_user", "hk_group"),
                              "hk_link_swapped": link_key("hk_group", "hk_user")})


# ------------------------------------------------ reference SQL (DuckDB, for tests)
_TIER = """CASE WHEN year(DATE '{a}') - year(d) >= 2 THEN date_trunc('year', d)::DATE
     WHEN (year(DATE '{a}') * 12 + month(DATE '{a}')) - (year(d) * 12 + month(d)) >= 3
       THEN date_trunc('month', d)::DATE ELSE d END"""

CALENDAR_TIER_SQL = f"""
SELECT d AS day, {_TIER.format(a='2023-09-15')} AS tier,
  CASE WHEN year(DATE '2023-09-15') - year(d) >= 2 THEN 'year'
       WHEN (2023 * 12 + 9) - (year(d) * 12 + month(d)) >= 3 THEN 'month' ELSE 'day' END AS level
FROM (SELECT DISTINCT message_ts::DATE AS d FROM dialogs)
"""

LAYOUT_DATE_PARTITIONS_SQL = """
SELECT message_ts::DATE AS day, count(*)::BIGINT AS n_rows FROM dialogs GROUP BY 1
"""

LAYOUT_CALENDAR_TIERS_SQL = f"""
SELECT DATE '2023-09-15' AS as_of, tier, count(*)::BIGINT AS n_rows
FROM (SELECT {_TIER.format(a='2023-09-15')} AS tier FROM (SELECT event_dt::DATE AS d FROM group_log))
GROUP BY tier
UNION ALL
SELECT DATE '2023-12-31', tier, count(*)::BIGINT
FROM (SELECT {_TIER.format(a='2023-12-31')} AS tier FROM (SELECT event_dt::DATE AS d FROM group_log))
GROUP BY tier
"""

DIALOGS_DATE_RANGE_SQL = """
SELECT message_id, message_ts, message_from, message_to, message, message_group FROM dialogs
WHERE message_ts::DATE BETWEEN DATE '2021-12-20' AND DATE '2023-07-05'
"""

LAYOUT_BUCKETED_JOIN_SQL = """
SELECT l.user_id, l.group_id, u.registration_dt AS user_registration_dt,
       g.registration_dt AS group_registration_dt
FROM (SELECT DISTINCT user_id, group_id FROM group_log
      WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)) l
JOIN (SELECT id, min(registration_dt) AS registration_dt FROM chat_users GROUP BY id) u ON u.id = l.user_id
JOIN (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id) g ON g.id = l.group_id
"""

VAULT_CALENDAR_TIERS_SQL = f"""
SELECT table_name, tier, (appended * n_loads)::BIGINT AS n_rows FROM ({VAULT_BUILD_SQL})
JOIN (VALUES (DATE '2021-01-01', 1), (DATE '2023-06-01', 2), (DATE '2023-09-30', 1)) t(tier, n_loads)
  ON table_name LIKE 's@_%' ESCAPE '@' OR tier = DATE '2021-01-01'
"""

HASH_KEY_SQL = "SELECT DISTINCT id AS user_id FROM chat_users"

HASH_KEY_COMPOSITE_SQL = "SELECT DISTINCT user_id, group_id FROM group_log"
