"""Incremental vault loads from the daily feed drops.

The vault is first loaded from the staging tables; the accepted lines of the
drops are then loaded on top, each drop with its own load time, however many arrive at
once. Hubs and links gain only keys they lack; snapshot satellites append a row for
every hub key, with NULL attributes for keys a drop does not carry.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.audit import load_dt_literal
from sparkvault.operators.vault import known_rows, load_link, same_value
from sparkvault.plans import ingest
from sparkvault.plans.model import (DEFAULT_LOAD_DT, H_USERS, L_USER_GROUP_ACTIVITY, S_USER_SOCDEM, SOCIAL_VAULT)
from sparkvault.plans.report import group_conversion
from sparkvault.plans.vault_jobs import LINK_ORPHANS, LOADED_TABLES, load_vault, read_vault, waiting_spec
from sparkvault.plans.vault_queries import dependencies, present
from sparkvault.session import new_run_dir
from sparkvault.sources.feeds import FEED_ORDER
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_staging
from sparkvault.spec import TableSpec

# Load time of the vault load from staging when drops follow it: the staging
# extract ends on 2023-09-30, the first drop lands on 2023-10-01.
STAGING_LOAD_DT = dt.datetime(2023, 9, 30)
# Load time of a load of all drops at once.
DROPS_LOAD_DT = dt.datetime(2023, 10, 8)

VAULT_HUBS = ("h_users", "h_groups", "h_dialogs")


def _stores(spark: SparkSession, tables_dir: str, label: str):
    store = TableStore(spark, new_run_dir(spark, label))
    lines = ingest.read_feed_lines(spark, tables_dir)
    ingest.ingest_feeds(store, lines)
    return store, ingest.staged_frames(store)


def _second_load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """What a load of all drops appends to one table, on top of the load from staging."""
    store, drops = _stores(spark, tables_dir, name.replace("_", "-"))
    only = dependencies(SOCIAL_VAULT, name)
    load_vault(store, read_staging(spark, tables_dir), STAGING_LOAD_DT, only=only)
    load_vault(store, drops, DROPS_LOAD_DT, only=only)
    specs = {t.name: t for t in SOCIAL_VAULT.tables}
    return present({n: store.read(specs[n]) for n in only} | {name: store.read_loads(specs[name], [DROPS_LOAD_DT])}, name)


def hub_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen in the drops, appended to a users hub built from staging."""
    return _second_load(spark, tables_dir, H_USERS.table.name)


def link_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-group pairs that only the drops' load can link, appended to the activity link.

    The hubs take the drops' accepted users and groups first, so pairs of users
    or groups that only the drops know are linked too.
    """
    return _second_load(spark, tables_dir, L_USER_GROUP_ACTIVITY.table.name)


def satellite_two_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second, partial-extract load of the users' socio-demographic satellite.

    Every hub key gets the extract's rows for it, or one row of NULLs.
    """
    return _second_load(spark, tables_dir, S_USER_SOCDEM.table.name)


LOADED_FILES = TableSpec(name="vault_loaded_files", columns=(("file_path", "string"), ("load_dt", "timestamp_ntz")))


def load_drops(store: TableStore, staging: dict[str, DataFrame], lines: DataFrame,
               stop_after: int | None = None, only: list[str] | None = None) -> list[dt.date]:
    """Load staging, then all drops that wait, in one pass; return the drop dates loaded.

    Each drop is ingested (with rejects) and its rows get its date as load time. Files that
    arrive after their date was loaded are loaded one second after the latest load. A load
    is safe to repeat, so a stopped run resumes by running again. ``only`` restricts the
    loads to some tables, ``stop_after`` the run to so many drops.
    """
    store.create(LOADED_FILES)
    if not store.exists(LOADED_TABLES) or store.read(LOADED_TABLES).isEmpty():
        load_vault(store, staging, STAGING_LOAD_DT, only=only)
    ingest.ingest_feeds(store, lines)
    pending = (store.read(ingest.MANIFEST).select("file_path", "drop_date")
               .join(store.read(LOADED_FILES), "file_path", "left_anti"))
    dates = sorted(r["drop_date"] for r in pending.select("drop_date").distinct().collect())[:stop_after]
    if not dates:
        return []
    # A stopped run has logged loads, but not their files: they keep their load times.
    latest = store.read(LOADED_FILES).agg(F.max("load_dt")).first()[0] or STAGING_LOAD_DT
    times = {d: max(dt.datetime(d.year, d.month, d.day), latest + dt.timedelta(seconds=1)) for d in dates}
    of_date = F.element_at(F.create_map(*[x for d, t in times.items() for x in (F.lit(d), load_dt_literal(t))]), F.col("drop_date"))
    files = pending.where(F.col("drop_date").isin(dates)).select("file_path", of_date.alias("load_dt"))
    staged = {feed: store.read(ingest.staged_spec(feed)).where(F.col("drop_date").isin(dates)).join(files, "file_path")
              .select(*ingest.FEEDS[feed].column_names, "load_dt") for feed in FEED_ORDER}
    load_vault(store, staged, sorted(set(times.values())), only=only)
    store.append(LOADED_FILES, files)
    return dates


def drops_incremental_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New hub keys per drop date, loading the drops after staging.

    The run is stopped after three drops and resumed, as after a failure.
    """
    store = TableStore(spark, new_run_dir(spark, "drops-incremental"))
    staging = read_staging(spark, tables_dir)
    lines = ingest.read_feed_lines(spark, tables_dir)
    dates = load_drops(store, staging, lines, stop_after=3) + load_drops(store, staging, lines)
    days = spark.createDataFrame([(d,) for d in dates], "drop_date date")
    parts = []
    for hub in SOCIAL_VAULT.hubs:
        per_load = store.read(hub.table).groupBy(F.to_date("load_dt").alias("drop_date")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(days.join(per_load, "drop_date", "left").select(
            "drop_date", F.lit(hub.table.name).alias("hub"), F.coalesce("n", F.lit(0)).cast("long").alias("new_keys")))
    return reduce(DataFrame.unionByName, parts)


def feeds_to_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw drops to staging, a vault built from them alone, and the report."""
    store, drops = _stores(spark, tables_dir, "feeds-to-report")
    load_vault(store, drops, DEFAULT_LOAD_DT)
    return group_conversion(read_vault(store))


def group_conversion_after_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over one vault loaded from staging and then from all drops."""
    store, drops = _stores(spark, tables_dir, "conversion-after-drops")
    load_vault(store, read_staging(spark, tables_dir), STAGING_LOAD_DT)
    load_vault(store, drops, DROPS_LOAD_DT)
    return group_conversion(read_vault(store))


def unknown_by_drop(store: TableStore) -> DataFrame:
    """The references that each load could not resolve, by drop date (NULL for the load from staging)."""
    day = F.when(F.col("load_dt") != load_dt_literal(STAGING_LOAD_DT), F.to_date("load_dt"))
    return (store.read(LINK_ORPHANS).groupBy(day.alias("drop_date"), "link_name", "column_name", "missing_id")
            .agg(F.sum("rows").alias("rows")))


def vault_orphans_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown references that each load recorded: the load from staging, then each drop."""
    store = TableStore(spark, new_run_dir(spark, "vault-orphans"))
    tables = [t.table.name for t in (*SOCIAL_VAULT.hubs, *SOCIAL_VAULT.links)]
    load_drops(store, read_staging(spark, tables_dir), ingest.read_feed_lines(spark, tables_dir), only=tables)
    return unknown_by_drop(store)


def late_links(store: TableStore, first: dt.datetime, later: dt.datetime) -> DataFrame:
    """Pairs that the load ``first`` set aside and the load ``later`` linked.

    link_name, user_id, group_id, message_id; the id that a link lacks is null.
    """
    parts = []
    ids = {hub.table.name: hub.business_key for hub in SOCIAL_VAULT.hubs}
    for link in SOCIAL_VAULT.links:
        spec = waiting_spec(SOCIAL_VAULT, link.source)
        if not store.exists(spec):
            continue
        hubs = {r.hub: store.read(SOCIAL_VAULT.hub(r.hub).table) for r in link.refs}
        waited = known_rows(link, store.read_loads(spec, [first]), hubs)
        keys = load_link(link, waited).select(link.key, *[r.key for r in link.refs])
        # Joined by the key that links are bucketed by, so that the stored links are not moved.
        keys = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
        same = [same_value(F.col(r.key), F.col(f"_{r.key}")) for r in link.refs]
        linked = store.read_loads(link.table, [later]).join(
            keys, reduce(Column.__and__, same, F.col(link.key) == F.col(f"_{link.key}")), "left_semi")
        for ref in link.refs:
            hub = SOCIAL_VAULT.hub(ref.hub)
            linked = linked.join(hubs[ref.hub].select(hub.key, hub.business_key), hub.key)
        named = {ids[r.hub]: F.col(ids[r.hub]) for r in link.refs}
        parts.append(linked.select(
            F.lit(link.table.name).alias("link_name"),
            *[named.get(i, F.lit(None)).cast("long").alias(i) for i in ("user_id", "group_id", "message_id")]))
    if not parts:
        return store.spark.createDataFrame([], "link_name string, user_id long, group_id long, message_id long")
    return reduce(DataFrame.unionByName, parts)


def vault_backfill_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of a vault started on the drops that only the later load of the history could make."""
    store, drops = _stores(spark, tables_dir, "vault-backfill")
    load_vault(store, drops, STAGING_LOAD_DT)
    load_vault(store, read_staging(spark, tables_dir), DROPS_LOAD_DT)
    return late_links(store, STAGING_LOAD_DT, DROPS_LOAD_DT)


# ------------------------------------------------ reference SQL (DuckDB, for tests)
# Over the staging tables plus the accepted drop rows as views acc_users,
# acc_groups, acc_dialogs and acc_group_log, each with a drop_date column; hash
# keys are left out and checked separately.
_DROPS = "TIMESTAMP '2023-10-08 00:00:00' AS load_dt, 's3' AS load_src"

HUB_INCREMENTAL_SQL = f"""
SELECT id AS user_id, min(registration_dt) AS registration_dt, {_DROPS}
FROM acc_users WHERE id NOT IN (SELECT id FROM chat_users) GROUP BY id
"""

LINK_INCREMENTAL_SQL = f"""
WITH ku AS (SELECT id FROM chat_users UNION SELECT id FROM acc_users),
kg AS (SELECT id FROM chat_groups UNION SELECT id FROM acc_groups),
old AS (SELECT DISTINCT user_id, group_id FROM group_log
        WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups))
SELECT DISTINCT a.user_id, a.group_id, {_DROPS} FROM acc_group_log a
WHERE a.user_id IN (SELECT id FROM ku) AND a.group_id IN (SELECT id FROM kg)
  AND NOT EXISTS (SELECT 1 FROM old o WHERE o.user_id = a.user_id AND o.group_id = a.group_id)
"""

SATELLITE_TWO_LOADS_SQL = f"""
WITH hub AS (SELECT id FROM chat_users UNION SELECT id FROM acc_users)
SELECT h.id AS user_id, a.country, a.age, {_DROPS}
FROM hub h LEFT JOIN acc_users a ON a.id = h.id
"""

DROPS_INCREMENTAL_LOAD_SQL = """
WITH days AS (SELECT DISTINCT drop_date FROM (
        SELECT drop_date FROM acc_users UNION ALL SELECT drop_date FROM acc_groups
        UNION ALL SELECT drop_date FROM acc_dialogs UNION ALL SELECT drop_date FROM acc_group_log)),
firsts AS (
  SELECT 'h_users' AS hub, id, min(drop_date) AS d FROM acc_users
  WHERE id NOT IN (SELECT id FROM chat_users) GROUP BY id
  UNION ALL SELECT 'h_groups', id, min(drop_date) FROM acc_groups
  WHERE id NOT IN (SELECT id FROM chat_groups) GROUP BY id
  UNION ALL SELECT 'h_dialogs', message_id, min(drop_date) FROM acc_dialogs
  WHERE message_id NOT IN (SELECT message_id FROM dialogs) GROUP BY message_id),
hubs AS (SELECT * FROM (VALUES ('h_users'), ('h_groups'), ('h_dialogs')) t(hub))
SELECT days.drop_date, hubs.hub, count(firsts.id)::BIGINT AS new_keys
FROM days CROSS JOIN hubs LEFT JOIN firsts ON firsts.hub = hubs.hub AND firsts.d = days.drop_date
GROUP BY days.drop_date, hubs.hub
"""

VAULT_ORPHANS_REPORT_SQL = """
WITH known AS (
  SELECT 'u' AS kind, id, min(d) AS d FROM (SELECT id, DATE '2023-09-30' AS d FROM chat_users
                                            UNION ALL SELECT id, drop_date FROM acc_users) GROUP BY id
  UNION ALL
  SELECT 'g', id, min(d) FROM (SELECT id, DATE '2023-09-30' AS d FROM chat_groups
                               UNION ALL SELECT id, drop_date FROM acc_groups) GROUP BY id),
grp AS (SELECT admin_id, DATE '2023-09-30' AS d FROM chat_groups UNION ALL SELECT admin_id, drop_date FROM acc_groups),
msg AS (SELECT message_from, message_group, DATE '2023-09-30' AS d FROM dialogs
        UNION ALL SELECT message_from, message_group, drop_date FROM acc_dialogs),
log AS (SELECT user_id, group_id, DATE '2023-09-30' AS d FROM group_log
        UNION ALL SELECT user_id, group_id, drop_date FROM acc_group_log),
refs AS (
  SELECT 'l_admins' AS link_name, 'admin_id' AS column_name, admin_id AS v, 'u' AS kind, d FROM grp
  UNION ALL SELECT 'l_user_message', 'message_from', message_from, 'u', d FROM msg
  UNION ALL SELECT 'l_groups_dialogs', 'message_group', message_group, 'g', d FROM msg
  UNION ALL SELECT 'l_user_group_activity', 'user_id', user_id, 'u', d FROM log
  UNION ALL SELECT 'l_user_group_activity', 'group_id', group_id, 'g', d FROM log)
SELECT nullif(r.d, DATE '2023-09-30') AS drop_date, link_name, column_name, v AS missing_id, count(*)::BIGINT AS rows
FROM refs r LEFT JOIN known k ON k.kind = r.kind AND k.id = r.v
WHERE v IS NOT NULL AND (k.d IS NULL OR k.d > r.d) GROUP BY ALL
"""

GROUP_CONVERSION_AFTER_DROPS_SQL = """
WITH grp AS (
  SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id
  UNION ALL
  SELECT id, min(registration_dt) FROM acc_groups WHERE id NOT IN (SELECT id FROM chat_groups) GROUP BY id),
ku AS (SELECT id FROM chat_users UNION SELECT id FROM acc_users),
msgs AS (SELECT message_from, message_group FROM dialogs
         UNION ALL SELECT message_from, message_group FROM acc_dialogs),
log AS (SELECT user_id, group_id, event FROM group_log
        UNION ALL SELECT user_id, group_id, event FROM acc_group_log),
writers AS (SELECT message_group AS group_id, count(DISTINCT message_from) AS w FROM msgs
            WHERE message_group IN (SELECT id FROM grp) GROUP BY 1),
added AS (SELECT group_id, count(DISTINCT user_id) AS a FROM log
          WHERE event = 'add' AND user_id IN (SELECT id FROM ku) AND group_id IN (SELECT id FROM grp)
            AND group_id IN (SELECT group_id FROM writers) GROUP BY 1),
oldest AS (SELECT id FROM grp ORDER BY registration_dt ASC NULLS LAST, id LIMIT 10)
SELECT w.group_id, a.a::BIGINT AS cnt_added_users, w.w::BIGINT AS cnt_users_in_group_with_messages,
       w.w::DOUBLE / a.a AS group_conversion
FROM writers w JOIN added a USING (group_id) WHERE w.group_id IN (SELECT id FROM oldest)
"""

FEEDS_TO_REPORT_SQL = """
WITH grp AS (SELECT id, min(registration_dt) AS registration_dt FROM acc_groups GROUP BY id),
writers AS (SELECT message_group AS group_id, count(DISTINCT message_from) AS w FROM acc_dialogs
            WHERE message_group IN (SELECT id FROM grp) GROUP BY 1),
added AS (SELECT group_id, count(DISTINCT user_id) AS a FROM acc_group_log
          WHERE event = 'add' AND user_id IN (SELECT id FROM acc_users) AND group_id IN (SELECT id FROM grp)
            AND group_id IN (SELECT group_id FROM writers) GROUP BY 1),
oldest AS (SELECT id FROM grp ORDER BY registration_dt ASC NULLS LAST, id LIMIT 10)
SELECT w.group_id, a.a::BIGINT AS cnt_added_users, w.w::BIGINT AS cnt_users_in_group_with_messages,
       w.w::DOUBLE / a.a AS group_conversion
FROM writers w JOIN added a USING (group_id) WHERE w.group_id IN (SELECT id FROM oldest)
"""
