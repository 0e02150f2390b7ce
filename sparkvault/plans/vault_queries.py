"""Jobs that load vault tables from the staging tables and show what was written.

Each job creates a fresh store, loads the table together with the tables it
depends on (hubs before links, links before their satellites), and returns the
stored rows with the business ids next to the hash keys, read back through the
hubs. The whole-vault jobs return one (table_name, appended) row per table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.vault import load_hub, stamped, unknown_references
from sparkvault.plans.model import DEFAULT_LOAD_DT, SOCIAL_VAULT
from sparkvault.plans.vault_jobs import VaultLoad, load_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_staging
from sparkvault.spec import VaultModel


def dependencies(model: VaultModel, name: str) -> list[str]:
    """The tables a load of ``name`` reads, and ``name`` itself, in load order."""
    needed: set[str] = set()

    def visit(table: str) -> None:
        if table in needed:
            return
        needed.add(table)
        if any(h.table.name == table for h in model.hubs):
            return
        if any(lk.table.name == table for lk in model.links):
            for ref in model.link(table).refs:
                visit(ref.hub)
            return
        sat = model.satellite(table)
        visit(sat.parent)
        if sat.lookup_hub:
            visit(sat.lookup_hub)
    visit(name)
    return [t.name for t in model.tables if t.name in needed]


def present(vault: dict[str, DataFrame], name: str, model: VaultModel = SOCIAL_VAULT) -> DataFrame:
    """A stored vault table with the business ids of its keys in front."""
    table = vault[name]
    hubs = {h.table.name: h for h in model.hubs}
    links = {lk.table.name: lk for lk in model.links}

    def hub_ids(df: DataFrame, hub_name: str) -> DataFrame:
        hub = hubs[hub_name]
        return df.join(vault[hub_name].select(hub.key, hub.business_key), hub.key, "left")

    if name in hubs:
        return table
    if name in links:
        link = links[name]
        out = table
        for ref in link.refs:
            out = hub_ids(out, ref.hub)
        ids = [hubs[r.hub].business_key for r in link.refs]
        return out.select(*ids, *link.table.column_names)
    sat = model.satellite(name)
    if sat.parent in hubs:
        hub = hubs[sat.parent]
        return hub_ids(table, sat.parent).select(hub.business_key, *sat.table.declared_columns)
    link = links[sat.parent]
    out = table.join(vault[link.table.name].select(F.col(link.key).alias(sat.key),
                                                   *[r.key for r in link.refs]),
                     sat.key, "left")
    for ref in link.refs:
        out = hub_ids(out, ref.hub)
    ids = [hubs[r.hub].business_key for r in link.refs]
    return out.select(*ids, *sat.table.declared_columns)


def load_and_present(spark: SparkSession, tables_dir: str, name: str,
                     load_dt: dt.datetime = DEFAULT_LOAD_DT) -> DataFrame:
    """Load ``name`` and its dependencies into a fresh store; return its rows."""
    store = TableStore(spark, new_run_dir(spark, name.replace("_", "-")))
    load_vault(store, read_staging(spark, tables_dir), load_dt, only=dependencies(SOCIAL_VAULT, name))
    return present(read_vault_subset(store, dependencies(SOCIAL_VAULT, name)), name)


def read_vault_subset(store: TableStore, names: list[str]) -> dict[str, DataFrame]:
    """Stored tables by name; hubs without bucketing, so lookups of a hot key are split."""
    hubs = {h.table.name for h in SOCIAL_VAULT.hubs}
    by_name = {t.name: t for t in SOCIAL_VAULT.tables}
    return {n: (store.read_unbucketed if n in hubs else store.read)(by_name[n]) for n in names}


def h_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users hub: one row per user id, earliest registration time."""
    return load_and_present(spark, tables_dir, "h_users")


def h_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups hub: one row per group id, earliest registration time."""
    return load_and_present(spark, tables_dir, "h_groups")


def h_dialogs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages hub: one row per message id, earliest send time."""
    return load_and_present(spark, tables_dir, "h_dialogs")


def l_admins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-to-administrator link; unknown admins are left out and recorded."""
    return load_and_present(spark, tables_dir, "l_admins")


def l_user_message_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message-to-sender link; unknown senders are left out and recorded."""
    return load_and_present(spark, tables_dir, "l_user_message")


def l_groups_dialogs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message-to-group link for messages posted in a known group."""
    return load_and_present(spark, tables_dir, "l_groups_dialogs")


def l_user_group_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-to-group link for every pair the membership log mentions."""
    return load_and_present(spark, tables_dir, "l_user_group_activity")


def s_admins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin attributes on the group-admin link."""
    return load_and_present(spark, tables_dir, "s_admins")


def s_group_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot satellite of group names."""
    return load_and_present(spark, tables_dir, "s_group_name")


def s_group_private_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot satellite of group privacy flags as 1, 0 or NULL."""
    return load_and_present(spark, tables_dir, "s_group_private_status")


def s_user_chatinfo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot satellite of user chat names."""
    return load_and_present(spark, tables_dir, "s_user_chatinfo")


def s_user_socdem_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot satellite of user country and age."""
    return load_and_present(spark, tables_dir, "s_user_socdem")


def s_dialog_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot satellite of message text, sender and recipient, loaded once per run."""
    return load_and_present(spark, tables_dir, "s_dialog_info")


def s_auth_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event satellite: every membership log row of a known user and group."""
    return load_and_present(spark, tables_dir, "s_auth_history")


# ------------------------------------------------------------ whole-vault jobs
def _appended_frame(spark: SparkSession, result: VaultLoad) -> DataFrame:
    return spark.createDataFrame(result.rows(), "table_name string, appended bigint")


def vault_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of all 14 tables into an empty vault: rows appended per table."""
    store = TableStore(spark, new_run_dir(spark, "vault-build"))
    return _appended_frame(spark, load_vault(store, read_staging(spark, tables_dir), DEFAULT_LOAD_DT))


def vault_rerun_same_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after its hubs and links, then run twice more with the same time.

    Returns what the last run appended: nothing, since the second run finished
    the stopped one and every table then already holds the load.
    """
    staged = read_staging(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "vault-rerun"))
    stopped_after = [t.name for t in SOCIAL_VAULT.tables][:7]
    load_vault(store, staged, DEFAULT_LOAD_DT, only=stopped_after)
    load_vault(store, staged, DEFAULT_LOAD_DT)
    return _appended_frame(spark, load_vault(store, staged, DEFAULT_LOAD_DT))


def vault_next_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second load from unchanged staging one day later: what it appended."""
    staged = read_staging(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "vault-next"))
    load_vault(store, staged, DEFAULT_LOAD_DT)
    return _appended_frame(spark, load_vault(store, staged, DEFAULT_LOAD_DT + dt.timedelta(days=1)))


def vault_reset_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and recreate the 14 tables of a loaded vault, then load them again."""
    staged = read_staging(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "vault-reset"))
    load_vault(store, staged, DEFAULT_LOAD_DT - dt.timedelta(days=1))
    return _appended_frame(spark, load_vault(store, staged, DEFAULT_LOAD_DT, reset=True))



# ------------------------------------------------ reference SQL (DuckDB, for tests)
# Each statement reads the staging tables chat_users, chat_groups, dialogs and
# group_log and states the rows a first load into an empty vault writes, minus
# the hash-key columns, whose values tests check against the key functions.
_LOAD = "TIMESTAMP '2024-01-01 00:00:00' AS load_dt, 's3' AS load_src"

H_USERS_SQL = f"""
SELECT id AS user_id, min(registration_dt) AS registration_dt, {_LOAD}
FROM chat_users GROUP BY id
"""

H_GROUPS_SQL = f"""
SELECT id AS group_id, min(registration_dt) AS registration_dt, {_LOAD}
FROM chat_groups GROUP BY id
"""

H_DIALOGS_SQL = f"""
SELECT message_id, min(message_ts) AS datetime_ts, {_LOAD}
FROM dialogs GROUP BY message_id
"""

L_ADMINS_SQL = f"""
SELECT DISTINCT id AS group_id, admin_id AS user_id, {_LOAD} FROM chat_groups
WHERE admin_id IN (SELECT id FROM chat_users)
"""

L_USER_MESSAGE_SQL = f"""
SELECT DISTINCT message_from AS user_id, message_id, {_LOAD} FROM dialogs
WHERE message_from IN (SELECT id FROM chat_users)
"""

L_GROUPS_DIALOGS_SQL = f"""
SELECT DISTINCT message_id, message_group AS group_id, {_LOAD} FROM dialogs
WHERE message_group IN (SELECT id FROM chat_groups)
"""

L_USER_GROUP_ACTIVITY_SQL = f"""
SELECT DISTINCT user_id, group_id, {_LOAD} FROM group_log
WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
"""

S_ADMINS_SQL = f"""
SELECT a.group_id, a.user_id, TRUE AS is_admin, g.registration_dt AS admin_from, {_LOAD}
FROM (SELECT DISTINCT id AS group_id, admin_id AS user_id FROM chat_groups
      WHERE admin_id IN (SELECT id FROM chat_users)) a
LEFT JOIN (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id) g
  ON g.id = a.group_id
"""

S_GROUP_NAME_SQL = f"""
SELECT id AS group_id, group_name, {_LOAD} FROM chat_groups
"""

S_GROUP_PRIVATE_STATUS_SQL = f"""
SELECT id AS group_id, is_private::BIGINT AS is_private, {_LOAD} FROM chat_groups
"""

S_USER_CHATINFO_SQL = f"""
SELECT id AS user_id, chat_name, {_LOAD} FROM chat_users
"""

S_USER_SOCDEM_SQL = f"""
SELECT id AS user_id, country, age, {_LOAD} FROM chat_users
"""

S_DIALOG_INFO_SQL = f"""
SELECT message_id, message, message_from, message_to, {_LOAD} FROM dialogs
"""

S_AUTH_HISTORY_SQL = f"""
SELECT user_id, group_id, user_id_from, event, event_dt, {_LOAD} FROM group_log
WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
"""

VAULT_BUILD_SQL = f"""
SELECT 'h_users' AS table_name, count(DISTINCT id)::BIGINT AS appended FROM chat_users
UNION ALL SELECT 'h_groups', count(DISTINCT id) FROM chat_groups
UNION ALL SELECT 'h_dialogs', count(DISTINCT message_id) FROM dialogs
UNION ALL SELECT 'l_admins', count(*) FROM ({L_ADMINS_SQL})
UNION ALL SELECT 'l_user_message', count(*) FROM ({L_USER_MESSAGE_SQL})
UNION ALL SELECT 'l_groups_dialogs', count(*) FROM ({L_GROUPS_DIALOGS_SQL})
UNION ALL SELECT 'l_user_group_activity', count(*) FROM ({L_USER_GROUP_ACTIVITY_SQL})
UNION ALL SELECT 's_admins', count(*) FROM ({L_ADMINS_SQL})
UNION ALL SELECT 's_group_name', count(*) FROM chat_groups
UNION ALL SELECT 's_group_private_status', count(*) FROM chat_groups
UNION ALL SELECT 's_user_chatinfo', count(*) FROM chat_users
UNION ALL SELECT 's_user_socdem', count(*) FROM chat_users
UNION ALL SELECT 's_dialog_info', count(*) FROM dialogs
UNION ALL SELECT 's_auth_history', count(*) FROM ({S_AUTH_HISTORY_SQL})
"""

VAULT_RERUN_SAME_LOAD_SQL = """
SELECT table_name, 0::BIGINT AS appended FROM (VALUES ('h_users'), ('h_groups'), ('h_dialogs'),
  ('l_admins'), ('l_user_message'), ('l_groups_dialogs'), ('l_user_group_activity'), ('s_admins'),
  ('s_group_name'), ('s_group_private_status'), ('s_user_chatinfo'), ('s_user_socdem'),
  ('s_dialog_info'), ('s_auth_history')) t(table_name)
"""

VAULT_NEXT_LOAD_SQL = f"""
SELECT table_name, CASE WHEN table_name LIKE 's_%' THEN appended ELSE 0 END::BIGINT AS appended
FROM ({VAULT_BUILD_SQL})
"""

VAULT_RESET_REBUILD_SQL = VAULT_BUILD_SQL


def orphan_business_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged references a link load would drop because no hub knows them."""
    staged = {name: stamped(rows, DEFAULT_LOAD_DT) for name, rows in read_staging(spark, tables_dir).items()}
    hubs = {h.table.name: load_hub(h, staged[h.source]) for h in SOCIAL_VAULT.hubs}
    return reduce(DataFrame.unionByName, [unknown_references(lk, staged[lk.source], hubs).drop("load_dt")
                                          for lk in SOCIAL_VAULT.links])


ORPHAN_BUSINESS_KEYS_SQL = """
WITH refs AS (
  SELECT 'l_admins' AS link_name, 'admin_id' AS column_name, admin_id AS v, 'u' AS p FROM chat_groups
  UNION ALL SELECT 'l_user_message', 'message_from', message_from, 'u' FROM dialogs
  UNION ALL SELECT 'l_groups_dialogs', 'message_group', message_group, 'g' FROM dialogs
  UNION ALL SELECT 'l_user_group_activity', 'user_id', user_id, 'u' FROM group_log
  UNION ALL SELECT 'l_user_group_activity', 'group_id', group_id, 'g' FROM group_log)
SELECT link_name, column_name, v AS missing_id, count(*)::BIGINT AS rows FROM refs
WHERE v IS NOT NULL AND ((p = 'u' AND v NOT IN (SELECT id FROM chat_users))
                      OR (p = 'g' AND v NOT IN (SELECT id FROM chat_groups)))
GROUP BY link_name, column_name, v
"""
