"""Quality audits of the staging tables and of a loaded vault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.audit import (check_foreign_key, check_length, check_not_null,
                                        check_primary_key, union_all)
from sparkvault.plans.model import DEFAULT_LOAD_DT, SOCIAL_VAULT, STAGING, STAGING_TABLE_FILES
from sparkvault.plans.vault_jobs import load_vault, read_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_staging

# The vault declares the membership event 15 characters wide, narrower than
# staging's 20; values are loaded whole and this width is audited instead.
VAULT_EVENT_WIDTH = 15


def _stored_name(name: str) -> str:
    return STAGING_TABLE_FILES[name]


def staging_primary_keys(staged: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_primary_key(staged[s.name], s.primary_key[0], _stored_name(s.name))
                      for s in STAGING if s.primary_key])


def staging_foreign_keys(staged: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_foreign_key(staged[s.name], col, staged[parent], pkey, _stored_name(s.name))
                      for s in STAGING for col, parent, pkey in s.foreign_keys])


def staging_not_null(staged: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_not_null(staged[s.name], list(s.required), _stored_name(s.name))
                      for s in STAGING if s.required])


def staging_lengths(staged: dict[str, DataFrame]) -> DataFrame:
    parts = [check_length(staged[s.name], list(s.widths), _stored_name(s.name))
             for s in STAGING if s.widths]
    parts.append(check_length(staged["group_log"], [("event", VAULT_EVENT_WIDTH)], "group_log"))
    return union_all(parts)


def audit_primary_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL ids of the staging primary keys."""
    return staging_primary_keys(read_staging(spark, tables_dir))


def audit_foreign_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging references to users or groups that do not exist."""
    return staging_foreign_keys(read_staging(spark, tables_dir))


def audit_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required staging column."""
    return staging_not_null(read_staging(spark, tables_dir))


def audit_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of strings over their declared widths, the vault's event width included."""
    return staging_lengths(read_staging(spark, tables_dir))


def staging_audit(staged: dict[str, DataFrame]) -> DataFrame:
    """All staging rules as (rule, table_name, column_name, violations), zero included."""
    pk_rules = [(s.name, s.primary_key[0]) for s in STAGING if s.primary_key]
    pk = union_all([
        check_primary_key(staged[name], col, _stored_name(name))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        .select(F.lit("primary_key").alias("rule"), F.lit(_stored_name(name)).alias("table_name"),
                F.lit(col).alias("column_name"), F.col("violations").cast("long"))
        for name, col in pk_rules])
    fk = union_all([
        check_foreign_key(staged[s.name], col, staged[parent], pkey, _stored_name(s.name))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        .select(F.lit("foreign_key").alias("rule"), F.lit(_stored_name(s.name)).alias("table_name"),
                F.lit(col).alias("column_name"), F.col("violations").cast("long"))
        for s in STAGING for col, parent, pkey in s.foreign_keys])
    nn = staging_not_null(staged).select(F.lit("not_null").alias("rule"), "table_name",
                                         "column_name", F.col("n_null").alias("violations"))
    ln = staging_lengths(staged).select(
        F.lit("length").alias("rule"), "table_name",
        F.concat("column_name", F.lit(":"), F.col("max_chars").cast("string")).alias("column_name"),
        F.col("n_over").alias("violations"))
    return union_all([pk, fk, nn, ln])


def staging_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality report over all staging tables."""
    return staging_audit(read_staging(spark, tables_dir))


def vault_audit(vault: dict[str, DataFrame]) -> DataFrame:
    """Every declared vault rule as (rule, table_name, column_name, violations)."""
    parts = []
    for spec in SOCIAL_VAULT.tables:
        t = vault[spec.name]
        for key in spec.primary_key:
            bad = (t.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                   .where((F.col("n") > 1) | F.col(key).isNull())
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
            parts.append(bad.select(F.lit("primary_key").alias("rule"), F.lit(spec.name).alias("table_name"),
                                    F.lit(key).alias("column_name"), "violations"))
        for col, parent, pkey in spec.foreign_keys:
            missing = (t.where(F.col(col).isNotNull()).select(col)
                       .join(vault[parent].select(F.col(pkey).alias(col)).distinct(), col, "left_anti")
                       .agg(F.count(F.lit(1)).cast("long").alias("violations")))
            parts.append(missing.select(F.lit("foreign_key").alias("rule"),
                                        F.lit(spec.name).alias("table_name"),
                                        F.lit(col).alias("column_name"), "violations"))
        if spec.required:
            parts.append(check_not_null(t, list(spec.required), spec.name).select(
                F.lit("not_null").alias("rule"), "table_name", "column_name",
                F.col("n_null").alias("violations")))
    event = check_length(vault["s_auth_history"], [("event", VAULT_EVENT_WIDTH)], "s_auth_history")
    parts.append(event.select(F.lit("length").alias("rule"), "table_name",
                              F.concat("column_name", F.lit(":"), F.col("max_chars").cast("string"))
                              .alias("column_name"), F.col("n_over").alias("violations")))
    return union_all(parts)


def vault_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vault from staging, then check its keys, references and required columns."""
    store = TableStore(spark, new_run_dir(spark, "vault-audit"))
    load_vault(store, read_staging(spark, tables_dir), DEFAULT_LOAD_DT)
    return vault_audit(read_vault(store))


# ------------------------------------------------ reference SQL (DuckDB, for tests)
AUDIT_PRIMARY_KEY_SQL = """
SELECT 'chat_users' AS table_name, id AS key_value, count(*)::BIGINT AS n FROM chat_users
GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'chat_groups', id, count(*) FROM chat_groups GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

AUDIT_FOREIGN_KEY_SQL = """
WITH refs AS (
  SELECT 'chat_groups' AS table_name, 'admin_id' AS column_name, admin_id AS v, 'u' AS p FROM chat_groups
  UNION ALL SELECT 'dialogs', 'message_from', message_from, 'u' FROM dialogs
  UNION ALL SELECT 'dialogs', 'message_to', message_to, 'u' FROM dialogs
  UNION ALL SELECT 'dialogs', 'message_group', message_group, 'g' FROM dialogs
  UNION ALL SELECT 'group_log', 'group_id', group_id, 'g' FROM group_log
  UNION ALL SELECT 'group_log', 'user_id', user_id, 'u' FROM group_log
  UNION ALL SELECT 'group_log', 'user_id_from', user_id_from, 'u' FROM group_log)
SELECT table_name, column_name, v AS missing_value, count(*)::BIGINT AS n FROM refs
WHERE v IS NOT NULL
  AND ((p = 'u' AND v NOT IN (SELECT id FROM chat_users))
    OR (p = 'g' AND v NOT IN (SELECT id FROM chat_groups)))
GROUP BY table_name, column_name, v
"""

AUDIT_NOT_NULL_SQL = """
SELECT 'chat_users' AS table_name, 'id' AS column_name, count_if(id IS NULL)::BIGINT AS n_null FROM chat_users
UNION ALL SELECT 'chat_groups', 'id', count_if(id IS NULL) FROM chat_groups
UNION ALL SELECT 'chat_groups', 'admin_id', count_if(admin_id IS NULL) FROM chat_groups
UNION ALL SELECT 'dialogs', 'message_id', count_if(message_id IS NULL) FROM dialogs
UNION ALL SELECT 'dialogs', 'message_ts', count_if(message_ts IS NULL) FROM dialogs
UNION ALL SELECT 'dialogs', 'message_from', count_if(message_from IS NULL) FROM dialogs
UNION ALL SELECT 'dialogs', 'message_to', count_if(message_to IS NULL) FROM dialogs
UNION ALL SELECT 'group_log', 'group_id', count_if(group_id IS NULL) FROM group_log
UNION ALL SELECT 'group_log', 'user_id', count_if(user_id IS NULL) FROM group_log
"""

AUDIT_LENGTH_SQL = """
SELECT 'chat_users' AS table_name, 'chat_name' AS column_name, 200::BIGINT AS max_chars,
       count_if(length(chat_name) > 200)::BIGINT AS n_over FROM chat_users
UNION ALL SELECT 'chat_users', 'country', 200, count_if(length(country) > 200) FROM chat_users
UNION ALL SELECT 'chat_groups', 'group_name', 100, count_if(length(group_name) > 100) FROM chat_groups
UNION ALL SELECT 'dialogs', 'message', 1000, count_if(length(message) > 1000) FROM dialogs
UNION ALL SELECT 'group_log', 'event', 20, count_if(length(event) > 20) FROM group_log
UNION ALL SELECT 'group_log', 'event', 15, count_if(length(event) > 15) FROM group_log
"""
