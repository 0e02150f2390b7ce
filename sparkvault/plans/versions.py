"""Reading versioned satellites: current attributes, change history, and the audience of groups.

Snapshot satellites keep a row per key and load, so most rows repeat the one before. A
*version* is a row with at least one attribute; a load writes rows of NULLs for keys that
its extract lacked, and those say nothing about a key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.functions.audit import load_dt_literal
from sparkvault.functions.keys import hash_key
from sparkvault.plans import ingest
from sparkvault.plans.drops import STAGING_LOAD_DT, load_drops
from sparkvault.plans.model import SOCIAL_VAULT
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_staging
from sparkvault.spec import SatelliteSpec

SNAPSHOTS = tuple(s for s in SOCIAL_VAULT.satellites if s.kind == "snapshot")
VERSIONED_TABLES = [*[h.table.name for h in SOCIAL_VAULT.hubs], *[s.table.name for s in SNAPSHOTS]]


def attributes(sat: SatelliteSpec) -> dict[str, str]:
    """A satellite's declared attributes and their types."""
    names = {name for name, _ in sat.attributes} - set(sat.table.internal)
    return {name: kind for name, kind in sat.table.columns if name in names}


def versions(sat: SatelliteSpec, rows: DataFrame) -> DataFrame:
    """One version per key and load: key, load_dt and version (a struct of the attributes).

    Of several in one load the one with the greatest attributes counts, first to last, a
    NULL being least. Rows are grouped by the key that the table is bucketed by, so
    stored satellites aren't shuffled.
    """
    names = list(attributes(sat))
    given = reduce(Column.__or__, [F.col(n).isNotNull() for n in names])
    return rows.where(given).groupBy(sat.key, "load_dt").agg(F.max(F.struct(*names)).alias("version"))


def _listed(sat: SatelliteSpec, found: DataFrame, hub: DataFrame, extra: list[Column]) -> DataFrame:
    """Rows of one satellite under the columns of all: satellite, business_id, attributes and ``extra``."""
    own = attributes(sat)
    columns = {name: kind for s in SNAPSHOTS for name, kind in attributes(s).items()}
    spec = SOCIAL_VAULT.hub(sat.parent)
    return found.join(hub.select(spec.key, F.col(spec.business_key).alias("business_id")), spec.key).select(
        F.lit(sat.table.name).alias("satellite"), "business_id",
        *[(F.col(f"version.{n}") if n in own else F.lit(None).cast(kind)).alias(n) for n, kind in columns.items()], *extra)


def _drop_date(load_dt: str) -> Column:
    """The drop that a load took in; NULL for the load from staging."""
    return F.when(F.col(load_dt) != load_dt_literal(STAGING_LOAD_DT), F.to_date(load_dt))


def latest_version(sat: SatelliteSpec, rows: DataFrame) -> DataFrame:
    """Each key's newest version: key, version, load_dt. Keys without any keep one row, of NULLs."""
    names = list(attributes(sat))
    given = reduce(Column.__or__, [F.col(n).isNotNull() for n in names])
    newest = F.max(F.when(given, F.struct("load_dt", F.struct(*names).alias("version")))).alias("newest")
    return rows.groupBy(sat.key).agg(newest).select(sat.key, "newest.version", "newest.load_dt")


def latest_satellites(vault: Mapping[str, DataFrame]) -> DataFrame:
    """The current attributes of every user, group and message, by satellite."""
    return reduce(DataFrame.unionByName, [
        _listed(s, latest_version(s, vault[s.table.name]), vault[s.parent], [_drop_date("load_dt").alias("drop_date")])
        for s in SNAPSHOTS])


def version_history(sat: SatelliteSpec, rows: DataFrame) -> DataFrame:
    """Periods of equal attributes: key, version, load_dt (the period's first load) and next_dt.

    A load without a version of the key ends no period.
    """
    in_order = Window.partitionBy(sat.key).orderBy("load_dt")
    same = F.lag("version").over(in_order).eqNullSafe(F.col("version"))
    return (versions(sat, rows).withColumn("same", same).where(~F.col("same"))
            .withColumn("next_dt", F.lead("load_dt").over(in_order)))


def satellite_history(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Which attributes every user, group and message had, from when to when."""
    return reduce(DataFrame.unionByName, [
        _listed(s, version_history(s, vault[s.table.name]), vault[s.parent],
                [_drop_date("load_dt").alias("valid_from"), F.to_date("next_dt").alias("valid_to")]) for s in SNAPSHOTS])


def group_audience(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Writers per group, country and age, by the senders' current attributes.

    Countries that differ in case or outer spaces only are one. A sender who is no known
    user has neither country nor age.
    """
    groups = vault["h_groups"].select(F.col("hk_group_id"), "group_id")
    writers = (vault["s_dialog_info"].where(F.col("message_group").isNotNull() & F.col("message_from").isNotNull())
               .select("message_group", "message_from").distinct()
               .join(groups, hash_key("message_group") == F.col("hk_group_id")))
    socdem = latest_version(SOCIAL_VAULT.satellite("s_user_socdem"), vault["s_user_socdem"])
    country = F.nullif(F.lower(F.trim("version.country")), F.lit(""))
    return (writers.join(socdem, hash_key("message_from") == F.col("hk_user_id"), "left")
            .groupBy("group_id", country.alias("country"), F.col("version.age").alias("age"))
            .agg(F.count(F.lit(1)).alias("writers")))


def _vault(spark: SparkSession, tables_dir: str, label: str, only: list[str]) -> dict[str, DataFrame]:
    """A vault of the staging tables and, on top, of every drop."""
    store = TableStore(spark, new_run_dir(spark, label))
    load_drops(store, read_staging(spark, tables_dir), ingest.read_feed_lines(spark, tables_dir), only=only)
    return {t.name: store.read(t) for t in SOCIAL_VAULT.tables if t.name in only}


def satellite_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current attributes after the load from staging and all drops."""
    return latest_satellites(_vault(spark, tables_dir, "satellite-latest", VERSIONED_TABLES))


def satellite_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change history over the load from staging and all drops."""
    return satellite_history(_vault(spark, tables_dir, "satellite-history", VERSIONED_TABLES))


def group_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's writers by country and age, after all drops."""
    only = ["h_users", "h_groups", "h_dialogs", "s_user_socdem", "s_dialog_info"]
    return group_audience(_vault(spark, tables_dir, "group-audience", only))


# ------------------------------------------------ reference SQL (DuckDB, for tests)
# Over the staging tables plus the accepted drop rows as views acc_users, acc_groups and
# acc_dialogs, each with a drop_date column.
_SOURCES = {  # satellite: staging table, drop view, id, attributes
    "s_group_name": ("chat_groups", "acc_groups", "id", {"group_name": "group_name"}),
    "s_group_private_status": ("chat_groups", "acc_groups", "id", {"is_private": "is_private::BIGINT"}),
    "s_user_chatinfo": ("chat_users", "acc_users", "id", {"chat_name": "chat_name"}),
    "s_user_socdem": ("chat_users", "acc_users", "id", {"country": "country", "age": "age"}),
    "s_dialog_info": ("dialogs", "acc_dialogs", "message_id",
                      {"message": "message", "message_from": "message_from", "message_to": "message_to"}),
}
_COLUMNS = [c for *_, columns in _SOURCES.values() for c in columns]


def _versions_sql(satellite: str) -> str:
    table, drops, key, columns = _SOURCES[satellite]
    listed = ", ".join(f"{columns[c]} AS {c}" if c in columns else f"NULL AS {c}" for c in _COLUMNS)
    given = " OR ".join(f"{c} IS NOT NULL" for c in columns)
    rows = (f"SELECT {key} AS business_id, {listed}, NULL::DATE AS d, {given} AS given FROM {table} "
            f"UNION ALL SELECT {key}, {', '.join(columns.get(c, 'NULL') for c in _COLUMNS)}, drop_date, {given} FROM {drops}")
    return f"SELECT '{satellite}' AS satellite, * FROM ({rows})"


_VERSIONS = " UNION ALL ".join(_versions_sql(s) for s in _SOURCES)
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in _COLUMNS)

SATELLITE_LATEST_SQL = f"""
SELECT satellite, business_id, {', '.join(_COLUMNS)}, CASE WHEN given THEN d END AS drop_date FROM ({_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY satellite, business_id ORDER BY given DESC, d DESC NULLS LAST, {_GREATEST}) = 1
"""

SATELLITE_HISTORY_SQL = f"""
WITH one AS (
  SELECT * FROM ({_VERSIONS}) WHERE given
  QUALIFY row_number() OVER (PARTITION BY satellite, business_id, d ORDER BY {_GREATEST}) = 1),
marked AS (
  SELECT *, row({', '.join(_COLUMNS)}) AS v, row_number() OVER w AS n, lag(row({', '.join(_COLUMNS)})) OVER w AS before
  FROM one WINDOW w AS (PARTITION BY satellite, business_id ORDER BY d NULLS FIRST))
SELECT satellite, business_id, {', '.join(_COLUMNS)}, d AS valid_from,
       lead(d) OVER (PARTITION BY satellite, business_id ORDER BY d NULLS FIRST) AS valid_to
FROM marked WHERE n = 1 OR v IS DISTINCT FROM before
"""

GROUP_AUDIENCE_SQL = f"""
WITH latest AS ({SATELLITE_LATEST_SQL}),
writers AS (SELECT DISTINCT message_group AS group_id, message_from FROM
            (SELECT message_group, message_from FROM dialogs UNION ALL SELECT message_group, message_from FROM acc_dialogs)
            WHERE message_group IN (SELECT id FROM chat_groups UNION SELECT id FROM acc_groups))
SELECT group_id, nullif(lower(trim(country, ' ')), '') AS country, age, count(*)::BIGINT AS writers
FROM writers LEFT JOIN latest ON satellite = 's_user_socdem' AND business_id = writers.message_from GROUP BY ALL
"""
