"""Jobs over one vault, loaded from staging and all drops, against SQL over the same rows."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkvault.plans import audits, drops, ingest, vault_queries, versions
from sparkvault.plans.model import SOCIAL_VAULT, STAGING_TABLE_FILES
from sparkvault.plans.vault_jobs import read_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.feeds import FEED_ORDER, drop_date
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_staging


@pytest.fixture(scope="module")
def sql(spark, sf001):
    con = duckdb.connect()
    for name in STAGING_TABLE_FILES.values():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    lines = ingest.read_feed_lines(spark, sf001)
    for feed in FEED_ORDER:
        path = new_run_dir(spark, f"test-accepted-{feed}")
        ingest.accepted_rows(lines, feed).withColumn("drop_date", drop_date("file_path")).write.parquet(path)
        con.execute(f"CREATE VIEW acc_{feed} AS SELECT * FROM '{path}/*.parquet'")
    return con


@pytest.fixture(scope="module")
def store(spark, sf001):
    store = TableStore(spark, new_run_dir(spark, "test-reference"), buckets=4)
    staging, lines = read_staging(spark, sf001), ingest.read_feed_lines(spark, sf001)
    # Stopped after three drops and resumed.
    assert len(drops.load_drops(store, staging, lines, stop_after=3)) == 3
    assert len(drops.load_drops(store, staging, lines)) == 4
    return store


def _equal(df, con, query: str) -> bool:
    want = con.execute(query).fetchall()
    assert df.columns == [d[0] for d in con.description] and want
    return sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize(("read", "query"), [
    (versions.latest_satellites, versions.SATELLITE_LATEST_SQL), (versions.satellite_history, versions.SATELLITE_HISTORY_SQL),
    (versions.group_audience, versions.GROUP_AUDIENCE_SQL)])
def test_versions(store, sql, read, query):
    assert _equal(read(read_vault(store)), sql, query)


def test_unknown_references_of_each_load(store, sql):
    assert _equal(drops.unknown_by_drop(store), sql, drops.VAULT_ORPHANS_REPORT_SQL)


def test_satellites_of_the_first_load(store, sql):
    """Attribute values of each satellite, hash keys aside."""
    first = {t.name: store.read_loads(t, [drops.STAGING_LOAD_DT]) for t in SOCIAL_VAULT.tables}
    for sat in SOCIAL_VAULT.satellites:
        query = getattr(vault_queries, f"{sat.table.name.upper()}_SQL")
        rows = vault_queries.present(first, sat.table.name).drop(*[c for c in sat.table.column_names if c.startswith("hk_")])
        names = [c for c in rows.columns if c != "load_dt"]
        assert _equal(rows.select(*names), sql, f"SELECT {', '.join(names)} FROM ({query})"), sat.table.name


def test_hub_keys_belong_to_their_first_drop(store, sql):
    got = {}
    for hub in SOCIAL_VAULT.hubs:
        for r in store.read(hub.table).groupBy(F.to_date("load_dt").alias("day")).count().collect():
            got[r["day"], hub.table.name] = r["count"]
    want = {(day, hub): n for day, hub, n in sql.execute(drops.DROPS_INCREMENTAL_LOAD_SQL).fetchall() if n}
    assert want and want == {k: n for k, n in got.items() if k[0] != drops.STAGING_LOAD_DT.date()}


@pytest.mark.parametrize(("job", "query"), [
    (audits.audit_primary_key_job, audits.AUDIT_PRIMARY_KEY_SQL), (audits.audit_foreign_key_job, audits.AUDIT_FOREIGN_KEY_SQL),
    (audits.audit_not_null_job, audits.AUDIT_NOT_NULL_SQL), (audits.audit_length_job, audits.AUDIT_LENGTH_SQL),
    (vault_queries.orphan_business_keys_job, vault_queries.ORPHAN_BUSINESS_KEYS_SQL)])
def test_audits(spark, sf001, sql, job, query):
    assert _equal(job(spark, sf001), sql, query)
