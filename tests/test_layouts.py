"""Stored layouts: joins without a shuffle, order across files, merged partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkvault.functions.calendar import calendar_tier
from sparkvault.plans import layouts
from sparkvault.plans.model import DIALOGS, SOCIAL_VAULT
from sparkvault.plans.vault_jobs import load_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore, partition_column
from tests import fixtures


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_run_dir(spark, "test-layouts"), buckets=4)


def test_stored_tables_join_without_a_shuffle(spark, store):
    load_vault(store, fixtures.staged(spark), dt.datetime(2024, 1, 1), only=["h_users", "h_groups", "l_user_group_activity"])
    layouts.store_for_joins(store)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        for joined in (layouts.with_users(store), layouts.with_users_and_groups(store)):
            assert joined.count() == 8
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_ids_ascend_across_the_files_of_a_date(spark, store):
    rows = spark.range(0, 40_000, 1, 8).select(
        ((F.col("id") * 7919) % 40_000).alias("message_id"), F.lit("2020-01-01 10:00:00").alias("message_ts"),
        F.lit(1).alias("message_from"), F.lit(2).alias("message_to"), F.uuid().alias("message"), F.lit(None).alias("message_group"))
    store.create(DIALOGS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.append(DIALOGS, rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = (store.read_stored(DIALOGS).groupBy("_metadata.file_name").agg(F.min("message_id").alias("low"), F.max("message_id").alias("high"))
             .orderBy("file_name").collect())
    assert 1 < len(files) <= 8 and all(a.high < b.low for a, b in zip(files, files[1:], strict=False))


def test_merged_partitions_hold_the_same_rows(spark, store):
    tables = fixtures.staged(spark)
    for day in (dt.datetime(2021, 6, 10), dt.datetime(2023, 6, 20), dt.datetime(2023, 6, 21), dt.datetime(2023, 9, 30)):
        load_vault(store, tables, day, only=["h_users", "s_user_socdem"])
    hub, sat = SOCIAL_VAULT.hub("h_users").table, SOCIAL_VAULT.satellite("s_user_socdem").table
    before = sorted(map(repr, store.read(sat).collect()))

    def dates(spec):
        return sorted(str(r.date) for r in store.partitions(spec).collect())

    # As a run leaves it that stops before the old partitions go.
    june = store.read_loads(sat, [dt.datetime(2023, 6, 20), dt.datetime(2023, 6, 21)])
    kept = spark.createDataFrame(june.collect(), june.schema)
    store.replace_partitions(sat, kept, F.lit(dt.date(2023, 6, 1)))
    assert partition_column(sat) == "load_dt_date" and len(dates(sat)) == 5
    for _ in range(2):
        for spec in (hub, sat):
            store.regroup(spec, lambda day: calendar_tier(day, dt.date(2023, 10, 7)))
        assert dates(hub) == ["2021-01-01"] and dates(sat) == ["2021-01-01", "2023-06-01", "2023-09-30"]
        assert sorted(map(repr, store.read(sat).collect())) == before
    assert store.read_loads(sat, [dt.datetime(2023, 6, 21)]).count() == 6
    assert set(load_vault(store, tables, dt.datetime(2023, 6, 21), only=["h_users", "s_user_socdem"]).appended.values()) == {0}


def test_a_date_alone_in_its_tier_is_not_written_again(spark, store):
    hub = SOCIAL_VAULT.hub("h_users").table
    load_vault(store, fixtures.staged(spark), dt.datetime(2021, 6, 10), only=["h_users"])

    def files():
        return {r.file_name for r in store.read_stored(hub).select("_metadata.file_name").distinct().collect()}

    before = files()
    store.regroup(hub, lambda day: calendar_tier(day, dt.date(2023, 10, 7)))
    assert [str(r.date) for r in store.partitions(hub).collect()] == ["2021-01-01"] and files() == before
