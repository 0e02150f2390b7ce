"""Vault loads and the conversion report on the hand-made network."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sparkvault.operators.vault import known_rows, load_hub, load_link, stamped
from sparkvault.plans import vault_jobs
from sparkvault.plans.drops import late_links
from sparkvault.plans.model import SOCIAL_VAULT
from sparkvault.plans.report import group_conversion, oldest_groups
from sparkvault.plans.vault_jobs import lazy_vault, load_vault, read_vault, waiting_spec
from sparkvault.session import new_run_dir
from sparkvault.sources.store import TableStore
from tests import fixtures

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)
HAND_COUNTS = {"h_users": 6, "h_groups": 5, "h_dialogs": 8, "l_user_message": 8, "l_admins": 5,
               "l_groups_dialogs": 7, "l_user_group_activity": 8, "s_admins": 5, "s_group_name": 5,
               "s_group_private_status": 5, "s_user_chatinfo": 6, "s_user_socdem": 6,
               "s_dialog_info": 8, "s_auth_history": 10}


def _report(vault, n=10):
    by_id = {r.hk_group_id: r.group_id for r in vault["h_groups"].collect()}
    return [(r.group_id, r.cnt_added_users, r.cnt_users_in_group_with_messages,
             round(r.group_conversion, 9)) for r in group_conversion(vault, n).collect()
            if by_id[r.hk_group_id] == r.group_id]


def test_hand_report(spark):
    vault = lazy_vault(fixtures.staged(spark), T1)
    assert _report(vault) == [(20, 1, 2, 2.0), (10, 3, 2, round(2 / 3, 9)), (50, 2, 1, 0.5)]
    # With four groups, the tie at 2020-02-04 goes to the smaller id.
    assert [g for g, *_ in _report(vault, 4)] == [20, 10]


def test_oldest_groups_put_null_times_last(spark):
    groups = fixtures.GROUPS + [(60, 1, "late", None, False)]
    vault = lazy_vault(fixtures.staged(spark, groups=groups), T1)
    ranked = [(r.group_id, r.rank) for r in oldest_groups(vault["h_groups"], 6).orderBy("rank").collect()]
    assert ranked == [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 6)]


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_run_dir(spark, "test-vault"))


def test_first_load_counts_and_reloads(spark, store):
    staged = fixtures.staged(spark)
    assert load_vault(store, staged, T1).appended == HAND_COUNTS
    # Same load time again: nothing is appended twice.
    assert set(load_vault(store, staged, T1).appended.values()) == {0}
    # A new load time: hubs and links gain nothing, satellites a full snapshot.
    again = load_vault(store, staged, T2).appended
    assert again == {k: (v if k.startswith("s_") else 0) for k, v in HAND_COUNTS.items()}
    vault = read_vault(store)
    assert _report(vault)[0] == (20, 1, 2, 2.0)


def test_stopped_load_resumes_to_the_same_vault(spark, store):
    staged = fixtures.staged(spark)
    names = [t.name for t in SOCIAL_VAULT.tables]
    load_vault(store, staged, T1, only=names[:9])
    load_vault(store, staged, T1)
    counts = {n: t.count() for n, t in read_vault(store).items()}
    assert counts == HAND_COUNTS


def test_unknown_keys_are_dropped_and_recorded(spark, store):
    log = fixtures.GROUP_LOG + [(10, 99, None, "add", fixtures.ts("2020-03-11 00:00:00"))]
    dialogs = fixtures.DIALOGS + [(108, fixtures.ts("2020-04-06 10:00:00"), 1, 2, "lost", 99)]
    load_vault(store, fixtures.staged(spark, group_log=log, dialogs=dialogs), T1)
    vault = read_vault(store)
    assert vault["h_dialogs"].where("message_id = 108").count() == 1
    assert vault["l_user_group_activity"].count() == 8
    assert vault["l_groups_dialogs"].count() == 7
    orphans = {(r.link_name, r.column_name, r.missing_id, r.rows)
               for r in store.spark.table(store.qualified("link_orphans")).collect()}
    assert ("l_user_group_activity", "user_id", 99, 1) in orphans
    assert ("l_groups_dialogs", "message_group", 99, 1) in orphans


def test_reset_forgets_rows_set_aside(spark, store):
    log = fixtures.GROUP_LOG + [(10, 7, None, "add", fixtures.ts("2020-03-11 00:00:00"))]
    load_vault(store, fixtures.staged(spark, group_log=log), T1)
    assert store.read(waiting_spec(SOCIAL_VAULT, "group_log")).count() == 1
    users = [*fixtures.USERS, (7, "yew", fixtures.ts("2020-01-07 00:00:00"), "Peru", 40)]
    counts = load_vault(store, fixtures.staged(spark, users=users), T2, reset=True).appended
    assert counts == HAND_COUNTS | {"h_users": 7, "s_user_chatinfo": 7, "s_user_socdem": 7}
    assert {n: t.count() for n, t in read_vault(store).items()} == counts
    with pytest.raises(ValueError, match="comes before"):
        load_vault(store, fixtures.staged(spark), T1)


def test_many_loads_in_one_pass_equal_one_by_one(spark, store):
    late = [(7, "yew", fixtures.ts("2020-01-07 00:00:00"), "Peru", 40), (1, "ash again", None, None, 32)]
    log = fixtures.GROUP_LOG + [(10, 7, None, "add", fixtures.ts("2020-03-11 00:00:00"))]
    loads = {T1: fixtures.staged(spark, group_log=log), T2: fixtures.staged(spark, users=late, groups=[], dialogs=[], group_log=[])}
    for load_dt, staged in loads.items():
        load_vault(store, staged, load_dt)
    once = TableStore(spark, new_run_dir(spark, "test-one-pass"))
    both = {name: stamped(loads[T1][name], T1).union(stamped(loads[T2][name], T2)) for name in loads[T1]}
    load_vault(once, both, [T1, T2])
    for spec in SOCIAL_VAULT.tables:
        one, other = (sorted(map(repr, s.read(spec).collect())) for s in (store, once))
        assert one == other, spec.name


def test_partial_extract_gives_null_rows(spark, store):
    load_vault(store, fixtures.staged(spark), T1, only=["h_users", "s_user_socdem"])
    partial = [u for u in fixtures.USERS if u[0] != 6]
    load_vault(store, fixtures.staged(spark, users=partial), T2, only=["h_users", "s_user_socdem"])
    sat = store.read(SOCIAL_VAULT.satellite("s_user_socdem").table).where(f"load_dt = '{T2}'").collect()
    assert len(sat) == 6
    assert sum(1 for r in sat if r.country is None and r.age is None) == 1


def test_report_plan_has_no_python_or_cartesian(spark):
    vault = lazy_vault(fixtures.staged(spark), T1)
    plan = group_conversion(vault)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_half_written_satellite_is_repaired(spark, store):
    staged = fixtures.staged(spark)
    sat = SOCIAL_VAULT.satellite("s_auth_history").table
    load_vault(store, staged, T1, only=[t.name for t in SOCIAL_VAULT.tables if t.name != sat.name])
    store.create(sat)
    whole = lazy_vault(staged, T1)[sat.name]
    store.append(sat, whole.limit(3))  # what a load stopped in the middle leaves
    load_vault(store, staged, T1)
    assert store.read(sat).exceptAll(whole).count() == 0 and store.read(sat).count() == 10


def test_references_known_later_are_linked_with_their_events(spark, store):
    late = (7, "yew", fixtures.ts("2020-01-07 00:00:00"), "Peru", 40)
    log = fixtures.GROUP_LOG + [(10, 7, None, "add", fixtures.ts("2020-03-11 00:00:00"))]
    load_vault(store, fixtures.staged(spark, group_log=log), T1)
    only_user = {"users": [late], "groups": [], "dialogs": [], "group_log": []}
    for _ in range(2):
        load_vault(store, fixtures.staged(spark, **only_user), T2)
    vault = read_vault(store)
    assert vault["l_user_group_activity"].count() == 9
    assert vault["s_auth_history"].where(f"load_dt = '{T2}'").count() == 1
    assert ("l_user_group_activity", 7, 10, None) in {tuple(r) for r in late_links(store, T1, T2).collect()}
    assert (10, 4, 2, 0.5) in _report(vault)


def test_hot_group_lookup_is_split(spark, store):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    load_vault(store, fixtures.staged(spark), T1, only=["h_groups"])
    log = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 10 < 9, 10).otherwise(F.col("id")).alias("group_id"),
                                              F.col("id").alias("user_id"))
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        link = SOCIAL_VAULT.link("l_user_group_activity")
        hub = next(r for r in link.refs if r.hub == "h_groups")
        found = known_rows(replace(link, refs=(hub,)), stamped(log, T1),
                           {"h_groups": store.read_unbucketed(SOCIAL_VAULT.hub("h_groups").table)})
        assert len(found.collect()) == 54_000 + 0
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def no_broadcasts(spark):
    """Joins as between tables that are too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _shuffle_keys(df) -> list[str]:
    return re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()))


def test_hubs_and_links_are_shuffled_once_to_their_buckets(spark, store):
    for spec, load in ((SOCIAL_VAULT.hubs[0], load_hub), (SOCIAL_VAULT.links[0], load_link)):
        store.create(spec.table)
        rows = load(spec, stamped(fixtures.staged(spark)[spec.source], T1))
        assert _shuffle_keys(store._prepare(spec.table, rows)) == [spec.key]


def test_first_load_looks_up_no_row_set_aside(spark, store, monkeypatch):
    looked_up = []
    monkeypatch.setattr(vault_jobs, "known_rows", lambda link, *args: looked_up.append(link.table.name) or known_rows(link, *args))
    log = fixtures.GROUP_LOG + [(10, 7, None, "add", fixtures.ts("2020-03-11 00:00:00"))]
    assert load_vault(store, fixtures.staged(spark, group_log=log), T1).appended == HAND_COUNTS
    assert store.read(waiting_spec(SOCIAL_VAULT, "group_log")).count() == 1 and not looked_up
    load_vault(store, fixtures.staged(spark), T2)
    assert set(looked_up) == {"l_user_group_activity"}


def test_late_links_leave_the_stored_links_in_their_buckets(spark, store, no_broadcasts):
    log = fixtures.GROUP_LOG + [(10, 7, None, "add", fixtures.ts("2020-03-11 00:00:00"))]
    load_vault(store, fixtures.staged(spark, group_log=log), T1)
    late = (7, "yew", fixtures.ts("2020-01-07 00:00:00"), "Peru", 40)
    load_vault(store, fixtures.staged(spark, users=[late], groups=[], dialogs=[], group_log=[]), T2)
    found = late_links(store, T1, T2)
    assert [tuple(r) for r in found.collect()] == [("l_user_group_activity", 7, 10, None)]
    keys = _shuffle_keys(found)
    assert keys and not [k for k in keys if k.startswith("hk_l_") and "," in k]
