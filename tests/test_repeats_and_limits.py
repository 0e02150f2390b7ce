"""Malformed feed lines, repeated loads, link keys and the graph algorithms' answers."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sparkvault.operators import graph
from sparkvault.operators.graph import chain_roots, connected_components, pagerank
from sparkvault.operators.sketches import heavy_groups
from sparkvault.operators.vault import known_rows, load_hub, load_link, stamped
from sparkvault.plans import ingest
from sparkvault.plans.drops import load_drops
from sparkvault.plans.model import H_GROUPS, H_USERS, L_ADMINS
from sparkvault.plans.vault_jobs import LINK_ORPHANS, load_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.feeds import parse_feed
from sparkvault.sources.store import TableStore
from tests.fixtures import GROUPS, staged

LOAD = dt.datetime(2024, 1, 1)


def test_hostile_feed_lines(spark):
    quotes = '"' + '""' * 100_000 + '"'  # lines are made up for this test
    lines = [f"1,{quotes},2020-01-01 00:00:00,Peru,30", "2,a,2020-01-01 00:00:00,Peru,30\r",
             "3,a,2020-01-01 00:00:00,Peru,30\r\r", '4,a,2020-01-01 00:00:00,Peru,"30\r"']
    df = spark.createDataFrame([("landing/users/dt=2023-10-01/users-0.csv", i, x) for i, x in enumerate(lines, 1)],
                               "file_path string, line_no long, line string")
    got = {r.line_no: (r.reason, r.column_name) for r in parse_feed(df, "users").rows.collect()}
    assert got == {1: ("too_long", "chat_name"), 2: (None, None), 3: ("bad_type", "age"), 4: ("bad_type", "age")}


def test_rerun_records_no_orphan_twice(spark):
    store = TableStore(spark, new_run_dir(spark, "test-rerun"), buckets=2)
    tables = staged(spark, groups=[*GROUPS, (60, 999, "no such admin", None, False)])
    counts = []
    for _ in range(2):
        load_vault(store, tables, LOAD, only=["h_users", "h_groups", "l_admins"])
        counts.append(store.read(LINK_ORPHANS).count())
    assert counts == [1, 1]


def test_links_that_share_a_key_are_both_loaded(spark):
    tables = {name: stamped(rows, LOAD) for name, rows in staged(spark).items()}
    hubs = {"h_users": load_hub(H_USERS, tables["users"]), "h_groups": load_hub(H_GROUPS, tables["groups"])}
    rows = known_rows(L_ADMINS, tables["groups"], hubs)
    stored = load_link(L_ADMINS, rows)
    assert load_link(L_ADMINS, rows, stored).count() == 0 and stored.count() == 5
    other = stored.withColumn("hk_group_id", F.col("hk_group_id") + 1)  # the same link keys over other groups
    assert load_link(L_ADMINS, rows, other).count() == stored.count()


def test_heavy_groups_are_exact(spark):
    df = spark.range(100).select(F.when(F.col("id") < 60, 1).otherwise(F.col("id")).alias("g"))
    assert [tuple(r) for r in heavy_groups(df, "g", 0.5).collect()] == [(1, 60, 0.6)]


def test_components_ranks_and_roots(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (52, 52), (None, 1)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50, 52: 52}
    ring = spark.createDataFrame([(0, 1), (1, 2), (2, 0)], "src long, dst long")
    assert [r.rank for r in pagerank(ring).collect()] == pytest.approx([1 / 3] * 3)
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=2)
    parents = spark.createDataFrame([(1, i, i - 1) for i in range(1, 20)], "group_id long, user_id long, parent_id long")
    assert {(r.user_id, r.root_user_id, r.depth) for r in chain_roots(parents).collect()} == {(i, 0, i) for i in range(1, 20)}


def test_components_read_edges_no_more_than_needed(spark, monkeypatch):
    reads, small_star = [], graph._small_star

    def watched(e):
        out = small_star(e)
        reads.append(out._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return out

    monkeypatch.setattr(graph, "_small_star", watched)
    edges = spark.createDataFrame([(1, v) for v in range(2, 40)] + [(60, 60)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(1, 40), 1) | {60: 60}
    assert reads == [6]  # finished edges take one round; each of two steps finds the least neighbours and joins them


def test_rank_iterations_leave_the_edges_where_they_are(spark, monkeypatch):
    plans, store = [], graph._stored

    def stored(df, label, *figures):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, label, *figures)

    monkeypatch.setattr(graph, "_stored", stored)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 3), (0, 1)], "src long, dst long")
        ranks = {r.vertex: r.rank for r in pagerank(edges, tol=1e-4).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    iterations = [plan for label, plan in plans if label == "ranks"]
    # The first plan is made before the edges' partitions are known.
    assert len(iterations) > 1 and not any(
        re.search(r"hashpartitioning\(src#\d+L, \d+\), ENSURE_REQUIREMENTS", plan) for plan in iterations[1:])
    want = [0.25] * 4
    for _ in range(200):
        spread = 0.15 / 4 + 0.85 * want[3] / 4
        want = [spread + 0.85 * want[2] / 2, spread + 0.85 * want[0], spread + 0.85 * want[1], spread + 0.85 * want[2] / 2]
    assert [ranks[v] for v in range(4)] == pytest.approx(want, rel=1e-3)


def test_chains_that_run_into_a_cycle_end_early(spark):
    links = [(1, 2), (2, 1), (3, 1), (5, 4), (6, 5), (7, 6), *[(k, 4) for k in range(100, 400)]]
    parents = spark.createDataFrame([(1, *link) for link in links], "group_id long, user_id long, parent_id long")
    got = {r.user_id: (r.root_user_id, r.depth) for r in chain_roots(parents, max_rounds=4).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 5: (4, 1), 6: (4, 2), 7: (4, 3),
                   **dict.fromkeys(range(100, 400), (4, 1))}


def _user_lines(spark, shard: int, *ids: int):
    path = f"landing/users/dt=2023-10-01/users-{shard}.csv"
    return spark.createDataFrame([(path, k, f"{i},made up,2023-09-30 00:00:00,Peru,30") for k, i in enumerate(ids, 1)],
                                 "file_path string, line_no long, line string")


def test_late_file_reaches_the_vault_and_earlier_rows_survive(spark):
    store = TableStore(spark, new_run_dir(spark, "test-late-file"), buckets=2)
    tables = staged(spark)
    load_drops(store, tables, _user_lines(spark, 1, 70))
    # The first file has left the landing folder when the second one arrives.
    load_drops(store, tables, _user_lines(spark, 2, 71))
    assert load_drops(store, tables, _user_lines(spark, 2, 71)) == []
    assert {r.id for r in store.read(ingest.staged_spec("users")).collect()} == {70, 71}
    assert {70, 71} <= {r.user_id for r in store.read(H_USERS.table).collect()}
    assert store.read(ingest.MANIFEST).count() == 2
