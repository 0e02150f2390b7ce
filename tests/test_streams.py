"""Streams that stop and start again give what a batch job gives, and write only what is new."""

from __future__ import annotations

from sparkvault.session import new_run_dir
from sparkvault.streaming import jobs

LOG = "group_id long, user_id long, event string, event_dt timestamp_ntz"


def test_restarted_counts_write_new_pairs_only(spark):
    root = new_run_dir(spark, "test-stream")
    steps = [[(1, 1, "add"), (1, 2, "add"), (1, 2, "add"), (2, 1, "leave"), (None, 1, "add")], [(1, 2, "add"), (1, 3, "add"), (2, 2, "add")], []]
    for rows in steps:
        rows = spark.createDataFrame([(*r, None) for r in rows], LOG)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = jobs.read_landing(spark, f"{root}/landing", rows.schema)
        jobs.run(jobs.group_adds_stream(stream), f"{root}/checkpoint", jobs.insert_sink(f"{root}/out"))
    assert sorted(map(tuple, jobs.read_member_counts(spark, f"{root}/out", "n").collect())) == [(1, 3), (2, 1)]
    assert spark.read.parquet(f"{root}/out").count() == 4  # the repeated pair was not written again


def test_a_retried_batch_counts_once(spark):
    path = new_run_dir(spark, "test-daily")
    rows = spark.sql("SELECT 1L AS group_id, DATE'2020-01-01' AS day, 'add' AS event FROM range(3)")
    for batch_id in (0, 1, 1):
        jobs.daily_events_sink(path)(rows, batch_id)
    assert [r.n_rows for r in jobs.read_daily_events(spark, path).collect()] == [6]
