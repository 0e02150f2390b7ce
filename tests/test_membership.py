"""Membership periods and the streamed messages hub on a few made-up rows."""

from __future__ import annotations

from sparkvault.plans.membership import membership_periods
from sparkvault.session import new_run_dir
from sparkvault.streaming.jobs import hub_insert_sink, read_dialogs_hub
from tests.fixtures import ts


def test_periods(spark):
    days = [ts(f"2020-01-0{d} 00:00:00") for d in range(1, 8)]
    log = [("leave", 0), ("add", 1), ("add", 2), ("Leave", 2), ("leave", 3), ("leave", 4), ("add", 5), ("add", 5),
           ("leave", 6), ("add", 6), ("add", None)]
    rows = [(1, 2, event, None if d is None else days[d]) for event, d in log]
    df = spark.createDataFrame(rows, "group_id long, user_id long, event string, event_dt timestamp_ntz")
    got = {(r.joined_at, r.left_at) for r in membership_periods(df).collect()}
    assert got == {(days[1], days[3]), (days[5], days[6]), (days[6], None)}


def test_streamed_hub_keeps_one_row_per_id(spark):
    path = new_run_dir(spark, "test-hub")
    assert read_dialogs_hub(spark, path).count() == 0
    write = hub_insert_sink(path)
    early, late = ts("2020-01-01 00:00:00"), ts("2020-01-02 00:00:00")
    schema = "message_id long, datetime_ts timestamp_ntz"
    write(spark.createDataFrame([(1, late), (2, late)], schema), 0)
    for _ in range(2):  # a retried batch replaces its first attempt
        write(spark.createDataFrame([(1, early), (3, late)], schema), 1)
    got = {(r.message_id, r.datetime_ts) for r in read_dialogs_hub(spark, path).collect()}
    assert got == {(1, early), (2, late), (3, late)}
