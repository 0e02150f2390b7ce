"""The Spark feed parser against the plain-Python reference, on made-up lines and
on the landed feed lines."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from sparkvault.plans import ingest
from sparkvault.sources.feeds import FEED_ORDER
from tests.feed_reference import feed_of, parse

# Made-up lines covering every rule, including odd quoting and widths.
ODD_LINES = [
    ("landing/users/dt=2023-10-01/users-00000.csv", 1, "id,chat_name,registration_dt,country,age"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 2, "7,yew"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 3, "x,yew,2020-01-07 00:00:00,Peru,30"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 4, "7,yew,2021,Peru,30"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 5, "7," + "a" * 200 + ",2020-01-07 00:00:00,Peru,30\r"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 6, "8," + "b" * 201 + ",2020-01-07 00:00:00,Peru,30"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 7, "   \r"),
    ("landing/users/dt=2023-10-01/users-00000.csv", 8, ","),
    ("landing/users/dt=2023-10-01/users-00000.csv", 9, '9,"say ""hi"", ok",2023-02-28 23:59:59,,-5'),
    ("landing/users/dt=2023-10-01/users-00000.csv", 10, '10,"open,2023-02-29 00:00:00,,1'),
    ("landing/users/dt=2023-10-01/users-00000.csv", 11, '11,a"b,2023-01-01 00:00:00,,1'),
    ("landing/users/dt=2023-10-01/users-00000.csv", 12, '12,"x"y,2023-01-01 00:00:00,,1'),
    ("landing/users/dt=2023-10-01/users-00000.csv", 13, ',,2023-01-01 00:00:00,,1'),
    ("landing/users/dt=2023-10-01/users-00000.csv", 14, '14,,2023-01-01 00:00:00,"",9223372036854775808'),
    ("landing/users/dt=2023-10-01/users-00000.csv", 15, '1e5,,2023-13-01 00:00:00,,'),
    ("landing/groups/dt=2023-10-02/groups-00000.csv", 1, "60,,solo,2020-02-06 00:00:00,0"),
    ("landing/groups/dt=2023-10-02/groups-00000.csv", 2, "61,1,solo,2020-02-06 00:00:00,TRUE"),
    ("landing/groups/dt=2023-10-02/groups-00000.csv", 3, "62,1,solo,2020-02-06 00:00:00,yes"),
    ("landing/groups/dt=2023-10-02/groups-00000.csv", 4, "63,1,,,"),
]


def _reference(lines: pd.DataFrame):
    accepted, rejected = {}, {}
    for row in lines.itertuples(index=False):
        feed = feed_of(row.file_path)
        out = parse(feed, row.line)
        if out is None:
            continue
        if out[0] == "ok":
            accepted[(row.file_path, row.line_no)] = (feed, tuple(out[1]))
        else:
            rejected[(row.file_path, row.line_no)] = (feed, out[1], out[2])
    return accepted, rejected


def _spark_outcome(spark, lines_df):
    accepted, rejected = {}, {}
    for feed in FEED_ORDER:
        parsed = ingest.parsed_feed(lines_df, feed)
        for r in parsed.accepted().collect():
            vals = tuple(r[c] for c in r.__fields__[2:])
            accepted[(r.file_path, r.line_no)] = (feed, vals)
        for r in parsed.rejected().collect():
            rejected[(r.file_path, r.line_no)] = (feed, r.reason, r.column_name)
    return accepted, rejected


def test_made_up_lines_match_reference(spark):
    pdf = pd.DataFrame(ODD_LINES, columns=["file_path", "line_no", "line"])
    want_acc, want_rej = _reference(pdf)
    got_acc, got_rej = _spark_outcome(spark, spark.createDataFrame(pdf))
    assert got_rej == want_rej
    assert got_acc == want_acc
    assert want_rej[("landing/users/dt=2023-10-01/users-00000.csv", 2)][1] == "field_count"
    assert want_rej[("landing/users/dt=2023-10-01/users-00000.csv", 6)][1:] == ("too_long", "chat_name")
    assert got_acc[("landing/users/dt=2023-10-01/users-00000.csv", 9)][1][1] == 'say "hi", ok'


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_landed_lines_match_reference(spark, data_root, scale):
    path = data_root / scale / "feed_lines.parquet"
    pdf = pd.read_parquet(path)
    want_acc, want_rej = _reference(pdf)
    got_acc, got_rej = _spark_outcome(spark, spark.read.parquet(str(path)))
    assert got_rej == want_rej
    assert set(got_acc) == set(want_acc)
    for key, (feed, vals) in want_acc.items():
        assert got_acc[key][1] == vals, key


def test_late_rows_use_drop_date(spark):
    lines = spark.createDataFrame(pd.DataFrame([
        ("landing/dialogs/dt=2023-10-05/dialogs-00000.csv", 1, "1,2023-10-03 23:59:59,1,2,hi,"),
        ("landing/dialogs/dt=2023-10-05/dialogs-00000.csv", 2, "2,2023-10-04 00:00:00,1,2,hi,"),
        ("landing/group_log/dt=2023-10-05/group_log-00000.csv", 1, "1,1,,add,2023-08-01 10:00:00"),
        ("landing/group_log/dt=2023-10-05/group_log-00000.csv", 2, "1,1,,add,"),
    ], columns=["file_path", "line_no", "line"]))
    got = {(r.feed, r.line_no): r.days_late for r in ingest.late_rows(lines).collect()}
    assert got == {("dialogs", 1): 2, ("group_log", 1): (dt.date(2023, 10, 5) - dt.date(2023, 8, 1)).days}
