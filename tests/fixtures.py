"""A small hand-made social network (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkvault.plans.model import STAGING_BY_NAME


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


USERS = [(1, "ash", ts("2020-01-01 00:00:00"), "Chile", 31), (2, "birch", ts("2020-01-02 00:00:00"), "Kenya", 24),
         (3, "кедр", ts("2020-01-03 00:00:00"), "Serbia", 45), (4, "elm", ts("2020-01-04 00:00:00"), None, 19),
         (5, "fir", ts("2020-01-05 00:00:00"), "Japan", None), (6, "oak", ts("2020-01-06 00:00:00"), "Peru", 52)]
GROUPS = [(10, 1, "chess", ts("2020-02-01 00:00:00"), False), (20, 2, "hiking", ts("2020-02-02 00:00:00"), True),
          (30, 1, "silent", ts("2020-02-03 00:00:00"), False), (40, 3, "no adds", ts("2020-02-04 00:00:00"), True),
          (50, 4, "tied", ts("2020-02-04 00:00:00"), None)]
DIALOGS = [(100, ts("2020-04-01 10:00:00"), 1, 2, "hello", 10), (101, ts("2020-04-01 10:01:00"), 1, 3, "again", 10),
           (102, ts("2020-04-01 10:02:00"), 2, 1, "yes, here", 10), (103, ts("2020-04-02 10:00:00"), 4, 5, "trail", 20),
           (104, ts("2020-04-02 10:01:00"), 5, 4, "never added", 20), (105, ts("2020-04-03 10:00:00"), 3, 1, "founder", 40),
           (106, ts("2020-04-04 10:00:00"), 5, 6, "tie", 50), (107, ts("2020-04-05 10:00:00"), 6, 1, "direct", None)]
GROUP_LOG = [(10, 1, None, "add", ts("2020-03-01 00:00:00")), (10, 2, 1, "add", ts("2020-03-02 00:00:00")),
             (10, 2, None, "leave", ts("2020-03-03 00:00:00")), (10, 2, 1, "add", ts("2020-03-04 00:00:00")),
             (10, 3, 2, "add", ts("2020-03-05 00:00:00")), (20, 4, 2, "add", ts("2020-03-06 00:00:00")),
             (30, 1, None, "add", ts("2020-03-07 00:00:00")), (40, 3, None, "create", ts("2020-03-08 00:00:00")),
             (50, 5, 4, "add", ts("2020-03-09 00:00:00")), (50, 6, 4, "add", ts("2020-03-10 00:00:00"))]


def staged(spark: SparkSession, **overrides) -> dict[str, DataFrame]:
    data = {"users": USERS, "groups": GROUPS, "dialogs": DIALOGS, "group_log": GROUP_LOG, **overrides}
    return {name: spark.createDataFrame(rows, STAGING_BY_NAME[name].ddl.replace("`", ""))
            for name, rows in data.items()}
