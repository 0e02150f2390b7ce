"""Hash keys and calendar tiers."""

from __future__ import annotations

import datetime as dt
import struct

import xxhash
from pyspark.sql import functions as F

from sparkvault.functions.calendar import calendar_tier, calendar_tier_level
from sparkvault.functions.keys import NULL_KEY, hash_key, link_key


def _xxh(v: int, seed: int = 42) -> int:
    u = xxhash.xxh64_intdigest(struct.pack("<q", v), seed=seed % (1 << 64))
    return u - (1 << 64) if u >= 1 << 63 else u


def test_hub_key_is_xxh64_of_the_id(spark):
    ids = [1, 10, -5, 0, 2**63 - 1, -2**63, 123456789012345]
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "id bigint")
    got = {r.id: r.hk for r in df.select("id", hash_key("id").alias("hk")).collect()}
    assert got == {**{i: _xxh(i) for i in ids}, None: NULL_KEY}
    assert NULL_KEY not in {_xxh(i) for i in ids}


def test_hub_keys_are_distinct_for_distinct_ids(spark):
    df = spark.range(0, 200_000).select((F.col("id") * 7919 - 10**12).alias("id"))
    keys = df.select(hash_key("id").alias("hk"))
    assert keys.distinct().count() == 200_000


def test_link_key_is_ordered_and_marks_nulls(spark):
    df = spark.createDataFrame([(1, 10), (10, 1), (5, None), (None, 5)], "a bigint, b bigint")
    rows = df.select(link_key(hash_key("a"), hash_key("b")).alias("k"),
                     link_key("a", "b").alias("raw")).collect()
    assert rows[0].k != rows[1].k
    assert rows[2].raw != rows[3].raw
    # The second key is hashed with the first key's hash as seed.
    assert rows[0].k == _xxh(_xxh(10), seed=_xxh(_xxh(1)))


def test_calendar_tiers_match_vectors(spark):
    as_of = dt.date(2023, 9, 15)
    cases = {dt.date(2023, 10, 2): (dt.date(2023, 10, 2), "day"),
             dt.date(2023, 7, 1): (dt.date(2023, 7, 1), "day"),
             dt.date(2023, 6, 30): (dt.date(2023, 6, 1), "month"),
             dt.date(2022, 1, 15): (dt.date(2022, 1, 1), "month"),
             dt.date(2021, 12, 31): (dt.date(2021, 1, 1), "year")}
    df = spark.createDataFrame([(d,) for d in cases] + [(None,)], "d date")
    got = {r.d: (r.tier, r.level) for r in
           df.select("d", calendar_tier("d", as_of).alias("tier"),
                     calendar_tier_level("d", as_of).alias("level")).collect()}
    assert got == {**cases, None: (None, None)}
