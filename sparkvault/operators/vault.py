"""Data Vault loaders: pure functions from DataFrames to the rows to append.

Staged rows carry ``load_dt``, the load that they belong to. Any number of loads can so
be worked off in one pass, with the result of loading them one after another, because
every decision is a comparison of load times:

- a hub key belongs to the first load that delivers it;
- a reference is unknown to a load if its hub key belongs to a later load, or to none;
- a link belongs to the first load by which a row carrying it and all its keys are known;
- a snapshot has a row for every hub key of its own and of earlier loads.

Every loader is lazy and returns rows shaped like its table, so a job can append them
with one write. Lookups hash the staged id and join on the hash key, which hubs are
bucketed by. Joins against hubs are left to adaptive execution: a small hub (checked at
run time from its real size) is broadcast, and a hot key (the public lobby group) is
split rather than landing in one task. Splitting needs both sides shuffled, so pass
stored hubs as ``TableStore.read_unbucketed`` gives them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.functions.audit import DEFAULT_LOAD_SRC, load_dt_literal
from sparkvault.functions.keys import hash_key, link_key
from sparkvault.spec import HubSpec, LinkSpec, SatelliteSpec, TableSpec


def stamped(staged: DataFrame, load_dt: dt.datetime) -> DataFrame:
    """Staged rows as those of one load."""
    return staged.withColumn("load_dt", load_dt_literal(load_dt))


def _finish(df: DataFrame, table: TableSpec, load_src: str) -> DataFrame:
    return df.withColumn("load_src", F.lit(load_src)).select(*[F.col(c).cast(t).alias(c) for c, t in table.columns])


def same_value(a: Column, b: Column) -> Column:
    """Equality that doesn't count as a join key, so that a table bucketed by the join's key isn't moved."""
    return ~((a < b) | (a > b))


# ------------------------------------------------------------------- hubs
def load_hub(spec: HubSpec, staged: DataFrame, existing: DataFrame | None = None,
             load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """Rows to append to a hub: keys of ``staged`` that ``existing`` lacks, at their first load.

    Repeated and conflicting rows collapse; each attribute takes its earliest non-NULL
    value in that load. Stored hub rows are never rewritten. Rows are shuffled once, by the
    key that the hub is bucketed by.
    """
    names = [name for name, _ in spec.attributes]
    rows = (staged.where(F.col(spec.source_key).isNotNull())
            .select(F.col(spec.source_key).cast("long").alias(spec.business_key), "load_dt",
                    *[F.col(src).alias(dst) for dst, src in spec.attributes])
            .withColumn(spec.key, hash_key(spec.business_key)).repartition(spec.key))
    new = (rows.groupBy(spec.key, "load_dt").agg(F.min(spec.business_key).alias(spec.business_key),
                                                 *[F.min(n).alias(n) for n in names])
           .groupBy(spec.key).agg(F.min(spec.business_key).alias(spec.business_key),
                                  *[F.min_by(n, "load_dt").alias(n) for n in names], F.min("load_dt").alias("load_dt")))
    if existing is not None:
        new = new.join(existing.select(spec.key), spec.key, "left_anti")
    return _finish(new, spec.table, load_src)


# ------------------------------------------------------------- references
def unknown_references(spec: LinkSpec, staged: DataFrame, hubs: Mapping[str, DataFrame]) -> DataFrame:
    """References that no hub knows at the load that carries them.

    Gives link_name, column_name, missing_id, rows and load_dt. ``rows`` counts the load's staged rows with the value. NULL references are not
    unknown. Values are counted before the lookup (map-side), so only one row per
    distinct id and load is shuffled, however hot an id is.
    """
    parts = []
    for ref in spec.refs:
        if ref.same_source:
            continue
        counted = (staged.where(F.col(ref.column).isNotNull())
                   .groupBy(F.col(ref.column).cast("long").alias("missing_id"), "load_dt")
                   .agg(F.count(F.lit(1)).alias("rows")).withColumn(ref.key, hash_key("missing_id")))
        hub = hubs[ref.hub].select(ref.key, F.col("load_dt").alias("known_from"))
        missing = counted.join(hub, ref.key, "left").where(
            F.col("known_from").isNull() | (F.col("known_from") > F.col("load_dt")))
        parts.append(missing.select(F.lit(spec.table.name).alias("link_name"), F.lit(ref.column).alias("column_name"),
                                    "missing_id", "rows", "load_dt"))
    return reduce(DataFrame.unionByName, parts)


def _complete(spec: LinkSpec, rows: DataFrame) -> DataFrame:
    return rows.where(reduce(Column.__and__, [F.col(r.column).isNotNull() for r in spec.refs]))


def timely_rows(spec: LinkSpec, staged: DataFrame, unknown: DataFrame | None) -> DataFrame:
    """Rows whose references were all known to their own load, given the unknown ones (None if there are none)."""
    rows = _complete(spec, staged)
    for ref in spec.refs if unknown is not None else ():
        if not ref.same_source:
            gone = (unknown.where((F.col("link_name") == spec.table.name) & (F.col("column_name") == ref.column))
                    .select(F.col("missing_id").alias("_id"), F.col("load_dt").alias("_load_dt")))
            rows = rows.join(gone, (F.col(ref.column) == F.col("_id")) & same_value(F.col("load_dt"), F.col("_load_dt")), "left_anti")
    return rows


def known_rows(spec: LinkSpec, rows: DataFrame, hubs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose references are all known by now, moved to the load by which they are.

    ``arrived`` keeps the load that delivered the row.
    """
    rows = _complete(spec, rows).withColumn("arrived", F.col("load_dt"))
    for ref in spec.refs:
        if not ref.same_source:
            hub = hubs[ref.hub].select(F.col(ref.key).alias("_key"), F.col("load_dt").alias("_known_from"))
            rows = (rows.join(hub, hash_key(ref.column) == F.col("_key"))
                    .withColumn("load_dt", F.greatest("load_dt", "_known_from")).drop("_key", "_known_from"))
    return rows


# ------------------------------------------------------------------ links
def load_link(spec: LinkSpec, rows: DataFrame, existing: DataFrame | None = None,
              load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """Rows to append to a link: pairs of ``rows`` that ``existing`` lacks, at their first load.

    ``rows`` are those with known references only (``timely_rows``, ``known_rows``).
    Two links may share a 64-bit key, so hub keys are compared too. Rows are shuffled once,
    by the key that the link is bucketed by.
    """
    ids = [r.column for r in spec.refs]
    new = (rows.select(*[F.col(c).cast("long").alias(c) for c in ids], "load_dt",
                       link_key(*[hash_key(c) for c in ids]).alias(spec.key)).repartition(spec.key)
           .groupBy(spec.key, *ids).agg(F.min("load_dt").alias("load_dt"))
           .withColumns({r.key: hash_key(r.column) for r in spec.refs}))
    if existing is not None:
        old = existing.select(F.col(spec.key).alias("_key"), *[F.col(r.key).alias(f"_{r.key}") for r in spec.refs])
        same = [same_value(F.col(r.key), F.col(f"_{r.key}")) for r in spec.refs]
        new = new.join(old, reduce(Column.__and__, same, F.col(spec.key) == F.col("_key")), "left_anti")
    return _finish(new, spec.table, load_src)


# ------------------------------------------------------------- satellites
def _attributes(spec: SatelliteSpec) -> list[Column]:
    casts = dict(spec.casts)
    return [F.col(src).cast(casts[dst]).alias(dst) if dst in casts else F.col(src).alias(dst)
            for dst, src in spec.attributes]


def _of_loads(rows: DataFrame, loads: Sequence[dt.datetime], since: Column) -> DataFrame:
    """Repeat each row for every load that ``since`` allows, a condition on the column ``load_dt``."""
    times = F.array(*[load_dt_literal(t) for t in loads])
    return rows.withColumnRenamed("load_dt", "since").withColumn("load_dt", F.explode(times)).where(since).drop("since")


def load_snapshot_satellite(spec: SatelliteSpec, staged: DataFrame, hub: DataFrame | None,
                            loads: Sequence[dt.datetime], load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """A full snapshot of the hub for each load, with no change detection.

    Every staged row gives one; a hub key of an earlier load that the extract lacks gets
    one row of NULL attributes. The satellite's source is that of its hub, so all staged
    keys are in it. ``hub`` is None if it has no earlier keys.
    """
    rows = (staged.where(F.col(spec.source_key).isNotNull())
            .select(hash_key(spec.source_key).alias(spec.key), *_attributes(spec), "load_dt"))
    if hub is not None:
        asked = _of_loads(hub.select(spec.key, "load_dt"), loads, F.col("since") < F.col("load_dt"))
        given = rows.select(F.col(spec.key).alias("_key"), F.col("load_dt").alias("_load_dt"))
        absent = asked.join(given, (F.col(spec.key) == F.col("_key")) & same_value(F.col("load_dt"), F.col("_load_dt")), "left_anti")
        rows = rows.unionByName(absent, allowMissingColumns=True)
    return _finish(rows, spec.table, load_src)


def load_link_satellite(spec: SatelliteSpec, link: DataFrame, link_spec: LinkSpec, lookup_hub: DataFrame,
                        loads: Sequence[dt.datetime], load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """One row per load and link row known to it, attributes looked up in a hub plus constants."""
    rows = _of_loads(link.select(F.col(link_spec.key).alias(spec.key), spec.lookup_key, "load_dt"), loads,
                     F.col("since") <= F.col("load_dt"))
    found = lookup_hub.select(spec.lookup_key, *[F.col(src).alias(dst) for dst, src in spec.attributes])
    return _finish(rows.join(found, spec.lookup_key, "left").withColumns({c: F.lit(v) for c, v in spec.constants}),
                   spec.table, load_src)


def load_event_satellite(spec: SatelliteSpec, rows: DataFrame, link_spec: LinkSpec,
                         load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """One row per event of ``rows`` (those with known references), keyed by its link.

    Identical staged rows each keep their own row.
    """
    return _finish(rows.select(link_key(*[hash_key(r.column) for r in link_spec.refs]).alias(spec.key),
                               *_attributes(spec), "load_dt"), spec.table, load_src)
