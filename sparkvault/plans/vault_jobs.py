"""Vault load jobs: create the tables, then load hubs, links and satellites.

Each table is written once per run, hubs before the links that look them up and
links before the satellites that hang off them. A run takes one load or several in
ascending order, with the same result as loading them one by one. It is correct on top
of any earlier load:

- hubs and links append only keys they lack, so rerunning appends nothing;
- a finished load records its tables in ``vault_loaded_tables``. Satellites
  recorded there are skipped; rows that a stopped run left behind are replaced,
  so it can simply be started again with the same load time;
- rows with a reference that no hub knows yet are set aside (``waiting_<source>``)
  and linked, with their events, by the first later load that knows it;
- a new ``load_dt`` appends a full satellite snapshot (no change detection).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.functions.audit import DEFAULT_LOAD_SRC, load_dt_literal
from sparkvault.operators.vault import (known_rows, load_event_satellite, load_hub, load_link, load_link_satellite,
                                        load_snapshot_satellite, stamped, timely_rows, unknown_references)
from sparkvault.plans.model import SOCIAL_VAULT, STAGING_BY_NAME
from sparkvault.sources.store import TableStore, in_loads
from sparkvault.spec import Layout, LinkSpec, SatelliteSpec, TableSpec, VaultModel

# Where a load records the staged references it dropped because no hub knows them.
LINK_ORPHANS = TableSpec(
    name="link_orphans",
    columns=(("link_name", "string"), ("column_name", "string"), ("missing_id", "bigint"),
             ("rows", "bigint"), ("load_dt", "timestamp_ntz"), ("load_src", "string")),
    layout=Layout(partition_by="load_dt"),
)
LOADED_TABLES = TableSpec(name="vault_loaded_tables",
                          columns=(("table_name", "string"), ("load_dt", "timestamp_ntz")))


def waiting_spec(model: VaultModel, source: str) -> TableSpec:
    """Rows of a staging table set aside: what its links and their events need of them."""
    names = [r.column for lk in model.links if lk.source == source for r in lk.refs]
    names += [column for sat in model.satellites if sat.kind == "event" and sat.source == source
              for _, column in sat.attributes]
    return TableSpec(name=f"waiting_{source}",
                     columns=(*[(n, STAGING_BY_NAME[source].type_of(n)) for n in dict.fromkeys(names)],
                              ("load_dt", "timestamp_ntz")),
                     layout=Layout(partition_by="load_dt"))


@dataclass
class VaultLoad:
    """Outcome of one load: rows appended per table, in load order."""

    appended: dict[str, int] = field(default_factory=dict)

    def rows(self) -> list[tuple[str, int]]:
        return list(self.appended.items())


def create_vault(store: TableStore, model: VaultModel = SOCIAL_VAULT, reset: bool = False,
                 only: Iterable[str] | None = None) -> set[str]:
    """Create the model's tables if absent; with ``reset`` drop and recreate them.

    A reset also clears what earlier loads recorded and set aside; those tables stay.
    Returns the names of the tables that start empty.
    """
    wanted = set(only) if only is not None else None
    created = set()
    for spec in model.tables:
        if wanted is None or spec.name in wanted:
            if reset or not store.exists(spec):
                created.add(spec.name)
            store.create(spec, reset=reset)
    if reset:
        for spec in (LINK_ORPHANS, LOADED_TABLES, *[waiting_spec(model, lk.source) for lk in model.links]):
            store.clear(spec)
    for spec in (LINK_ORPHANS, LOADED_TABLES):
        if reset or not store.exists(spec):
            created.add(spec.name)
        store.create(spec)
    return created


def write_loads(store: TableStore, spec: TableSpec, rows: DataFrame, loads: Sequence[dt.datetime],
                empty: bool = False) -> int:
    """Write all rows of some loads, replacing what a stopped run left of them; return the growth."""
    before = 0 if empty else store.read_loads(spec, loads).count()
    if not before:
        return store.append(spec, rows)
    store.replace_loads(spec, rows, loads)
    return store.read_loads(spec, loads).count() - before


def _finished(store: TableStore, loads: Sequence[dt.datetime]) -> dict[str, set[dt.datetime]]:
    """The loads that each table has finished, of those given. They must come in order."""
    log = store.read(LOADED_TABLES).where(F.col("load_dt") >= load_dt_literal(min(loads))).collect()  # a row per table and load
    done: dict[str, set[dt.datetime]] = {}
    for row in log:
        done.setdefault(row["table_name"], set()).add(row["load_dt"])
    known = {row["load_dt"] for row in log}
    if late := [t for t in loads if t not in known and known and t < max(known)]:
        raise ValueError(f"load {late[0]} comes before one that is already stored")
    return done


def _set_aside(store: TableStore, staged: Mapping[str, DataFrame], unknown: DataFrame, links: Sequence[LinkSpec],
               model: VaultModel, loads: Sequence[dt.datetime]) -> None:
    """Keep the staged rows whose references were unknown to their load."""
    refs = unknown.select("link_name", "column_name").distinct().collect()  # a few per model
    columns = {lk.source: sorted({r["column_name"] for r in refs for other in links
                                  if other.source == lk.source and r["link_name"] == other.table.name}) for lk in links}

    def keep(source: str) -> int:
        spec = waiting_spec(model, source)
        rows, missing = staged[source].select(*spec.column_names), F.lit(False)
        names = [lk.table.name for lk in links if lk.source == source]
        for column in columns[source]:
            ids = (unknown.where(F.col("link_name").isin(names) & (F.col("column_name") == column))
                   .select(F.col("missing_id").alias(f"_{column}"), F.col("load_dt").alias("_load_dt")).distinct())
            rows = rows.join(ids, (F.col(column) == F.col(f"_{column}")) & (F.col("load_dt") == F.col("_load_dt")), "left").drop("_load_dt")
            missing = missing | F.col(f"_{column}").isNotNull()
        new = not store.exists(spec)
        store.create(spec)
        return write_loads(store, spec, rows.where(missing), loads, new)

    _run_phase(VaultLoad(), [(source, lambda source=source: keep(source)) for source in columns if columns[source]], parallel=4)


def load_vault(store: TableStore, staged: Mapping[str, DataFrame], load_dt: dt.datetime | Sequence[dt.datetime],
               load_src: str = DEFAULT_LOAD_SRC, model: VaultModel = SOCIAL_VAULT,
               reset: bool = False, only: Iterable[str] | None = None, parallel: int = 4) -> VaultLoad:
    """Load the vault from staged DataFrames keyed by staging name.

    With a list of load times, the column ``load_dt`` of the staged rows says which load
    each belongs to. Loads come in order: a new one is later than all that are stored.
    ``only`` restricts the run to some tables (their dependencies must already be
    stored or be listed too); ``reset`` drops and recreates the whole vault, and forgets
    the rows set aside before; ``parallel`` is how many tables of one phase are written
    at the same time.
    """
    if reset and only is not None:
        raise ValueError("a reset is of the whole vault")
    wanted = set(only) if only is not None else {t.name for t in model.tables}
    if isinstance(load_dt, dt.datetime):
        loads, staged = [load_dt], {name: stamped(rows, load_dt) for name, rows in staged.items()}
    else:
        loads = sorted(load_dt)
    created = create_vault(store, model, reset=reset, only=wanted)
    finished = {} if LOADED_TABLES.name in created else _finished(store, loads)
    result = VaultLoad()

    def stored(spec: TableSpec) -> DataFrame | None:
        return None if spec.name in created else store.read(spec)

    _run_phase(result, [(h.table.name, lambda h=h: store.append(h.table, load_hub(h, staged[h.source], stored(h.table), load_src)))
                        for h in model.hubs if h.table.name in wanted], parallel)

    # Staged references are skewed (one group may hold a third of them): see read_unbucketed.
    hubs = {h.table.name: store.read_unbucketed(h.table) for h in model.hubs if store.exists(h.table)}
    links = [lk for lk in model.links if lk.table.name in wanted]
    sats = [s for s in model.satellites if s.table.name in wanted]
    unknown = None
    if new_links := [lk for lk in links if not set(loads) <= finished.get(f"{LINK_ORPHANS.name}:{lk.table.name}", set())]:
        names = [lk.table.name for lk in new_links]
        found = reduce(DataFrame.unionByName, [unknown_references(lk, staged[lk.source], hubs) for lk in new_links])
        found = found.withColumn("load_src", F.lit(load_src))
        if LINK_ORPHANS.name not in created:
            found = found.unionByName(store.read_loads(LINK_ORPHANS, loads).where(~F.col("link_name").isin(names)))
        write_loads(store, LINK_ORPHANS, found, loads, LINK_ORPHANS.name in created)
    if links or any(s.kind == "event" for s in sats):
        unknown = store.read_loads(LINK_ORPHANS, loads)
        if unknown.isEmpty():
            unknown = None
        elif new_links:
            _set_aside(store, staged, unknown, new_links, model, loads)

    # Only rows of earlier loads can have become known.
    waiting = {spec.name for spec in {waiting_spec(model, lk.source) for lk in model.links} if store.exists(spec)
               and not store.read(spec).where(F.col("load_dt") < load_dt_literal(max(loads))).isEmpty()}

    def linkable(link: LinkSpec) -> DataFrame:
        """The link's rows of these loads, and those set aside that are known by now."""
        rows = timely_rows(link, staged[link.source], unknown)
        spec = waiting_spec(model, link.source)
        if spec.name not in waiting:
            return rows
        late = known_rows(link, store.read(spec), hubs)
        # A row waits for all its source's links, so this one may have had it in time.
        late = late.where((F.col("load_dt") > F.col("arrived")) & in_loads(loads))
        return rows.select(*spec.column_names).unionByName(late.select(*spec.column_names))

    _run_phase(result, [(lk.table.name, lambda lk=lk: store.append(lk.table, load_link(lk, linkable(lk), stored(lk.table), load_src)))
                        for lk in links], parallel)

    def sat_task(sat: SatelliteSpec) -> int:
        todo = [t for t in loads if t not in finished.get(sat.table.name, set())]
        if not todo:
            return 0
        if sat.kind == "snapshot":
            hub = model.hub(sat.parent).table
            first = hub.name in created and len(loads) == 1  # then the hub has no earlier keys
            rows = load_snapshot_satellite(sat, staged[sat.source], None if first else store.read(hub), todo, load_src)
        elif sat.kind == "link":
            link = model.link(sat.parent)
            rows = load_link_satellite(sat, store.read(link.table), link, store.read(model.hub(sat.lookup_hub).table), todo, load_src)
        elif sat.kind == "event":
            rows = load_event_satellite(sat, linkable(model.link(sat.parent)), model.link(sat.parent), load_src)
        else:
            raise ValueError(f"unknown satellite kind {sat.kind!r}")
        return write_loads(store, sat.table, rows.where(in_loads(todo)), todo, sat.table.name in created)

    _run_phase(result, [(s.table.name, lambda s=s: sat_task(s)) for s in sats], parallel)
    done = [s.table.name for s in sats] + [f"{LINK_ORPHANS.name}:{lk.table.name}" for lk in links]
    log = [(name, t) for name in done for t in loads if t not in finished.get(name, set())]
    if log:
        store.append(LOADED_TABLES, store.spark.createDataFrame(log, "table_name string, load_dt timestamp_ntz").coalesce(1))
    return result


def _run_phase(result: VaultLoad, tasks, parallel: int) -> None:
    """Run one phase's independent table loads, a few at a time.

    Tables of one phase never read each other, so their Spark jobs can share
    the cluster; results are recorded in model order.
    """
    if parallel <= 1 or len(tasks) <= 1:
        for name, task in tasks:
            result.appended[name] = task()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        for name, fut in futures:
            result.appended[name] = fut.result()


def read_vault(store: TableStore, model: VaultModel = SOCIAL_VAULT) -> dict[str, DataFrame]:
    """Every stored vault table by name."""
    return {spec.name: store.read(spec) for spec in model.tables}


def lazy_vault(staged: Mapping[str, DataFrame], load_dt: dt.datetime,
               load_src: str = DEFAULT_LOAD_SRC, model: VaultModel = SOCIAL_VAULT) -> dict[str, DataFrame]:
    """The vault a first load would write, as lazy DataFrames, without storing it.

    Useful for reports that need vault semantics but no stored tables.
    """
    staged = {name: stamped(rows, load_dt) for name, rows in staged.items()}
    tables = {hub.table.name: load_hub(hub, staged[hub.source], None, load_src) for hub in model.hubs}
    known = {lk.table.name: known_rows(lk, staged[lk.source], tables) for lk in model.links}
    for link in model.links:
        tables[link.table.name] = load_link(link, known[link.table.name], None, load_src)
    for sat in model.satellites:
        if sat.kind == "snapshot":
            tables[sat.table.name] = load_snapshot_satellite(sat, staged[sat.source], None, [load_dt], load_src)
        elif sat.kind == "link":
            tables[sat.table.name] = load_link_satellite(
                sat, tables[sat.parent], model.link(sat.parent), tables[sat.lookup_hub], [load_dt], load_src)
        else:
            tables[sat.table.name] = load_event_satellite(sat, known[sat.parent], model.link(sat.parent), load_src)
    return tables
