"""Declarative specs: tables, their layout and constraints, and the vault model.

Specs are small frozen values. Loaders and audits read them; only the table
store turns them into storage.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """How a table is stored.

    ``bucket_by`` spreads rows over ``buckets`` files by key hash so equally
    bucketed tables join without a shuffle; ``sort_by`` orders rows inside each
    file for min/max skipping; ``partition_by`` names a stored date column.
    ``ordered`` goes on with the order from file to file of a partition.
    """

    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None
    sort_by: tuple[str, ...] = ()
    partition_by: str | None = None
    ordered: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table: ordered columns with Spark SQL types, constraints and layout."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    widths: tuple[tuple[str, int], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    layout: Layout = field(default_factory=Layout)
    # Stored for the warehouse's own queries, not part of the declared table.
    internal: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def declared_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.internal]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


@dataclass(frozen=True)
class HubSpec:
    """A hub: one row per business key, keyed by its hash.

    ``attributes`` maps hub columns to staged columns; each takes the earliest
    non-NULL value among a key's staged rows.
    """

    table: TableSpec
    key: str
    business_key: str
    source: str
    source_key: str
    attributes: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class LinkRef:
    """One side of a link: a staged column resolved to a hub key.

    ``same_source`` marks a side whose hub is loaded from the same staged rows,
    so every value is known to resolve and the hub lookup can be skipped.
    """

    hub: str
    column: str
    key: str
    same_source: bool = False


@dataclass(frozen=True)
class LinkSpec:
    """A link between hubs. ``refs`` are in hash order; ``table`` fixes column order."""

    table: TableSpec
    key: str
    source: str
    refs: tuple[LinkRef, ...]


@dataclass(frozen=True)
class SatelliteSpec:
    """A satellite.

    ``kind`` is one of:

    - ``"snapshot"``: driven by the hub ``parent``; every hub key gets its staged
      rows' attributes, or one row of NULLs when staging lacks it.
    - ``"link"``: one row per row of the link ``parent``, with attributes taken
      from hub ``lookup_hub`` (``attributes`` map satellite column to hub column)
      and constants.
    - ``"event"``: one row per staged row whose link exists, keyed by the link key.
    """

    table: TableSpec
    kind: str
    key: str
    parent: str
    source: str | None = None
    source_key: str | None = None
    attributes: tuple[tuple[str, str], ...] = ()
    casts: tuple[tuple[str, str], ...] = ()
    constants: tuple[tuple[str, object], ...] = ()
    lookup_hub: str | None = None
    lookup_key: str | None = None


@dataclass(frozen=True)
class VaultModel:
    """A whole vault: hubs, links and satellites, loaded in that order."""

    hubs: tuple[HubSpec, ...]
    links: tuple[LinkSpec, ...]
    satellites: tuple[SatelliteSpec, ...]

    @property
    def tables(self) -> list[TableSpec]:
        return ([h.table for h in self.hubs] + [lk.table for lk in self.links]
                + [s.table for s in self.satellites])

    def hub(self, name: str) -> HubSpec:
        return next(h for h in self.hubs if h.table.name == name)

    def link(self, name: str) -> LinkSpec:
        return next(lk for lk in self.links if lk.table.name == name)

    def satellite(self, name: str) -> SatelliteSpec:
        return next(s for s in self.satellites if s.table.name == name)
