"""The table store: catalog tables under one folder, created from specs.

Tables are Parquet, created once and appended to. A spec's layout becomes
``PARTITIONED BY`` a stored date column, ``CLUSTERED BY ... SORTED BY ... INTO n
BUCKETS``. Rows are hash-partitioned into exactly the bucket count before the
write, so every append adds one file per bucket and date instead of one per task
and bucket; equally bucketed tables then join without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkvault.functions.audit import load_dt_literal
from sparkvault.session import new_run_dir
from sparkvault.spec import TableSpec


def partition_column(spec: TableSpec) -> str | None:
    """Name of the stored date column a table is partitioned by, if any.

    A DATE column is used as it is; a timestamp column gets a stored
    ``<column>_date`` holding its date.
    """
    col = spec.layout.partition_by
    if not col:
        return None
    return col if spec.type_of(col) == "date" else f"{col}_date"


def in_loads(loads: Sequence[dt.datetime]) -> Column:
    """Whether a row's ``load_dt`` is one of some load times."""
    return reduce(Column.__or__, [F.col("load_dt") == load_dt_literal(t) for t in loads])


# Partition overwrite is switched by a session setting, so one replacement runs at a time.
_REPLACING = threading.Lock()


class TableStore:
    """Tables of one database whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"sv_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{spec.name}")

    def bucket_count(self, spec: TableSpec) -> int:
        return spec.layout.buckets or self.buckets

    def create(self, spec: TableSpec, reset: bool = False) -> None:
        """Create the table if absent; with ``reset`` drop it first."""
        if reset:
            self.drop(spec)
        part = partition_column(spec)
        derived = part and part not in spec.column_names
        cols = spec.ddl + (f", `{part}` date" if derived else "")
        clauses = ["USING parquet"]
        if part:
            clauses.append(f"PARTITIONED BY (`{part}`)")
        if spec.layout.bucket_by:
            clause = f"CLUSTERED BY ({', '.join(spec.layout.bucket_by)})"
            if spec.layout.sort_by:
                clause += f" SORTED BY ({', '.join(spec.layout.sort_by)})"
            clauses.append(f"{clause} INTO {self.bucket_count(spec)} BUCKETS")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({cols}) "
                       + " ".join(clauses))

    def drop(self, spec: TableSpec) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")

    def _prepare(self, spec: TableSpec, df: DataFrame, partition: Column | None = None) -> DataFrame:
        """Rows as they are stored; ``partition`` replaces the date of the column that the table is partitioned by."""
        part = partition_column(spec)
        names = [F.col(c).cast(t).alias(c) for c, t in spec.columns]
        if part and part not in spec.column_names:
            names.append((F.to_date(spec.layout.partition_by) if partition is None else partition).alias(part))
        out = df.select(*names)
        if spec.layout.bucket_by:
            out = out.repartition(self.bucket_count(spec), *spec.layout.bucket_by)
            if spec.layout.sort_by:
                # The writer orders rows by partition, bucket and key, comparing whole rows. That is
                # quick on rows in the key's order, and ordering by one number compares none.
                out = out.sortWithinPartitions(*spec.layout.sort_by)
        elif spec.layout.sort_by or part:
            # Sorting by the partition column first satisfies the writer's own
            # ordering, so rows stay sorted by key inside every partition file.
            order = [*([part] if part else []), *spec.layout.sort_by]
            out = (out.repartitionByRange(*order) if spec.layout.ordered else out).sortWithinPartitions(*order)
        order = self.spark.table(self.qualified(spec.name)).columns
        return out.select(*order)

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Append rows, binding columns by name (never by position); return how many.

        They are counted as they are written, so ``df`` is evaluated once.
        """
        written = Observation()
        rows = self._prepare(spec, df).observe(written, F.count(F.lit(1)).alias("n"))
        rows.write.insertInto(self.qualified(spec.name))
        return written.get["n"]

    def clear(self, spec: TableSpec) -> None:
        """Forget a table's rows, if it exists."""
        if self.exists(spec):
            self.spark.sql(f"TRUNCATE TABLE {self.qualified(spec.name)}")

    def replace_partitions(self, spec: TableSpec, df: DataFrame, partition: Column | None = None) -> None:
        """Replace exactly the partitions ``df`` has rows for; others stay.

        Writing a batch this way is idempotent: running it again after a stop
        replaces whatever the stopped run left in those partitions.
        """
        key = "spark.sql.sources.partitionOverwriteMode"
        with _REPLACING:
            previous = self.spark.conf.get(key)
            self.spark.conf.set(key, "dynamic")
            try:
                self._prepare(spec, df, partition).write.insertInto(self.qualified(spec.name), overwrite=True)
            finally:
                self.spark.conf.set(key, previous)

    def replace_loads(self, spec: TableSpec, df: DataFrame, loads: Sequence[dt.datetime]) -> None:
        """Replace the rows of some loads; other loads of the same days stay.

        The days' new content is written aside first, as a partition can't be read
        while it is replaced.
        """
        others = self.read(spec).where(F.to_date("load_dt").isin([t.date() for t in loads]) & ~in_loads(loads))
        aside = new_run_dir(self.spark, f"replace-{spec.name}")
        others.unionByName(df.select(*spec.column_names)).write.parquet(aside)
        self.replace_partitions(spec, self.spark.read.schema(others.schema).parquet(aside))

    def partitions(self, spec: TableSpec) -> DataFrame:
        """The dates of a table's partitions, from the catalog."""
        listed = self.spark.sql(f"SHOW PARTITIONS {self.qualified(spec.name)}")
        return listed.select(F.to_date(F.substring_index("partition", "=", -1)).alias("date"))

    def regroup(self, spec: TableSpec, tier: Callable[[Column], Column]) -> None:
        """Merge a table's date partitions: each date's rows move to the partition ``tier`` gives.

        Rows stay as they are. The first date of a new partition only gives it its name; the
        others are merged into it, and replace it when all are written. A stopped run is
        finished by running again: a date whose rows have reached their new partition is
        not moved twice.
        """
        part = partition_column(spec)
        tiers = {r["date"]: r["tier"] for r in self.partitions(spec).where("date IS NOT NULL")
                 .select("date", tier(F.col("date")).alias("tier")).collect()}  # a row per partition
        moves = {date: to for date, to in tiers.items() if to != date}
        for to in set(moves.values()) - set(tiers):
            first = min(date for date in moves if moves[date] == to)
            self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} PARTITION (`{part}` = DATE '{first}') "
                           f"RENAME TO PARTITION (`{part}` = DATE '{to}')")
            del moves[first]
        if not moves:
            return
        stored = self.read_stored(spec).where(F.col(part).isin([*moves, *moves.values()]))
        own = F.to_date(spec.layout.partition_by)
        moved = {r[0] for r in stored.where(F.col(part).isin(list(moves.values())) & (F.col(part) != own)).select(own).distinct().collect()}
        rows = stored.where(~(F.col(part).isin(list(moves)) & own.isin(list(moved)))) if moved else stored
        self.replace_partitions(spec, rows, tier(F.col(part)))
        for date in moves:
            self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} DROP IF EXISTS PARTITION (`{part}` = DATE '{date}')")

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's declared columns (the stored partition column is left out)."""
        return self.spark.table(self.qualified(spec.name)).select(*spec.column_names)

    def read_unbucketed(self, spec: TableSpec) -> DataFrame:
        """The declared columns, read from the table's files without their bucketing.

        A join that may meet a hot key needs this: adaptive execution splits a
        skewed partition only when both sides of the join are shuffled.
        """
        stored = self.spark.table(self.qualified(spec.name)).schema
        return self.spark.read.schema(stored).parquet(f"{self.root}/{spec.name}").select(*spec.column_names)

    def read_stored(self, spec: TableSpec) -> DataFrame:
        """All stored columns, including the partition column."""
        return self.spark.table(self.qualified(spec.name))

    def read_loads(self, spec: TableSpec, loads: Sequence[dt.datetime]) -> DataFrame:
        """The rows of some loads (reads only the partitions of their day, month and year)."""
        rows = self.read_stored(spec).where(in_loads(loads))
        if partition_column(spec) == "load_dt_date":
            days = {d for t in loads for d in (t.date(), t.date().replace(day=1), t.date().replace(month=1, day=1))}
            rows = rows.where(F.col("load_dt_date").isin(sorted(days)))
        return rows.select(*spec.column_names)
