"""Staging ingest: parse the landing drops into typed staging and reject tables.

Feeds load in the order users, groups, dialogs, group_log. Each staging table
keeps ``file_path`` and ``line_no`` on every row and is partitioned by drop
date, and each feed has a reject table ``<feed>_rej`` with the reason and column
of the first failed rule.

Restarts: the unit of work is a file. The accepted and refused lines of new files
go into their drop date's partitions (dynamic partition overwrite), and only then are
the files recorded in the ``ingest_manifest`` table. A run loads the files that aren't
recorded, so a stop at any point leaves no partial or doubled file behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.session import new_run_dir
from sparkvault.sources.feeds import (FEED_ORDER, FEEDS, ParsedFeed, drop_date, feed_name, lines_of_feed, parse_feed,
                                      read_feed_files)
from sparkvault.sources.store import TableStore
from sparkvault.sources.tables import read_table
from sparkvault.spec import Layout, TableSpec

MANIFEST = TableSpec(
    name="ingest_manifest",
    columns=(("file_path", "string"), ("feed", "string"), ("drop_date", "date"), ("n_lines", "bigint"),
             ("loaded_at", "timestamp_ntz")),
)
# Landed lines: one DataFrame of all feeds, or one for each feed.
Lines = DataFrame | Mapping[str, DataFrame]


def staged_spec(feed: str) -> TableSpec:
    """The stored staging table of a feed: source position, typed columns, drop date."""
    spec = FEEDS[feed]
    return TableSpec(
        name=f"stg_{feed}",
        columns=(("file_path", "string"), ("line_no", "bigint")) + spec.columns
        + (("drop_date", "date"),),
        required=spec.required, primary_key=spec.primary_key, widths=spec.widths,
        foreign_keys=spec.foreign_keys,
        layout=Layout(partition_by="drop_date", sort_by=("file_path", "line_no")),
    )


def reject_spec(feed: str) -> TableSpec:
    """The reject table of a feed."""
    return TableSpec(
        name=f"{feed}_rej",
        columns=(("file_path", "string"), ("line_no", "bigint"), ("feed", "string"),
                 ("reason", "string"), ("column_name", "string"), ("raw_line", "string"),
                 ("drop_date", "date")),
        layout=Layout(partition_by="drop_date", sort_by=("file_path", "line_no")),
    )


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed lines stored as a table (file_path, line_no, line)."""
    return read_table(spark, tables_dir, "feed_lines").select("file_path", "line_no", "line")


def parsed_feed(lines: DataFrame, feed: str):
    """Parse one feed's lines out of all landed lines."""
    return parse_feed(lines_of_feed(lines, feed), feed)


def accepted_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Accepted lines of a feed as typed rows (lazy, nothing is written)."""
    return parsed_feed(lines, feed).accepted()


def rejected_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Refused lines of a feed (lazy, nothing is written)."""
    return parsed_feed(lines, feed).rejected()


def create_ingest_tables(store: TableStore, feeds=FEED_ORDER) -> None:
    store.create(MANIFEST)
    for feed in feeds:
        store.create(staged_spec(feed))
        store.create(reject_spec(feed))


def _of_feed(lines: Lines, feed: str) -> DataFrame:
    return lines_of_feed(lines, feed) if isinstance(lines, DataFrame) else lines[feed]


def pending_files(store: TableStore, lines: Lines, feeds=FEED_ORDER) -> DataFrame:
    """Files not yet recorded as loaded, with their number of lines: as in the manifest."""
    every = [lines] if isinstance(lines, DataFrame) else [lines[f] for f in feeds]
    files = reduce(DataFrame.unionByName, [x.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines")) for x in every])
    files = files.select("file_path", feed_name("file_path").alias("feed"), drop_date("file_path").alias("drop_date"), "n_lines")
    path = new_run_dir(store.spark, "pending-files")
    (files.where(F.col("feed").isin(list(feeds))).join(store.read(MANIFEST).select("file_path"), "file_path", "left_anti")
     .coalesce(1).write.parquet(path))  # a row per file
    return store.spark.read.schema(files.schema).parquet(path)


def ingest_batch(store: TableStore, lines: Lines, feed: str, files: DataFrame, dates: list[dt.date],
                 commit: bool = True) -> None:
    """Load a feed's unrecorded ``files``, which are of some drop dates, then record them.

    Lines are parsed once; both tables are written from the stored outcome. A date's
    partition is replaced by the new files' rows and those of the files recorded before,
    whether or not these are still in the landing folder. Rows that a stopped run left
    belong to no recorded file, and so go.
    """
    parsed = parse_feed(_of_feed(lines, feed).join(files.select("file_path"), "file_path", "left_semi"), feed)
    path = new_run_dir(store.spark, f"parsed-{feed}")
    refused = F.col("reason").isNotNull()
    rows = parsed.rows.withColumns({"line": F.when(refused, F.col("line")), "drop_date": drop_date("file_path")})
    rows.write.parquet(path)
    parsed = ParsedFeed(feed, parsed.spec, store.spark.read.schema(rows.schema).parquet(path))
    recorded = store.read(MANIFEST).where((F.col("feed") == feed) & F.col("drop_date").isin(dates)).select("file_path")
    again = not recorded.isEmpty()
    for spec, new in ((staged_spec(feed), parsed.accepted()), (reject_spec(feed), parsed.rejected())):
        new = new.withColumn("drop_date", drop_date("file_path"))
        if again:
            new = new.unionByName(store.read(spec).where(F.col("drop_date").isin(dates)).join(recorded, "file_path", "left_semi"))
        store.replace_partitions(spec, new)
    if commit:
        store.append(MANIFEST, files.withColumn("loaded_at", F.localtimestamp()))


def ingest_feeds(store: TableStore, lines: Lines, feeds=FEED_ORDER, stop_after: int | None = None,
                 stop_before_commit: bool = False) -> int:
    """Load all pending files of the feeds, in feed order; return the feeds that had any.

    ``stop_after`` (feeds) and ``stop_before_commit`` (of the next one) end the run early, as a failure would.
    """
    create_ingest_tables(store, feeds)
    files = pending_files(store, lines, feeds)
    waiting = files.select("feed", "drop_date").distinct().collect()  # a row per feed and date
    done = 0
    for feed in feeds:
        dates = sorted(r["drop_date"] for r in waiting if r["feed"] == feed)
        if not dates:
            continue
        own = files.where(F.col("feed") == feed)
        if stop_after is not None and done >= stop_after:
            if stop_before_commit:
                ingest_batch(store, lines, feed, own, dates, commit=False)
            return done
        ingest_batch(store, lines, feed, own, dates)
        done += 1
    return done


def ingest_files(store: TableStore, root: str, feeds=FEED_ORDER) -> int:
    """Load the files that have landed under ``root`` and aren't loaded yet; return the number of feeds that had any."""
    return ingest_feeds(store, {feed: read_feed_files(store.spark, root, feed) for feed in feeds}, feeds)


def file_outcomes(store: TableStore, feeds=FEED_ORDER) -> DataFrame:
    """Accepted, rejected and skipped (blank and header) lines of every loaded file."""
    counts = reduce(DataFrame.unionByName, [
        store.read(spec).groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).withColumn("outcome", F.lit(outcome))
        for feed in feeds for spec, outcome in ((staged_spec(feed), "accepted"), (reject_spec(feed), "rejected"))])
    found = counts.groupBy("file_path").pivot("outcome", ["accepted", "rejected"]).agg(F.sum("n"))
    accepted, rejected = (F.coalesce(c, F.lit(0).cast("long")) for c in ("accepted", "rejected"))
    return store.read(MANIFEST).join(found, "file_path", "left").select(
        "file_path", "feed", "drop_date", accepted.alias("accepted"), rejected.alias("rejected"),
        (F.col("n_lines") - accepted - rejected).alias("skipped"))


def ingest_counts(spark: SparkSession, store: TableStore, feeds=FEED_ORDER) -> DataFrame:
    """Accepted and rejected line counts per feed, read from the stored tables."""
    parts = []
    for feed in feeds:
        acc = store.read(staged_spec(feed)).agg(F.count(F.lit(1)).alias("accepted"))
        rej = store.read(reject_spec(feed)).agg(F.count(F.lit(1)).alias("rejected"))
        parts.append(acc.crossJoin(rej).select(F.lit(feed).alias("feed"), "accepted", "rejected"))
    return reduce(DataFrame.unionByName, parts)


def staged_frames(store: TableStore) -> dict[str, DataFrame]:
    """The stored staging tables as the vault loaders expect them, by feed name."""
    return {feed: store.read(staged_spec(feed)).select(*FEEDS[feed].column_names)
            for feed in FEED_ORDER}


# ------------------------------------------------------------- jobs over tables
def _ingest_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def _stg_job(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    store = _ingest_store(spark, f"stg-{feed}")
    ingest_feeds(store, read_feed_lines(spark, tables_dir), feeds=(feed,))
    spec = staged_spec(feed)
    return store.read(spec).select("file_path", "line_no", *FEEDS[feed].column_names)


def stg_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users feed into the users staging and reject tables; the staged rows."""
    return _stg_job(spark, tables_dir, "users")


def stg_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups feed into the groups staging and reject tables; the staged rows."""
    return _stg_job(spark, tables_dir, "groups")


def stg_dialogs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dialogs feed into the dialogs staging and reject tables; the staged rows."""
    return _stg_job(spark, tables_dir, "dialogs")


def stg_group_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership log feed into its staging and reject tables; the staged rows."""
    return _stg_job(spark, tables_dir, "group_log")


def ingest_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four feeds ingested; every refused line from the four reject tables."""
    store = _ingest_store(spark, "ingest-rejects")
    ingest_feeds(store, read_feed_lines(spark, tables_dir))
    cols = ["file_path", "line_no", "feed", "reason", "column_name", "raw_line"]
    return reduce(DataFrame.unionByName,
                  [store.read(reject_spec(f)).select(*cols) for f in FEED_ORDER])


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Refused lines per feed, drop date, reason and column."""
    return (rejects.groupBy("feed", drop_date("file_path").alias("drop_date"), "reason", "column_name")
            .agg(F.count(F.lit(1)).alias("n")))


def ingest_reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of refused lines to watch the quality of incoming drops."""
    lines = read_feed_lines(spark, tables_dir)
    rejects = reduce(DataFrame.unionByName, [rejected_rows(lines, f) for f in FEED_ORDER])
    return reject_summary(rejects)


def late_rows(lines: DataFrame) -> DataFrame:
    """Accepted messages and log events that happened before the day before their drop."""
    parts = []
    for feed, time_col in (("dialogs", "message_ts"), ("group_log", "event_dt")):
        rows = accepted_rows(lines, feed).select(
            "file_path", "line_no", F.lit(feed).alias("feed"),
            F.col(time_col).alias("event_time"), drop_date("file_path").alias("drop_date"))
        cutoff = F.date_sub("drop_date", 1).cast("timestamp_ntz")
        parts.append(rows.where(F.col("event_time") < cutoff))
    late = reduce(DataFrame.unionByName, parts)
    return late.withColumn("days_late",
                           F.datediff("drop_date", F.to_date("event_time")).cast("long"))


def late_feed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows that arrived more than one day after they happened."""
    return late_rows(read_feed_lines(spark, tables_dir))


def staging_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four feeds into staging and reject tables; lines per outcome."""
    store = _ingest_store(spark, "staging-ingest")
    ingest_feeds(store, read_feed_lines(spark, tables_dir))
    return ingest_counts(spark, store)


def ingest_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An ingest stopped twice (once in mid-batch), resumed, then run again.

    Ends with the same tables one uninterrupted ingest writes.
    """
    store = _ingest_store(spark, "ingest-resume")
    lines = read_feed_lines(spark, tables_dir)
    ingest_feeds(store, lines, stop_after=1)
    ingest_feeds(store, lines, stop_after=1, stop_before_commit=True)
    ingest_feeds(store, lines)
    ingest_feeds(store, lines)
    return ingest_counts(spark, store)
