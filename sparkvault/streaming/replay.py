"""Replay stored tables through the streaming jobs.

A table's rows land as Parquet files in a fresh folder, half before a first run and
half before a restart on the same checkpoint. Use it to backfill a stream's result
from history, or to see that a restarted stream gives what a batch job gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.plans.model import DEFAULT_LOAD_DT
from sparkvault.plans.report import oldest_groups
from sparkvault.plans.vault_jobs import lazy_vault
from sparkvault.session import new_run_dir
from sparkvault.sources.feeds import drop_date
from sparkvault.sources.tables import read_staging, read_table
from sparkvault.streaming import jobs


def _two_runs(spark: SparkSession, df: DataFrame, label: str, build=lambda stream: stream, sink=jobs.insert_sink,
              first: Column | None = None) -> str:
    """Land the rows that ``first`` marks, run, land the others, run again; returns the output folder."""
    root = new_run_dir(spark, label)
    landing, checkpoint, out = f"{root}/landing", f"{root}/checkpoint", f"{root}/out"
    first = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0 if first is None else first
    for part in (first, ~first):
        df.where(part).write.mode("append").parquet(landing)
        jobs.run(build(jobs.read_landing(spark, landing, df.schema)), checkpoint, sink(out))
    return out


def stream_group_writers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct senders per message group, kept by a stream."""
    out = _two_runs(spark, read_table(spark, sf_dir, "dialogs"), "stream-writers", jobs.group_writers_stream)
    return jobs.read_member_counts(spark, out, "writers")


def stream_group_adds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct users ever added per group, kept by a stream."""
    out = _two_runs(spark, read_table(spark, sf_dir, "group_log"), "stream-adds", jobs.group_adds_stream)
    return jobs.read_member_counts(spark, out, "added_users")


def stream_daily_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Membership events per group, day and type, kept by a stream."""
    out = _two_runs(spark, read_table(spark, sf_dir, "group_log"), "stream-daily", jobs.daily_events_stream, jobs.daily_events_sink)
    return jobs.read_daily_events(spark, out)


def stream_hub_dialogs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The messages hub, kept by a stream."""
    out = _two_runs(spark, read_table(spark, sf_dir, "dialogs"), "stream-hub",
                    jobs.dialogs_hub_stream, jobs.hub_insert_sink)
    return jobs.read_dialogs_hub(spark, out)


def stream_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted and refused lines per feed, ingested by a stream."""
    lines = read_table(spark, sf_dir, "feed_lines").select("file_path", "line_no", "line")
    ends = lines.agg(F.min(drop_date("file_path")).alias("low"), F.max(drop_date("file_path")).alias("high")).first()
    middle = ends.low + (ends.high - ends.low) / 2 if ends.low else None
    # Files of the earlier drop dates, and those without a date, land first.
    first = F.coalesce(drop_date("file_path") <= F.lit(middle), F.lit(True))
    out = _two_runs(spark, lines, "stream-feeds", sink=lambda path: jobs.feed_ingest_sink(spark, path), first=first)
    return jobs.feed_ingest_counts(spark, out)


def stream_group_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The conversion report of the oldest groups from two streamed counts."""
    staged = read_staging(spark, sf_dir)
    oldest = oldest_groups(lazy_vault(staged, DEFAULT_LOAD_DT)["h_groups"], 10)
    oldest = oldest.select("group_id", "hk_group_id").checkpoint(eager=True)
    writers = _two_runs(spark, staged["dialogs"], "stream-conv-writers", lambda stream: jobs.oldest_writers_stream(stream, oldest))
    added = _two_runs(spark, staged["group_log"], "stream-conv-added",
                      lambda stream: jobs.oldest_adds_stream(stream, staged["users"], oldest))
    return jobs.conversion_report(jobs.read_member_counts(spark, writers, "cnt_users_in_group_with_messages"),
                                  jobs.read_member_counts(spark, added, "cnt_added_users"), oldest)
