"""Streaming jobs over landed files.

Each job reads a folder that files land in, keeps its progress and state in a
checkpoint folder, and writes its result through ``foreachBatch`` in a way that
is safe to repeat: a micro-batch that is retried after a failure replaces what
its first attempt wrote. Started again on the same checkpoint, a job picks up
only the files that landed since, with its state (distinct pairs, counts, hub
minima) restored. ``run`` processes what has landed and stops
(``availableNow``), the way a scheduled job would.

A batch writes only what it adds. Distinct counts store each new (group, user) pair once
and are counted when read. Their state is one row per distinct pair, with no watermark,
because "ever added" and "ever wrote" have no time bound; it lives in the RocksDB state
store, on disk, partitioned by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkvault.functions.keys import hash_key
from sparkvault.sources.feeds import FEED_ORDER, lines_of_feed, parse_feed

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first.

    A micro-batch takes all waiting files, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written to ``path``; no rows if it has not written yet.

    Any other failure to read is raised, never taken for an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process every landed file, then stop; progress is kept in ``checkpoint``."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store a micro-batch's rows as a partition of their own, which a retried batch replaces."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def insert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A sink that adds each micro-batch's rows to ``path``."""
    return lambda batch, batch_id: _write_batch(batch, batch_id, path)


# ------------------------------------------------------------- running counts
def new_members(stream: DataFrame, group: str, member: str) -> DataFrame:
    """Each (group_id, member) pair once, when it first occurs; rows with a NULL have none."""
    pairs = stream.select(F.col(group).alias("group_id"), F.col(member).alias("member"))
    return (pairs.where(F.col("group_id").isNotNull() & F.col("member").isNotNull())
            .dropDuplicates(["group_id", "member"]))


def read_member_counts(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Distinct members per group of the pairs stored at ``path``."""
    return read_written(spark, path, "group_id bigint, member bigint").groupBy("group_id").agg(F.count(F.lit(1)).alias(out))


def group_writers_stream(dialogs: DataFrame) -> DataFrame:
    """New senders per non-NULL message group."""
    return new_members(dialogs, "message_group", "message_from")


def group_adds_stream(group_log: DataFrame, event: str = "add") -> DataFrame:
    """Users added to a group for the first time; the event must match exactly."""
    return new_members(group_log.where(F.col("event") == F.lit(event)), "group_id", "user_id")


def daily_events_stream(group_log: DataFrame) -> DataFrame:
    """Group, calendar day and verbatim event type of every row with a time; it needs no state."""
    return group_log.where(F.col("event_dt").isNotNull()).select("group_id", F.to_date("event_dt").alias("day"), "event")


def daily_events_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Add the counts of each micro-batch; ``read_daily_events`` sums them."""
    return lambda batch, batch_id: _write_batch(
        batch.groupBy("group_id", "day", "event").agg(F.count(F.lit(1)).alias("n_rows")), batch_id, path)


def read_daily_events(spark: SparkSession, path: str) -> DataFrame:
    """Rows per group, day and event type; late ones count too, as no watermark drops any day."""
    return (read_written(spark, path, "group_id bigint, day date, event string, n_rows bigint")
            .groupBy("group_id", "day", "event").agg(F.sum("n_rows").alias("n_rows")))


# ------------------------------------------------------------------ hub upsert
HUB_SCHEMA = "message_id bigint, hk_message_id bigint, datetime_ts timestamp_ntz"


def dialogs_hub_stream(dialogs: DataFrame) -> DataFrame:
    """Message ids and send times for the stored hub; it needs no state."""
    return dialogs.select("message_id", F.col("message_ts").alias("datetime_ts"))


def hub_insert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Add each micro-batch to the hub as a partition of its own.

    Nothing stored is read or rewritten, so a batch costs its own size and a stop
    can only leave an unfinished partition, which the retried batch replaces.
    ``read_dialogs_hub`` gives one row per id.
    """
    return lambda batch, batch_id: _write_batch(
        batch.groupBy("message_id").agg(F.min("datetime_ts").alias("datetime_ts"))
        .withColumn("hk_message_id", hash_key("message_id")), batch_id, path)


def read_dialogs_hub(spark: SparkSession, path: str) -> DataFrame:
    """The streamed messages hub: one row per id with the earliest time of any batch."""
    return (read_written(spark, path, HUB_SCHEMA).groupBy("message_id", "hk_message_id")
            .agg(F.min("datetime_ts").alias("datetime_ts")))


# ---------------------------------------------------------------- feed ingest
def feed_ingest_sink(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Parse each micro-batch of landed feed lines into staging and reject tables.

    Output is partitioned by micro-batch id and written with dynamic partition
    overwrite, so a retried batch replaces its own first attempt.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.checkpoint(eager=True)
        for feed in FEED_ORDER:
            parsed = parse_feed(lines_of_feed(lines, feed), feed)
            for kind, rows in (("stg", parsed.accepted()), ("rej", parsed.rejected())):
                _write_batch(rows, batch_id, f"{root}/{kind}_{feed}")
    return write


def feed_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and refused lines per feed in the streamed staging and reject tables."""
    rows = spark.createDataFrame([(feed, 0, 0) for feed in FEED_ORDER], "feed string, accepted bigint, rejected bigint")
    for feed in FEED_ORDER:
        for kind, counts in (("stg", (1, 0)), ("rej", (0, 1))):
            rows = rows.union(read_written(spark, f"{root}/{kind}_{feed}", "batch_id bigint")
                              .select(F.lit(feed), *[F.lit(n).cast("long") for n in counts]))
    return rows.groupBy("feed").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


# ------------------------------------------------------------ live report
def oldest_writers_stream(dialogs: DataFrame, oldest: DataFrame) -> DataFrame:
    """New senders in the oldest groups (``oldest``: group_id; at most n rows, so a bounded broadcast)."""
    groups = F.broadcast(oldest.select(F.col("group_id").alias("message_group")))
    return group_writers_stream(dialogs.join(groups, "message_group", "left_semi"))


def oldest_adds_stream(group_log: DataFrame, users: DataFrame, oldest: DataFrame) -> DataFrame:
    """Known users (``users``: id, a static table) added to the oldest groups for the first time."""
    known = users.select(F.col("id").alias("user_id")).distinct()
    return group_adds_stream(group_log.join(F.broadcast(oldest.select("group_id")), "group_id", "left_semi")
                             .join(known, "user_id", "left_semi"))


def conversion_report(writers: DataFrame, added: DataFrame, oldest: DataFrame) -> DataFrame:
    """The report from the two running counts of the oldest groups."""
    out = (writers.join(added, "group_id").join(oldest.select("group_id", "hk_group_id"), "group_id")
           .withColumn("group_conversion",
                       F.try_divide(F.col("cnt_users_in_group_with_messages").cast("double"),
                                    F.col("cnt_added_users").cast("double"))))
    return (out.select("group_id", "hk_group_id", "cnt_added_users",
                       "cnt_users_in_group_with_messages", "group_conversion")
            .orderBy(F.desc("group_conversion"), "group_id"))
