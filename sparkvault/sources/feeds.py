"""Delimited feed files: read their lines, parse them into typed rows or refusals.

A feed is one comma-separated file per shard under ``landing/<feed>/dt=<date>/``.
Parsing is per line and entirely made of built-in column expressions, so it is a
narrow, shuffle-free map that scales with the number of lines:

1. drop one trailing carriage return; skip blank (all-space) lines and lines
   equal to the feed's header;
2. split into fields with one regular expression: a field is either free of
   quotes and commas, or opens with a double quote and ends at its closing one,
   with doubled quotes inside. If the fields, joined back with commas, do not
   give the line again, the quote layout is wrong and the line counts as
   ``field_count``, as does a wrong number of fields;
3. empty fields are NULL, quoted or not;
4. check, first failure wins: ``field_count``, then ``bad_type`` (integers are an
   optional minus and digits within 64 bits, times a real
   ``YYYY-MM-DD HH:MM:SS``, booleans true/false/t/f/1/0 in any case), then
   ``null_value`` for required columns, then ``too_long`` for strings over their
   width in characters; within a check, columns left to right.

Strings are kept verbatim: nothing is trimmed or re-cased. A quoted field with a
line break spans two physical lines; each half is refused on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.plans.model import DIALOGS, GROUP_LOG, GROUPS, USERS
from sparkvault.spec import TableSpec

# Feed name (the path segment after 'landing/') to the staging table it loads.
FEEDS: dict[str, TableSpec] = {"users": USERS, "groups": GROUPS, "dialogs": DIALOGS,
                               "group_log": GROUP_LOG}
FEED_ORDER = ("users", "groups", "dialogs", "group_log")
REASONS = ("field_count", "bad_type", "null_value", "too_long")

# Possessive quantifiers never back up, so a long quoted field can't exhaust the stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"\A-?[0-9]+\z"
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_BOOLEANS = ["true", "false", "t", "f", "1", "0"]
_TRUE = ["true", "t", "1"]

LINE_COLUMNS = ("file_path", "line_no", "line")


def feed_name(path: Column | str) -> Column:
    """The feed of a file: the path segment after 'landing/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"(?:^|/)landing/([^/]+)/", 1)


def drop_date(path: Column | str) -> Column:
    """The drop date of a file: the 'dt=YYYY-MM-DD' path segment."""
    p = F.col(path) if isinstance(path, str) else path
    return F.to_date(F.regexp_extract(p, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def read_feed_files(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Lines of a feed's files under ``root`` on any Hadoop file system: file_path, line_no, line.

    ``file_path`` begins at ``landing/``. Only a line feed ends a line. A large file is read in
    pieces by several tasks: the lines of each piece are counted, the counts are added up
    along the file, and so every line gets its number whatever the pieces are.
    """
    path = F.regexp_extract("_metadata.file_path", r"(landing/[^/]+/dt=[^/]+/[^/]+)\z", 1)
    raw = (spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/landing/{feed}/*/*.csv")
           .select(path.alias("file_path"), F.col("_metadata.file_block_start").alias("piece"),
                   F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    # A piece is read by one task in file order, so its lines have consecutive ids.
    pieces = raw.groupBy("file_path", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("piece")) - F.col("n")
    pieces = pieces.select("file_path", "piece", (before - F.col("first") + 1).alias("shift"))
    return raw.join(pieces, ["file_path", "piece"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


@dataclass(frozen=True)
class ParsedFeed:
    """Every non-skipped line of one feed with its outcome.

    ``rows`` has file_path, line_no, line, the typed columns, ``reason`` and
    ``column_name`` (both NULL for an accepted line).
    """

    feed: str
    spec: TableSpec
    rows: DataFrame

    def accepted(self) -> DataFrame:
        """Accepted lines: file_path, line_no, then the typed columns."""
        return (self.rows.where(F.col("reason").isNull())
                .select("file_path", "line_no", *self.spec.column_names))

    def rejected(self) -> DataFrame:
        """Refused lines: file_path, line_no, feed, reason, column_name, raw_line."""
        return (self.rows.where(F.col("reason").isNotNull())
                .select("file_path", "line_no", F.lit(self.feed).alias("feed"), "reason",
                        "column_name", F.col("line").alias("raw_line")))


def header_line(spec: TableSpec) -> str:
    return ",".join(spec.column_names)


def parse_feed(lines: DataFrame, feed: str, spec: TableSpec | None = None) -> ParsedFeed:
    """Parse the lines of one feed (file_path, line_no, line) against its spec."""
    spec = spec or FEEDS[feed]
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    kept = (lines.select(*LINE_COLUMNS)
            .withColumn("__text__", text)
            .where(~F.col("__text__").rlike(r"^\s*$") & (F.col("__text__") != F.lit(header_line(spec)))))
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("__text__")), F.lit(_FIELD), 1)
    kept = kept.withColumn("__tokens__", tokens)
    layout_ok = ((F.array_join("__tokens__", ",") == F.col("__text__"))
                 & (F.size("__tokens__") == len(spec.columns)))
    kept = kept.withColumn("__layout_ok__", layout_ok)

    # Unquote every field in one array expression; empty fields become NULL.
    def unquote(t: Column) -> Column:
        inner = F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')
        return F.when(t.startswith('"'), inner).otherwise(t)

    fields = F.transform("__tokens__", lambda t: F.nullif(unquote(t), F.lit("")))
    kept = kept.withColumn("__fields__", fields)
    kept = kept.select(*LINE_COLUMNS, "__layout_ok__", *[
        F.try_element_at(F.col("__fields__"), F.lit(i + 1)).alias(f"__v_{name}")
        for i, (name, _) in enumerate(spec.columns)])

    def v(name: str) -> Column:
        return F.col(f"__v_{name}")

    bad_type, typed = {}, {}
    for name, typ in spec.columns:
        if typ == "bigint":
            ok = v(name).rlike(_INTEGER) & F.expr(f"try_cast(`__v_{name}` AS bigint)").isNotNull()
            typed[name] = F.expr(f"try_cast(`__v_{name}` AS bigint)")
        elif typ == "timestamp_ntz":
            ok = v(name).rlike(_TIMESTAMP) & F.expr(f"try_cast(`__v_{name}` AS timestamp_ntz)").isNotNull()
            typed[name] = F.expr(f"try_cast(`__v_{name}` AS timestamp_ntz)")
        elif typ == "boolean":
            ok = F.lower(v(name)).isin(_BOOLEANS)
            typed[name] = F.when(v(name).isNull(), F.lit(None).cast("boolean")).otherwise(
                F.lower(v(name)).isin(_TRUE))
        else:
            ok = F.lit(True)
            typed[name] = v(name)
        bad_type[name] = v(name).isNotNull() & ~ok
    widths = dict(spec.widths)

    outcome = F.when(~F.col("__layout_ok__"), F.struct(F.lit("field_count").alias("reason"),
                                                       F.lit(None).cast("string").alias("column_name")))
    checks = ([("bad_type", n, bad_type[n]) for n, _ in spec.columns]
              + [("null_value", n, v(n).isNull()) for n in spec.column_names if n in spec.required]
              + [("too_long", n, F.char_length(v(n)) > widths[n]) for n in spec.column_names if n in widths])
    for reason, name, cond in checks:
        outcome = outcome.when(F.coalesce(cond, F.lit(False)),
                               F.struct(F.lit(reason).alias("reason"), F.lit(name).alias("column_name")))
    outcome = outcome.otherwise(F.struct(F.lit(None).cast("string").alias("reason"),
                                         F.lit(None).cast("string").alias("column_name")))
    parsed = kept.withColumn("__outcome__", outcome).select(
        *LINE_COLUMNS,
        *[typed[n].cast(t).alias(n) for n, t in spec.columns],
        F.col("__outcome__.reason").alias("reason"),
        F.col("__outcome__.column_name").alias("column_name"))
    return ParsedFeed(feed, spec, parsed)


def lines_of_feed(lines: DataFrame, feed: str) -> DataFrame:
    """The lines of one feed's files (the path filter pushes into the scan)."""
    return lines.where(F.col("file_path").contains(f"landing/{feed}/"))\
        .where(feed_name("file_path") == feed)
