"""Secret scanning with corpus-wide ownership of each candidate value.

Three kinds of credential are always reported: values assigned to a telling name
(``assign``), access key ids (``access``) and long hexadecimal strings (``hex``). A
fourth, ``owned``, is any other long mixed string of letters and digits that only few
owners have: values that are copied widely are examples from documentation, while one
that stays with its owner looks live. Ownership is counted over hashes of all
candidates in the corpus.

Everything is column expressions. Positions come from the text between matches, which
is what splitting at the pattern leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus, stored

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]""" \
         r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]%s)"""
# Kind, pattern up to its last repetition, the group that holds the value, the value's
# least length, and the least repetitions that this takes.
KINDS = [("assign", ASSIGN, 1, 8, 8), ("access", "AKIA[A-Z0-9]%s", 0, 16, 12), ("hex", "[0-9a-f]%s", 0, 32, 32),
         ("owned", "[A-Za-z0-9+/_=-]%s", 0, 24, 24)]
BASE_KINDS = 3
FEW_OWNERS = 2
MASK = "[SECRET]"


def _matches(text: Column, number: int) -> Column:
    """All matches of one kind: its number, place, characters before it, length, value."""
    _, template, group, _, repeated = KINDS[number]
    pattern = template % "+"
    # Only texts where a long enough value occurs are taken apart.
    hit = text.rlike(template % f"{{{repeated},}}")
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("before"))
    found = F.transform(found, lambda m, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), F.char_length(m["before"]).alias("gap"),
        F.char_length(m["match"]).alias("size"), m["value"].alias("value")))
    return F.when(hit, F.filter(found, lambda m: m["size"].isNotNull())).otherwise(F.array())


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Every document's spans: doc_id, text_hash, spans.

    ``spans`` holds kind, start, end (code points, end exclusive), owners,
    repositories and live, by start and then kind; live means at most two owners have
    the value. A null or empty text has none. Rows that repeat a doc_id stay apart. A
    null owner counts as one owner; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.flatten(F.array(*[_matches(text, n) for n in range(len(KINDS))])).alias("found")), "secrets-scan")
    in_kind = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(in_kind)
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind") + 1)
    spans = (scanned.select("row", "owner", "repository", F.inline("found"))
             .withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
             .where(F.char_length("value") >= least)
             .select("row", "owner", "repository", "kind", "start", "end", F.xxhash64("value").alias("value"),
                     (F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")).alias("mixed")))
    # Other strings count only where no base span lies over them.
    is_base = F.col("kind") < BASE_KINDS
    earlier = Window.partitionBy("row").orderBy("start", "kind")
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    spans = (spans.withColumn("reach", F.max(F.when(is_base, F.col("end"))).over(earlier))
             .withColumn("next", F.min(F.when(is_base, F.col("start"))).over(later))
             .where(is_base | (F.col("mixed") & (F.coalesce("reach", F.lit(0)) <= F.col("start"))
                               & (F.col("next").isNull() | (F.col("next") >= F.col("end"))))))
    spans = stored(spans.select("row", "owner", "repository", "kind", "start", "end", "value"), "secret-spans")
    ownership = (spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
                 .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories")))
    live = F.col("owners") <= FEW_OWNERS
    name = F.element_at(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("kind") + 1)
    by_row = (spans.join(ownership, "value").where(is_base | live).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", name.alias("name"), "owners",
                                                        "repositories", live.alias("live")))).alias("spans")))
    listed = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
        s["name"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["owners"].alias("owners"),
        s["repositories"].alias("repositories"), s["live"].alias("live")))
    return scanned.select("row", "doc_id", "text_hash").join(by_row, "row", "left").select(
        "doc_id", "text_hash", listed.alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` masked and ``n_chars`` brought up to date.

    Widely copied example values stay. All rows and columns stay.
    """
    found = (find_secrets(docs).withColumn("spans", F.filter("spans", lambda s: s["live"]))
             .where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")))
    text = F.col("text")

    def piece(span: Column, i: Column) -> Column:
        # From where the spans so far have ended; an overlapping span adds no second mask.
        before = F.when(i == 0, F.lit(0)).otherwise(F.array_max(F.transform(F.slice("_spans", 1, i), lambda s: s["end"])))
        return F.when(span["start"] >= before, F.concat(
            text.substr(before + 1, span["start"] - before), F.lit(MASK))).otherwise(F.lit(""))

    last = F.array_max(F.transform("_spans", lambda s: s["end"]))
    masked = F.concat(F.array_join(F.transform("_spans", piece), ""), text.substr(last + 1, F.char_length(text)))
    out = (docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_hash")), "left")
           .withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(masked)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents"))
    base_names = [k[0] for k in KINDS[:BASE_KINDS]]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(base_names))
    counts = [count(name) for name in base_names]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
