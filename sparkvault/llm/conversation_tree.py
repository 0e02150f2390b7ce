"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns (role, text); the root is the empty one.
Training or serving on the tree handles each node's last turn once, not once a conversation.

Most turns lie in tails that only one conversation has, and these needn't be grouped. A
count-min sketch of all prefixes screens them: where a prefix shares one of its cells with
no other, its estimate is one, which proves that it is a singleton, and its node is made in
place. Only prefixes that may be shared are shuffled and grouped exactly. The sketch can
take a singleton for shared, which costs a shuffled row and never changes the result.

A prefix is known by 128 bits that combine the digests of its turns and their places. They
are running totals, so a very long conversation is digested in blocks by several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.llm.tables import stored

SKETCH_ROWS = 2
CELLS_PER_TURN = 8             # in each row of the sketch
MOST_CELLS = 1 << 26           # the sketch takes 8 MB a row at most; beyond that it proves fewer singletons
BITMAP_BYTES = 4096            # of each bitmap that Spark makes
BLOCK_TURNS = 4096             # turns of one conversation that a task digests together
NO_ENDS = hashlib.sha256(b"").hexdigest()
KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of each turn, in the order of ``turn``.

    A null ``turn`` comes first; ties go by role, then text. A null role or text is empty.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "role", "text")


def running_totals(rows: DataFrame, total: Callable[[str], Column], names: list[str]) -> DataFrame:
    """Replace columns by their running totals in each conversation, by ``place``.

    ``total`` is F.sum or F.bit_xor. Blocks of places are totalled on their own first.
    """
    block = F.floor(F.col("place") / BLOCK_TURNS)
    rows = rows.withColumn("block", block)
    sums = rows.groupBy("conv_id", "block").agg(*[total(n).alias(n) for n in names])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (sums.select("conv_id", "block", *[total(n).over(earlier).alias(f"before_{n}") for n in names])
              .where(F.col("block") > 0))
    within = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in rows.columns if c not in (*names, "block")]
    own = rows.select(*others, "block", *[total(n).over(within).alias(n) for n in names])

    plus = Column.bitwiseXOR if total is F.bit_xor else Column.__add__
    return own.join(before, ["conv_id", "block"], "left").select(
        *others, *[plus(F.coalesce(f"before_{n}", F.lit(0).cast("long")), F.col(n)).alias(n) for n in names])


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, place, last (no turn follows), chars, and the keys of each prefix and of its parent."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one, other = F.xxhash64(role, text), F.xxhash64(text, F.lit("/"), role)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("place").cast("long").alias("place"),
        F.char_length(text).cast("long").alias("chars"),
        F.xxhash64("place", one, other).alias("turn_a"), F.xxhash64(other, one, "place").alias("turn_b"))
    rows = rows.withColumns({"key_a": F.col("turn_a"), "key_b": F.col("turn_b")})
    rows = running_totals(rows, F.bit_xor, KEY)
    ends = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.max("place").alias("n_turns"))
    return rows.join(ends, "conv_id").select(
        "conv_id", "place", "chars", *KEY, F.col("key_a").bitwiseXOR(F.col("turn_a")).alias("parent_a"),
        F.col("key_b").bitwiseXOR(F.col("turn_b")).alias("parent_b"), (F.col("place") == F.col("n_turns")).alias("last"))


def _cells(width: int, a: str, b: str) -> Column:
    """The cells of a prefix, one in each row of the sketch."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(k), a, b), F.lit(width)) + k * width for k in range(SKETCH_ROWS)])


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``single`` and ``parent_single``: whether the sketch proves a singleton."""
    width = 8 * BITMAP_BYTES
    while width < min(CELLS_PER_TURN * prefixes.count(), MOST_CELLS):
        width *= 2
    crowded = (prefixes.select(F.explode(_cells(width, *KEY)).alias("cell")).groupBy("cell").count()
               .where(F.col("count") > 1))
    number = F.col("cell") + 1  # bitmaps number their bits from 1
    maps = (crowded.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))
    bits = np.zeros(SKETCH_ROWS * width // 8, np.uint8)
    for row in maps.toLocalIterator():  # bounded by the sketch's size
        start = (row["bucket"] - 1) * BITMAP_BYTES
        bits[start: start + BITMAP_BYTES] = np.frombuffer(row["bits"], np.uint8)
    names, shared = prefixes.columns, prefixes.sparkSession.sparkContext.broadcast(bits)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            proofs = []
            for name in ("cells", "parent_cells"):
                cells = batch.column(name).flatten().to_numpy().reshape(-1, SKETCH_ROWS)
                crowded = bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1
                proofs.append(pa.array(~crowded.astype(bool).all(axis=1)))
            kept = batch.select(names)
            yield pa.RecordBatch.from_arrays([*kept.columns, *proofs], names=[*kept.schema.names, "single", "parent_single"])

    rows = prefixes.withColumns({"cells": _cells(width, *KEY), "parent_cells": _cells(width, *PARENT)})
    schema = prefixes.withColumns({"single": F.lit(True), "parent_single": F.lit(True)}).schema
    # The root isn't in the sketch; it always counts as shared.
    return rows.mapInArrow(screen, schema).withColumn("parent_single", F.col("parent_single") & (F.col("place") > 1))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversation ids of each node; rows come sorted by node, then id."""
    node, digest, done = None, None, []
    schema = pa.schema([("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == (a, b):
                digest.update(b",%d" % conv_id)
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d, strict=True)) for d in done], schema)
        done = []
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest()), strict=True))], schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (conv_id, place from 1 without gaps, role, text).

    ``conversations`` (conv_id) may name conversations without any turn; they belong to the
    root. A null role or text is empty. Rows without conv_id are left out, other columns
    are ignored. No conversations give no nodes.

    Of each node: conv_id (its smallest member), depth, parent_conv_id (the parent's conv_id,
    null for the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (characters that the subtree holds more than once without the
    tree) and ends_sha256 (digest of the members that end there, by ascending conv_id).
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    rows = stored(_screened(prefixes), "screened-prefixes")
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(
        conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    with_turns = rows.select("conv_id").distinct().withColumn("talks", F.lit(True))
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    roots = (ids.distinct().join(with_turns, "conv_id", "left").select(
        "conv_id", zero.alias("place"), zero.alias("chars"), zero.alias("key_a"), zero.alias("key_b"),
        none.alias("parent_a"), none.alias("parent_b"), F.col("talks").isNull().alias("last")))

    # Tails of one conversation: their nodes are complete but for the first one's parent.
    single = rows.where("single")
    tails = single.select(
        "conv_id", F.col("place").alias("depth"), F.when(F.col("parent_single"), F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NO_ENDS).alias("ends_sha256"),
        *[F.when(~F.col("parent_single"), F.col(p)).alias(p) for p in PARENT])

    # Prefixes that may be shared, grouped exactly.
    shared = rows.where(~F.col("single")).select(*roots.columns).union(roots)
    nodes = stored(shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.any_value("place").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.any_value("chars").alias("chars"), *[F.any_value(p).alias(p) for p in PARENT]), "shared-nodes")
    children = (nodes.select(*PARENT).union(tails.select(*PARENT)).where(F.col("parent_a").isNotNull())
                .groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = stored(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", zero)), "counted-nodes")

    # A node counts at its smallest member, and so for all of that conversation's prefixes above it.
    leaves = (nodes.where(F.col("n_children") == 0).select("conv_id")
              .union(single.where("last").select("conv_id")).withColumn("leaf", F.lit(1).cast("long")))
    savings = (nodes.where(F.col("n_convs") > 1)
               .select("conv_id", F.col("depth").alias("place"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    own = (shared.select("conv_id", "place", *KEY).join(savings, ["conv_id", "place"], "left")
           .select("conv_id", "place", *KEY, F.coalesce("saved", zero).alias("saved"), F.coalesce("saved", zero).alias("upto")))
    totals = own.groupBy("conv_id").agg(F.sum("saved").alias("all"))
    below = (running_totals(own, F.sum, ["upto"]).join(totals, "conv_id").join(leaves, "conv_id", "left")
             .groupBy(*KEY).agg(F.sum(F.col("all") - F.col("upto") + F.col("saved")).alias("saved_tokens"),
                                F.sum(F.coalesce("leaf", zero)).alias("n_leaves")))
    # Many conversations may end at one node. Their ids pass its digest in order and are never held together.
    ends = (shared.where("last").select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
            .mapInArrow(_end_digests, "key_a long, key_b long, ends_sha256 string"))
    inner = (nodes.join(below, KEY).join(ends, KEY, "left")
             .select("conv_id", "depth", none.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                     F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"), *PARENT))
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                           F.col("conv_id").alias("shared_parent"))
    below_shared = inner.union(tails.where(F.col("parent_a").isNotNull())).join(parents, PARENT, "left")
    # A parent that isn't among the shared ones is a singleton, so it belongs to the same conversation.
    own_parent = F.when(F.col("depth") > 0, F.col("conv_id"))
    found = below_shared.withColumn("parent_conv_id", F.coalesce("shared_parent", own_parent)).select(*NODE)
    return found.union(tails.where(F.col("parent_a").isNull()).select(*NODE))
