"""Mixing sources to target weights with Pfair block scheduling.

A source's documents, in a fixed random order, are cut into blocks of about equal
size. With its share w of the total weight, a source's k-th block may not start before
slot floor((k - 1) / w) and must be done by slot ceil(k / w). Serving the earliest
deadline among the released blocks meets them all, so at any point every source is
within one block of its target.

Whole weights make the schedule repeat after as many slots as they sum to. One period
is worked out per set of sources still left; blocks then find their slots with a join,
however many there are. When a source runs out, the others go on in proportion, so each
document appears exactly once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus, stored

BLOCK_CHARACTERS = 200_000
BUCKET_CHARACTERS = 20_000_000  # documents of a source that are numbered together, about
PERIOD_SLOTS = 1_000
FLATTENING = 0.5


def pfair_period(weights: dict[str, int]) -> list[str]:
    """The source served in each slot of one period of sum(weights) slots."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), source, 1) for source, w in sorted(weights.items())]  # release, deadline
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, k))
        _, source, k = heapq.heappop(ready)
        slots.append(source)
        if k < weights[source]:
            heapq.heappush(waiting, (k * total // weights[source], -(-(k + 1) * total // weights[source]), source, k + 1))
    return slots


@dataclass(frozen=True)
class Phase:
    """A stretch of the schedule in which the same sources take part."""

    first_slot: int
    slots: list[str]            # one period
    taken: dict[str, int]       # blocks each source had before it
    ends: dict[str, int]        # blocks each source has after it


def plan_phases(blocks: dict[str, int], weights: dict[str, int]) -> list[Phase]:
    """The phases that serve every source's blocks; one or more sources end with each."""
    taken = dict.fromkeys(blocks, 0)
    phases, slot = [], 0
    while left := {s: weights[s] for s in blocks if taken[s] < blocks[s]}:
        slots = pfair_period(left)
        periods = min((blocks[s] - taken[s]) // w for s, w in left.items())
        ends = {s: taken[s] + periods * w for s, w in left.items()}
        length = periods * len(slots)
        for source in slots:  # part of a period, up to the first source without a block
            if ends[source] == blocks[source]:
                break
            ends[source] += 1
            length += 1
        phases.append(Phase(slot, slots, {s: taken[s] for s in left}, ends))
        taken.update(ends)
        slot += length
    return phases


def default_weights(sizes: dict[str, int], slots: int = PERIOD_SLOTS, flattening: float = FLATTENING) -> dict[str, int]:
    """Whole weights that even out the sources' sizes: in proportion to size ** flattening."""
    scaled = {s: max(n, 1) ** flattening for s, n in sizes.items()}
    total = sum(scaled.values())
    return {s: max(1, round(slots * v / total)) for s, v in scaled.items()}


def mix_sources(docs: DataFrame, weights: dict[str, int] | None = None, source: str = "source",
                block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """All columns of ``docs`` with mix_block (in its source), mix_slot and mix_place.

    Ordering by mix_slot and then mix_place reads the mixture. ``weights`` are positive
    whole numbers per source; without them, sources are evened out by the square root of
    their size. A null source is the source "". A document belongs to the block in which
    it begins; a long one may fill several. Every row appears once, equal rows too. The
    number of sources must suit one machine; nothing else is gathered.
    """
    docs = docs.drop("mix_block", "mix_slot", "mix_place")
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    sizes = {r["_source"]: r["n"] for r in rows.groupBy("_source").agg(F.sum(size).alias("n")).collect()}
    if not sizes:
        return docs.withColumns({c: F.lit(None).cast("long") for c in ("mix_block", "mix_slot", "mix_place")})
    weights = weights or default_weights(sizes)
    if missing := [s for s in sizes if weights.get(s, 0) < 1]:
        raise ValueError(f"no positive weight for sources {missing[:5]}")

    # Running totals in two steps, so that a large source is numbered by many tasks.
    spark = docs.sparkSession
    buckets = spark.createDataFrame([(s, max(1, -(-n // BUCKET_CHARACTERS))) for s, n in sizes.items()],
                                    "_source string, _buckets long")
    rows = rows.join(F.broadcast(buckets), "_source").withColumns({
        "_order": F.xxhash64("doc_id", "text"), "_size": size})
    rows = rows.withColumn("_bucket", F.pmod("_order", "_buckets"))
    totals = rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_n"))
    before = totals.select("_source", "_bucket", (F.sum("_n").over(
        Window.partitionBy("_source").orderBy("_bucket")) - F.col("_n")).alias("_before"))
    order = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (rows.join(before, ["_source", "_bucket"])
            .withColumn("mix_place", F.col("_before") + F.sum("_size").over(order) - F.col("_size"))
            .withColumn("mix_block", F.floor(F.col("mix_place") / block_characters)))

    phases = plan_phases({s: -(-n // block_characters) for s, n in sizes.items()}, weights)
    turns, spans = [], []
    for number, phase in enumerate(phases):
        turn = dict.fromkeys(phase.taken, 0)
        for at, name in enumerate(phase.slots):
            turns.append((name, number, turn[name], at))
            turn[name] += 1
        spans += [(name, number, phase.first_slot, len(phase.slots), turn[name], phase.taken[name], phase.ends[name])
                  for name in phase.taken]
    turns = spark.createDataFrame(turns, "_source string, _phase int, _turn long, _at long")
    spans = spark.createDataFrame(spans, "_source string, _phase int, _first long, _period long, _weight long, "
                                         "_from long, _to long")
    blocks = (rows.select("_source", "mix_block").distinct().join(spans, "_source")
              .where((F.col("mix_block") >= F.col("_from")) & (F.col("mix_block") < F.col("_to")))
              .withColumn("_k", F.col("mix_block") - F.col("_from"))
              .withColumn("_turn", F.col("_k") % F.col("_weight"))
              .join(turns, ["_source", "_phase", "_turn"])
              .select("_source", "mix_block", (F.col("_first") + F.floor(F.col("_k") / F.col("_weight"))
                                               * F.col("_period") + F.col("_at")).alias("mix_slot")))
    return rows.join(blocks, ["_source", "mix_block"]).select(*docs.columns, "mix_block", "mix_slot", "mix_place")


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document stands in the mixture of all sources."""
    docs = read_corpus(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_block", "mix_slot", "mix_place")
