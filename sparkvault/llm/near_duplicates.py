"""Near-duplicate documents: MinHash with tensored table keys, links confirmed exactly.

A document is the set of its distinct five-word shingles. Two documents are linked
when the sets' Jaccard similarity is at least 0.75, and a class is what links join.

Ordinary banding needs (tables x values per key) minhashes. Here two small
collections of half keys are computed and every pair of one half key from each forms
a table key, so t * t tables cost 2 * t half keys: about the square root of the
hashing. With t = 9 half keys of two minhashes a pair at similarity 0.75 shares a
table with probability 0.999, one at 0.8 with 0.9998.

Every pair that shares a table key is settled, though few pairs are ever written out:

1. documents with equal sets are one vertex from the start;
2. each vertex is compared with its bucket's centre, which joins most of a bucket;
3. members of a bucket that are still in different classes are all compared with each
   other, a block of sets against another at a time.

Every link is confirmed on the full sets. Blocks are of bounded size, so no task holds
a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.words import find_words, mix, slices, windows
from sparkvault.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
HALF_KEYS = 9         # per collection; the number of tables is its square
HALF_KEY_HASHES = 2
BLOCK_SHINGLES = 1 << 19  # of the sets in a block, about
SET_WEIGHT = 1 << 11      # shingles that a set counts for besides its own
COLUMNS = 1 << 12         # distinct shingles that a block is compared on at once

_rng = np.random.default_rng(75)
_N_HASHES = 2 * HALF_KEYS * HALF_KEY_HASHES
_MULTIPLY = _rng.integers(1, 2**63, _N_HASHES, dtype=np.uint64) | np.uint64(1)
_FLIP = _rng.integers(1, 2**63, _N_HASHES, dtype=np.uint64)


def _half_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Half keys of each text (texts x 2 * HALF_KEYS) from its shingle hashes."""
    out = np.zeros((len(first), 2 * HALF_KEYS), dtype=np.uint64)
    for k in range(_N_HASHES):
        least = np.minimum.reduceat((shingles ^ _FLIP[k]) * _MULTIPLY[k], first)
        column = k // HALF_KEY_HASHES
        out[:, column] = mix(out[:, column] + least)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, first = windows(find_words(part.column("text")), SHINGLE_WORDS)
            n = part.num_rows
            has = np.flatnonzero(np.diff(first) > 0)
            size, digest = np.zeros(n, np.int64), np.zeros(n, np.uint64)
            keys = np.zeros((n, 2 * HALF_KEYS), np.uint64)
            if len(has):
                keys[has] = _half_keys(shingles, first[has])
            for i in has:
                own = np.unique(shingles[first[i]: first[i + 1]])
                size[i] = len(own)
                digest[i] = mix(np.array([np.sum(mix(own), dtype=np.uint64) + np.uint64(len(own))]))[0]
            at = np.arange(0, (n + 1) * 2 * HALF_KEYS, 2 * HALF_KEYS, dtype=np.int32)
            yield pa.record_batch([
                part.column("doc_id"), part.column("text_hash"), pa.array(size),
                pa.array(digest.view(np.int64), mask=size == 0),
                pa.ListArray.from_arrays(pa.array(at), pa.array(keys.view(np.int64).ravel()))],
                names=["doc_id", "text_hash", "n_shingles", "set_hash", "half_keys"])


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_hash (null without words) and half keys of each document."""
    return _with_text_hash(docs).mapInArrow(
        _sketch, "doc_id long, text_hash long, n_shingles long, set_hash long, half_keys array<long>")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, first = windows(find_words(part.column("text")), SHINGLE_WORDS)
            own = [np.unique(shingles[first[i]: first[i + 1]]) for i in range(part.num_rows)]
            yield pa.record_batch([part.column("set_hash"), pa.array([s.tobytes() for s in own], pa.binary())],
                                  names=["set_hash", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
            if 100 * min(len(a), len(b)) < MIN_PERCENT * max(len(a), len(b)):
                linked.append(False)
                continue
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= MIN_PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The linked ones among candidate pairs (a, b) of set hashes. Sets too unequal in size can't be linked."""
    sizes = F.octet_length("set_a"), F.octet_length("set_b")
    return (pairs.join(sets.select(F.col("set_hash").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("set_hash").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(F.least(*sizes) * F.lit(100).cast("long") >= F.greatest(*sizes) * F.lit(MIN_PERCENT).cast("long"))
            .select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a long, b long"))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _shared_buckets(vertices: DataFrame) -> DataFrame:
    """Vertices that share a table key: vertex, n_shingles, first half of the key, key, centre.

    The centre is the member that comes first in one fixed order of all vertices, so
    that overlapping buckets mostly agree on it and few distinct pairs arise.
    """
    left = F.slice("half_keys", 1, HALF_KEYS)
    right = F.slice("half_keys", HALF_KEYS + 1, HALF_KEYS)
    keys = F.flatten(F.transform(left, lambda x: F.transform(
        right, lambda y: F.struct(x.alias("half"), F.xxhash64(x, y).alias("key")))))
    rows = (vertices.select(F.col("set_hash").alias("vertex"), "n_shingles", F.explode(keys).alias("at"))
            .select("vertex", "n_shingles", "at.half", "at.key"))
    buckets = (rows.groupBy("key").agg(F.min("vertex").alias("centre"), F.count(F.lit(1)).alias("members"))
               .where(F.col("members") > 1).drop("members"))
    return rows.join(buckets, "key").select("vertex", "n_shingles", "half", "key", "centre")


def _apart(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Vertices that share a bucket with another class: half, vertex, n_shingles, component.

    Centres are left out of their own buckets, as all have been compared with them.
    They are gathered by the first half of the key: a pair that shares several keys then
    meets at most HALF_KEYS times.
    """
    rows = shared.where(F.col("vertex") != F.col("centre")).join(classes, "vertex")
    mixed = (rows.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where(F.col("least") != F.col("most")).select("key"))
    return rows.join(mixed, "key").select("half", "vertex", "n_shingles", "component").distinct()


def _meetings(apart: DataFrame) -> DataFrame:
    """Deal vertices to blocks and blocks to meetings: half, vertex, component, meetings.

    Any two vertices of a half key meet, unless both are in its largest class: that one
    has blocks of its own, which only meet the others.
    """
    weight = F.sum(F.col("n_shingles") + SET_WEIGHT)
    sizes = (apart.groupBy("half", "component").agg(weight.alias("weight")).groupBy("half")
             .agg(F.max_by("component", F.struct("weight", "component")).alias("largest"),
                  F.max("weight").alias("within"), F.sum("weight").alias("all")))
    fits = F.col("all") <= BLOCK_SHINGLES
    sizes = sizes.select("half", "largest", fits.alias("fits"),
                         F.ceil((F.col("all") - F.col("within")) / BLOCK_SHINGLES).alias("others"),
                         F.ceil(F.col("within") / BLOCK_SHINGLES).alias("own"))
    place, in_largest = F.xxhash64("vertex"), F.col("component") == F.col("largest")
    block = F.when(in_largest, F.col("others") + F.pmod(place, "own")).otherwise(F.pmod(place, "others"))
    last = F.when(in_largest, F.col("others")).otherwise(F.col("others") + F.col("own")) - 1
    met = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), last), lambda x: x != F.col("block")),
                      lambda x: F.struct(F.least(x, "block").alias("a"), F.greatest(x, "block").alias("b")))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    return (apart.join(sizes, "half").withColumn("block", block)
            .select("half", "vertex", "component", F.when(F.col("fits"), alone).otherwise(met).alias("meetings")))


def _linked_classes(met: pa.Table) -> pa.Table:
    """The pairs of classes that a link joins, among all pairs of the sets that meet."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in met.column("shingles")]
    component = met.column("component").to_numpy()
    n, size = len(sets), np.array([len(x) for x in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, often = np.repeat(np.arange(n), size), times[place] > 1
    row, place = row[often], (np.cumsum(times > 1) - 1)[place[often]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    shared = np.zeros((n, n), np.int64)
    for start in range(0, int(np.count_nonzero(times > 1)), COLUMNS):
        first, end = np.searchsorted(place, [start, start + COLUMNS])
        has = np.zeros((n, int(place[end - 1]) - start + 1), np.float32)
        has[row[first:end], place[first:end] - start] = 1
        shared += (has @ has.T).astype(np.int64)
    linked = 100 * shared >= MIN_PERCENT * (size[:, None] + size - shared)
    a, b = np.nonzero(linked & (component[:, None] < component))
    pairs = np.unique(np.stack([component[a], component[b]], axis=1), axis=0)
    return pa.table({"a_class": pairs[:, 0], "b_class": pairs[:, 1]})


def _links_between(shared: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes (a_class, b_class) with a link between members that share a bucket."""
    return (_meetings(_apart(shared, classes)).join(sets.withColumnRenamed("set_hash", "vertex"), "vertex")
            .select("half", "component", "shingles", F.explode("meetings").alias("meeting"))
            .groupBy("half", "meeting").applyInArrow(_linked_classes, "a_class long, b_class long"))


def _classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and keeper of each row.

    ``keeper`` is the row (doc_id, text_hash) that stays of a class; null without words.
    """
    sketches = stored(sketch_documents(docs), "sketches")
    vertices = (sketches.where(F.col("set_hash").isNotNull()).groupBy("set_hash")
                .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("row"),
                     F.any_value("n_shingles").alias("n_shingles"),
                     F.any_value("half_keys").alias("half_keys")))
    shared = stored(_shared_buckets(vertices), "shared-buckets")
    members = (shared.select("vertex").distinct()
               .join(vertices, F.col("vertex") == F.col("set_hash")).drop("vertex"))
    members = stored(members, "members")
    # A doc_id can be null or stand for several texts, so the text's hash tells rows apart.
    wanted = members.select("set_hash", F.col("row.doc_id").alias("row_id"), F.col("row.text_hash").alias("row_hash"))
    texts = _with_text_hash(docs)
    sets = stored(
        texts.join(wanted, (F.col("text_hash") == F.col("row_hash")) & F.col("doc_id").eqNullSafe(F.col("row_id")))
        .select("set_hash", "text").mapInArrow(_sets, "set_hash long, shingles binary")
        .dropDuplicates(["set_hash"]), "shingle-sets")

    to_centre = _pairs(shared, "vertex", "centre")
    links = stored(_confirmed(to_centre, sets), "links")
    alone = members.select(F.col("set_hash").alias("a"), F.col("set_hash").alias("b"))
    classes = stored(connected_components(links.union(alone), "a", "b"), "classes")

    between = _links_between(shared, classes, sets)
    merged = connected_components(between, "a_class", "b_class")
    linked = (classes.join(merged.select(F.col("vertex").alias("component"), F.col("component").alias("merged")),
                           "component", "left")
              .select("vertex", F.coalesce("merged", "component").alias("component")))

    firsts = vertices.select(F.col("set_hash").alias("vertex"), "first_id", "row")
    named = linked.join(firsts, "vertex")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("lowest"), F.min("row").alias("keeper"))
    named = named.join(lowest, "component").select("vertex", "lowest", "keeper")
    of_set = (firsts.join(named, "vertex", "left")
              .select(F.col("vertex").alias("set_hash"), F.coalesce("lowest", "first_id").alias("of_set"),
                      F.coalesce("keeper", "row").alias("keeper")))
    return (sketches.join(of_set, "set_hash", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("of_set", "doc_id").alias("component_id"), "keeper"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of each document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id of the class and ``kept`` marks its row.
    A null text, or one without words, has no shingles and is a class of its own.
    Rows that share a doc_id give one result row each. Other columns are ignored.
    """
    return _classes(docs).select("doc_id", "n_shingles", "component_id",
                                 F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest doc_id.

    Rows without words all stay. Rows that share a doc_id but not their text are told
    apart; of rows that share both, one stays.
    """
    classes = stored(_classes(docs).where(F.col("keeper").isNotNull()).select(
        "doc_id", "text_hash", F.struct("doc_id", "text_hash").eqNullSafe(F.col("keeper")).alias("stays")), "duplicate-rows")
    repeated = classes.where("stays").groupBy("doc_id", "text_hash").count().where("count > 1")

    def rows_of(found: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])

    gone = classes.where(~F.col("stays")).select("doc_id", "text_hash").union(repeated.select("doc_id", "text_hash"))
    kept = docs.join(gone, rows_of(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated, rows_of(repeated), "left_semi")
    one = again.groupBy(again["doc_id"], F.xxhash64(again["text"])).agg(F.any_value(F.struct("*")).alias("row"))
    return kept.unionByName(one.select("row.*"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, tables_dir, "documents"))
