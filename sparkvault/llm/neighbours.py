"""Approximate nearest neighbours by inner product along shifted Hilbert curves.

The curves follow distance, which ranks like inner products only among equally long
vectors. So candidates get one more coordinate that makes them all as long as the longest
one, and queries are scaled to that length, which changes none of their rankings.

Vectors are projected on the directions in which a bounded sample varies most. Several
random rotations and shifts of the projection give several Hilbert orderings. Each is
cut into key ranges; a query is compared with the vectors of its own range and the two
beside it, in every ordering, and the findings are merged and ranked by exact scores.

A range holds a fixed share of the table, because the neighbours of vectors without much
structure are spread out. Ranges are cut into cells of bounded size, for queries and
candidates alike, so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.llm.hilbert import hilbert_keys
from sparkvault.llm.tables import read_corpus, stored

ORDERINGS = 12
RANGES = 20
LEAST_RANGE = 64       # vectors; small tables have fewer ranges
CELL_ROWS = 8_192
SAMPLE_VECTORS = 10_000
PLANE, DIMENSIONS, BITS = 20, 6, 10
CLOSE = 1e-12          # scores this near are ties while cells pick their best


def usable_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """key and vector (double) of the rows that can take part.

    Null and zero vectors, and those with null or non-finite components, don't; nor do
    vectors of another length than most.
    """
    x = F.col("vector")
    whole = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        x.isNotNull() & F.col("id").isNotNull()
        & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(x, lambda v: v != 0))
    length = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (length["n"] if length else 0))


def _as_long(x: np.ndarray, longest: float, asks: bool) -> np.ndarray:
    """Vectors made ``longest``: queries (``asks``) by scaling, candidates by one more coordinate."""
    squares = np.sum(x * x, axis=1)
    if asks:
        return np.c_[x * (longest / np.sqrt(squares))[:, None], np.zeros(len(x))]
    return np.c_[x, np.sqrt(np.maximum(longest**2 - squares, 0))]


def _projections(sample: np.ndarray, seed: int = 11) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """The sample's mean, and per ordering: directions, low corner, width and shift."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    _, _, directions = np.linalg.svd(sample - mean, full_matrices=False)
    plane = directions[:PLANE].T
    out = []
    for _ in range(ORDERINGS):
        turned = plane @ np.linalg.qr(rng.standard_normal((plane.shape[1],) * 2))[0][:, :DIMENSIONS]
        at = (sample - mean) @ turned
        low = at.min(axis=0)
        out.append((turned, low, np.maximum(at.max(axis=0) - low, 1e-12), rng.uniform(0, 0.5, turned.shape[1])))
    return mean, out


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding",
                       key: str = "vec_id") -> DataFrame:
    """query_id, rank (from 1), the key and score of each query's ``k`` nearest others.

    ``is_query`` is a condition on the column "id". Ties go to the smaller key. Queries
    without any candidate have no row; rows that repeat a key count once.
    """
    vectors = stored(usable_vectors(rows, vector, key).dropDuplicates(["id"]), "vectors")
    n = vectors.count()
    result = f"query_id long, {key} long, score double"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    if n < 2:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, " + result.split(", ", 1)[1])
    share = min(1.0, SAMPLE_VECTORS / n)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy("id").toPandas()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    longest = vectors.agg(F.max(length)).first()[0]
    width = vectors.select(F.size("vector")).first()[0]
    mean, projections = _projections(_as_long(np.stack(sample["vector"].to_numpy()) if len(sample) else np.eye(2, width), longest, False))

    def keyed(batches, asks=False):
        for batch in batches:
            x = _as_long(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1), longest, asks) - mean
            keys = np.stack([hilbert_keys(np.clip(((x @ turned - low) / width / 2 + shift) * (2**BITS - 1), 0, 2**BITS - 1), BITS)
                             for turned, low, width, shift in projections], axis=1)
            at = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel()))],
                                  names=[*batch.schema.names, "keys"])

    schema = "id long, vector array<double>, keys array<long>"
    asking = vectors.where(is_query).mapInArrow(partial(keyed, asks=True), schema)
    vectors = stored(vectors.mapInArrow(keyed, schema), "hilbert-keys")
    ranges = int(np.clip(n // LEAST_RANGE, 1, RANGES))
    cuts = vectors.select(*[F.col("keys")[i].cast("double").alias(f"k{i}") for i in range(ORDERINGS)]).approxQuantile(
        [f"k{i}" for i in range(ORDERINGS)], [i / ranges for i in range(1, ranges)], 0.002)

    def ranged(batches):
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy().reshape(batch.num_rows, -1)
            own = np.stack([np.searchsorted(c, keys[:, i], side="right") for i, c in enumerate(cuts)], axis=1)
            at = np.arange(0, own.size + 1, own.shape[1], dtype=np.int32)
            yield pa.record_batch([batch.column("id"), batch.column("vector").cast(pa.list_(pa.float32())),
                                   pa.ListArray.from_arrays(pa.array(at), pa.array(own.ravel().astype(np.int32)))],
                                  names=["id", "vector", "ranges"])

    placed, queries = [rows.mapInArrow(ranged, "id long, vector array<float>, ranges array<int>")
                       .select("id", "vector", F.posexplode("ranges").alias("ordering", "range")) for rows in (vectors, asking)]
    parts = max(1, -(-n // ranges // CELL_ROWS))
    query_parts = max(1, -(-3 * queries.where("ordering = 0").count() // ranges // CELL_ROWS))

    def all_parts(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own_part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    asked = (queries.withColumn("range", F.explode(F.array(*[F.col("range") + d for d in (-1, 0, 1)])))
             .where(F.col("range").between(0, ranges - 1))
             .withColumn("query_part", own_part(query_parts)).withColumn("part", all_parts(parts)))
    held = placed.withColumn("part", own_part(parts)).withColumn("query_part", all_parts(query_parts))
    cell = ["ordering", "range", "part", "query_part"]

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = _best_of_cell(asked, held, k)
        return pa.table(dict(zip(("query_id", key, "score"), found, strict=True)))

    found = asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(best, result)
    return (found.groupBy("query_id", key).agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))


def _best_of_cell(asked: pa.Table, held: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query in one cell: query ids, ids and exact scores."""
    none = np.zeros(0, np.int64)
    if not asked.num_rows or not held.num_rows:
        return none, none, np.zeros(0)

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(table.column("id").to_numpy(), kind="stable")
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        return table.column("id").to_numpy()[order], flat.reshape(table.num_rows, -1)[order].astype(np.float64)

    (query_ids, q), (ids, x) = unpack(asked), unpack(held)
    out = []
    for begin in range(0, len(q), 256):
        own = query_ids[begin: begin + 256]
        scores = q[begin: begin + 256] @ x.T
        scores[own[:, None] == ids] = -np.inf
        kept = min(k, len(ids))
        top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
        least = np.take_along_axis(scores, top, axis=1).min(axis=1)
        for i in np.flatnonzero((scores >= least[:, None] - CLOSE).sum(axis=1) > kept):
            near = np.flatnonzero(scores[i] >= least[i] - CLOSE)  # in order of ids
            top[i] = near[np.argsort(-np.round(scores[i, near], 12), kind="stable")[:kept]]
        valid = np.isfinite(np.take_along_axis(scores, top, axis=1)).ravel()
        # Summed in one fixed way, so that equal vectors have equal scores.
        exact = np.stack([np.sum(x[t] * v, axis=1) for t, v in zip(top, q[begin: begin + 256], strict=True)])
        out.append((np.repeat(own, kept)[valid], ids[top].ravel()[valid], exact.ravel()[valid]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
