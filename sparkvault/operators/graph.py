"""Graph algorithms over edge DataFrames, as iterated joins and aggregations.

Every iteration is a handful of shuffles over the edges; nothing is collected
per vertex or per group. Its result is written to the shared folder and read back, so
a lost executor recomputes one iteration, not the whole loop. Only scalar convergence
figures reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sparkvault.session import new_run_dir


def _stored(df: DataFrame, label: str, *figures: Column) -> tuple[DataFrame, tuple]:
    """Write ``df`` to the shared folder; give it back with its row count and other ``figures`` of its rows."""
    seen = Observation()
    path = new_run_dir(df.sparkSession, label)
    named = [figure.alias(f"figure_{k}") for k, figure in enumerate((F.count(F.lit(1)), *figures))]
    df.observe(seen, *named).write.parquet(path)
    found = seen.get
    return df.sparkSession.read.schema(df.schema).parquet(path), tuple(found[f"figure_{k}"] for k in range(len(named)))


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write edges (u, v) to the shared folder; give them back with the number and a checksum of all but self loops."""
    joins = F.col("u") != F.col("v")
    edges, (_, *found) = _stored(edges, "edges", F.count_if(joins),
                                 F.sum(F.when(joins, F.xxhash64("u", "v").cast("decimal(38, 0)"))))
    return edges, tuple(found)


# ------------------------------------------------------ connected components
def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which converge in O(log^2 n) rounds whatever the diameter, until a round
    changes nothing. Returns vertex, component (both BIGINT).
    """
    e = (edges.select(F.col(src).cast("long").alias("u"), F.col(dst).cast("long").alias("v"))
         .where(F.col("u").isNotNull() & F.col("v").isNotNull()))
    # Undirected, smaller id first; self loops only say that a vertex exists.
    start, checksum = _written(e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    cur = start.where(F.col("u") != F.col("v"))
    while True:
        nxt, found = _written(_small_star(_large_star(cur)))
        cur = nxt
        if found == checksum:
            break
        checksum = found
    vertices = start.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    labels = cur.groupBy(F.col("v").alias("vertex")).agg(F.min("u").alias("component"))
    return (vertices.join(labels, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def _both_directions(e: DataFrame) -> DataFrame:
    return e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest of u and its neighbours.

    Edges have u < v before and after each step, so its join reads every edge once.
    """
    m = _both_directions(e).groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return e.join(m, "u").select(F.col("m").alias("u"), "v")


def _small_star(e: DataFrame) -> DataFrame:
    """Connect v and its smaller neighbours to the smallest of them."""
    m = e.groupBy("v").agg(F.min("u").alias("m"))
    # The smallest neighbour needs no edge to itself; its row gives the one to v.
    larger = F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u"))
    return e.join(m, "v").select(F.col("m").alias("u"), larger.alias("v")).distinct()


# ------------------------------------------------------------------ pagerank
def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-12, max_iter: int = 300) -> DataFrame:
    """PageRank with uniform teleport; dangling rank is spread over all vertices.

    Edges are made distinct and self loops dropped. Iterates until the L1 change
    falls below ``tol``. Returns vertex, rank (summing to 1).

    The edges are kept partitioned by their source, so an iteration moves the ranks
    to them and their contributions to the vertices, never the edges themselves.
    """
    e = (edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
         .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .distinct())
    e, _ = _stored(e, "links")
    ends = e.select(F.col("src").alias("vertex"), F.lit(1).alias("out")).union(e.select("dst", F.lit(0)))
    ranks, (n, dangling) = _stored(ends.groupBy("vertex").agg(F.sum("out").alias("deg")), "vertices",
                                   F.count_if(F.col("deg") == 0))
    if n == 0:
        return ranks.select("vertex", F.lit(0.0).alias("rank"))
    ranks, dangling = ranks.withColumn("rank", F.lit(1.0 / n)), dangling / n
    links = e.repartition(int(e.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src").persist()
    for _ in range(max_iter):
        contrib = (links.join(ranks, F.col("src") == F.col("vertex"))
                   .groupBy("dst").agg(F.sum(F.col("rank") / F.col("deg")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib, F.col("vertex") == F.col("dst"), "left")
               .select("vertex", "deg", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new, (_, delta, dangling) = _stored(new, "ranks", F.sum(F.abs(F.col("rank") - F.col("old"))),
                                            F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(0.0)))
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} iterations")
    links.unpersist()
    return ranks.select("vertex", "rank")


# ------------------------------------------------------------- chain roots
def chain_roots(parents: DataFrame, group: str = "group_id", node: str = "user_id",
                parent: str = "parent_id", max_rounds: int = 64) -> DataFrame:
    """Follow parent pointers within each group to the chain's root.

    ``parents`` has one row per (group, node) with a non-NULL parent. Pointer
    doubling: every round replaces each unfinished pointer by its target's pointer and
    adds the depths, so chains of length L resolve in about log2(L) rounds. Chains of
    one step are finished from the start; of these, only those that others lead to take
    part. While any chain without a cycle is unfinished, each round finishes some, so
    after a round that finishes none, the rest are on or behind a cycle. They get a NULL
    root and depth. Returns group, node, root_user_id, depth.
    """
    p, _ = _stored(parents.select(F.col(group).alias("g"), F.col(node).alias("u"), F.col(parent).alias("a")), "parents")
    has_parent = p.select("g", F.col("u").alias("a"), F.lit(False).alias("ends"))
    first, (_, moving) = _stored(
        p.join(has_parent, ["g", "a"], "left")
        .select("g", "u", "a", F.lit(1).cast("long").alias("d"), F.coalesce("ends", F.lit(True)).alias("done")),
        "chains", F.count_if(~F.col("done")))
    short, longer = first.where("done"), first.where(~F.col("done"))
    passed = longer.select("g", F.col("a").alias("u")).distinct()
    cur = longer.union(short.join(passed, ["g", "u"], "left_semi").select(*longer.columns))
    for _ in range(max_rounds):
        if not moving:
            break
        before = moving
        step = cur.select("g", F.col("u").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"), F.col("done").alias("done2"))
        moved = (cur.where(~F.col("done")).join(step, ["g", "a"])
                 .select("g", "u", F.col("a2").alias("a"), (F.col("d") + F.col("d2")).alias("d"), F.col("done2").alias("done")))
        cur, (_, moving) = _stored(cur.where("done").union(moved), "chains", F.count_if(~F.col("done")))
        if moving == before:
            break
    else:
        raise RuntimeError(f"chains are unfinished after {max_rounds} rounds")
    found = short.union(cur.where(~F.col("done") | (F.col("d") > 1)))
    return found.select(F.col("g").alias(group), F.col("u").alias(node), F.when(F.col("done"), F.col("a")).alias("root_user_id"),
                        F.when(F.col("done"), F.col("d")).alias("depth"))
