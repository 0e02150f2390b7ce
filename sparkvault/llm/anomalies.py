"""Quality rules with an isolation forest over their statistics.

Two fixed rules refuse documents that are very short or mostly repeated. For the rest,
random splits of the statistics isolate unusual documents in few steps: the shorter a
document's average path in the forest, the more anomalous it is. The threshold is the
one that separates documents labelled good from bad ones best while good ones count
many times more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.quality_rules import ratios
from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.text_statistics import text_statistics

# A forest for each: in one forest, splits on repetition would hide unusual characters.
FEATURES = {"anomaly": ["word_length", "symbols", "capitals", "points"],
            "repetition": ["duplicate_lines", "repeated_words"]}
TREES = 200
TREE_ROWS = 256
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
GOOD_OUTWEIGHS = 20   # losing a share of good documents costs as much as missing 20 times that share of bad ones
BINS = 2_000


def _average_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary tree over n rows isolates one of them."""
    n = np.asarray(n, float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


@dataclass
class Forest:
    """Trees side by side (tree x node); a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray     # tree x node x side
    length: np.ndarray    # path length down to the node, with what its rows would still take
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, child, length in zip(self.feature, self.threshold, self.child, self.length, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = child[at, (x[rows, feature[at]] > threshold[at]).astype(np.int64)]
            total += length[at]
        return 2 ** -(total / len(self.feature) / max(float(_average_path(TREE_ROWS)), 1e-9))


def grow_forest(x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Isolation trees, each over its own random rows of ``x``."""
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(rows)))
    size = 2 ** (depth + 1)
    feature, threshold = np.zeros((trees, size), np.int64), np.zeros((trees, size))
    child, length = np.zeros((trees, size, 2), np.int64), np.zeros((trees, size))
    for tree in range(trees):
        todo = [(0, rng.permutation(len(x))[:rows], 0)]
        used = 1
        while todo:
            node, own, level = todo.pop()
            spread = np.flatnonzero(np.ptp(x[own], axis=0) > 0) if len(own) > 1 else []
            child[tree, node] = node
            length[tree, node] = level + _average_path(len(own))
            if level == depth or not len(spread):
                continue
            f = rng.choice(spread)
            cut = rng.uniform(x[own, f].min(), x[own, f].max())
            feature[tree, node], threshold[tree, node] = f, cut
            child[tree, node] = used, used + 1
            above = x[own, f] > cut
            todo += [(used, own[~above], level + 1), (used + 1, own[above], level + 1)]
            used += 2
    return Forest(feature, threshold, child, length, depth)


def score_anomalies(statistics: DataFrame) -> DataFrame:
    """``statistics`` with ``anomaly`` and ``repetition``, from forests over a random sample of all rows."""
    # On a log scale, random splits tell none from few as readily as few from many.
    columns = {n: F.log1p(1000 * c) for n, c in ratios().items() if n in sum(FEATURES.values(), [])}
    wanted = TREES * TREE_ROWS // 4
    share = min(1.0, wanted / max(statistics.count(), 1))
    sample = (statistics.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
              .select(*[c.alias(n) for n, c in columns.items()]).orderBy(*columns).toPandas().to_numpy(float))
    if not len(sample):
        return statistics.withColumns({n: F.lit(0.0) for n in FEATURES})
    names = list(columns)
    own = [[names.index(n) for n in some] for some in FEATURES.values()]
    forests = statistics.sparkSession.sparkContext.broadcast([grow_forest(sample[:, some]) for some in own])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(n).to_numpy() for n in names], axis=1)
            kept = batch.select([n for n in batch.schema.names if n not in names])
            yield pa.RecordBatch.from_arrays([*kept.columns, *[
                pa.array(forest.scores(x[:, some])) for forest, some in zip(forests.value, own, strict=True)]],
                                             names=[*kept.schema.names, *FEATURES])

    return statistics.withColumns(columns).mapInArrow(
        score, statistics.withColumns({n: F.lit(0.0) for n in FEATURES}).schema)


def calibrate_threshold(scored: DataFrame, labels: DataFrame, label: str = "quality", anomaly: str = "anomaly") -> float:
    """The anomaly from which documents are refused, from all labelled rows; above 1 if there are none."""
    bins = (scored.join(labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_good")), "doc_id")
            .groupBy(F.floor(F.col(anomaly) * BINS).alias("bin")).agg(
                F.sum((F.col("_good") == 1).cast("long")).alias("good"), F.sum((F.col("_good") == 0).cast("long")).alias("bad"))
            .orderBy(F.desc("bin")).collect())
    good, bad = (np.cumsum([r[name] for r in bins]) for name in ("good", "bad"))
    if not len(bins) or not good[-1] or not bad[-1]:
        return 1.1
    gain = bad / bad[-1] - GOOD_OUTWEIGHS * good / good[-1]
    return bins[int(gain.argmax())]["bin"] / BINS if gain.max() > 0 else 1.1


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rules' counts for every document with base_failed, anomaly and kept.

    A null text has no words and so fails. Labels of unknown documents are ignored.
    """
    scored = stored(score_anomalies(stored(text_statistics(docs), "text-statistics")), "anomalies")
    usual = [F.col(n) < calibrate_threshold(scored, labels, anomaly=n) for n in FEATURES]
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & usual[0] & usual[1])


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the figures they go by."""
    found = apply_quality_rules(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "anomaly")
