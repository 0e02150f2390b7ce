"""A text quality classifier made of few readable rules.

Small boosted trees over text statistics are fitted to a bounded sample of labelled
rows. Every path from a root to a node is a conjunctive rule; a logistic model with a
lasso penalty keeps the few rules that matter. The result compiles to one column
expression, so scoring needs nothing but Spark's own operators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.languages import held_out
from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.text_statistics import text_statistics

MAX_LABELLED = 20_000
TREES, DEPTH, STEP = 40, 3, 0.3
CUTS = 32
PENALTY = 1e-3
LEAST_ROWS = 10

Rule = tuple[tuple[str, float, bool], ...]  # (statistic, threshold, above), all of which hold


def ratios() -> dict[str, Column]:
    """The statistics that rules speak about, from the counts of a text."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {"words": F.col("n_words").cast("double"), "word_length": share("word_chars", "n_words"),
            "longest_word": F.col("longest_word").cast("double"), "symbols": share("n_symbols", "n_chars"),
            "duplicate_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
            "capitals": share("n_upper", "n_chars"), "digits": share("n_digits", "n_chars"),
            "points": share("n_points", "n_words"), "other_marks": share("n_other", "n_chars"),
            "line_length": share("n_words", "n_lines")}


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: dict[Rule, float]

    def expression(self) -> Column:
        """The probability of label 1 as a column over the named ratios."""
        total = F.lit(self.intercept)
        for rule, weight in sorted(self.weights.items()):
            holds = F.lit(True)
            for name, threshold, above in rule:
                holds = holds & (F.col(name) > threshold if above else F.col(name) <= threshold)
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, cuts: list[np.ndarray], residual: np.ndarray, rows: np.ndarray, path: tuple, depth: int,
          fitted: np.ndarray, paths: list[tuple]) -> None:
    """Split ``rows`` where it lowers the squared error most; note every node's path."""
    if path:
        paths.append(path)
    best = (1e-9, 0, 0.0)
    if depth and len(rows) >= 2 * LEAST_ROWS:
        r = residual[rows]
        for feature, thresholds in enumerate(cuts):
            if not len(thresholds):
                continue
            bin_of = np.searchsorted(thresholds, x[rows, feature])
            n = np.cumsum(np.bincount(bin_of, minlength=len(thresholds) + 1))[:-1]
            s = np.cumsum(np.bincount(bin_of, r, minlength=len(thresholds) + 1))[:-1]
            gain = s**2 / np.maximum(n, 1) + (r.sum() - s)**2 / np.maximum(len(r) - n, 1) - r.sum()**2 / len(r)
            gain[(n < LEAST_ROWS) | (len(r) - n < LEAST_ROWS)] = 0
            if gain.max() > best[0]:
                best = (gain.max(), feature, float(thresholds[gain.argmax()]))
    if best[0] <= 1e-9:
        fitted[rows] = residual[rows].mean()
        return
    _, feature, threshold = best
    above = x[rows, feature] > threshold
    for side in (False, True):
        _grow(x, cuts, residual, rows[above == side], (*path, (feature, threshold, side)), depth - 1, fitted, paths)


def _lasso(rules: np.ndarray, y: np.ndarray, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps."""
    n, k = rules.shape
    size = 4 * n / max(np.linalg.norm(np.c_[np.ones(n), rules], 2) ** 2, 1)
    w = ahead = np.zeros(k + 1)
    for t in range(steps):
        p = 1 / (1 + np.exp(-(ahead[0] + rules @ ahead[1:])))
        new = ahead - size * np.append(np.mean(p - y), rules.T @ (p - y) / n)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size * PENALTY, 0)
        w, ahead = new, new + t / (t + 3) * (new - w)
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str]) -> RuleModel:
    """Fit the ensemble to statistics ``x`` and labels ``y`` (0 or 1)."""
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return RuleModel(float(np.log(share / (1 - share))), {})
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[:-1])) for column in x.T]
    paths: list[tuple] = []
    margin, rng = np.zeros(len(y)), np.random.default_rng(0)
    for _ in range(TREES):
        residual, fitted = y - 1 / (1 + np.exp(-margin)), np.zeros(len(y))
        some = np.sort(rng.permutation(len(y))[: max(len(y) // 2, 2 * LEAST_ROWS)])
        tree: list[tuple] = []
        _grow(x, cuts, residual, some, (), DEPTH, fitted, tree)
        paths += tree
        # All rows move by what their leaf found on the sampled ones.
        for leaf in [p for p in tree if not any(q[: len(p)] == p and len(q) > len(p) for q in tree)]:
            inside = _holds(x, leaf)
            margin[inside] += STEP * 4 * fitted[some][inside[some]].mean() if inside[some].any() else 0
    unique = sorted(set(paths))
    intercept, weights = _lasso(np.stack([_holds(x, p) for p in unique], axis=1).astype(float), y)
    return RuleModel(intercept, {tuple((names[f], t, a) for f, t, a in p): float(w)
                                 for p, w in zip(unique, weights, strict=True) if w})


def _holds(x: np.ndarray, path: tuple) -> np.ndarray:
    out = np.ones(len(x), bool)
    for feature, threshold, above in path:
        out &= (x[:, feature] > threshold) == above
    return out


def train_quality(statistics: DataFrame, labels: DataFrame, label: str = "quality",
                  max_rows: int = MAX_LABELLED) -> RuleModel:
    """Fit rules to at most about ``max_rows`` labelled rows, picked by a hash of doc_id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    columns = ratios()
    rows = (statistics.join(some.select("doc_id", F.col(label).cast("double").alias("_label")), "doc_id")
            .select("doc_id", "_label", *[c.alias(n) for n, c in columns.items()]).orderBy("doc_id", *columns).toPandas())
    return fit_rules(rows[list(columns)].to_numpy(float), rows["_label"].to_numpy(float), list(columns))


def score_quality(statistics: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id with score (0 to 1) and predicted (1 from 0.5 on) for every row of statistics."""
    return (statistics.select("doc_id", *[c.alias(n) for n, c in ratios().items()])
            .select("doc_id", model.expression().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    statistics = stored(text_statistics(read_corpus(spark, tables_dir, "documents")), "text-statistics")
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    return score_quality(statistics, train_quality(statistics, labels)).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")
