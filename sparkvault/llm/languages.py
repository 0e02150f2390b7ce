"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. The probability of a
byte is its share in the longest context that was seen, and an escape to the next
shorter context for bytes not seen there, less the bytes already ruled out. A text's
score in a language is its exact code length under the statistics, which stay frozen
after training. The trees are compiled to one table of code lengths per context and
byte, so whole texts are scored by table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.words import slices, text_bytes

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400      # distinct labelled texts per language that the trees are grown from, about
SAMPLE_CHARACTERS = 8_000_000  # of those texts together
LEAST_VISITS = 40           # a three-byte context with fewer visits is not kept
BETWEEN = 10                # the byte assumed before a text begins
PIECE_BYTES = 1 << 18       # scored at once, so that a very long text takes no more memory than others

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = (_LOWER >= 97) & (_LOWER <= 122)  # of A-Z, in either case


@dataclass
class ContextTrees:
    languages: list[str]
    pair_node: np.ndarray   # node of the two bytes before (65,536 entries)
    child: np.ndarray       # node x third byte before -> node
    bits: np.ndarray        # (node x byte) x language: code length in bits


def _contexts(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, the two bytes before each (as one number) and the third before."""
    data = _LOWER[raw]
    before = []
    for k in (1, 2, 3):
        b = np.full(len(data), BETWEEN, np.uint8)
        b[k:] = data[:-k] if k < len(data) else data[:0]
        for j in range(k):  # bytes of the text before are no context
            places = at[:-1][np.diff(at) > j] + j
            b[places] = BETWEEN
        before.append(b)
    return data, before[1].astype(np.int64) << 8 | before[0], before[2]


def _shares(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """PPM probabilities per row of counts, given those of each row's shorter context."""
    seen = counts > 0
    total, kinds = counts.sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
    left = np.where(seen, 0.0, shorter)
    rest = left.sum(axis=1, keepdims=True)
    escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0.0)
    out = np.where(seen, counts / np.maximum(total, 1) * (1 - escape), left / np.where(rest > 0, rest, 1) * escape)
    return np.where(total > 0, out, shorter)


def grow_trees(texts: dict[str, list[str]]) -> ContextTrees:
    """Frozen context trees from some texts of each language."""
    languages = sorted(texts)
    parsed = {lang: _contexts(*text_bytes(pa.array(texts[lang], pa.string()))) for lang in languages}
    pairs = np.unique(np.concatenate([p for _, p, _ in parsed.values()]))
    pair_node = np.zeros(65_536, np.int32)  # node 0 knows no context
    pair_node[pairs] = np.arange(1, len(pairs) + 1)
    triples, visits = np.unique(np.concatenate(
        [pair_node[p].astype(np.int64) << 8 | third for _, p, third in parsed.values()]), return_counts=True)
    triples = triples[visits >= LEAST_VISITS]
    n_pairs = len(pairs) + 1
    n = n_pairs + len(triples)
    child = np.repeat(np.arange(n_pairs, dtype=np.int32)[:, None], 256, axis=1).ravel()
    child[triples] = np.arange(n_pairs, n)
    bits = np.zeros((n * 256, len(languages)), np.float32)
    for k, lang in enumerate(languages):
        data, pair, third = parsed[lang]

        def counted(node: np.ndarray, rows: int, data: np.ndarray = data) -> np.ndarray:
            return np.bincount(node.astype(np.int64) << 8 | data, minlength=rows * 256).reshape(rows, 256)

        order0 = _shares(counted(np.zeros(len(data)), 1), np.full((1, 256), 1 / 256))
        order1 = _shares(counted(pair & 255, 256), order0)
        of_pair = np.concatenate([order0, order1[pairs & 255]])
        order2 = _shares(counted(pair_node[pair], n_pairs), of_pair)
        deep = child[pair_node[pair].astype(np.int64) << 8 | third]
        order3 = _shares(counted(deep, n)[n_pairs:], order2[triples >> 8])
        bits[:, k] = -np.log2(np.concatenate([order2, order3])).ravel()
    return ContextTrees(languages, pair_node, child, bits)


def code_lengths(trees: ContextTrees, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits that each text takes in each language (texts x languages)."""
    out = np.zeros((len(at) - 1, len(trees.languages)))
    for low in range(0, len(raw), PIECE_BYTES):
        high, begin = min(low + PIECE_BYTES, len(raw)), max(low - 3, 0)  # three bytes before are context
        data, pair, third = _contexts(raw[begin:high], np.clip(at, begin, high) - begin)
        node = trees.child[trees.pair_node[pair].astype(np.int64) << 8 | third]
        bits = trees.bits.take((node.astype(np.int64) << 8 | data)[low - begin:], axis=0)
        own = np.clip(at, low, high) - low
        some = np.flatnonzero(np.diff(own))
        out[some] += np.add.reduceat(bits, own[some], axis=0, dtype=np.float64)
    return out


def _within_budget(texts: list[tuple[int, int]]) -> list[int]:
    """Hashes of the texts (hash, length) that fit the budget together, or of the shortest one."""
    taken, left = [], SAMPLE_CHARACTERS
    for text_hash, length in sorted(texts):
        if length <= left:
            taken.append(text_hash)
            left -= length
    return taken or [min(texts, key=lambda x: x[::-1])[0]]


def train_languages(labelled: DataFrame) -> ContextTrees | None:
    """Grow trees from rows with ``text`` and ``lang``; None without any.

    Every language is learned, from a bounded sample of its distinct texts: from all of
    them if they are few. Memory grows with the number of languages.
    """
    usable = (labelled.where(F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED) & (F.length("text") > 0))
              .select("lang", "text", F.xxhash64("text").alias("text_hash")))
    distinct = stored(usable.groupBy("lang", "text_hash").agg(F.max(F.length("text")).alias("length")), "labelled-texts")
    sizes = distinct.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod("text_hash", F.lit(1 << 30)) / (1 << 30)
    found: dict[str, list[tuple[int, int]]] = {}
    for row in distinct.join(F.broadcast(sizes), "lang").where(place < SAMPLE_DOCUMENTS / F.col("n")).collect():
        found.setdefault(row["lang"], []).append((row["text_hash"], row["length"]))
    if not found:
        return None
    chosen = [(lang, text_hash) for lang, some in found.items() for text_hash in _within_budget(some)]
    chosen = labelled.sparkSession.createDataFrame(chosen, "lang string, text_hash long")
    texts: dict[str, list[str]] = {lang: [] for lang in found}
    for row in usable.join(F.broadcast(chosen), ["lang", "text_hash"]).select("lang", "text").distinct().toLocalIterator():
        texts[row["lang"]].append(row["text"])
    return grow_trees({lang: sorted(some) for lang, some in texts.items()})


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """All columns of ``docs`` with lang_pred and score (0 to 1) of the whole text.

    The score is the best language's share of the texts' likelihoods. A text that is
    null or has no letter is ``und`` with score 0. Columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                names, scores = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                raw, at = text_bytes(column)
                if trees:
                    bits = code_lengths(trees, raw, at)
                    best = bits.argmin(axis=1)
                    gain = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
                    share = 1 / np.exp2(-gain).sum(axis=1)
                    has_letter, full = np.zeros(part.num_rows, bool), np.flatnonzero(np.diff(at))
                    if len(full):
                        has_letter[full] = np.logical_or.reduceat(_IS_LETTER[raw], at[full])
                    for i, found in enumerate(has_letter.tolist()):
                        if found or any(map(str.isalpha, column[i].as_py() or "")):
                            names[i], scores[i] = trees.languages[best[i]], share[i]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, tables_dir, "documents")
    trees = train_languages(docs.where(~held_out("doc_id", 4, 2)).select("text", "lang"))
    return (predict_languages(docs.select("doc_id", "text"), trees)
            .select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score"))
