"""Ranked lexical search of a fixed set of queries over all documents.

The score is BM25 in whole numbers, so equal inputs always rank alike. Documents are
indexed once, for the terms of the queries only. Each task then searches its own part
of the index, and the best documents of all tasks are merged.

A query is answered by a hybrid of two ways to walk its posting lists:

1. term at a time: the short lists are added up into accumulators, which from then on
   act as one more posting list, in document order and of bounded length;
2. document at a time: the long lists and the accumulators are walked together, a
   window of documents after another. With the k-th best score so far, a document is
   looked up in the long lists only if their highest possible shares could still lift
   it above that score; all others are skipped.

Skipping is exact: it never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sparkvault.llm.tables import read_corpus, stored
from sparkvault.llm.words import find_words, slices

TOP = 20
BLOCK_TERMS = 1 << 20        # query terms that one pass over the documents answers, about
ACCUMULATORS = 1 << 11       # postings that the short lists of a query hold together, at most
WINDOW = 1 << 11             # documents that are walked with one threshold
POSTINGS = 1 << 20           # postings of the documents that a task searches at once, about

# Letters and digits make terms, as does every character beyond ASCII.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every term of every text, with repeats: item_id, term (its hash)."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(part.column("text"), breaks=_BREAKS)
            rows = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            yield pa.record_batch([part.column("item_id").take(pa.array(rows)), pa.array(words.hashes.view(np.int64))],
                                  names=["item_id", "term"])


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term and times: the terms of each query (item_id, text).

    Repeated rows count once; different texts of one item_id are read as one query.
    """
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return (rows.where(F.col("item_id").isNotNull()).mapInArrow(_terms, "item_id long, term long")
            .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")))


def index_documents(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n_terms and the postings (places in ``terms``, times) of each document.

    ``terms`` are sorted term hashes; other terms only count in n_terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), breaks=_BREAKS)
                sizes = np.diff(words.first)
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[place] == words.hashes
                row = np.repeat(np.arange(part.num_rows), sizes)[known]
                posting, times = np.unique(row * len(terms) + place[known], return_counts=True)
                at = pa.array(np.searchsorted(posting, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32))
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(at, pa.array((posting % len(terms)).astype(np.int32))),
                    pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32)))],
                    names=["doc_id", "n_terms", "terms", "times"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(index, "doc_id long, n_terms long, terms array<int>, times array<int>"))


@dataclass
class Queries:
    """The queries that one pass answers, and what scoring needs to know of the corpus."""

    items: np.ndarray    # item ids
    first: np.ndarray    # each item's first entry in term and times, one more than there are items
    term: np.ndarray
    times: np.ndarray
    weight: np.ndarray   # of each term
    n_documents: int     # that have a term
    n_terms: int         # of all documents together


@dataclass
class Part:
    """Documents in ascending doc_id order, and their posting lists with finished shares."""

    doc_id: np.ndarray
    first: np.ndarray    # each term's first posting, one more than there are terms
    doc: np.ndarray
    share: np.ndarray    # what the posting adds to a document's score


def _part(batch: pa.RecordBatch, queries: Queries) -> Part:
    doc_id = batch.column("doc_id").to_numpy()
    order = np.argsort(doc_id, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    lists = batch.column("terms")
    sizes = np.diff(lists.offsets.to_numpy())
    doc = np.repeat(rank, sizes)
    term = lists.flatten().to_numpy().astype(np.int64)
    times = batch.column("times").flatten().to_numpy().astype(np.int64)
    lengths, which = np.unique(batch.column("n_terms").to_numpy(), return_inverse=True)
    # Python's whole numbers, as the product can exceed 64 bits in a large corpus.
    norms = np.array([75 + 25 * int(n) * queries.n_documents // queries.n_terms for n in lengths], np.int64)
    norm = np.repeat(norms[which], sizes)
    share = queries.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * norm))
    by_term = np.lexsort((doc, term))
    return Part(doc_id[order], np.searchsorted(term[by_term], np.arange(len(queries.weight) + 1)),
                doc[by_term], share[by_term])


def _best(doc_id: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((doc_id, -score))[:top]
    return doc_id[best], score[best]


def search_part(part: Part, terms: np.ndarray, times: np.ndarray, found: tuple[np.ndarray, np.ndarray],
                top: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents (doc_id, score) for one query among ``found`` and those of a part."""
    lengths = part.first[terms + 1] - part.first[terms]
    by_length = np.argsort(lengths, kind="stable")
    n_short = int(np.searchsorted(np.cumsum(lengths[by_length]), ACCUMULATORS, side="right"))

    def posting_list(i: int) -> tuple[np.ndarray, np.ndarray]:
        places = slice(part.first[terms[i]], part.first[terms[i] + 1])
        return part.doc[places], part.share[places] * times[i]

    # Term at a time: short lists become accumulators.
    short = [posting_list(i) for i in by_length[:n_short] if lengths[i]]
    docs = np.concatenate([d for d, _ in short]) if short else np.zeros(0, np.int64)
    summed, place = np.unique(docs, return_inverse=True)
    sums = np.zeros(len(summed), np.int64)
    np.add.at(sums, place, np.concatenate([s for _, s in short]) if short else docs)

    # Document at a time: long lists, the one with the lowest highest share first.
    long = sorted((posting_list(i) for i in by_length[n_short:]), key=lambda x: x[1].max())
    most = np.cumsum([0, *(int(s.max()) for _, s in long)])
    for start in range(0, len(part.doc_id), WINDOW):
        end = start + WINDOW
        least = int(found[1][-1]) if len(found[1]) == top else 1
        low, high = np.searchsorted(summed, [start, end])
        candidates = [summed[low:high][sums[low:high] + most[-1] >= least]]
        # Documents in none but the first lists can't reach the threshold by those alone.
        for k, (doc, _) in enumerate(long):
            if most[k + 1] >= least:
                a, b = np.searchsorted(doc, [start, end])
                candidates.append(doc[a:b])
        doc = np.unique(np.concatenate(candidates))
        if not len(doc):
            continue
        score = np.zeros(len(doc), np.int64)
        for docs, shares in [(summed, sums), *long]:
            if len(docs):
                at = np.minimum(np.searchsorted(docs, doc), len(docs) - 1)
                score += np.where(docs[at] == doc, shares[at], 0)
        good = score >= least
        found = _best(np.concatenate([found[0], part.doc_id[doc[good]]]), np.concatenate([found[1], score[good]]), top)
    return found


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch of the index into runs of documents with about POSTINGS postings."""
    ends = batch.column("terms").offsets.to_numpy()
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + POSTINGS, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def _search_index(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each task for each query: item_id, doc_id, score."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries.items)
        for batch in batches:
            for run in _runs(batch):
                part = _part(run, queries)
                for i in range(len(found)):
                    own = slice(queries.first[i], queries.first[i + 1])
                    found[i] = search_part(part, queries.term[own], queries.times[own], found[i], top)
        items = np.repeat(queries.items, [len(d) for d, _ in found])
        doc_id, score = (np.concatenate([none, *(f[k] for f in found)]) for k in (0, 1))
        yield pa.record_batch([pa.array(items), pa.array(doc_id), pa.array(score)], names=["item_id", "doc_id", "score"])

    rows = index.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return rows.mapInArrow(search, "item_id long, doc_id long, score long")


def _answer(docs: DataFrame, rows: list[Row], top: int) -> DataFrame:
    """One pass over the documents for some queries' terms (item_id, term, times)."""
    columns = [np.array([r[c] for r in rows], np.int64) for c in ("item_id", "term", "times")]
    item_id, term, times = (c[np.lexsort(columns[:2][::-1])] for c in columns)
    terms, term = np.unique(term.view(np.uint64), return_inverse=True)
    items, first = np.unique(item_id, return_index=True)
    index = stored(index_documents(docs, terms), "search-index")
    total = index.where(F.col("n_terms") > 0).agg(F.count(F.lit(1)).alias("n"), F.sum("n_terms").alias("terms")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row a query term
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    return _search_index(index, Queries(items, np.append(first, len(item_id)), term, times, weight, total["n"],
                                        total["terms"] or 0), top)


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 rank; equal scores rank by ascending doc_id. Documents without a
    doc_id count in the statistics but are never found. A query without terms finds
    nothing. Rows that share a doc_id rank on their own. Other columns are ignored.

    Queries are answered in blocks of a bounded number of terms, each in one pass over
    all documents.
    """
    spark = docs.sparkSession
    terms = stored(query_terms(queries), "query-terms")
    n_blocks = math.ceil(terms.count() / BLOCK_TERMS)
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(n_blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        if rows:
            best = best.union(_answer(docs, rows, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
