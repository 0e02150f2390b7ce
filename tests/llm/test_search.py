"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sparkvault.llm import lexical_search
from sparkvault.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    texts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    sizes = [c.total() for _, c in texts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), n in zip(texts, sizes, strict=True):
            if not n:
                continue
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, k + 1, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("accumulators, window", [(8, 16), (1 << 11, 1 << 11)])
def test_search_equals_scoring_every_document(spark, monkeypatch, accumulators, window):
    monkeypatch.setattr(lexical_search, "ACCUMULATORS", accumulators)
    monkeypatch.setattr(lexical_search, "WINDOW", window)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "3x", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 7 % 301, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "-- ?"), (1003, docs[0][1]), (1004, docs[0][1]), (1005, "the " * 20_000)]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)]
    items += [(100, None), (101, "nowhere"), (102, "W3,w3;W3 w4"), (103, "")]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 7)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b"), (None, None, "a")], none.schema)
    assert search_documents(none, some).collect() == []
    assert search_documents(some, none).collect() == []
    assert [r.doc_id for r in search_documents(some, some).collect()] == [1]


def test_queries_are_answered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 2)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c d e")], "doc_id long, text string")
    items = [(k, t) for k, t in enumerate("abcde")]
    found = search_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.item_id, r.doc_id) for r in found.collect()) == [(0, 1), (1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (4, 3)]
