"""Packing, token files, near duplicates, mixing, neighbours and likelihood on small rows."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkvault.llm.hilbert import hilbert_keys
from sparkvault.llm.language_model import score_documents
from sparkvault.llm.languages import code_lengths, grow_trees
from sparkvault.llm.mixing import mix_sources, pfair_period, plan_phases
from sparkvault.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from sparkvault.llm.neighbours import nearest_neighbours
from sparkvault.llm.packing import best_fit_decreasing, document_pieces, least_sequences, pack_sequences
from sparkvault.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from sparkvault.llm.tokens import PartEncoder, tokenizer_text
from sparkvault.llm.words import find_words, line_hashes, text_bytes, windows
from sparkvault.session import new_run_dir

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_text("word_bpe_49k.json")


def test_parts_encode_like_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("sparkvault.llm.tokens.CACHED_PARTS", 5)  # so that the cache turns over
    encoder, whole = PartEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in ["", "  a\tb", "It's I'LL 'Ve done...", "İstanbul ΣΣ ΟΔΟΣ", "A\x1cB c\x85d", "<|endoftext|> x", "café CAFÉ, größe!", "a b  c"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for ids in ([], [7], [5] * 300, rng.integers(0, 50_000, 1000), [0, 2**32 - 1] * 200, np.append(rng.integers(0, 9, 999), 2**31)):
        ids = np.array(ids, np.uint32)
        assert (decode_blocks(len(ids), *encode_blocks(ids)) == ids).all()


def test_token_files_round_trip(spark, tokenizer):
    docs = spark.createDataFrame([(9, "last one"), (-3, None), (4, "the cat, the hat"), (5, "")], DOCS)
    path = new_run_dir(spark, "test-token-files")
    write_token_files(docs, path, tokenizer)
    whole, start = Tokenizer.from_str(tokenizer), 0
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        text = {-3: "", 4: "the cat, the hat", 5: "", 9: "last one"}[row.doc_id]
        ids = [*whole.encode(text, add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        sequence, offset, left = best_fit_decreasing(lengths, 100)
        assert least_sequences(lengths, 100) <= len(left)
        assert all(lengths[sequence == s].sum() + left[s] == 100 for s in range(len(left)))
    assert least_sequences(np.array([51, 51, 51]), 100) == 3


def test_packed_sequences_are_full_runs_without_gaps(spark, tokenizer):
    docs = spark.createDataFrame([(1, "word " * 130), (2, None), (3, "a b c"), (3, "a b c"), (4, "")], DOCS)
    rows = pack_sequences(document_pieces(docs, tokenizer, max_tokens=50).withColumn("offset", F.lit("mine")), 50, 4).collect()
    assert sum(r.length for r in rows) == 131 + 1 + 4 + 4 + 1
    for s in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 50
    assert pack_sequences(document_pieces(docs.limit(0), tokenizer)).count() == 0


def test_near_duplicate_classes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(list("abcdefghijklmnop"), 120)) for _ in range(6)]
    texts = [None, "", "x y", "X  y", "x z"]
    for b in base:
        for edits in (0, 0, 1, 2, 3, 8):
            words = b.split()
            for at in rng.choice(120, edits, replace=False):
                words[at] = "new"
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("component_id", F.lit("other"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_classes(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}


def test_every_link_of_a_large_family_at_the_threshold_is_found(spark, monkeypatch):
    rng = np.random.default_rng(11)
    base = rng.choice(list("abcdefghijklmnop"), 150)
    texts = []
    for i in range(400):
        words = base.tolist()
        for at in rng.choice(150, rng.integers(3, 6), replace=False):
            words[at] = f"new{i % 80}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 20 < len(set(label)) < 380
    monkeypatch.setattr("sparkvault.llm.near_duplicates.BLOCK_SHINGLES", 1 << 17)  # several blocks
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == dict(enumerate(label))


def test_near_duplicates_with_shared_and_null_ids(spark):
    rng = np.random.default_rng(8)
    one, two, three = (rng.choice(list("abcdefghijklmnop"), 100).tolist() for _ in range(3))
    rows = [(7, one), (7, two), (8, [*one, "more"]), (9, [*two, "more"]), (None, three), (10, [*three, "more"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], DOCS)
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_classes(docs).collect())
    assert got == [(0, 10), (7, 7), (7, 7), (8, 7), (9, 7), (10, 10)]


def test_schedule_stays_within_one_block_of_the_weights():
    weights = {"a": 50, "b": 7, "c": 30, "d": 1}
    served, total = Counter(), sum(weights.values())
    for slot, source in enumerate(pfair_period(weights), 1):
        served[source] += 1
        assert all(abs(served[s] - w * slot / total) < 1 for s, w in weights.items())
    phases = plan_phases({"a": 3, "b": 40, "c": 0}, {"a": 2, "b": 1, "c": 5})
    assert phases[-1].ends == {"b": 40} and phases[0].ends["a"] == 3


def test_mixing_keeps_every_row_and_gives_blocks_their_own_slots(spark):
    rows = [(i, "x" * (i % 50), None if i % 3 == 0 else "s") for i in range(300)] + [(1, "x", "s")] * 2
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    got = mix_sources(docs, {"": 1, "s": 3}, block_characters=200).collect()
    assert len(got) == len(rows) and all(r.mix_slot is not None for r in got)
    slots = {(r.source, r.mix_block): r.mix_slot for r in got}
    assert len(set(slots.values())) == len(slots)
    assert mix_sources(docs.limit(0)).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    walk = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(300)] + [(i, [5.0] * 8) for i in range(300, 330)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [1.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list[int]] = {}
    for r in nearest_neighbours(docs, F.col("id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = np.array([v for _, v in rows], np.float32).astype(float)
    hits = 0
    for q in range(0, 330, 10):
        scores = np.round(x @ x[q], 12)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(330), -scores))[:5].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 330, 10)) and hits >= 0.95 * 5 * 33
    assert got[310] == [300, 301, 302, 303, 304]


def test_likelihood_counts_match_and_the_model_beats_unigrams(spark):
    rows = [(i, "the cat sat on the mat and ran" if i % 2 else "un Chat noir et un chien blanc") for i in range(120)]
    rows += [(200, None), (201, "unseen words only"), (202, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("learn", F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r for r in score_documents(docs, "learn").collect()}
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert got[i].base_score == pytest.approx(base)
    assert all(got[i].score > got[i].base_score for i in range(0, 120, 5))


def test_likelihood_learns_context_from_long_texts_too(spark):
    rows = [(i, "the cat sat on the mat and ran") for i in range(60)]
    rows += [(100 + i, "za yb xc wd ve uf " * 6000) for i in range(8)] + [(200, "za yb xc wd ve uf " * 20)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("learn", F.col("doc_id") < 200)
    got = {r.doc_id: r for r in score_documents(docs, "learn").collect()}
    assert got[200].score > 0.5 * got[200].base_score, (got[200].score, got[200].base_score)


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    copied = "a text of more than five words that another row repeats"
    rows = [(1, copied), (2, copied + "  "), (2, "this row shares an id with a copy and must stay in"), (3, "twice the very same row of some words"),
            (3, "twice the very same row of some words"), (4, None), (4, None), (None, "a text without an id but with enough words")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, text_hash int")
    got = sorted(((r.doc_id or 0), r.text or "") for r in without_near_duplicates(docs).collect())
    assert got == sorted(((i or 0), t or "") for i, t in [rows[0], rows[2], rows[3], *rows[5:]])


def test_very_long_texts_take_bounded_memory():
    text = " ".join(f"word{i % 999}" for i in range(2_500_000))  # 18 MB
    column = pa.array([text, "short text"])
    trees = grow_trees({"en": ["the cat sat on the mat"] * 40, "de": ["die katze sitzt auf der matte"] * 40})
    raw, at = text_bytes(column)
    tracemalloc.start()
    bits = code_lengths(trees, raw, at)
    hashes, first = windows(find_words(column), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500 << 20 and len(hashes) == first[-1] == 2_499_996 + 1
    assert np.isfinite(bits).all() and len(bits) == 2


def test_texts_read_in_pieces_give_the_same(monkeypatch):
    column = pa.array(["the cat sat on the mat", "", "a", None, "x\ny  the dog", "ab" * 40])
    trees = grow_trees({"en": ["the cat sat on the mat"] * 40, "de": ["die katze sitzt auf der matte"] * 40})
    words = find_words(column)
    whole = code_lengths(trees, *text_bytes(column)), words.hashes, line_hashes(words)[0]
    monkeypatch.setattr("sparkvault.llm.languages.PIECE_BYTES", 5)
    monkeypatch.setattr("sparkvault.llm.words.PIECE_BYTES", 5)
    words = find_words(column)
    assert np.allclose(whole[0], code_lengths(trees, *text_bytes(column)))
    assert (whole[1] == words.hashes).all() and (whole[2] == line_hashes(words)[0]).all()


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_neighbours_are_found_whatever_the_vectors_lengths(spark, spread):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((4000, 24))
    x = (x / np.linalg.norm(x, axis=1)[:, None] * np.exp(spread * rng.standard_normal(4000))[:, None]).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(rows, F.col("id") % 20 == 0, 10).collect()}
    scores = x[::20].astype(float) @ x.T.astype(float)
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = {(20 * i, int(j)) for i, row in enumerate(np.argsort(-scores, axis=1)[:, :10]) for j in row}
    assert len(got) == 2000 and len(got & true) >= 0.9 * len(true)


def test_packed_sequences_follow_an_order(spark):
    rows = [(k, 0, 1 + 37 * k % 100, (k * 7919) % 1000) for k in range(1000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, at long")
    packed = pack_sequences(pieces, 100, group_pieces=100, by=["at"]).orderBy("sequence_id", "offset").collect()
    assert sorted((r.doc_id, r.piece, r.length, r.at) for r in packed) == sorted(rows)
    assert max(abs(place - r.at) for place, r in enumerate(packed)) < 250  # moved within its stretch only
    firsts, ends = {}, Counter()
    for r in packed:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        firsts[r.sequence_id] = min(r.at, firsts.get(r.sequence_id, r.at))
    assert max(ends.values()) <= 100
    assert [*firsts.values()] == sorted(firsts.values())


def test_pipeline_packs_in_the_order_of_the_mixture(spark):
    """The documents of both sources are made up for the test."""
    docs = spark.createDataFrame([(k, f"{k} some words " * 1500, "en", "small" if k % 10 == 0 else "large") for k in range(100)],
                                 f"{DOCS}, lang string, source string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    place = {r.doc_id: n for n, r in enumerate(mixed.orderBy("mix_slot", "mix_place").collect())}
    firsts = {}
    for r in corpus_pipeline.pack(spark, mixed, "").orderBy("sequence_id").collect():
        firsts[r.sequence_id] = min(place[r.doc_id], firsts.get(r.sequence_id, 100))
    assert {r.doc_id for r in mixed.collect()} == set(range(100))
    assert [*firsts.values()] == sorted(firsts.values())
