"""The prefix tree against one built in plain Python. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sparkvault.llm import conversation_tree
from sparkvault.llm.conversation_tree import NODE, ordered_turns, prefix_tree

TURNS = "conv_id long, place long, role string, text string"


def plain_tree(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in subtree),
                    sum(not any(len(m) > len(n) and m[: len(n)] == n for m in subtree) for n in subtree),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def built(spark, chats):
    rows = [(c, k + 1, *turn) for c, turns in chats.items() for k, turn in enumerate(turns)]
    tree = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    return sorted(tuple(r[c] for c in NODE) for r in tree.collect())


@pytest.mark.parametrize("cells, block", [(8, 4096), (1, 3)])
def test_tree_equals_plain_python(spark, monkeypatch, cells, block):
    monkeypatch.setattr(conversation_tree, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversation_tree, "BITMAP_BYTES", 4096)
    monkeypatch.setattr(conversation_tree, "CELLS_PER_TURN", cells)
    rng = random.Random(3)
    says = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("assistant", "größer 🙂")]
    chats = {rng.randrange(10**9): rng.choices(says, k=rng.randrange(7)) for _ in range(60)}
    chats |= {-5: [], 7: says * 4, 8: says * 4, 9: [*says * 3, ("user", "else")], 10: [("user", str(k)) for k in range(20)]}
    assert built(spark, chats) == plain_tree(chats)


def test_singleton_taken_for_shared_keeps_its_parent(spark, monkeypatch):
    """In a crowded sketch, a prefix can seem shared although its parent is proved a singleton."""
    cells = conversation_tree._cells
    monkeypatch.setattr(conversation_tree, "_cells", lambda width, a, b: cells(256, a, b))
    chats = {c: [("user", f"{c} says {k}") for k in range(12)] for c in range(20)}
    assert built(spark, chats) == plain_tree(chats)


def test_odd_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_tree(empty).collect() == []
    rows = [(1, 2, None, "b"), (1, None, "user", None), (1, 2, None, "b"), (None, 1, "user", "x")]
    chat = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").where("conv_id = 1"))
    assert [tuple(r) for r in chat.orderBy("place").collect()] == [(1, 1, "user", ""), (1, 2, "", "b"), (1, 3, "", "b")]
    tree = prefix_tree(spark.createDataFrame([(None, 1, "user", "x"), (4, 1, None, None)], TURNS))
    assert sorted(tuple(r)[:4] for r in tree.collect()) == [(4, 0, None, 1), (4, 1, 4, 1)]
