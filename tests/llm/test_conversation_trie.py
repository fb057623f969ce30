"""The prefix trie against one built from whole conversations in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from plumbline.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_turns() -> list[tuple]:
    """Made-up turns from few texts, so that conversations share beginnings."""
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(0, 7)):
            text = rng.choice(["a b", "a b", "c", "d e  f\n", "", None])
            rows.append((conv, None if turn == 0 and conv % 5 == 0 else turn, rng.choice(["user", None]), text, "clash"))
    rows += [(70 + i, t, "user", f"long {t}", None) for i in range(3) for t in range(40)]
    rows += [(1, 2, "user", "twice", None)] * 2 + [(None, 0, "user", "no id", None)]
    return rows


def digest(turn: tuple[str, str]) -> bytes:
    return hashlib.sha256(f"{len(turn[0])}:{turn[0]}{turn[1]}".encode()).digest()


def expected(rows: list[tuple], branches: dict[int, tuple[int | None, int]]) -> set[tuple]:
    given = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            given[conv].append((turn is not None, turn or 0, digest((role or "", text or "")), (role or "", text or "")))
    own = {c: [t[-1] for t in sorted(ts)] for c, ts in given.items()}
    whole = {c: own.get(c, []) for c in {*own, *branches}}
    for c, (base, head) in branches.items():
        whole[c] = own.get(base, [])[:head] + own.get(c, [])[head:]
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


BRANCHES = {c: (c - c % 10 if c % 7 else None, c % 5) for c in range(0, 60, 3)} | {71: (70, 30), 72: (999, 2), 90: (70, 25), 91: (2, 0)}


@pytest.mark.parametrize("same_points", [False, True])
def test_branched_conversations(spark, monkeypatch, same_points):
    if same_points:  # at 1, sequences of the same turns in any order share a fingerprint, which must be noticed
        points = conversation_trie._points
        monkeypatch.setattr(conversation_trie, "STRETCH", 3)
        monkeypatch.setattr(conversation_trie, "_points", lambda attempt: points(attempt) if attempt else [1, 1, 1])
    rows = made_up_turns()
    table = spark.createDataFrame(rows, TURNS).repartition(4)
    branches = spark.createDataFrame([(c, *b) for c, b in BRANCHES.items()] + [(None, 1, 1)], "conv_id long, base_id long, head int")
    found = [tuple(r) for r in conversation_trie.prefix_trie(table, branches).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, BRANCHES)


def test_plain_and_empty_conversations(spark):
    rows = made_up_turns()
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in found} == expected(rows, {})
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
