"""The trie of conversations against a brute-force version that holds all beginnings."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from bazaar.llm import prefix_trie


def brute_force(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    said = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    for conv, all_turns in said.items():
        for depth in range(len(all_turns) + 1):
            members[all_turns[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    ends = {n: ",".join(map(str, sorted(c for c in m if said[c] == n))) for n, m in members.items()}
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


def made_up_conversations() -> list[tuple]:
    """Chat turns invented for this test: many begin alike, some are copies, and one is very long."""
    rng = random.Random(6)
    rows = []
    for conv in range(150):
        sizes = rng.randrange(1, 7)
        rows += [(conv * 7 - 50, turn, rng.choice(["user", "assistant"]) if turn else "user", rng.choice(["hi", "hé", ""]) if turn else "hi") for turn in range(sizes)]
    rows += [(5000, turn, "user", f"turn {turn}") for turn in range(900)]
    rows += [(5001, turn, "user", f"turn {turn}") for turn in range(700)]
    return rows + [(None, 0, "user", "hi"), (6000, None, None, None), (6000, 1, "user", "hi"), (6000, 1, "user", "hi"), (6001, 3, None, "")]


@pytest.mark.parametrize("block_bits", [16, 6])
def test_equals_brute_force(spark, monkeypatch, block_bits):
    monkeypatch.setattr(prefix_trie.running, "__defaults__", (*prefix_trie.running.__defaults__[:-1], block_bits))
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, size string")
    found = prefix_trie.shared_beginnings(table.repartition(6)).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:8]) for r in found) == brute_force(rows)
    assert sorted(n for r in found for n in (r.enter, r.exit)) == list(range(2 * len(found)))


def test_no_conversations(spark):
    assert prefix_trie.shared_beginnings(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
