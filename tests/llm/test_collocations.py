"""Phrase mining against a brute-force version that counts every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bazaar.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found, totals, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    words = ["new", "York", "é", "the", "of", "a", "x-ray", "b\x1cc", "Ünder", " "]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(200)), rng.choice(["en", "de", "", None])) for _ in range(80)]
    rows += [("once upon a time in the west " * 50, "en"), (None, "en"), ("", None), (" \t", "fr"), ("word", "es")]
    return rows + rows[:9]


@pytest.mark.parametrize(("least", "top"), [(5, 40), (30, 2000)])
def test_equals_brute_force(spark, rows, least, top):
    table = spark.createDataFrame([(*r, 3, "s") for r in rows], "text string, lang string, n int, size string").repartition(7)
    found = collocations.mine_phrases(table, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least, top)


def test_nothing_frequent(spark, rows):
    table = spark.createDataFrame(rows, "text string, lang string")
    assert collocations.mine_phrases(table, least=10_000).count() == 0
    assert collocations.mine_phrases(table.where("false")).count() == 0


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.concatenate([np.repeat(np.arange(20, dtype=np.uint64), 60), rng.integers(100, 10**9, 20_000).astype(np.uint64)])
    rng.shuffle(keys)
    capacity, summary = len(keys) // 60 + 1, (np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    for part in np.array_split(keys, 37):
        summary = collocations.merge_summaries(summary, (*np.unique(part, return_counts=True), 0), capacity)
        assert len(summary[0]) <= capacity
    counts = dict(zip(summary[0].tolist(), summary[1].tolist()))
    assert all(counts[key] <= 60 <= counts[key] + summary[2] for key in range(20))


def test_packed_keys_round_trip():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5000):
        keys = np.append(np.sort(rng.integers(0, 2**32, size)), np.sort(rng.integers(0, 2**32, size))).astype(np.uint32)
        assert (collocations.unpacked(collocations.packed(keys)) == keys).all()


def test_a_task_sends_each_phrase_once():
    texts = pa.RecordBatch.from_pydict({"text": ["New York, new york"] * 3, "lang": ["en", "en", "de"]})
    every = np.full(1 << collocations.FILTER_BITS - 3, 255, np.uint8)
    sent = [tuple(row.values()) for batch in collocations.phrase_counts(iter([texts] * 4), every) for row in batch.to_pylist()]
    expected = [(None, 0, 4), (b"new", 1, 2), (b"york", 1, 2), (b"new york", 2, 2)]
    assert sorted(sent, key=str) == sorted(((lang, p, size, n * k) for lang, k in (("en", 8), ("de", 4)) for p, size, n in expected), key=str)
