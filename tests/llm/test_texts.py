"""Operators that judge, count or place each document, against plain Python versions."""

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm import quality, sharding, token_counts, token_files
from bazaar.llm.vocabulary import Encoder

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_quality_counts(docs, texts):
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == len(texts)
    expected = Counter()
    for key, text, _ in texts:
        found = words(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        many = Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected[
            key, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside), len(found) < 50 or 2 * len(inside) > len(found),
        ] += 1
    got = Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows
    )
    assert got == expected
    assert not any(r.kept for r in rows if r.base_failed)
    assert sum(r.kept for r in rows) > 40


def test_compression_bands():
    rng = random.Random(1)
    clean = "".join(rng.choice("etaoin shrdlu cmfwyp") for _ in range(9000)).encode()
    noise = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/ ") for _ in range(9000)).encode()
    assert quality.judge([clean])[8] == [True]
    assert quality.judge([noise])[8] == [False]
    # A repetitive stretch inside clean text: the whole ratio passes, the chunks don't.
    padded = clean + b" one two three four" * 700 + clean
    assert quality.judge([padded])[7][0] > 0.2


def test_one_bad_chunk_rejects_a_long_text():
    """Made-up noise of one chunk's length, in 40 times as much clean text."""
    rng = random.Random(2)
    clean = "".join(rng.choice("etaoin shrdlu cmfwyp") for _ in range(20 * quality.CHUNK_BYTES)).encode()
    noise = " ".join(rng.randbytes(8).hex().upper() for _ in range(20)).encode() + rng.randbytes(quality.CHUNK_BYTES)
    assert quality.judge([clean + clean[::-1]])[8] == [True]
    assert quality.judge([clean + noise[: quality.CHUNK_BYTES] + clean[::-1]])[8] == [False]


def test_limits_are_learned_from_good_documents(spark):
    """Made-up prose, and the same kind with a symbol after each word, which only packs a little better."""
    rng = random.Random(4)

    def text(mark):
        made = ("".join(rng.choice("etaoinshrdlucm") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(150, 900)))
        return " ".join(word + mark for word in made)

    rows = [(i, text("***" if i % 4 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    limits = quality.learn_limits(docs, docs.where("doc_id % 4 > 0 and doc_id < 600").select("doc_id"))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, limits=limits).where("doc_id >= 600").collect()}
    assert sum(kept[i] for i in kept if i % 4) >= 0.97 * 150
    assert not any(kept[i] for i in kept if i % 4 == 0)
    assert all(quality.judge([text.encode()])[8][0] for i, text in rows if i % 4 == 0)
    assert quality.learn_limits(docs, docs.where("false")) == quality.Limits()


def test_limits_come_from_every_good_document(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("etaoinshrdlucm") for _ in range(6)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60, 120))) for _ in range(9_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    limits = quality.learn_limits(docs, docs.select("doc_id"))
    packer = zstandard.ZstdCompressor(level=quality.LEVEL)
    sizes, ratios = zip(*sorted({(len(t), len(t) / len(packer.compress(t.encode()))) for t in texts}))
    learned = {least: band for least, *band in limits.bands}
    for part in np.array_split(np.arange(len(sizes)), quality.MOST_BANDS):
        low, middle, high = np.quantile([ratios[i] for i in part], [0.05, 0.5, 0.95])
        assert learned[sizes[part[0]]] == pytest.approx([middle - 2 * (middle - low), middle + 2 * (high - middle)])


def jump(key, shards):
    """The published algorithm, number by number."""
    key, shard, after = key % (1 << 64), -1, 0
    while after < shards:
        shard = after
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 500])
def test_jump_hash(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, (1 << 63) - 1, -(1 << 63)] + [rng.getrandbits(63) - rng.getrandbits(63) for _ in range(500)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump_hash(F.col("k"), shards).alias("s"))
    assert all(r.s == jump(r.k, shards) for r in rows.collect())


def test_places_have_no_gaps(docs, texts, no_docs):
    rows = sharding.place(docs, "doc_id", 4).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r.shard == jump(r.doc_id or 0, 4)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((k, t) for k, t, _ in texts)
    assert sharding.place(no_docs, "doc_id", 4).count() == 0


def test_a_row_repeated_very_often(spark):
    rows = sharding.place(spark.range(25_003).select(F.lit(5).cast("long").alias("doc_id")), "doc_id", 3)
    assert rows.agg(F.count("*"), F.countDistinct("slot"), F.max("slot")).first() == (25_003, 25_003, 25_002)


def test_token_counts(docs, texts, no_docs):
    rules = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(rules)
    rows = token_counts.count_tokens(docs, rules).collect()
    expected = Counter((k, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t, _ in texts)
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
    assert token_counts.count_tokens(no_docs, rules).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_strings_are_cut_and_merged_as_the_library_does(name):
    rng, rules = random.Random(3), definition(name)
    letters = ["a", "b", "'s", "é", "é", "Σ", " ", "  ", "\n", "\t", " ", " ", "　", "!", "1", "日", "😀", "\x1c", "\x85", "<|endoftext|>"]
    odd = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(2000)] + ["a" * 3000, "hahaha" * 99]
    library = Tokenizer.from_str(rules)
    expected = [library.encode(t, add_special_tokens=False).ids for t in odd]
    ids, counts = Encoder(rules).encode([t.encode() for t in odd])
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    if name.startswith("word"):
        assert token_counts.Counter(rules).count([t.encode() for t in odd]) == counts.tolist()


def test_very_long_words_are_quick_and_right(monkeypatch):
    rules, rng = definition("word_bpe_49k.json"), random.Random(6)
    library, counter = Tokenizer.from_str(rules), token_counts.Counter(rules)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=k)) for k in (1_999, 2_000, 30_000, 500_000)]
    words += ["a" * 5_001, "ab" * 3_000, "aab" * 3_000 + "c", "é" * 3_000]
    start = time.monotonic()
    assert counter.count([w.encode() for w in words]) == [len(library.encode(w, add_special_tokens=False).ids) for w in words]
    assert time.monotonic() - start < 60
    monkeypatch.setattr(token_counts, "LONG", 2)
    short = ["".join(rng.choices("abeinst", k=rng.randrange(1, 40))) for _ in range(500)]
    assert token_counts.Counter(rules).count([w.encode() for w in short]) == [len(library.encode(w, add_special_tokens=False).ids) for w in short]


def test_packed_numbers_round_trip():
    rng = np.random.default_rng(0)
    counts = np.array([0, 1, 4, 5, 0, 1000, 3])
    numbers = (2 ** (32 * rng.random(counts.sum()))).astype(np.uint32)
    control, data = token_files.pack(numbers, counts)
    assert (token_files.unpack(control, data, counts) == numbers).all()
    assert len(data[5]) < 4000


def test_token_files(spark, docs, texts, no_docs):
    rules = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(rules)
    files = token_files.write_tokens(docs, rules, token_files.new_folder(spark))
    rows = token_files.with_starts(token_files.read_tokens(spark, files)).orderBy("start").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter(
        (k, np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for k, t, _ in texts
    )
    total = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (total, len(r.ids) // 4)
        total += r.n_tokens
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    none = token_files.write_tokens(no_docs, rules, token_files.new_folder(spark))
    assert token_files.with_starts(token_files.read_tokens(spark, none)).count() == 0


def test_starts_unpack_ids_once(spark, docs):
    files = token_files.write_tokens(docs, definition("byte_bpe_50k.json"), token_files.new_folder(spark))
    rows = token_files.read_tokens(spark, files)
    starts = token_files.with_starts(rows.drop("ids"), files)
    assert starts._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(starts.select("place", "start").collect()) == sorted(token_files.with_starts(rows).select("place", "start").collect())
