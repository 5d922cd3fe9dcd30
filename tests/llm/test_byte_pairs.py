"""Byte-pair encoding by a tree of halves against tiktoken."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from bazaar.llm import byte_pairs

ALPHABETS = ["ab", "aeiou stn", "the and of ing ", "éèêàç ñ日本語 кир", "0123456789a", " \n\ta", "a.b !?", "<|endoftext|>"]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def ranks(content) -> byte_pairs.Ranks:
    return byte_pairs.Ranks.read(content)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks.ranks, special_tokens={})


def test_random_texts_equal_the_library(ranks, library):
    rng, encoder = random.Random(3), byte_pairs.Encoder(ranks)
    texts = ["".join(rng.choices(rng.choice(ALPHABETS), k=rng.randrange(80))) for _ in range(4000)]
    ids, counts = encoder.encode([t.encode() for t in texts])
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == library.encode_ordinary(text)
        assert ranks.decode(found) == text.encode()


def test_long_words_are_quick_and_right(ranks, library):
    rng, encoder = random.Random(4), byte_pairs.Encoder(ranks)
    for word in ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_001)), "a" * 70_003, "é" * 30_001, "=" * 50_000):
        assert encoder.encode([word.encode()])[0].tolist() == library.encode_ordinary(word)


def test_seams_anywhere_give_the_same_ids(ranks):
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices("aabthe ", k=rng.randrange(2, 70))).encode()
        at = rng.randrange(1, len(text))
        assert ranks.join(ranks.merge(text[:at]), ranks.merge(text[at:])) == ranks.merge_long(text)


def test_table_round_trip(docs, no_docs, texts, content, library):
    rows = byte_pairs.decode(byte_pairs.encode(docs, content), content, keep_ids=True)
    found = sorted((r.doc_id or -1, bytes(r.decoded).decode(), r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.score) for r in rows.collect())
    wanted = ((i or -1, t or "", library.encode_ordinary(t or "")) for i, t, _ in texts)
    assert found == sorted((i, text, len(ids), ids, 1.5) for i, text, ids in wanted)
    assert byte_pairs.encode(no_docs, content).count() == 0
