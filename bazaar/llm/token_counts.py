"""Counting BPE tokens by merging many words at once.

Words are held as one ragged array of symbols. In each round every word finds the pair
of neighbours that the vocabulary merges first, and all words merge theirs together.
Words without such a pair are done: what is left of their symbols are their tokens.
Very long words go through the same rounds alone, and only look again at what lies next
to a merge.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bazaar.llm.texts import map_texts
from bazaar.llm.vocabulary import REMEMBERED, cuts_at_punctuation, pieces

NEVER = np.iinfo(np.int64).max
#: Words merged together.
TOGETHER = 50_000
#: Symbols from which on a word is merged alone.
LONG = 2_000


class Merges:
    """The merges of a BPE vocabulary whose symbols begin as bytes."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain BPE vocabularies can be merged by rank")
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges] or [-1], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges] or [0], dtype=np.int64)
        single = [c for c in vocabulary if len(c) == 1]
        size = max(map(ord, single)) + 1
        self.inner, self.last = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        for character in single:
            self.inner[ord(character)] = vocabulary[character]
            self.last[ord(character)] = vocabulary.get(character + end, -1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; words are strings of byte symbols and not empty."""
        result = np.zeros(len(words), np.int64)
        long = np.array([len(w) >= LONG for w in words], dtype=bool)
        result[long] = [self._count_long(self._symbols([w])) for w in words if len(w) >= LONG]
        if not long.all():
            result[~long] = self._count_short([w for w in words if len(w) < LONG])
        return result

    def _symbols(self, words: list[str]) -> np.ndarray:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        last = np.cumsum([len(w) for w in words]) - 1
        symbols = self.inner[letters]
        symbols[last] = self.last[letters[last]]
        return symbols

    def _count_long(self, symbols: np.ndarray) -> int:
        """Each round merges the least rank wherever it occurs; only pairs next to a merge get a new rank."""
        n = len(symbols)
        # One more symbol, which merges with none, closes the ring of neighbours.
        symbols, after, before = np.append(symbols, -1), np.arange(1, n + 2) % (n + 1), np.arange(-1, n) % (n + 1)
        pair_rank = np.append(self.rank(symbols[:-2], symbols[1:-1]), [NEVER, NEVER])
        order = np.argsort(pair_rank, kind="stable")
        ranks, first = np.unique(pair_rank[order], return_index=True)
        waiting = {r: at.tolist() for r, at in zip(ranks.tolist(), np.split(order, first[1:]), strict=True) if r < NEVER}
        heap = list(waiting)
        heapify(heap)
        left = n
        while heap:
            least = heappop(heap)
            at = np.unique(waiting.pop(least))
            at = at[pair_rank[at] == least]
            if not len(at):
                continue
            # In a row of equal symbols every second pair is free to merge.
            run = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[place % 2 == 0]
            gone = after[at]
            symbols[at], pair_rank[gone] = self.merged[least], NEVER
            after[at] = after[gone]
            before[after[at]] = at
            left -= len(at)
            near = np.unique(np.concatenate([at, before[at]]))
            found = self.rank(symbols[near], symbols[after[near]])
            found[(near == n) | (after[near] == n)] = NEVER
            pair_rank[near] = found
            new = found < NEVER
            for r, i in zip(found[new].tolist(), near[new].tolist(), strict=True):
                if r not in waiting:
                    waiting[r] = []
                    heappush(heap, r)
                waiting[r].append(i)
        return left

    def _count_short(self, words: list[str]) -> np.ndarray:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._symbols(words)
        active, result = np.arange(len(words)), np.zeros(len(words), np.int64)
        while len(active):
            starts = np.cumsum(sizes) - sizes
            word = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.full(len(symbols), NEVER)
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
            rank[starts + sizes - 1] = NEVER
            least = np.minimum.reduceat(rank, starts)
            chosen = (rank == least[word]) & (rank < NEVER)
            # In a row of equal symbols every second pair is free to merge.
            at = np.flatnonzero(chosen)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            sizes = sizes - np.bincount(word[at], minlength=len(sizes))
            done = least == NEVER
            result[active[done]] = sizes[done]
            stays &= ~done[word]
            symbols, active, sizes = symbols[stays], active[~done], sizes[~done]
        return result


class Counter:
    """Numbers of tokens of texts; each distinct piece is merged once."""

    def __init__(self, definition: str):
        self.tokenizer, rules = Tokenizer.from_str(definition), json.loads(definition)
        self.merges, self.known = Merges(rules), {}
        self.punctuation = cuts_at_punctuation(self.tokenizer, rules)
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in rules.get("added_tokens", [])):
            raise ValueError("added tokens must match literally")

    def words(self, text: str) -> list[str]:
        """The words that the vocabulary merges within, spelled in byte symbols."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if word]

    def learn(self, new: list[bytes]) -> None:
        words, counts = [], np.zeros(len(new), np.int64)
        sizes = np.zeros(len(new), np.int64)
        for i, piece in enumerate(new):
            parts = [piece.decode("utf-8", "replace")]
            for token in self.special:
                if any(token in part for part in parts):
                    split = [part.split(token) for part in parts]
                    counts[i] += sum(len(s) - 1 for s in split)
                    parts = [p for s in split for p in s]
            found = [word for part in parts if part for word in self.words(part)]
            sizes[i] = len(found)
            words += found
        each = np.concatenate([self.merges.count(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)] or [sizes[:0]])
        sums = np.append(0, np.cumsum(each))
        ends = np.cumsum(sizes)
        counts += sums[ends] - sums[ends - sizes]
        self.known.update(zip(new, counts.tolist()))

    def count(self, texts: list[bytes | None]) -> list[int]:
        cut = [pieces(text or b"", self.punctuation) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set().union(*cut).difference(self.known)
        if new:
            self.learn(list(new))
        return [sum(map(self.known.__getitem__, row)) for row in cut]


@lru_cache(maxsize=1)
def counter_of(definition: str) -> Counter:
    """One counter for all tasks of a worker process."""
    return Counter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of each text to the rows of ``docs``.

    ``definition`` is the content of a tokenizers JSON file with a plain BPE model. The
    count equals what that library gives without added begin or end tokens; the strings
    of special tokens inside a text are one token each, as there. Null counts as empty: 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(texts: list[bytes | None]) -> list[list[int]]:
        return [[len(t or b"") for t in texts], counter_of(shared.value).count(texts)]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return map_texts(docs, fields, count, text, keep_text)
