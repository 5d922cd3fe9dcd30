"""Byte-pair encoding and decoding as a tree of halves.

A word's tokens come from those of its halves. Where two halves meet, only a window
around the seam is encoded again, and it grows until its outer tokens are the ones that
were there before. Then the rest can't change either: a row of tokens is the encoding of
its bytes exactly if each two neighbours are the encoding of theirs, and every pair of
neighbours now stands in one of the three encodings at hand. So a word of a million
letters costs little more than as many letters in short words, and halves that many words
share are encoded once. Decoding is the same tree without seams: bytes next to bytes.
"""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bazaar.llm.texts import map_texts
from bazaar.llm.vocabulary import PieceMemory, rows_of

#: How the rank files' vocabularies cut a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words up to this many bytes are merged directly.
LEAF = 16
#: Parts of words up to this many bytes are remembered, so many of them.
SHORT, REMEMBERED = 32, 1_000_000
#: More than any rank.
NEVER = 1 << 62
#: Ids decoded together.
TOGETHER = 1 << 20


class Ranks:
    """A vocabulary of byte strings, where a lower rank is merged first and is also the id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        widths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for rank, token in self.tokens.items():
            widths[rank] = len(token)
        self.widths, self.starts = widths, np.cumsum(widths) - widths
        self.bytes = np.frombuffer(b"".join(self.tokens[rank] for rank in sorted(self.tokens)), np.uint8)

    @classmethod
    def read(cls, definition: bytes) -> Ranks:
        """From the content of a rank file: on each line a token in base 64 and its rank."""
        return cls({b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())})

    def merge(self, text: bytes) -> tuple[int, ...]:
        """The ids of ``text``: of all neighbours the pair of lowest rank is merged, the leftmost first, until none is left."""
        if len(text) > SHORT:
            return self.merge_long(text)
        rank, cuts = self.ranks.get, list(range(len(text) + 1))
        pairs = [rank(text[i : i + 2], NEVER) for i in range(len(text) - 1)]
        while pairs and (least := min(pairs)) < NEVER:
            at = pairs.index(least)
            del cuts[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = rank(text[cuts[at] : cuts[at + 2]], NEVER)
            if at:
                pairs[at - 1] = rank(text[cuts[at - 1] : cuts[at + 1]], NEVER)
        return tuple([self.ranks[text[a:b]] for a, b in pairwise(cuts)])

    def merge_long(self, text: bytes) -> tuple[int, ...]:
        """The same with the pairs in a heap, so that the time hardly grows faster than the text."""
        ranks, size = self.ranks, len(text)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pairs = [(ranks[text[i : i + 2]], i, i + 2) for i in range(size - 1) if text[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, first, end = heappop(pairs)
            second = after[first]
            if second >= size or after[second] != end:
                continue
            # What began at ``second`` is part of ``first`` now, and no pair begins there any more.
            after[first], before[end], after[second] = end, first, size
            for start in (before[first], first):
                stop = after[after[start]] if start >= 0 and after[start] < size else 0
                if text[start:stop] in ranks:
                    heappush(pairs, (ranks[text[start:stop]], start, stop))
        found, at = [], 0
        while at < size:
            found.append(ranks[text[at : after[at]]])
            at = after[at]
        return tuple(found)

    def spell(self, ids: tuple[int, ...]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The ids of two texts in a row, from the ids of each."""
        i = j = 1
        while True:
            window = self.merge(self.spell(left[-i:] + right[:j]))
            left_stands = i >= len(left) or window[0] == left[-i]
            right_stands = j >= len(right) or window[-1] == right[j - 1]
            if left_stands and right_stands:
                return left[:-i] + window + right[j:]
            i, j = i if left_stands else 2 * i, j if right_stands else 2 * j

    def encode_part(self, part: bytes) -> tuple[int, ...]:
        """The ids of a word or a part of one, from those of its halves."""
        found = self.known.get(part)
        if found is None:
            if len(part) <= LEAF:
                found = self.merge(part)
            else:
                # Halves whose sizes are powers of two keep runs of one letter in step.
                half = 1 << (len(part) - 1).bit_length() - 1
                found = self.join(self.encode_part(part[:half]), self.encode_part(part[half:]))
            if len(part) <= SHORT:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[part] = found
        return found

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The ids of a word; one that is itself in the vocabulary is a single token."""
        rank = self.ranks.get(word)
        return self.encode_part(word) if rank is None else (rank,)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a row of ids, part by part."""
        parts = (ids[at : at + TOGETHER] for at in range(0, len(ids), TOGETHER))
        return b"".join(self.bytes[rows_of(self.widths[p], self.starts[p])].tobytes() for p in parts)


class Encoder(PieceMemory):
    """Token ids of whole texts by the ranks of a vocabulary, without special tokens."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self.ranks, self.words = ranks, regex.compile(SPLIT).findall

    def learn(self, new: list[bytes]) -> None:
        encode = self.ranks.encode_word
        rows = [
            tuple(chain.from_iterable(encode(word.encode()) for word in self.words(piece.decode("utf-8", "replace"))))
            for piece in new
        ]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        self.remember(new, counts, np.fromiter(chain.from_iterable(rows), np.uint32, counts.sum()))


@lru_cache(maxsize=1)
def encoder_of(definition: bytes) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(Ranks.read(definition))


def encode(docs: DataFrame, definition: bytes, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, as little-endian 32-bit numbers, of each text to the rows of ``docs``.

    ``definition`` is the content of a rank file. Special tokens inside a text are
    ordinary text. Null and empty texts have no ids. Rows are handled one by one, so
    repeated rows and tables without any need no care; columns named like the new ones
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def ids(texts: list[bytes | None]) -> list:
        found, counts = encoder_of(shared.value).encode(texts)
        whole, ends = found.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [counts, [whole[a:b] for a, b in zip([0, *ends], ends)]]

    return map_texts(docs, [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())], ids, text, keep_text)


def decode(rows: DataFrame, definition: bytes, ids: str = "ids", keep_ids: bool = False) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null ids stand for none."""
    shared = rows.sparkSession.sparkContext.broadcast(definition)

    def spell(found: list[bytes | None]) -> list[list[bytes]]:
        ranks = encoder_of(shared.value).ranks
        return [[ranks.decode(np.frombuffer(row or b"", "<u4")) for row in found]]

    return map_texts(rows, [T.StructField("decoded", T.BinaryType())], spell, ids, keep_ids)
