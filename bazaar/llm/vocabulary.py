"""Encoding texts with a public tokenizer, each distinct piece once.

Tokenizers that split texts by a pattern before they merge anything never merge across
a boundary between a printed character and white space. So texts are cut there, and
the pieces, which repeat far more than texts do, are encoded once and looked up.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: With more pieces than this, those seen once are forgotten, and found anew if they come again.
REMEMBERED = 800_000
#: Pieces encoded as one text.
JOINED = 100
#: Never part of UTF-8, so it can mark the cuts.
MARK = b"\xff"
#: White space, of ASCII or not, where a cut would follow.
SPACE_BEFORE_CUT = re.compile(
    rb"(?:[\t-\r\x1c-\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[ \n]"
)
MARKS = "!),.:;?"
#: Punctuation after an ASCII letter or digit.
PUNCTUATION = re.compile(rb"[!),.:;?](?<=[0-9A-Za-z].)")
#: Without any of these, no white space comes before a cut.
SUSPECTS = (
    b"  ", b" \n", b"\n ", b"\n\n", b"\t", b"\r", b"\x0b", b"\x0c", b"\x1c", b"\x1d", b"\x1e", b"\x1f",
    b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80",
)


def marked(text: bytes, punctuation: bool = False) -> bytes:
    """``text`` with ``MARK`` before each space or line feed that follows a printed character.

    Where white space follows white space, or a character outside ASCII that could be
    white space, there is no cut: a longer piece is always right. With ``punctuation``,
    marks that follow a word begin a piece too, which makes for fewer distinct ones.
    """
    found = PUNCTUATION.sub(MARK + rb"\g<0>", text) if punctuation else text
    found = found.replace(b" ", MARK + b" ").replace(b"\n", MARK + b"\n").removeprefix(MARK)
    if not any(s in text for s in SUSPECTS) or not SPACE_BEFORE_CUT.search(text):
        return found
    first, *rest = found.split(MARK)
    joined = [first]
    for piece in rest:
        if piece_ends_in_space(joined[-1]):
            joined[-1] += piece
        else:
            joined.append(piece)
    return MARK.join(joined)


def pieces(text: bytes, punctuation: bool = False) -> list[bytes]:
    """``text`` cut at the marks of :func:`marked`."""
    return marked(text, punctuation).split(MARK) if text else []


def piece_ends_in_space(piece: bytes) -> bool:
    return piece[-4:].decode("utf-8", "ignore")[-1:].isspace()


def valid(text: bytes) -> bool:
    try:
        return text.decode() is not None
    except UnicodeDecodeError:
        return False


def rows_of(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i]``, ``starts[i]`` + 1, ... for ``counts[i]`` each, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def byte_widths(definition: dict) -> np.ndarray | None:
    """For each id, how many bytes of text it stands for; None unless every id spells bytes as they are."""
    if definition.get("normalizer") or (definition.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        return None
    tokens = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
    widths = np.zeros(max(tokens.values()) + 1, np.int64)
    widths[list(tokens.values())] = [len(t) for t in tokens]
    return widths


def cuts_at_punctuation(tokenizer: Tokenizer, definition: dict) -> bool:
    """Whether marks that follow a word are words of their own, and no special token holds one."""
    if not tokenizer.pre_tokenizer or any(set(MARKS) & set(t["content"]) for t in definition.get("added_tokens", [])):
        return False
    return all(len(tokenizer.pre_tokenizer.pre_tokenize_str(w + mark + w)) == 3 for w in "aZ9" for mark in MARKS)


class PieceMemory:
    """Ids of the pieces seen so far, and of texts made up of them.

    ``learn`` finds the ids of new pieces and hands them to ``remember``.
    """

    punctuation = False

    def __init__(self):
        self.places: dict[bytes, int] = {}
        self.counts, self.ids, self.used = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def learn(self, new: list[bytes]) -> None:
        raise NotImplementedError

    def remember(self, names: list[bytes], counts: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ``ids`` of new pieces, one piece after another, ``counts`` of them for each."""
        self.places.update(zip(names, range(len(self.places), len(self.places) + len(names))))
        self.counts, self.ids = np.append(self.counts, counts), np.append(self.ids, ids)

    def forget(self) -> None:
        """Keep the pieces that were used again, unless these are most of them."""
        kept = np.flatnonzero(self.used > 1)
        if len(kept) > REMEMBERED // 2:
            kept = kept[:0]
        names = list(self.places)
        starts = np.cumsum(self.counts) - self.counts
        self.places = {names[i]: place for place, i in enumerate(kept.tolist())}
        self.counts, self.ids = self.counts[kept], self.ids[rows_of(self.counts[kept], starts[kept])]
        self.used = np.zeros(len(kept), np.int64)

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and the number of each text's ids."""
        cut = pc.split_pattern(pa.array([marked(text, self.punctuation) if text else None for text in texts], pa.binary()), pattern=MARK)
        many = np.asarray(pc.fill_null(pc.list_value_length(cut), 0)).astype(np.int64)
        row = cut.flatten().dictionary_encode()
        names = row.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > REMEMBERED:
            self.forget()
        places = np.fromiter(map(self.places.get, names, repeat(-1)), np.int64, len(names))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = [names[i] for i in unknown.tolist()]
            self.learn(new)
            places[unknown] = np.fromiter(map(self.places.__getitem__, new), np.int64, len(new))
        at = places[np.asarray(row.indices)]
        self.used = np.bincount(at, minlength=len(self.places)) + np.append(self.used, np.zeros(len(self.places) - len(self.used), np.int64))
        counts = self.counts[at]
        starts = np.cumsum(self.counts) - self.counts
        ends = np.append(0, np.cumsum(counts))[np.cumsum(many)]
        return self.ids[rows_of(counts, starts[at])], np.diff(ends, prepend=0)


class Encoder(PieceMemory):
    """Token ids of texts, as the tokenizers library gives them without special tokens added."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        rules = json.loads(definition)
        self.widths = byte_widths(rules)
        self.punctuation = cuts_at_punctuation(self.tokenizer, rules)

    def learn(self, new: list[bytes]) -> None:
        """Encode pieces and remember their ids.

        Where ids stand for known numbers of bytes, many pieces are encoded as one text and
        its ids dealt out again. Pieces that wouldn't be cut apart in it are encoded alone.
        """
        joined = []
        if self.widths is not None and valid(b"".join(new)):
            joined = [p for p in new if p[:1] in (b" ", b"\n") and not piece_ends_in_space(p)]
        alone = list(set(new).difference(joined))
        texts = [p.decode("utf-8", "replace") for p in alone]
        texts += [b"".join(joined[i : i + JOINED]).decode("utf-8", "replace") for i in range(0, len(joined), JOINED)]
        rows = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(rows), np.uint32)
        counts = np.fromiter(map(len, rows[: len(alone)]), np.int64, len(alone))
        if joined:
            ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
            bytes_so_far = np.cumsum(self.widths[ids[counts.sum() :]])
            counts = np.append(counts, np.diff(np.searchsorted(bytes_so_far, ends) + 1, prepend=0))
        self.remember(alone + joined, counts, ids)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that each starts with the pieces already known."""
    return Encoder(definition)
