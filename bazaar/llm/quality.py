"""Quality rules by compression: repetitive text packs too well, noise hardly at all.

A document's zstandard ratio (bytes over packed bytes) must lie in a band that
depends on its length, since short texts pack less. The same holds for each chunk of
a fixed size, so that a long text can't hide a repetitive or random stretch in clean
prose. How well clean prose packs depends on the corpus, so the limits are learned from
documents known to be good; wide ones stand in where there are too few of these.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.stats import exact_quantiles
from bazaar.llm.texts import map_texts, stored
from bazaar.operators.sampling import order_rank

#: From so many bytes on: the least and the greatest ratio at level 3 of text that may be acceptable in any corpus.
BANDS = (
    (0, 0.0, 4.0),
    (200, 1.05, 4.0),
    (500, 1.2, 4.5),
    (1_000, 1.35, 5.0),
    (2_000, 1.45, 5.5),
    (4_000, 1.45, 6.0),
    (8_000, 1.5, 6.5),
    (16_000, 1.5, 7.0),
)
LEVEL = 3
CHUNK_BYTES = 4_096
#: Limits are learned in at most so many bands of at least so many good documents.
MOST_BANDS, LEAST_GOOD = 16, 30
#: Limits lie so many times as far from the median as the 5% and 95% quantiles. A long text has many chunks, each of which must pass.
MARGIN, CHUNK_MARGIN = 2.0, 3.0
QUANTILES = (0.05, 0.5, 0.95)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

FIELDS = [
    *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("bad_chunk_share", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, total, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            total += at + 3 - max(at, end)
            end = at + 3
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class Limits:
    """Bands for whole texts, each from its size up to the next one's, and the band of a full chunk."""

    bands: tuple[tuple[int, float, float], ...] = BANDS
    chunk: tuple[float, float] = next((low, high) for least, low, high in reversed(BANDS) if least <= CHUNK_BYTES)

    def allow(self, size: int, ratio: float) -> bool:
        _, low, high = self.bands[bisect_right(self.bands, size, key=lambda band: band[0]) - 1]
        return low <= ratio <= high

    def allow_chunk(self, ratio: float) -> bool:
        return self.chunk[0] <= ratio <= self.chunk[1]


def compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, list[float]]:
    """The ratio of the whole text and, if it is longer than a chunk, of each chunk.

    All chunks are full: the last one ends with the text and may overlap the one before.
    """
    if not text:
        return 0.0, []
    starts = range(0, len(text), CHUNK_BYTES) if len(text) > CHUNK_BYTES else ()
    starts = (min(at, len(text) - CHUNK_BYTES) for at in starts)
    chunks = (text[at : at + CHUNK_BYTES] for at in starts)
    return len(text) / len(packer.compress(text)), [CHUNK_BYTES / len(packer.compress(c)) for c in chunks]


def fails_word_rules(words: list[bytes], repeated: int) -> bool:
    return len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)


def judge(texts: list[bytes | None], limits: Limits = Limits()) -> list[list]:
    packer = zstandard.ZstdCompressor(level=LEVEL)
    rows = []
    for text in texts:
        text = text or b""
        words = text.split()
        repeated = repeated_words(words)
        failed = fails_word_rules(words, repeated)
        ratio, chunks = compression(text, packer)
        bad = sum(not limits.allow_chunk(c) for c in chunks)
        rows.append((
            len(words),
            len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text),
            repeated,
            failed,
            ratio,
            bad / max(1, len(chunks)),
            not failed and limits.allow(len(text), ratio) and not bad,
        ))
    return [list(column) for column in zip(*rows)]


def around(low: float, middle: float, high: float, margin: float) -> tuple[float, float]:
    """Limits that leave a margin around nearly all ratios, given their 5%, 50% and 95% quantiles."""
    return middle - margin * (middle - low), middle + margin * (high - middle)


def with_wide_bands(learned: dict[int, tuple[float, float]], end: int) -> tuple[tuple[int, float, float], ...]:
    """Learned bands by their least size, up to ``end``; sizes outside keep the wide bands."""
    first = min(learned)
    beyond = max(b for b in BANDS if b[0] <= end)
    return (
        *(b for b in BANDS if b[0] < first), *((least, *band) for least, band in sorted(learned.items())),
        (end, *beyond[1:]), *(b for b in BANDS if b[0] > end),
    )


def _measure(texts: list[bytes | None]) -> list[list]:
    packer, rows = zstandard.ZstdCompressor(level=LEVEL), []
    for text in texts:
        words = (text or b"").split()
        ratio, chunks = compression(text or b"", packer)
        failed = fails_word_rules(words, repeated_words(words))
        rows.append((None if failed else len(text), ratio, min(chunks, default=None), max(chunks, default=None)))
    return [list(column) for column in zip(*rows)]


def learn_limits(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text") -> Limits:
    """Limits from all ``docs`` whose ``key`` is in ``good``.

    Texts that fail the word rules don't count, and copies count once. Bands hold equally many texts.
    """
    fields = [T.StructField("size", T.LongType()), *(T.StructField(n, T.DoubleType()) for n in ("ratio", "least", "most"))]
    texts = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").alias("text"))
    # Measured before they are matched with the keys, so that no text is shuffled.
    measured = map_texts(texts, fields, _measure).where("size is not null")
    found = stored(measured.join(good.select(F.col(f"`{key}`").alias("__key")), "__key", "left_semi").drop("__key").distinct())
    n, n_long, end = found.agg(F.count("size"), F.count("least"), F.max("size") + 1).first()
    if n < LEAST_GOOD:
        return Limits()
    bands = min(MOST_BANDS, n // LEAST_GOOD)
    # The first bands have one text more if the number can't be divided.
    each, larger = divmod(n, bands)
    band = F.expr(f"cast(greatest(place div {each + 1}, (place - {larger}) div {each}) as int)")
    placed = order_rank(found, [F.asc(c) for c in found.columns], "place").withColumn("band", band)
    starts = {r.band: r.start for r in placed.groupBy("band").agg(F.min("size").alias("start")).collect()}
    ratios = placed.select(F.expr("stack(3, band, ratio, -1, least, -2, most) as (part, value)"))
    quantiles = defaultdict(dict)
    for row in exact_quantiles(ratios, "value", QUANTILES, ["part"]).collect():
        quantiles[row.part][row.q] = row.quantile
    low_middle_high = {part: [values[q] for q in QUANTILES] for part, values in quantiles.items()}
    learned = {}
    for band, start in sorted(starts.items()):
        learned.setdefault(start, around(*low_middle_high[band], MARGIN))
    chunk = Limits().chunk
    if n_long >= LEAST_GOOD:
        chunk = around(*low_middle_high[-1], CHUNK_MARGIN)[0], around(*low_middle_high[-2], CHUNK_MARGIN)[1]
    return Limits(with_wide_bands(learned, end), chunk)


def judge_quality(docs: DataFrame, text: str = "text", keep_text: bool = False, limits: Limits = Limits()) -> DataFrame:
    """Add counts, compression ratios and the verdict ``kept`` to each row of ``docs``.

    Words are runs of anything but ASCII white space. ``base_failed`` holds for texts
    of fewer than 50 words or with over half their words in repeated windows. A null
    text counts as empty: no words, not kept. Copies are judged alike. One chunk
    outside its band rejects a text, however long it is.
    """
    return map_texts(docs, FIELDS, lambda texts: judge(texts, limits), text, keep_text)
