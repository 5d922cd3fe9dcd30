"""Language identification with error-correcting output codes.

Each language has a codeword of bits, far from those of the others. For every bit a
linear classifier over character n-grams learns whether a text's language has it set.
A text goes to the language whose codeword fits the classifiers' outputs with the least
loss, so one wrong bit is put right by the rest. If a second language fits almost as
well, the result is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from zlib import compress, decompress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.texts import map_texts

BUCKETS = 8192
UNKNOWN = "und"
#: Training texts: about so many in all, shared evenly among the languages.
SAMPLE = 2400
#: A text is read in parts of this size, so its length doesn't count for memory.
PART_BYTES = 1_000_000
#: The least lead over the second language, as a share of all, of a clear result.
CLEAR = 0.2

#: Bytes as features see them: A-Z in lower case, and one value for all that can't be in a letter.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[65:91] += 32
FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def gram_counts(text: bytes) -> np.ndarray:
    """How many of the text's runs of two and three bytes fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for first in range(0, len(text), PART_BYTES):
        part = np.append(np.uint32(32), FOLDED[np.frombuffer(text[first : first + PART_BYTES], np.uint8)])
        part = np.append(part[(part != 32) | np.append(True, part[:-1] != 32)], np.uint32(32))
        pairs = part[:-1] << np.uint32(8) | part[1:]
        triples = pairs[:-1] << np.uint32(8) | part[2:]
        for grams in (pairs, triples | np.uint32(1 << 24)):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def features(texts: list[bytes]) -> np.ndarray:
    """Roots of relative frequencies, which keep common grams from drowning the rest."""
    rows = np.array([gram_counts(t) for t in texts], dtype=np.float32).reshape(len(texts), BUCKETS)
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language.

    For few languages, every way to split them in two. For more, the best of many random
    codes, by the least distance between two codewords.
    """
    if languages == 1:
        return np.ones((1, 1))
    if languages <= 5:
        return np.array([(1, *bits) for bits in product((-1, 1), repeat=languages - 1) if -1 in bits]).T.astype(float)
    random, width = np.random.default_rng(0), int(np.ceil(10 * np.log2(languages)))
    codes = [random.choice([-1.0, 1.0], (languages, width)) for _ in range(200)]
    return min(codes, key=lambda c: (c @ c.T - 2 * width * np.eye(languages)).max())


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits
    bias: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the language's number and all languages' shares, by the loss of their codewords."""
        margins = features(texts) @ self.weights + self.bias
        # The logistic loss of each bit, weighted alike for all codewords by how sure its classifier is.
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).mean(axis=2)
        shares = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), shares / shares.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, labels: list[str], steps: int = 80) -> Model:
    """Logistic regression of each bit on the features ``x``, all at once, by gradient descent with momentum."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    target = codes[np.searchsorted(languages, labels)]
    weights, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed, speed_bias = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        pull = (target / (1 + np.exp(target * (x @ weights + bias)))).astype(np.float32) / len(x)
        speed = 0.9 * speed + x.T @ pull - 1e-5 * weights
        speed_bias = 0.9 * speed_bias + pull.sum(axis=0)
        weights, bias = weights + 4 * speed, bias + 0.4 * speed_bias
    return Model(languages, codes, weights, bias)


def sample(rows: DataFrame, label: str, identity: list[str], total: int) -> DataFrame:
    """Rows of about ``total`` different texts, as many for each value of ``label`` as there are, up to an even share.

    ``identity`` names the columns that copies have in common. Copies are drawn together
    and all returned, so the caller must keep one of each.
    """
    different = rows.select(label, F.xxhash64(*identity).alias("__copy")).distinct()
    counts = {r[0]: r[1] for r in different.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = total / len(counts)
    chance = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, share / n))))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), *identity), F.lit(1_000_000)) / 1_000_000
    return rows.where(drawn < F.element_at(chance, F.col(label)))


def _packed(texts: list[bytes | None]) -> list[list[bytes]]:
    """Features of whole texts; most are 0, so they pack well."""
    return [[compress(features([t or b""]).tobytes(), 1) for t in texts]]


def train(docs: DataFrame, text: str = "text", label: str = "lang", total: int = SAMPLE) -> Model | None:
    """A model from about ``total`` different texts among the rows with a text and a label; None if there are none."""
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").alias("label")).dropna()
    counted = map_texts(sample(rows, "label", ["text"], total), [T.StructField("grams", T.BinaryType())], _packed)
    found = sorted((r.label, bytes(r.grams)) for r in counted.distinct().toLocalIterator())
    if not found:
        return None
    x = np.empty((len(found), BUCKETS), np.float32)
    for i, (_, grams) in enumerate(found):
        x[i] = np.frombuffer(decompress(grams), np.float32)
    return fit(x, [label for label, _ in found])


def identify(docs: DataFrame, model: Model | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to each row of ``docs``.

    ``score`` is the chosen language's share among all. A null text, or one without a
    letter of any script, is ``und`` with score 0, and so is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(texts: list[bytes | None]) -> list[list]:
        model = shared.value
        result = [(UNKNOWN, 0.0, True)] * len(texts)
        some = [i for i, t in enumerate(texts) if model and t and has_letter(t)]
        for first in range(0, len(some), 256):
            at = some[first : first + 256]
            best, shares = model.predict([texts[i] for i in at])
            lead = np.sort(shares, axis=1)
            clear = lead[:, -1] - (lead[:, -2] if shares.shape[1] > 1 else 0) >= CLEAR
            for row, i in enumerate(at):
                result[i] = (model.languages[best[row]], float(shares[row, best[row]]), not clear[row])
        return [list(c) for c in zip(*result)] if texts else [[], [], []]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    return map_texts(docs, fields, name, text, keep_text)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "ignore")))


def remainder(key: str, divisor: int) -> Column:
    """The crc32 of a key's text, modulo ``divisor``: splits rows into folds that never change. Null counts as ''."""
    return F.pmod(F.crc32(F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).cast("binary")), F.lit(divisor))
