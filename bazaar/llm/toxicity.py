"""Toxicity with a factorization machine over hashed terms.

Terms are a text's words and the beginnings of its words, so that unseen endings of a
known stem count too. Besides a weight, each term has a vector; the product of two
vectors is the weight of their pair. That tells an insult next to a group's name from
either alone, which a sum of single weights can't. Terms that say nothing about the label,
neither alone nor together with another one, are left out.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.decontamination import words_of
from bazaar.llm.language import sample
from bazaar.llm.texts import map_texts

STEMS = (4, 5, 6)
FACTORS = 8
#: Training texts: about so many, half of them toxic if there are enough.
SAMPLE = 8000
#: A term is learned if its presence tells the classes apart this well (twice the log likelihood ratio) ...
EVIDENCE = 9.0
#: ... or if its presence together with another term does, by so many standard errors beyond what either tells alone.
PAIR_EVIDENCE = 6.5
#: Pairs are looked for among terms in at least this share of the texts. Where both terms are rarer, a pair that
#: counts leaves its mark on each term alone.
COMMON = 0.03
#: Texts that each of a pair's four groups must have.
LEAST = 10
#: Terms whose pairs are weighed together.
TOGETHER = 128


def terms(text: bytes | None) -> set[int]:
    """Hashes of the distinct words and stems."""
    words = set(words_of(text))
    stems = [{w[:size] for w in words if len(w) > size} for size in STEMS]
    return set(map(crc32, words)).union(*(map(crc32, s, [size] * len(s)) for size, s in zip(STEMS, stems)))


@dataclass
class Model:
    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: list[set[int]]) -> np.ndarray:
        """The chance of each text to be toxic."""
        known = [[self.terms[t] for t in self.terms.keys() & row] for row in rows]
        counts = np.fromiter(map(len, known), np.int64, len(known))
        at = np.fromiter(chain.from_iterable(known), np.int64, counts.sum())
        return 1 / (1 + np.exp(-np.clip(_sums(self, at, counts)[0], -30, 30)))


def _sums(model: Model, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's value, and the sum of its terms' vectors."""
    row = np.repeat(np.arange(len(counts)), counts)
    linear = np.bincount(row, model.weights[at], len(counts))
    vectors = model.vectors[at]
    total = np.stack([np.bincount(row, v, len(counts)) for v in vectors.T], axis=1)
    squares = np.bincount(row, (vectors**2).sum(axis=1), len(counts))
    return model.bias + linear + 0.5 * ((total**2).sum(axis=1) - squares), total


def telling_terms(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose presence depends most on the label."""
    all_terms, at = np.unique(np.concatenate(rows), return_inverse=True)
    label = np.repeat(toxic, [len(r) for r in rows])
    n = np.array([(~toxic).sum(), toxic.sum()], dtype=float)
    found = np.stack([np.bincount(at[~label], minlength=len(all_terms)), np.bincount(at[label], minlength=len(all_terms))])
    expected = found.sum(axis=0) * (n / n.sum())[:, None]
    missing, expected_missing = n[:, None] - found, n[:, None] - expected
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(a > 0, a * np.log(a / b), 0) for a, b in ((found, expected), (missing, expected_missing))]
    evidence = 2 * (parts[0] + parts[1]).sum(axis=0)
    return all_terms[evidence >= EVIDENCE]


def telling_pairs(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The common terms that change what another one says about the label.

    For two terms, texts fall into four groups: both, one, the other or neither. If terms
    only add up, the groups' mean labels do too, so what is left of "both and neither less
    the one and the other" is the pair's own. It counts if it is many standard errors long.
    """
    all_terms, at, found = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    common = np.minimum(found, len(rows) - found) >= max(2, COMMON * len(rows))
    place, inside = np.cumsum(common) - 1, common[at]
    present = np.zeros((len(rows), common.sum()), np.float32)
    present[np.repeat(np.arange(len(rows)), [len(r) for r in rows])[inside], place[at[inside]]] = 1
    label = np.where(toxic, 1 / toxic.mean(), -1 / (1 - toxic.mean())).astype(np.float32)  # both classes weigh the same
    telling = np.zeros(present.shape[1], dtype=bool)
    for first in range(0, present.shape[1], TOGETHER):
        block = present[:, first : first + TOGETHER]
        effect, variance, fewest = 0.0, 0.0, np.inf
        counts, sums, squares = (
            _four_groups((block * v[:, None]).T @ present, v @ block, v @ present, v.sum()) for v in (np.ones_like(label), label, label**2)
        )
        for n, total, square, sign in zip(counts, sums, squares, (1, -1, -1, 1), strict=True):
            fewest, n = np.minimum(fewest, n), np.maximum(n, 1)
            effect = effect + sign * total / n
            variance = variance + np.maximum(square / n, (label**2).mean()) / n
        telling |= ((fewest >= LEAST) & (np.abs(effect) >= PAIR_EVIDENCE * np.sqrt(variance))).any(axis=0)
    return all_terms[common][telling]


def _four_groups(both: np.ndarray, one: np.ndarray, other: np.ndarray, everything: float) -> tuple[np.ndarray, ...]:
    """Sums over texts with both terms, with only the one, with only the other, and with neither."""
    return both, one[:, None] - both, other - both, everything - one[:, None] - other + both


def fit(rows: list[np.ndarray], toxic: np.ndarray, steps: int = 100, decay: float = 1e-4) -> Model:
    """All texts at once, with a step for each parameter that shrinks as it moves.

    Both classes weigh the same; their true shares would only shift the threshold.
    """
    chosen = np.union1d(telling_terms(rows, toxic), telling_pairs(rows, toxic))
    random = np.random.default_rng(0)
    model = Model(
        {int(t): i for i, t in enumerate(chosen)}, 0.0, np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), FACTORS))
    )
    known = [[model.terms[t] for t in r.tolist() if t in model.terms] for r in rows]
    counts = np.fromiter(map(len, known), np.int64, len(known))
    at = np.fromiter(chain.from_iterable(known), np.int64, counts.sum())
    row = np.repeat(np.arange(len(rows)), counts)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    seen = [1e-8, np.full(len(chosen), 1e-8), np.full((len(chosen), FACTORS), 1e-8)]
    for _ in range(steps):
        value, total = _sums(model, at, counts)
        pull = weight * (1 / (1 + np.exp(-np.clip(value, -30, 30))) - toxic)
        by_vector = pull[row, None] * (total[row] - model.vectors[at])
        slopes = [
            pull.sum(),
            np.bincount(at, pull[row], len(chosen)) + decay * model.weights,
            np.stack([np.bincount(at, v, len(chosen)) for v in by_vector.T], axis=1) + decay * model.vectors,
        ]
        for i, slope in enumerate(slopes):
            seen[i] = seen[i] + slope**2
        model.bias -= 0.1 * slopes[0] / np.sqrt(seen[0])
        model.weights -= 0.1 * slopes[1] / np.sqrt(seen[1])
        model.vectors -= 0.02 * slopes[2] / np.sqrt(seen[2])
    return model


def _hashed(texts: list[bytes | None]) -> list[list[bytes]]:
    return [[np.array(sorted(terms(t)), "<u4").tobytes() for t in texts]]


def train(docs: DataFrame, label: str, text: str = "text", total: int = SAMPLE) -> Model | None:
    """A model from about ``total`` different texts with a label of 0 or 1; None unless there are both."""
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").cast("int").alias("toxic"))
    rows = sample(rows.where("toxic in (0, 1)"), "toxic", ["text"], total)
    hashed = map_texts(rows, [T.StructField("terms", T.BinaryType())], _hashed).distinct()
    found = sorted(map(tuple, hashed.toLocalIterator()))
    toxic = np.array([r[0] == 1 for r in found], dtype=bool)
    if not toxic.any() or toxic.all():
        return None
    return fit([np.frombuffer(r[1], "<u4") for r in found], toxic)


def score_toxicity(docs: DataFrame, model: Model | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, from 0 to 1, to each row of ``docs``; higher means toxic more likely.

    Null and empty texts have no terms and get the model's value for none. Without a
    model every score is 0. The whole text counts, however long; copies score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes | None]) -> list:
        return [shared.value.score([terms(t) for t in texts]) if shared.value else np.zeros(len(texts))]

    return map_texts(docs, [T.StructField("score", T.DoubleType())], score, text, keep_text)
