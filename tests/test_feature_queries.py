"""The queries that prepare person features and review labels, against the same figures worked out in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from bazaar.plans import text
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/sf0.001"


def test_review_labels(spark, folder):
    reviews = text._normalized(spark, folder).toPandas()
    counts = reviews["label"].value_counts()
    shares = {r.label: (r.n, r.share) for r in text.sentiment_label_shares(spark, folder).collect()}
    assert shares == {k: (n, pytest.approx(n / len(reviews))) for k, n in counts.items()}

    drawn = text.sample_reviews_per_label(spark, folder).toPandas()
    assert drawn["label"].value_counts().to_dict() == counts.clip(upper=3).to_dict()
    assert len(drawn.merge(reviews[["review_id", "text", "label"]].drop_duplicates())) == len(drawn)
    again = text.sample_reviews_per_label(spark, folder).toPandas()
    assert set(drawn["review_id"]) == set(again["review_id"])


def test_class_weights(spark, folder):
    train = text._split(spark, folder).where("split = 'train'").toPandas()["label"].value_counts()
    found = {r.label: (r.n, r.weight) for r in text.sentiment_class_weights(spark, folder).collect()}
    assert found == {k: (n, pytest.approx(train.sum() / (3 * n))) for k, n in train.items()}
