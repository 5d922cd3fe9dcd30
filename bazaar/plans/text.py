"""Review-text jobs: keyed loading, labelled datasets, text statistics, token
encoding and the sentiment classifier. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import evaluation as ev
from bazaar.operators import models, text, vocabulary
from bazaar.operators.customers import value_shares
from bazaar.operators.sampling import stored_over_cores, stratified_split
from bazaar.plans.marketplace import Marketplace
from bazaar.session import dataset_path, durable_path
from bazaar.sources.store import (
    append_report,
    complete_version,
    latest_version,
    merge_new_keys,
    new_version,
    read_csv,
    write_csv,
    write_parquet,
)

log = logging.getLogger(__name__)

SEED = 42
SENTIMENT_MODEL = "sentiment"


def _keyed(spark, data_dir) -> DataFrame:
    return text.keyed_reviews(Marketplace(spark, data_dir).raw("order_reviews", with_position=True))


def load_keyed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reviews into a table keyed by review id: the first row per id in
    file order wins, stored rows are never replaced, and loading again
    inserts nothing twice."""
    return merge_new_keys(spark, durable_path(spark, data_dir, "reviews_keyed"), _keyed(spark, data_dir), "review_id")


def _dataset(spark, data_dir) -> DataFrame:
    return text.sentiment_dataset(_keyed(spark, data_dir))


def _normalized(spark, data_dir) -> DataFrame:
    return text.normalize_text(_dataset(spark, data_dir))


def sentiment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled review texts of at least 20 bytes, exported as CSV with
    backslash escapes and read back from that export."""
    path = dataset_path(spark, data_dir, "sentiment_export")
    write_csv(_dataset(spark, data_dir), path, dialect="escaped")
    return read_csv(spark, path, _dataset(spark, data_dir).schema, dialect="escaped")


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready texts: whitespace collapsed, empty or unlabelled dropped."""
    return _normalized(spark, data_dir)


def sentiment_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of normalised reviews per label."""
    return value_shares(_normalized(spark, data_dir), "label", keep_null=True)


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character and word length summaries per label."""
    return text.text_length_stats(_normalized(spark, data_dir))


def top_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent lower-cased words per label."""
    return text.top_words_by_label(_normalized(spark, data_dir), 20)


def sample_reviews_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three repeatable example reviews per label (seed 42)."""
    return text.sample_per_label(_normalized(spark, data_dir), 3, SEED)


def encode_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """128-long token ids and attention masks for every normalised review."""
    return text.encode_tokens(_normalized(spark, data_dir), 128)


def vocabulary_folder(spark: SparkSession, data_dir: str) -> str:
    return durable_path(spark, data_dir, "review_vocabulary")


def learn_review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words and marks that occur twice or more in the reviews, each with an
    id of its own. Stored together with all reviews encoded in full, so that a
    text model can be trained on ids and its output turned back into text."""
    reviews = _normalized(spark, data_dir)
    version = new_version(vocabulary_folder(spark, data_dir))
    learned = write_parquet(vocabulary.learn_vocabulary(reviews), f"{version}/vocabulary")
    write_parquet(vocabulary.encode(reviews, learned, "review_id"), f"{version}/reviews")
    complete_version(spark, version)
    return learned


def decode_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts of the encoded reviews that were stored last."""
    version = latest_version(spark, vocabulary_folder(spark, data_dir))
    encoded, learned = (spark.read.parquet(f"{version}/{name}") for name in ("reviews", "vocabulary"))
    return vocabulary.decode(encoded, learned, "review_id")


def _split(spark, data_dir) -> DataFrame:
    return stratified_split(_normalized(spark, data_dir), "label", "review_id", SEED)


def sentiment_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency class weights from the training split."""
    return text.class_weights(_split(spark, data_dir).where(F.col("split") == "train"))


def model_folder(spark, data_dir, name: str) -> str:
    """Folder of a model's versions, each with the model, its history and, where it has one, its threshold."""
    return durable_path(spark, data_dir, "models", name)


def latest_or_train(spark, data_dir, name: str, train) -> str:
    """The newest saved version of a model. Without one it is trained first, which is logged."""
    try:
        return latest_version(spark, model_folder(spark, data_dir, name))
    except FileNotFoundError as missing:
        log.warning("%s; training %s now", missing, name)
        train(spark, data_dir)
        return latest_version(spark, model_folder(spark, data_dir, name))


def fit_sentiment(spark: SparkSession, data_dir: str):
    """Fit the weighted classifier on the training split, save it, and store
    its training history. Returns (model, split rows)."""
    split = stored_over_cores(_split(spark, data_dir))
    train = split.where(F.col("split") == "train")
    weights = text.class_weights(train).select("label", "weight")
    model = models.fit_sentiment_model(train.join(F.broadcast(weights), "label", "inner"))
    version = new_version(model_folder(spark, data_dir, SENTIMENT_MODEL))
    models.save_model(model, f"{version}/model")
    history = models.training_loss_rows(spark, SENTIMENT_MODEL, models.objective_history(model.stages[-1]))
    val = models.class_probabilities(model.transform(split.where(F.col("split") == "validation")), 3)
    write_parquet(history.unionByName(models.validation_loss(val, SENTIMENT_MODEL)), f"{version}/history")
    complete_version(spark, version)
    return model, split


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and class probabilities for the test reviews of a freshly
    trained, saved, class-weighted classifier."""
    model, split = fit_sentiment(spark, data_dir)
    test = split.where(F.col("split") == "test")
    return models.sentiment_scores(model, test).select(
        "review_id", "label", "prediction", "p_negative", "p_neutral", "p_positive"
    )


def saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved sentiment model, training it first if needed."""
    return latest_or_train(spark, data_dir, SENTIMENT_MODEL, fit_sentiment) + "/model"


def _saved_model(spark, data_dir):
    return models.load_model(saved_model_path(spark, data_dir))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised review scored by the saved classifier: class and
    percentages per class."""
    scores = models.sentiment_scores(_saved_model(spark, data_dir), _normalized(spark, data_dir))
    return models.percent_columns(scores)


def write_model_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Store a (model, label, metric, value) report in a table partitioned by
    model. It takes the place of the earlier reports of its models, which stay
    on disk but are no longer returned."""
    return append_report(spark, path, report.select("model", "label", "metric", "value"), "model")


def metrics_path(spark, data_dir) -> str:
    return durable_path(spark, data_dir, "model_metrics")


def sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the sentiment classifier; the test report
    replaces this model's earlier report in the metrics table."""
    model, split = fit_sentiment(spark, data_dir)
    scored = models.sentiment_scores(model, split.where(F.col("split") == "test"))
    report = ev.classification_report(scored, [0, 1, 2], SENTIMENT_MODEL, label="label")
    report = report.where(~((F.col("label").isin("macro avg", "weighted avg")) & (F.col("metric") == "support")))
    stored = write_model_report(spark, report, metrics_path(spark, data_dir))
    return stored.where(F.col("model") == SENTIMENT_MODEL)
