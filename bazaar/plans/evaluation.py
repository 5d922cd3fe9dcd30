"""Evaluation reports on a fixed stand-in score, so curves, thresholds and
reports can be checked exactly without a trained model. Each takes
``(spark, data_dir)``.

The stand-in score of a person is round(v / (v + 100), 4) with v the first
order's payment value: a monotone, repeatable score with many ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import evaluation as ev
from bazaar.plans import forecasting
from bazaar.plans.marketplace import Marketplace
from bazaar.plans.text import metrics_path, write_model_report
from bazaar.session import checkpoint_root

STANDIN_MODEL = "repeat_standin"
FORECAST_STANDIN_MODEL = "forecast_standin"


def standin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = Marketplace(spark, data_dir).repeat_purchase_features
    v = F.col("payment_value").cast("double")
    return feats.select(
        "customer_unique_id", F.col("y_repeat_90d").alias("y"), F.round(v / (v + 100), 4).alias("score")
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct stand-in score."""
    return ev.precision_recall_curve(standin_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in threshold of highest F1, ties to the lowest."""
    return ev.best_f1_threshold(precision_recall_curve(spark, data_dir))


def _best_threshold(best: DataFrame):
    return F.coalesce(best.select("threshold").scalar(), F.lit(0.5))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in classes: score strictly above the best-F1 threshold."""
    scores = standin_scores(spark, data_dir)
    return ev.apply_threshold(scores, _best_threshold(best_f1_threshold(spark, data_dir))).select(
        "customer_unique_id", "y", "score", "prediction"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores."""
    return ev.roc_auc(standin_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-style report of the stand-in classifier: per class, averages,
    accuracy, ROC AUC and the threshold used."""
    return _report(_stored_scores(spark, data_dir))


def _stored_scores(spark, data_dir) -> DataFrame:
    """The stand-in scores, worked out once: a report reads them several times."""
    checkpoint_root(spark)
    return standin_scores(spark, data_dir).checkpoint()


def _report(scores: DataFrame) -> DataFrame:
    t = _best_threshold(ev.best_f1_threshold(ev.precision_recall_curve(scores)))
    report = ev.classification_report(ev.apply_threshold(scores, t), [0, 1], STANDIN_MODEL)
    auc = ev.roc_auc(scores).select("auc")
    extra = auc.select(
        F.explode(F.array(
            F.struct(F.lit("roc_auc").alias("metric"), F.col("auc").cast("double").alias("value")),
            F.struct(F.lit("threshold").alias("metric"), t.cast("double").alias("value")),
        )).alias("_s")
    ).select(F.lit(STANDIN_MODEL).alias("model"), F.lit("all").alias("label"), "_s.metric", "_s.value")
    return report.unionByName(extra)


def write_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stand-in classification report, then the stand-in forecast
    errors, then the classification report again, each replacing only its
    own model's rows; returns the stored table."""
    path, scores = metrics_path(spark, data_dir), _stored_scores(spark, data_dir)
    write_model_report(spark, _report(scores), path)
    errors = ev.unpivot_metrics(forecasting.forecast_errors(spark, data_dir), FORECAST_STANDIN_MODEL)
    write_model_report(spark, errors, path)
    stored = write_model_report(spark, _report(scores), path)
    return stored.where(F.col("model").isin(STANDIN_MODEL, FORECAST_STANDIN_MODEL))
