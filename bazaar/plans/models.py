"""Repeat-purchase modelling jobs: split, scaling, encoding, oversampling,
the two-hidden-layer classifier, tuning, scoring and the end-to-end job.
Each takes ``(spark, data_dir)``.

Fitted parameters (scaler, categories) are small and are turned into a SQL
stage of the saved ``PipelineModel``, so scoring new rows applies exactly
the training transforms.
"""

from __future__ import annotations

import random
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import evaluation as ev
from bazaar.operators import features as fe
from bazaar.operators import models
from bazaar.operators.networks import Network, train_networks
from bazaar.operators.sampling import stratified_split as split_rows
from bazaar.plans import text as text_jobs
from bazaar.plans.marketplace import Marketplace
from bazaar.session import checkpoint_root
from bazaar.sources.store import complete_version, new_version, write_parquet

SEED = 42
MODEL = "repeat_purchase"
UNITS = (64, 128, 192, 256)
RATES = (0.01, 0.001, 0.0001)
TRIALS = 15
#: Models that are scored at the same time: one alone leaves most of a cluster idle.
AT_ONCE = 4
TRIAL_ITER = 20
FINAL_ITER = 60


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _features(spark, data_dir) -> DataFrame:
    return Marketplace(spark, data_dir).repeat_purchase_features


def _split(spark, data_dir) -> DataFrame:
    """Person features with their split, checkpointed (lineage cut)."""
    return _checkpoint(split_rows(_features(spark, data_dir), fe.LABEL, fe.PERSON, SEED))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/10/10 split of the person features keeping label shares."""
    return _split(spark, data_dir).select(fe.PERSON, "split", fe.LABEL)


def _fitted(split: DataFrame):
    train = split.where(F.col("split") == "train")
    return fe.fit_scaler(train), fe.fit_categories(train)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine numeric features standardised with training means and
    population deviations."""
    split = _split(spark, data_dir)
    scaler, _ = _fitted(split)
    return fe.standard_scale(split, scaler).select(fe.PERSON, "split", *fe.NUMERIC)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator row per person and training category."""
    split = _split(spark, data_dir)
    _, cats = _fitted(split)
    return fe.one_hot_long(split, cats)


def feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories the fitted encoder knows per text feature, in index order."""
    _, cats = _fitted(_split(spark, data_dir))
    return fe.category_table(spark, cats)


def _assembled(split: DataFrame, scaler, cats, unknown_to_others=False) -> DataFrame:
    stage = SQLTransformer(statement=fe.features_sql(scaler, cats, unknown_to_others))
    return stage.transform(split)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature array per person: scaled numbers, then indicators."""
    split = _split(spark, data_dir)
    scaler, cats = _fitted(split)
    return _assembled(split, scaler, cats).select(fe.PERSON, "split", "features", fe.LABEL)


def _balanced(spark, data_dir, split, scaler) -> DataFrame:
    train = fe.standard_scale(split.where(F.col("split") == "train"), scaler).withColumnRenamed(fe.PERSON, "row_id")
    return _checkpoint(fe.oversample_minority(train, _checkpoint, k=5, seed=SEED))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows up to equal label counts."""
    split = _split(spark, data_dir)
    scaler, _ = _fitted(split)
    return _balanced(spark, data_dir, split, scaler)


def _raw_space(balanced: DataFrame, scaler) -> DataFrame:
    """Undo the scaling of balanced rows so that the saved pipeline, which
    scales, can be trained on them and then score raw feature rows."""
    exprs = [(F.col(c) * F.lit(s) + F.lit(m)).alias(c) for c, (m, s) in scaler.items()]
    keep = [c for c in balanced.columns if c not in scaler]
    return balanced.select(*keep, *exprs)


def _pipeline(scaler, cats, units_1, units_2, rate, max_iter, initial_weights=None):
    n_inputs = len(fe.NUMERIC) + len(fe.indicator_categories(cats))
    inner = models.mlp_pipeline(n_inputs, units_1, units_2, rate, max_iter=max_iter, seed=SEED)
    if initial_weights is not None:
        inner.getStages()[-1].setInitialWeights(initial_weights)
    stage = SQLTransformer(statement=fe.features_sql(scaler, cats, unknown_to_others=True))
    inner.setStages([stage, *inner.getStages()])
    return inner


def _train(scaler, cats, balanced, settings, steps):
    """Train a network for each (units_1, units_2, rate, first weights or None), all of them in the same passes
    over the rows. Returns their pipeline models and their losses, at first and after each step."""
    one_row = _checkpoint(balanced.limit(1))

    def model(units_1, units_2, rate, weights):
        # Without steps, a fit only puts the given or seeded weights in place.
        return _pipeline(scaler, cats, units_1, units_2, rate, 0, weights).fit(one_row)

    with ThreadPool(AT_ONCE) as pool:
        first = [m.stages[-1] for m in pool.starmap(model, settings)]
        found = [Network(tuple(m.getLayers()), s[2], m.weights.toArray()) for m, s in zip(first, settings)]
        rows = SQLTransformer(statement=fe.features_sql(scaler, cats, unknown_to_others=True)).transform(balanced)
        train_networks(rows, "features", fe.LABEL, found, steps)
        fitted = pool.starmap(model, [(*s[:3], Vectors.dense(n.weights)) for s, n in zip(settings, found)])
    return fitted, [n.losses for n in found]


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Label ``y`` and ``score`` of all rows, worked out once however often a report reads them."""
    return _checkpoint(models.repeat_probability(model, rows).select(F.col(fe.LABEL).alias("y"), "score"))


def _auc(model: PipelineModel, rows: DataFrame) -> float:
    v = ev.roc_auc(_scored(model, rows)).first()["auc"]
    return float("nan") if v is None else float(v)


def _trials(seed: int = SEED, n: int = TRIALS):
    rnd = random.Random(seed)
    return [(i + 1, rnd.choice(UNITS), rnd.choice(UNITS), rnd.choice(RATES)) for i in range(n)]


def _prepare(spark, data_dir):
    split = _split(spark, data_dir)
    scaler, cats = _fitted(split)
    balanced = _raw_space(_balanced(spark, data_dir, split, scaler), scaler)
    return split, scaler, cats, balanced


def _tune(spark, data_dir, split, scaler, cats, balanced):
    val = split.where(F.col("split") == "validation")

    trials = _trials()
    fitted, _ = _train(scaler, cats, balanced, [(*trial[1:], None) for trial in trials], TRIAL_ITER)
    with ThreadPool(AT_ONCE) as pool:
        aucs = pool.map(lambda model: _auc(model, val), fitted)
    rows = [(*trial, auc) for trial, auc in zip(trials, aucs)]
    weights = {trial[0]: model.stages[-1].weights for trial, model in zip(trials, fitted)}
    best = min(rows, key=lambda r: (-(r[4] if r[4] == r[4] else -1.0), r[0]))
    table = [(t, u1, u2, lr, auc if auc == auc else None, t == best[0]) for t, u1, u2, lr, auc in rows]
    return table, (*best, weights[best[0]])


def _save_threshold(spark, path: str, threshold: float) -> None:
    spark.createDataFrame([(float(threshold),)], "threshold double").write.mode("overwrite").parquet(path)


def _train_final(spark, data_dir, split, scaler, cats, balanced, best):
    """Train the chosen settings further (from the chosen trial's weights
    when given), save the model with its threshold and history."""
    _, u1, u2, rate, _, start = best
    (model,), (losses,) = _train(scaler, cats, balanced, [(u1, u2, rate, start)], FINAL_ITER)
    version = new_version(text_jobs.model_folder(spark, data_dir, MODEL))
    models.save_model(model, f"{version}/model")
    val = _scored(model, split.where(F.col("split") == "validation"))
    best_t = ev.best_f1_threshold(ev.precision_recall_curve(val))
    row = best_t.first()
    threshold = 0.5 if row is None else float(row["threshold"])
    _save_threshold(spark, f"{version}/threshold", threshold)
    history = models.training_loss_rows(spark, MODEL, losses)
    val_loss = models.validation_loss(
        val.withColumn("_p", F.array(1 - F.col("score"), F.col("score"))), MODEL, label="y"
    )
    write_parquet(history.unionByName(val_loss), f"{version}/history")
    complete_version(spark, version)
    return model, threshold


def train_repeat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split repeat probabilities from a network trained on balanced
    training rows; the model and its feature transforms are saved."""
    split, scaler, cats, balanced = _prepare(spark, data_dir)
    best = (0, 128, 64, 0.01, None, None)
    model, _ = _train_final(spark, data_dir, split, scaler, cats, balanced, best)
    test = split.where(F.col("split") == "test")
    return models.repeat_probability(model, test).select(fe.PERSON, fe.LABEL, "score")


def tune_repeat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random search over widths and learning rates; the best
    validation ROC AUC is trained further and saved."""
    split, scaler, cats, balanced = _prepare(spark, data_dir)
    table, best = _tune(spark, data_dir, split, scaler, cats, balanced)
    _train_final(spark, data_dir, split, scaler, cats, balanced, best)
    return spark.createDataFrame(
        table, "trial int, units_1 int, units_2 int, learning_rate double, val_auc double, chosen boolean"
    )


def _saved(spark, data_dir):
    version = text_jobs.latest_or_train(spark, data_dir, MODEL, train_repeat_classifier)
    threshold = spark.read.parquet(f"{version}/threshold").first()["threshold"]
    return models.load_model(f"{version}/model"), float(threshold)


def score_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat probability and class (strictly above the saved threshold) of
    every person, from the saved model and its transforms."""
    model, threshold = _saved(spark, data_dir)
    scored = models.repeat_probability(model, _features(spark, data_dir))
    return scored.select(
        fe.PERSON, F.col("score").alias("probability"),
        F.when(F.col("score") > F.lit(threshold), 1).otherwise(0).cast("int").alias("prediction"),
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per iteration and validation loss of the repeat-purchase
    and sentiment models (fitting them if they have not been trained)."""
    parts = []
    for name, fit in ((MODEL, train_repeat_classifier), (text_jobs.SENTIMENT_MODEL, text_jobs.fit_sentiment)):
        version = text_jobs.latest_or_train(spark, data_dir, name, fit)
        parts.append(spark.read.parquet(f"{version}/history"))
    return parts[0].unionByName(parts[1]).select("model", "kind", F.col("iteration").cast("int"), "loss")


DEFAULT_BINS = ("0-5", "6-11", "12-17", "18-24")


def assign_labelled_bins(spark: SparkSession, data_dir: str, labels=DEFAULT_BINS) -> DataFrame:
    """The narrowest matching bin label for each person's first-order
    installment count."""
    pay = Marketplace(spark, data_dir).first_order_payment.select(fe.PERSON, "payment_installments")
    bins = spark.createDataFrame(list(enumerate(labels)), "position int, label string")
    return fe.assign_bins(pay, "payment_installments", bins, fe.PERSON)


def repeat_purchase_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, scale, encode, oversample, tune, threshold on validation and
    evaluate on test; saves the model and replaces its metrics report."""
    split, scaler, cats, balanced = _prepare(spark, data_dir)
    _, best = _tune(spark, data_dir, split, scaler, cats, balanced)
    model, threshold = _train_final(spark, data_dir, split, scaler, cats, balanced, best)
    test = models.repeat_probability(model, split.where(F.col("split") == "test")).select(
        F.col(fe.LABEL).alias("y"), "score"
    )
    test = _checkpoint(ev.apply_threshold(test, threshold))
    report = ev.classification_report(test, [0, 1], MODEL)
    report = report.where(~(F.col("label").isin("macro avg", "weighted avg") & (F.col("metric") == "support")))
    auc = ev.roc_auc(test).select("auc")
    extra = auc.select(F.explode(F.array(
        F.struct(F.lit("roc_auc").alias("metric"), F.col("auc").cast("double").alias("value")),
        F.struct(F.lit("threshold").alias("metric"), F.lit(threshold).cast("double").alias("value")),
    )).alias("_s")).select(F.lit(MODEL).alias("model"), F.lit("all").alias("label"), "_s.metric", "_s.value")
    stored = text_jobs.write_model_report(spark, report.unionByName(extra), text_jobs.metrics_path(spark, data_dir))
    return stored.where(F.col("model") == MODEL)
