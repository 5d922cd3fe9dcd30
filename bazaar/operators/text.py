"""Review text: keyed loading, labelled datasets, text normalisation,
length and word statistics, token encoding.

Everything is a built-in Spark expression (``regexp_*``, ``transform``,
``slice``, ``array_repeat``) with Java's Unicode character classes
(``(?U)``), so accents never split a word and no row is sent to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import collapse_whitespace, parse_timestamp
from bazaar.functions.stats import exact_quantiles, quantile_columns
from bazaar.operators.cleaning import first_row_per_key
from bazaar.operators.sampling import seeded_hash, top_k_per_group

def keyed_reviews(reviews_with_position: DataFrame) -> DataFrame:
    """First row per review id in file order, score as int and both text
    timestamps parsed; text is left exactly as stored."""
    first = first_row_per_key(reviews_with_position.where(F.col("review_id").isNotNull()), ["review_id"])
    return first.select(
        "review_id", "order_id", F.col("review_score").cast("int").alias("review_score"),
        "review_comment_title", "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def score_label(score) -> "F.Column":
    """Score 1-2 is negative (0), 3 neutral (1), 4-5 positive (2); anything
    else is null."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isin(1, 2), 0).when(s == 3, 1).when(s.isin(4, 5), 2).cast("int")


def sentiment_dataset(keyed: DataFrame, min_bytes: int = 20) -> DataFrame:
    """Messages stripped of surrounding spaces (U+0020 only) with at least
    ``min_bytes`` UTF-8 bytes, labelled from the score."""
    text = F.trim(F.col("review_comment_message"))
    return keyed.where(F.col("review_comment_message").isNotNull()).select(
        "review_id", text.alias("text_pt"), score_label("review_score").alias("label")
    ).where(F.octet_length("text_pt") >= min_bytes)


def normalize_text(dataset: DataFrame) -> DataFrame:
    """Whitespace runs collapsed to one space and ends stripped; empty texts
    and rows without a label dropped."""
    out = dataset.select("review_id", collapse_whitespace("text_pt").alias("text"), "label")
    return out.where((F.col("text") != "") & F.col("label").isNotNull())


WORD = r"[\p{L}\p{Nd}_]+"


def words(text) -> "F.Column":
    """Lower-cased words: maximal runs of Unicode letters, digits and underscore."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(WORD), 0)


def text_length_stats(norm: DataFrame) -> DataFrame:
    """Per label: n and, for characters (code points) and words (runs of
    non-whitespace), mean, sample deviation, min, exact median and max."""
    base = norm.select(
        "label",
        F.length("text").alias("chars"),
        F.regexp_count("text", F.lit(r"(?U)\S+")).alias("words"),
    )
    basic = base.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("chars").alias("chars_mean"), F.stddev_samp("chars").alias("chars_std"),
        F.min("chars").cast("int").alias("chars_min"), F.max("chars").cast("int").alias("chars_max"),
        F.avg("words").alias("words_mean"), F.stddev_samp("words").alias("words_std"),
        F.min("words").cast("int").alias("words_min"), F.max("words").cast("int").alias("words_max"),
    )
    long = base.select("label", F.explode(F.array(
        F.struct(F.lit("chars").alias("metric"), F.col("chars").cast("double").alias("v")),
        F.struct(F.lit("words").alias("metric"), F.col("words").cast("double").alias("v")),
    )).alias("_s")).select("label", "_s.metric", "_s.v")
    med = quantile_columns(exact_quantiles(long, "v", [0.5], by=["label", "metric"]), ["label", "metric"], {0.5: "med"})
    med = med.groupBy("label").agg(
        F.max(F.when(F.col("metric") == "chars", F.col("med"))).alias("chars_median"),
        F.max(F.when(F.col("metric") == "words", F.col("med"))).alias("words_median"),
    )
    out = basic.join(med, "label", "left")
    small = F.col("n") < 2
    return out.select(
        "label", "n", "chars_mean", F.when(~small, F.col("chars_std")).alias("chars_std"), "chars_min",
        "chars_median", "chars_max", "words_mean", F.when(~small, F.col("words_std")).alias("words_std"),
        "words_min", "words_median", "words_max",
    )


def top_words_by_label(norm: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per label, ties by word (code points)."""
    counts = norm.select("label", F.explode(words("text")).alias("word")).groupBy("label", "word").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    top = top_k_per_group(counts, ["label"], [F.desc("n"), F.asc("word")], k, id_col="word")
    return top.select("label", "rank", "word", "n")


def sample_per_label(norm: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """``k`` repeatable rows per label: the lowest seeded hashes of the id."""
    keyed = norm.withColumn("_h", seeded_hash(seed, "review_id"))
    top = top_k_per_group(keyed, ["label"], [F.asc("_h"), F.asc("review_id")], k, id_col="review_id")
    return top.select("review_id", "text", "label")


# Token ids reserved for the sequence markers.
PAD_ID, START_ID, END_ID = 0, 1, 2
FIRST_WORD_ID = 3
TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"


def encode_tokens(norm: DataFrame, max_len: int = 128, vocab_size: int = 30522, seed: int = 42) -> DataFrame:
    """Fixed-length token ids and attention mask per text.

    Tokens are lower-cased words and single punctuation marks. Each token's
    id is a seeded hash into ``vocab_size`` ids (the hashing trick), so no
    vocabulary has to be collected or broadcast and equal texts always get
    equal ids. The sequence is start, tokens, end, cut to ``max_len`` with
    the end marker kept last, then padded.
    """
    span = vocab_size - FIRST_WORD_ID
    toks = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    ids = F.transform(toks, lambda t: (F.pmod(F.xxhash64(F.lit(seed), t), F.lit(span)) + FIRST_WORD_ID).cast("int"))
    body = F.slice(ids, 1, max_len - 2)
    seq = F.concat(F.array(F.lit(START_ID)), body, F.array(F.lit(END_ID)))
    m = F.size(seq)
    pad = F.lit(max_len) - m
    return norm.select(
        "review_id",
        F.concat(seq, F.array_repeat(F.lit(PAD_ID), pad)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), m), F.array_repeat(F.lit(0), pad)).alias("attention_mask"),
        F.col("label").cast("bigint").alias("labels"),
    )


def class_weights(train_rows: DataFrame, label: str = "label", n_classes: int = 3) -> DataFrame:
    """Inverse-frequency weights N / (n_classes * n_label)."""
    total = train_rows.agg(F.count(F.lit(1))).scalar()
    counts = train_rows.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("weight", total.cast("double") / (F.lit(float(n_classes)) * F.col("n")))
