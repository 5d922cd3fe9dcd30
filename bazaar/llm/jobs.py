"""The operators applied to a folder of tables: each job takes (spark, folder) and returns a DataFrame.

A folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality, toxic) as Parquet. Tokenizer files are looked for in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    byte_pairs,
    collocations,
    decontamination,
    language,
    mixing,
    quality,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from bazaar.llm.texts import stored

SHARDS = 16
FILE_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "word_bpe_49k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_TOKENS = 2048


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    """The content of a tokenizer file; tasks get it from here and need no file of their own."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id among its near duplicates."""
    rows = simhash.near_duplicates(documents(spark, folder))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 16 and place in it, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.place(rows, "doc_id", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_hash(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").distinct()
    # Ids are drawn before texts are looked up, and their number is bounded, so no text is shuffled.
    drawn = language.sample(labels.where((language.remainder("doc_id", 5) != 0) & F.col("toxic").isin(0, 1)), "toxic", ["doc_id"], toxicity.SAMPLE)
    labelled = stored(docs.join(F.broadcast(drawn), "doc_id"))
    scored = toxicity.score_toxicity(docs, toxicity.train(labelled, "toxic"))
    held_out = language.remainder("doc_id", 5) == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compression_limits(spark: SparkSession, folder: str, docs: DataFrame) -> quality.Limits:
    """How well good documents pack, learned from four fifths of those labelled good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.learn_limits(docs, labels.where((F.col("quality") == 1) & (language.remainder("doc_id", 5) != 0)))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts of words, symbols and repetition, and whether its compression passes."""
    docs = documents(spark, folder).select("doc_id", "text")
    rows = quality.judge_quality(docs, limits=compression_limits(spark, folder, docs))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunk_share"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words lie in passages of benchmark items, and of which items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = decontamination.find_items(documents(spark, folder).select("doc_id", "text"), benchmark)
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and tell from these where each one lies and its ids' checksum."""
    return token_file_index(spark, documents(spark, folder))


def token_file_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` to new token files, read them back, and describe each document's ids."""
    files = token_files.write_tokens(docs, tokenizer(FILE_TOKENIZER), token_files.new_folder(spark))
    rows = token_files.read_tokens(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(rows, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    words = mixing.word_count(F.col("text"))
    rows = stored(
        documents(spark, folder).select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("digest"), "text")
        .withColumn("weight", mixing.quality_weight(F.col("text"), F.col("size"))).drop("text")
    )
    mixed = mixing.mix(rows, F.col("size"), F.col("weight"), ("doc_id", "digest"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of them."""
    docs = documents(spark, folder)
    model = language.train(docs.where(language.remainder("doc_id", 3) != 1))
    rows = language.identify(docs.select("doc_id", "text"), model)
    held_out = language.remainder("doc_id", 3) == 1
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    rows = token_counts.count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer(COUNT_TOKENIZER))
    return rows.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids by a rank file, and the text decoded from them, as checksums."""
    ranks = tokenizer(RANKS).encode()
    encoded = byte_pairs.encode(documents(spark, folder).select("doc_id", "text"), ranks)
    rows = byte_pairs.decode(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return rows.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.mine_phrases(documents(spark, folder).select("text", "lang"))
