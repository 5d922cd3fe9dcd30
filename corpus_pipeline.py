"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with all
their columns; the last one returns what it wrote of each. Every stage's result is
written as Parquet and read again for the next. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import decontamination, jobs, mixing, quality, simhash
from bazaar.llm.texts import stored


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one, so that none clashes with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("__"), *others).alias("__others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed rows with the columns of ``docs`` again, and no others."""
    others = rows.schema["__others"].dataType.names
    return rows.select(*(F.col(f"__others.`{c}`" if c in others else f"`{c}`").alias(c) for c in docs.columns))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the word rules and the compression bands.

    Null and empty texts go, as do all others of fewer than 50 words. Copies are judged alike.
    """
    limits = jobs.compression_limits(spark, folder, docs)
    return unpacked(quality.judge_quality(packed(docs, "text"), keep_text=True, limits=limits).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Null and texts without words are copies of each other. A null id comes last, and one of several equal rows stays.
    """
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without a passage of a benchmark item, null and empty texts among them."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return unpacked(decontamination.find_items(packed(docs, "text"), benchmark, keep_text=True).where("n_hit = 0"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents, so that each source has its share of the words.

    Texts without words have nothing to add; they stay or go with the others of their source.
    A null source is one of its own. Equal rows are drawn one by one.
    """
    words = mixing.word_count(F.col("text"))
    mixed = mixing.mix(packed(docs, "doc_id", "text", "source"), words, mixing.quality_weight(F.col("text"), words))
    return unpacked(mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files and return, as read from these, where each one lies.

    A null or empty text has only the id that ends a document; null ids come first.
    """
    return jobs.token_file_index(spark, docs)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
