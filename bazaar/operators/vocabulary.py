"""A vocabulary of words and marks learned from texts, encoding with it, and decoding.

Tokens are runs of letters, digits and underscores, and every other character but the
space. One that follows another without a space is written with ``##`` in front, so the
tokens hold the whole text, except for runs of spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.sampling import order_rank

PAD, UNKNOWN, START, END = range(4)
FIRST = 4
JOINED = "##"
#: How an unknown token is decoded.
UNKNOWN_TEXT = "[UNK]"
#: The most frequent tokens make up most of a text. So many are looked up without a shuffle.
COMMON = 4096


def tokens(text: Column) -> Column:
    """The tokens of a text without leading or doubled spaces, in order."""
    found = F.regexp_extract_all(text, F.lit(r" ?(?:[\p{L}\p{Nd}_]+|[^ ])"), 0)
    return F.transform(
        found, lambda t, i: F.when(t.startswith(" "), F.substr(t, F.lit(2))).when(i > 0, F.concat(F.lit(JOINED), t)).otherwise(t)
    )


def learn_vocabulary(texts: DataFrame, text: str = "text", least: int = 2) -> DataFrame:
    """``token_id``, ``token`` and ``n`` of all tokens that occur at least ``least`` times.

    Ids run without gaps from 4 on, the most frequent first, ties in code-point order.
    """
    counts = texts.select(F.explode(tokens(F.col(text))).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = order_rank(counts.where(F.col("n") >= least), [F.desc("n"), F.asc("token")])
    return ranked.select((F.col("rank") + FIRST).cast("int").alias("token_id"), "token", "n")


def _looked_up(rows: DataFrame, vocabulary: DataFrame, by: str) -> DataFrame:
    """Left join with the vocabulary. Its common tokens are few and go to the rows; only the rest moves."""
    common = F.broadcast(vocabulary.where(F.col("token_id") < FIRST + COMMON).withColumn("_common", F.lit(True)))
    first = rows.join(common, by, "left")
    rest = first.where("_common is null").select(rows.columns).join(vocabulary.where(F.col("token_id") >= FIRST + COMMON), by, "left")
    return first.where("_common").drop("_common").unionByName(rest)


def encode(texts: DataFrame, vocabulary: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Each text's ``key``, unique and not null, and its ``token_ids`` in full, from the start to the end mark."""
    there = texts.select(key, F.posexplode(tokens(F.col(text))).alias("at", "token"))
    found = _looked_up(there, vocabulary.select("token_id", "token"), "token")
    ids = found.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("token_id", F.lit(UNKNOWN)).alias("id")))).alias("ids"))
    ids = texts.select(key).join(ids, key, "left")
    return ids.select(key, F.concat(F.array(F.lit(START)), F.coalesce("ids.id", F.array().cast("array<int>")), F.array(F.lit(END))).alias("token_ids"))


def decode(encoded: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Each ``key`` with the ``text`` that its ``token_ids`` stand for; exactly the encoded one if all tokens were known."""
    there = encoded.select(key, F.posexplode("token_ids").alias("at", "token_id")).where(~F.col("token_id").isin(PAD, START, END))
    found = _looked_up(there, vocabulary.select("token_id", "token"), "token_id")
    token = F.coalesce("token", F.lit(UNKNOWN_TEXT))
    joined = token.startswith(JOINED) & (F.length(token) > len(JOINED))
    part = F.when(joined, F.substr(token, F.lit(len(JOINED) + 1))).otherwise(F.concat(F.lit(" "), token))
    texts = found.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", part.alias("part")))).alias("parts"))
    text = F.substr(F.array_join("parts.part", ""), F.lit(2))
    return encoded.select(key).join(texts, key, "left").select(key, F.coalesce(text, F.lit("")).alias("text"))
