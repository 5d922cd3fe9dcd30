"""Texts encoded with a learned vocabulary come back as they were."""

from pyspark.sql import functions as F

from bazaar.operators import vocabulary
from bazaar.plans import text as text_jobs


def test_tokens_ids_and_round_trip(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "COMMON", 3)
    texts = ["Ruim. Não!", "bom bom-bom", "##a # ###", "a😀b 😀", "x_1 ½ é", "", "só uma vez"]
    table = spark.createDataFrame([(f"r{i}", t) for i, t in enumerate(texts + texts[:6])], "id string, text string")
    found = {r.id: r.t for r in table.select("id", vocabulary.tokens(F.col("text")).alias("t")).collect()}
    assert found["r0"] == ["Ruim", "##.", "Não", "##!"] and found["r2"] == ["#", "###", "##a", "#", "#", "###", "###"]
    learned = vocabulary.learn_vocabulary(table).cache()
    rows = sorted(learned.collect())
    assert [r.token_id for r in rows] == list(range(4, 4 + len(rows)))
    assert [r.token for r in rows] == [t for t, _ in sorted(((r.token, r.n) for r in rows), key=lambda x: (-x[1], x[0].encode()))]
    encoded = vocabulary.encode(table, learned, "id")
    assert encoded.where("id = 'r5'").first().token_ids == [vocabulary.START, vocabulary.END]
    back = {r.id: r.text for r in vocabulary.decode(encoded, learned, "id").collect()}
    assert back == {f"r{i}": t for i, t in enumerate(texts + texts[:6])} | {"r6": " ".join([vocabulary.UNKNOWN_TEXT] * 3)}


def test_stored_reviews_decode_to_their_texts(spark, odd):
    learned = text_jobs.learn_review_vocabulary(spark, odd)
    known = {r.token for r in learned.collect()}
    back = {r.review_id: r.text for r in text_jobs.decode_stored_reviews(spark, odd).collect()}
    reviews = text_jobs.normalize_review_text(spark, odd).withColumn("tokens", vocabulary.tokens(F.col("text"))).collect()
    assert back.keys() == {r.review_id for r in reviews}
    whole = [r for r in reviews if known.issuperset(r.tokens)]
    assert len(whole) > len(reviews) / 2 and all(back[r.review_id] == r.text for r in whole)
