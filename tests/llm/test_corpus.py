"""Operators that compare documents, or learn from them, against brute force or held-out rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import components, decontamination, language, mixing, secret_scan, simhash, toxicity
from bazaar.llm.texts import stored
from tests.llm.conftest import prose


def groups(n, links):
    """The least member of each one's component."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(50 + rng.randrange(60), 50 + rng.randrange(60)) for _ in range(40)]
    links += [(200, i) for i in range(201, 260)] + [(7, 7), (3, 4)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = groups(300, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: expected[n] for n in linked}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_fingerprints_find_every_pair(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in [*values, 0, 7, (1 << 63)]})
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {(r.a, r.b) for r in found} == expected and len(found) == len(expected)


def test_variants_of_fingerprints_are_never_broadcast(spark, capsys):
    """A small table of fingerprints has over a hundred times as many variants, too many for one process."""
    values = stored(spark.range(2000).selectExpr("xxhash64(id) as fingerprint"))
    simhash.near_fingerprints(values).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def fingerprint(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts, no_docs):
    own = [fingerprint(t) for _, t, _ in texts]
    links = [(i, j) for i in range(len(own)) for j in range(i) if (own[i] ^ own[j]).bit_count() <= 3]
    least = groups(len(own), links)
    first = defaultdict(list)
    for i, (key, _, _) in enumerate(texts):
        first[least[i]].append(key)
    named = {g: min((k for k in keys if k is not None), default=None) for g, keys in first.items()}
    expected = Counter((k, own[i], named[least[i]]) for i, (k, _, _) in enumerate(texts))
    rows = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows) == expected
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(named.values())
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_one(no_docs).count() == 0


def overlap(text, items, size=10):
    def split(t):
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]

    row, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i : i + size]
            for at in range(len(row) - len(window) + 1):
                if row[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.update({str(item)} - {"None"})
    return len(row), len(hit), sorted(found)


@pytest.mark.parametrize("block", [50, 1_000_000])
def test_benchmark_items(spark, texts, no_docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = [(1, prose(5, 40)), (2, "Garden, WINDOW!"), (3, "word"), (4, None), (5, "  "), (None, "river river"), (10, prose(99, 30)), (11, prose(9, 12))]
    items += [(12, prose(1005, 5) + " " + " ".join(prose(8, 60).split()[20:31])), (3, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    extra = [(300, "so " + prose(99, 30).upper().replace(" ", ", ") + " end", "x"), (301, prose(99, 9), "x")]
    few = [t for t in texts if len(t[1] or "") < 10_000] + extra
    docs = spark.createDataFrame(few, "doc_id long, text string, items string")
    rows = decontamination.find_items(docs, benchmark).collect()
    expected = Counter((k, *map(str, overlap(t, items))) for k, t, _ in few)
    assert Counter((r.doc_id, str(r.n_words), str(r.n_hit), str(r["items"])) for r in rows) == expected
    assert decontamination.find_items(docs, benchmark.where("false")).where("n_hit > 0").count() == 0
    assert decontamination.find_items(no_docs, benchmark).count() == 0


def targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        result = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and result[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return result
        full |= over


def test_mix(docs, texts, no_docs):
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix(docs, size, mixing.quality_weight(F.col("text"), size)).withColumn("size", size).cache()
    rows = mixed.collect()
    assert len(rows) == len(texts)
    own, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r.size == len((r.text or "").split()) or " " in r.text
        assert 0 <= r.copies <= 3
        own[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    expected = targets(own)
    for r in rows:
        assert r.source_size == own[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= largest[s] / 2 + 1 for s in own)
    again = mixing.mix(docs.repartition(3), size, mixing.quality_weight(F.col("text"), size))
    assert Counter((r.doc_id, r.copies) for r in again.collect()) == Counter((r.doc_id, r.copies) for r in rows)
    assert mixing.mix(no_docs, size).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "'a' as text", "if(id < 3000, 'x', 'y') as source", "if(id % 2 = 0, 1.0, 0.2) as w")
    mixed = mixing.mix(rows, F.lit(1), F.col("w"), weights=(1.0, 5.0)).where("source = 'x' and copies = 1")
    good, poor = (mixed.where(f"doc_id % 2 = {i}").count() for i in (0, 1))
    assert good > 2 * poor > 0


def test_no_bin_of_keys_is_large(spark):
    """At any weight, also where all documents have the same low one."""
    for weight in (1.0, 1 / 6, 1 / 11, 1e-6):
        keys = spark.range(50_000).select((-F.log((F.col("id") + 0.5) / 50_000) / weight).alias("key"))
        bins = keys.groupBy(mixing.key_bin(F.col("key"))).count()
        assert bins.agg(F.max("count")).first()[0] < 100
    assert spark.range(1).select(mixing.key_bin(F.lit(-0.0))).first()[0] is not None


def test_language(spark, no_docs):
    letters = {"aa": "etaoin shrdl", "bb": "qxzjkv wypbg", "cc": "éüßäö nmrtea"}
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice(letters[name]) for _ in range(80)), name) for i in range(300) for name in [rng.choice(list(letters))]]
    rows += [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None), (903, "eta oin", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    held_out = [r for r in rows[:300] if r[0] % 3 == 1]
    assert np.mean([found[i].lang_pred == name for i, _, name in held_out]) > 0.97
    assert language.train(docs.where("false")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(no_docs, model).count() == 0


def test_language_is_learned_from_whole_texts(spark):
    """Made-up pages that all open with the same long notice; only what follows is in their language."""
    notice = prose(1, 1500)
    letters = {"xa": "abcdefg", "xb": "tuvwxyz"}

    def page(i, name):
        rng = random.Random(i)
        return " ".join("".join(rng.choice(letters[name]) for _ in range(5)) for _ in range(1500))

    rows = [(i, notice + " " + page(i, name), name) for i in range(40) for name in letters]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    best, _ = model.predict([page(100 + i, name).encode() for i in range(10) for name in letters])
    assert [model.languages[b] for b in best] == ["xa", "xb"] * 10


@pytest.mark.parametrize("module, label", [(language, "lang"), (toxicity, "toxic")])
def test_copies_count_once_in_training(spark, monkeypatch, module, label):
    seen = []
    monkeypatch.setattr(module, "fit", lambda rows, labels: seen.append(len(labels)))
    rows = [(prose(i, 20), i % 2) for i in range(40)] + [(prose(0, 20), 0)] * 1000
    module.train(spark.createDataFrame(rows, f"text string, {label} int"), text="text", label=label, total=100)
    assert seen == [40]


def test_codewords_differ():
    for n in (2, 3, 5, 12):
        codes = language.codewords(n)
        assert all((codes[i] != codes[j]).sum() >= codes.shape[1] // 4 + (n < 6) for i in range(n) for j in range(i))


def test_pairs_of_terms_make_a_text_toxic(spark, no_docs):
    """Made-up words: neither "blorf" nor "zanti" is toxic alone, only both together."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, f"{prose(i, 30)} {'blorf' * insult} {prose(i + 1000, 9)} {'zanti' * group}", int(insult and group)))
    docs = spark.createDataFrame([*rows, (901, None, 0), (902, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id % 5 <> 0"), "toxic")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == label for i, _, label in rows if i % 5 == 0]) > 0.97
    assert 0 <= found[901] == found[902] < 0.5
    assert toxicity.train(docs.where("toxic = 0"), "toxic") is None
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_pairs_tell_what_no_term_tells_alone():
    """Made-up words: a text is toxic if it has just one of "blorf" and "zanti", so each is as frequent in both classes."""
    rng = random.Random(9)
    rows, toxic = [], []
    for i in range(1200):
        one, other = i % 2, i // 2 % 2
        filler = " ".join(f"word{int(rng.paretovariate(0.6)) % 3000}" for _ in range(40))
        rows.append(toxicity.terms(f"{filler} {'blorf' * one} {prose(i, 10)} {'zanti' * other}".encode()))
        toxic.append(one != other)
    hashed, toxic = [np.array(sorted(r), "<u4") for r in rows], np.array(toxic)
    model = toxicity.fit(hashed[:900], toxic[:900])
    assert ((model.score(rows[900:]) >= 0.5) == toxic[900:]).mean() > 0.95


def test_secret_scan(spark, no_docs):
    """Keys and card numbers made up for this test."""
    rng = random.Random(5)

    def make(letters, n):
        return "".join(rng.choice(letters) for _ in range(n))

    rows = []
    for i in range(200):
        secret = i % 2
        value = make("0123456789abcdef", 32) if secret else make("0123456789", 16)
        rows.append((i, f"{prose(i, 12)}\n{'token = ' if secret else 'card '}{value} {prose(i + 1, 5)}", secret))
    rows += [(500, None, 0), (501, "", 0), (502, "password: correct.horse!battery", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = secret_scan.candidates(docs, path=None)
    assert {r.doc_id for r in found.collect()} == {i for i, _, _ in rows if i not in (500, 501)}
    reviewed = found.where("doc_id % 5 <> 0").join(docs.select("doc_id", "label"), "doc_id")
    result = secret_scan.scan(docs, secret_scan.train(reviewed), path=None).collect()
    assert all(r.is_secret == bool(r.doc_id % 2) for r in result if r.doc_id < 200)
    assert secret_scan.train(reviewed.where("label = 1")) is None
    assert secret_scan.scan(no_docs, None).count() == 0


def test_secrets_inside_tokens_and_in_a_row(spark):
    """Keys and passwords made up for this test."""
    keys = [f"{i}aB3dE5gH7jK9mN1pQ{i}" for i in range(6)]
    texts = {
        f'{{"api_key":"{keys[0]}","n":1,"token":"{keys[1]}"}}': keys[:2],
        f"see https://host.example/x?token={keys[0]}&key={keys[1]}#top": keys[:2],
        f"['{keys[0]}', '{keys[1]}'], `{keys[2]}` ({keys[3]}).": keys[:4],
        " ".join(keys): keys,
        "\n".join(f"NAME_{i}={k}" for i, k in enumerate(keys)): keys,
        f"password=ho,rse!staple&token={keys[0]}": ["ho,rse!staple", keys[0]],
        f"v1_database_password=horse!staple {keys[0]}==": ["v1_database_password", "horse!staple", f"{keys[0]}=="],
        f"token: {keys[0]}.{keys[1]}.x-y": [f"{keys[0]}.{keys[1]}.x-y"],
        "password: " + "ab!" * 100_000: ["ab!" * 100_000],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_scan.candidates(docs, path=None).orderBy("doc_id", "number").collect()
    for i, (text, expected) in enumerate(texts.items()):
        found = [r for r in rows if r.doc_id == i]
        assert [r.finding for r in found] == expected
        assert [r.number for r in found] == list(range(len(expected)))
        assert all(r.before + r.finding in text for r in found)
    assert [r.before for r in rows if r.doc_id == 0] == ['{"api_key":"', f'{keys[0]}","n":1,"token":"'[-40:]]
