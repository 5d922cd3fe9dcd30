"""The jobs over a folder of tables, and the stages of the corpus pipeline, on small made-up tables."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from struct import pack
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bazaar.llm import jobs

from .conftest import prose

PASSAGE = "seven quiet engineers measured the old copper bridge before the winter storm reached their northern valley"
#: Extra columns of the documents, all named like something that an operator adds.
EXTRA = ["ratio", "kept", "n_words", "items", "target", "copies", "size", "score", "shard", "n_hit"]


def fold(key, divisor: int) -> int:
    return crc32(str(key).encode()) % divisor


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    rows = [(i, prose(i, 60 + i % 90), ["en", "de"][i % 2], f"s{i % 4}") for i in range(120)]
    rows += [(200 + i, prose(i, 60 + i % 90), "en", "s1") for i in range(6)]  # copies of the first ones
    rows += [(300, f"{prose(300, 80)} {PASSAGE.upper()} {prose(301, 50)}", "en", "s2"), (301, "spam and eggs " * 90, "en", "s2")]
    rows += [(302, None, None, None), (303, "", "en", "s0"), (304, "12 34 ½", "de", None), (305, "".join(rng.choices("abcdefgh", k=3000)), "en", "s3")]
    return rows


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    names = ", ".join(f"{n} int" for n in EXTRA)
    table = spark.createDataFrame([(*r, *range(len(EXTRA))) for r in rows], f"doc_id long, text string, lang string, source string, {names}")
    table.repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", PASSAGE), ("b2", "never found anywhere " * 5), ("b3", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(r[0], int(r[0] < 300), r[0] % 2) for r in rows[:-3]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def by_id(df) -> dict:
    found = {r.doc_id: r.asDict() for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_near_duplicate_groups(spark, folder, rows):
    found = by_id(jobs.near_duplicate_groups(spark, folder))
    assert found.keys() == {r[0] for r in rows}
    assert all(found[200 + i]["component_id"] == i and found[200 + i]["fingerprint"] == found[i]["fingerprint"] for i in range(6))
    assert found[302] == {"doc_id": 302, "fingerprint": "0" * 16, "component_id": 302}


def test_shard_documents(spark, folder, rows):
    found = by_id(jobs.shard_documents(spark, folder))
    slots = defaultdict(list)
    for key, text, *_ in rows:
        r, data = found[key], (text or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, crc32(data), "key")
        assert r["grown_shard"] in (r["shard"], jobs.SHARDS)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_rules(spark, folder, rows):
    found = by_id(jobs.quality_rules(spark, folder))
    for key, text, *_ in rows:
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        many = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)})
        r = found[key]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), repeated)
        assert r["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert sum(found[i]["kept"] for i in range(120)) > 110


def test_benchmark_overlap(spark, folder, rows):
    found = by_id(jobs.benchmark_overlap(spark, folder))
    hit = found.pop(300)
    assert (hit["n_hit"], hit["n_items"], hit["items_sha256"], hit["contaminated"]) == (len(PASSAGE.split()), 1, sha256(b"b1").hexdigest(), True)
    assert all((r["n_hit"], r["items_sha256"], r["contaminated"]) == (0, sha256(b"").hexdigest(), False) for r in found.values())


def test_token_files(spark, folder, rows):
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], jobs.FILE_TOKENIZER)))
    found, start = by_id(jobs.write_token_files(spark, folder)), 0
    for key, text, *_ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[key] == {"doc_id": key, "start": start, "n_tokens": len(ids), "ids_crc32": crc32(pack(f"<{len(ids)}I", *ids))}
        start += len(ids)


def test_token_counts(spark, folder, rows):
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], jobs.COUNT_TOKENIZER)))
    found = by_id(jobs.count_document_tokens(spark, folder))
    for key, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[key] == {"doc_id": key, "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 2048}


def test_mix_sources(spark, folder, rows):
    found = by_id(jobs.mix_sources(spark, folder))
    sizes, taken, target = Counter(), Counter(), {}
    for key, text, _, source in rows:
        r = found[key]
        assert r["size"] == len((text or "").split()) and r["taken"] in {k * r["size"] for k in range(4)}
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert all(found[r[0]]["source_size"] == sizes[r[3]] for r in rows)
    assert all(abs(taken[s] - target[s]) <= 700 and target[s] <= 3 * sizes[s] for s in sizes)


@pytest.mark.parametrize(("job", "divisor", "left_out"), [(jobs.toxicity_scores, 5, 0), (jobs.identify_languages, 3, 1)])
def test_scores_and_folds(spark, folder, rows, job, divisor, left_out):
    found = by_id(job(spark, folder))
    assert found.keys() == {r[0] for r in rows}
    assert all(r["held_out"] == (fold(key, divisor) == left_out) and 0 <= r["score"] <= 1 for key, r in found.items())


def test_round_trip_and_phrases(spark, folder, rows):
    found = by_id(jobs.byte_pair_round_trip(spark, folder))
    assert all(found[r[0]]["decoded_sha256"] == sha256((r[1] or "").encode()).hexdigest() for r in rows)
    assert jobs.phrase_collocations(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_pipeline_stages_keep_all_columns(spark, folder, rows):
    docs = jobs.documents(spark, folder)
    before = {r.doc_id: r for r in docs.collect()}
    left = set(before)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        found = docs.collect()
        assert docs.columns == list(before[0].asDict()), name
        assert all(r == before[r.doc_id] for r in found), name
        assert {r.doc_id for r in found} <= left
        left = {r.doc_id for r in found}
        assert not {"quality rules": {301, 302, 303}, "near duplicates": set(range(200, 206)), "benchmark decontamination": {300}}.get(name, set()) & left
        assert len(left) > 60
        assert stage(spark, docs.where("false"), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == len(found)
