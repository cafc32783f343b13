"""Toxicity, decontamination, search and fixity on small made-up tables."""

from __future__ import annotations

import gzip
import random
import re
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tests.llm.texts import documents, empty, sentence

from workforce.llm import decontaminate, fixity, neighbours, toxicity


def test_toxic_texts_are_found_among_held_out_ones(spark):
    # invented marker words stand for insults
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = sentence(rng, 40) + (f" {rng.choice(['zubbix', 'zubbixen', 'krolfat'])}." if toxic else "")
        rows.append((i, text))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None), (9999, "")], "doc_id long, text string")
    marked = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marked, ~toxicity.held_out())
    truth = dict(labels)
    scored = toxicity.score(docs, model).withColumn("held_out", toxicity.held_out()).collect()
    assert len(scored) == 602
    held = [(truth[r.doc_id], r.score >= 0.3) for r in scored if r.held_out and r.doc_id in truth]
    assert sum(t == p for t, p in held) / len(held) > 0.95
    assert all(0 <= r.score < 0.3 for r in scored if r.doc_id in (None, 9999))
    assert toxicity.keep_below(docs, model, 0.3).count() == sum(r.score < 0.3 for r in scored)


def test_insults_of_a_rare_language_are_learnt(spark):
    # invented marker words stand for insults; one in a hundred toxic texts uses the second one
    rng = random.Random(9)
    marker = {i: "krolfat" if i % 500 == 0 else "zubbix" if i % 10 == 1 else "" for i in range(8000)}
    docs = spark.createDataFrame([(i, f"{sentence(rng, 8)} {m}") for i, m in marker.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(m != "")) for i, m in marker.items()], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, ~toxicity.held_out())
    held = toxicity.score(docs, model).where(toxicity.held_out()).collect()
    rare = [r.score >= 0.3 for r in held if marker[r.doc_id] == "krolfat"]
    assert rare and all(rare)
    assert not any(r.score >= 0.3 for r in held if not marker[r.doc_id])


def test_without_examples_nothing_is_toxic(spark):
    docs = documents(spark)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), ~toxicity.held_out())
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.0}
    assert toxicity.score(empty(spark), model).count() == 0


def _words(text: str | None) -> list[str]:
    return re.findall(decontaminate.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(8)
    long_item, short_item = sentence(rng, 30), "Only four words, here"
    extra = [f"{sentence(rng, 9)} {long_item.upper()}! {sentence(rng, 5)}", " ".join(long_item.split()[3:13]), " ".join(long_item.split()[3:12])]
    extra += [f"only FOUR words here {sentence(rng, 3)} only four words here", f"{long_item} {long_item}"]
    docs = documents(spark, extra)
    items = [(1, long_item), (2, short_item), (2, short_item), (11, long_item), (3, None), (4, "..."), (None, long_item)]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = []
    for r in docs.collect():
        words, hit, names = _words(r.text), set(), set()
        for name, text in items:
            item = _words(text)
            for s in range(max(1, len(item) - 9)) if item else []:
                window = item[s : s + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names |= {str(name)} - {"None"}
        want.append((str(r.doc_id), len(words), len(hit), len(names), sorted(names)))
    assert sorted((str(r[0]), *r[1:]) for r in map(tuple, found)) == sorted(want)
    assert sum(r.n_hit > 0 for r in found) == 4
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontaminate.contamination(docs, none).collect()} == {0}
    assert decontaminate.contamination(empty(spark), none).count() == 0


def test_search_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (900, 6))
    vectors[5:9] = vectors[4]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (5000, None), (5001, [None] * 6)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = neighbours.top_k(data.where("vec_id % 20 = 0"), data, 5)
    scores = vectors @ vectors.T
    want = set()
    for q in range(0, 900, 20):
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        want |= {(q, rank + 1, i, int(scores[q, i])) for rank, i in enumerate(best)}
    assert set(map(tuple, found.collect())) == want
    assert neighbours.top_k(data.limit(0), data, 5).count() == 0
    assert neighbours.top_k(data.where("vec_id < 2"), data.where("vec_id < 2"), 5).count() == 2


def test_every_query_block_meets_every_data_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    monkeypatch.setattr(neighbours, "DATA_BLOCK", 50)
    vectors = np.random.default_rng(6).integers(-20, 20, (300, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] * 2
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = neighbours.top_k(data.where("vec_id % 5 = 0"), data, 4).collect()
    want = set()
    for q in range(0, 300, 5):
        scored = sorted((-int(vectors[q] @ v), i) for i, v in rows if i != q)[:4]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored)}
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_audit_finds_changed_missing_and_extra_records(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page " * i) for i in range(2500)] + [(None, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, "2024-01-01T00:00:00Z").cache()
    assert fixity.audit(records, records).count() == 0
    at = {r.record_id: (r.archive, r.offset) for r in records.where("record_id in (7, 1300, 2499)").collect()}
    # a deliberately damaged copy
    copy = records.withColumn("record", F.when(F.col("record_id") == 7, "broken").otherwise(F.col("record"))).where("record_id <> 1300")
    found = {tuple(r) for r in fixity.audit(records, copy).collect()}
    assert found == {(*at[7], "changed"), (*at[1300], "missing")}
    assert {tuple(r) for r in fixity.audit(copy.where("record_id <> 7"), records.where("record_id <> 7")).collect()} == {(*at[1300], "extra")}
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def _files(spark, path):
    return spark.read.format("binaryFile").load(path).select(F.col("archive").cast("string").alias("archive"), "content")


def test_archives_round_trip_as_files(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "<p>é\r\n\r\nWARC/1.0</p>"), (2, None, None), (1500, "u", "x")], "page_id long, url string, html string")
    records = fixity.warc_records(pages, "2024-01-01T00:00:00Z")
    fixity.write_warc(records, f"{scratch}/warc")
    found = fixity.record_index(_files(spark, f"{scratch}/warc")).collect()
    want = {(str(r.archive), r.offset, sha256(f"{r.record}\r\n\r\n".encode()).hexdigest(), f"urn:page:{r.record_id}") for r in records.collect()}
    assert {(r.archive, r.offset, r.record, r.record_id) for r in found} == want


def test_damage_in_files_is_located(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page é " * (i % 50 + 1)) for i in range(1200)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, "2024-01-01T00:00:00Z").cache()
    fixity.write_warc(records, f"{scratch}/audit")
    at = {r.record_id: r.offset for r in records.collect()}
    original = _files(spark, f"{scratch}/audit")
    files = {r.archive: bytearray(r.content) for r in original.collect()}
    # deliberately damaged bytes: a broken header, a wrong length, a byte that is not UTF-8, and a lost end
    files["0"][at[3]] = ord("?")
    files["0"][files["0"].index(b"Content-Length: ", at[500]) + 16] = ord("0")
    files["0"][at[701] - 5] = 0xFF
    del files["0"][at[998] + 10 :]
    replica = spark.createDataFrame([(k, bytes(v)) for k, v in files.items()], original.schema)
    found = {(r.archive, r.record_offset, r.damage) for r in fixity.damaged_records(original, replica).collect()}
    assert found == {("0", at[i], "changed") for i in (3, 500, 700)} | {("0", at[i], "cut") for i in (998, 999)}
    assert fixity.damaged_records(original, original).count() == 0


def test_damage_equals_a_comparison_of_all_bytes(spark):
    rng = np.random.default_rng(8)
    originals, copies, want = [], [], set()
    for k in range(12):
        name, content, places = f"a{k}.warc", b"", []
        for i in range(int(rng.integers(1, 40))):
            body = rng.bytes(int(rng.integers(0, 3000))) + b"WARC/1.1\r\n"
            fields = f"WARC-Record-ID: <urn:{k}:{i}>\r\n" + (f"WARC-Target-URI: http://x/{i}\r\n" if i else "")
            record = f"WARC/1.1\r\n{fields}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
            record = gzip.compress(record) if k % 2 else record
            places.append((len(content), len(record), f"urn:{k}:{i}", f"http://x/{i}" if i else None))
            content += record
        # made-up damage: changed bytes, a lost end, a longer end, an emptied file, a lost file
        copy = bytearray(content)
        for x in rng.integers(0, len(copy), k % 4):
            copy[x] ^= 1
        if k in (4, 5):
            del copy[len(copy) // 2 :]
        copy = {6: copy + b"more", 7: None}.get(k, copy)
        originals.append((name, content))
        copies += [] if k == 8 else [(name, None if copy is None else bytes(copy))]
        now = bytes(copy or b"")
        for start, size, key, url in places:
            if k == 8 or now[start : start + size] != content[start : start + size]:
                damage = "file_missing" if k == 8 else "cut" if len(now) < start + size else "changed"
                want.add((name, start, size, key, url, None, damage))
    schema = "archive string, content binary"
    left = spark.createDataFrame([*originals, originals[0], (None, originals[0][1]), ("empty", b""), ("null", None)], schema)
    right = spark.createDataFrame([*copies, copies[1], ("only here", b"x"), (None, None)], schema)
    found = fixity.damaged_records(left, right).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert fixity.damaged_records(left.limit(0), right).count() == 0
    assert fixity.damaged_records(left, right.limit(0)).count() == fixity.record_index(fixity.one_per_name(left)).count()
