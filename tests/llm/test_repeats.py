"""Repeated passages and suffix arrays against exhaustive comparisons."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tests.llm.texts import SCHEMA, documents, empty, sentence

from workforce.llm import repeats
from workforce.llm.suffixes import suffix_array


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(500):
        symbols = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        plain = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])


def _expected(texts: list[str | None]) -> list[tuple]:
    texts, n = [(t or "").encode() for t in texts], repeats.LENGTH
    seen = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for t in texts:
        keep = np.ones(len(t), bool)
        for i in range(len(t) - n + 1):
            if seen[t[i : i + n]] > 1:
                keep[i : i + n] = False
        runs = int((np.diff(np.append(True, keep).astype(int)) < 0).sum())
        out.append((bytes(np.frombuffer(t, np.uint8)[keep]), int((~keep).sum()), runs))
    return out


def _check(docs):
    found = repeats.remove_repeats(docs).collect()
    rows = docs.collect()
    expected = [(r.doc_id, *e) for r, e in zip(rows, _expected([r.text for r in rows]), strict=True)]
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == Counter(expected)


def _shared_passages() -> list[str]:
    """Passages of about the shortest length that counts, in changing surroundings, and copies with single changes."""
    rng = random.Random(2)
    passage, long = sentence(rng, 200), sentence(rng, 500)
    texts = [sentence(rng, 20) + passage[k : k + n] + sentence(rng, 20) for k, n in ((0, 399), (0, 400), (3, 401), (50, 450), (90, 600))]
    for _ in range(12):
        at = rng.randrange(len(long))
        texts.append(long[:at] + "Ü" + long[at + 1 :])
    return [*texts, passage[:500] + " - " + passage[:500], "ab" * 700]


def test_removed_bytes_equal_those_of_all_windows(spark):
    _check(documents(spark, _shared_passages()))


@pytest.mark.parametrize("part", [2, 3])
def test_cores_in_several_parts_give_the_same(spark, monkeypatch, part):
    monkeypatch.setattr(repeats, "PART", part)
    _check(documents(spark, _shared_passages()))


def test_long_texts_are_looked_at_in_chunks():
    rng = np.random.default_rng(4)
    text = rng.integers(0, 256, repeats.CHUNK + 5000).astype(np.uint8)
    found = np.hstack(list(repeats.stretches(text)))
    covered = np.concatenate([np.arange(a, b + 1) for a, b in found[:2].T])
    assert (covered == np.arange(len(text) - repeats.LENGTH + 1)).all()


def test_tables_without_repeats(spark):
    assert repeats.remove_repeats(empty(spark)).collect() == []
    _check(spark.createDataFrame([(1, None, None, None, None, None), (2, "short", None, None, None, None)], SCHEMA))
