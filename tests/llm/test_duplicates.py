"""Near-duplicate groups and near-duplicate lines against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import regex
from tests.llm.texts import documents, empty

from workforce.llm import simhash
from workforce.llm.components import components


def _groups(values: dict, linked) -> dict:
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(values[a], values[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_every_pair_within_the_threshold_meets_at_an_anchor():
    rng = np.random.default_rng(3)
    for flips in range(3):
        x = rng.integers(0, 2**64, 200, dtype=np.uint64)
        y = x.copy()
        for i in range(200):
            for bit in rng.choice(64, flips, replace=False):
                y[i] ^= np.uint64(1) << np.uint64(bit)
        a, b = simhash.anchors_near(x, 2), simhash.anchors_near(y, 2)
        assert all(set(p) & set(q) for p, q in zip(a.tolist(), b.tolist(), strict=True))


def test_groups_equal_those_of_all_pairs(spark):
    docs = documents(spark)
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    want = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    for r in found:
        assert r.doc_id is None or (r.component_id, r.fingerprint % 2**64) == (want[r.doc_id], prints[r.doc_id])
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 91), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def _tokens(line: str) -> frozenset:
    return frozenset(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line))
