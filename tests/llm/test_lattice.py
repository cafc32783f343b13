"""The lattice model compared with listing every segmentation, and its scores with word counts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.texts import documents, empty, sentence

from workforce.llm import lattice

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return lattice.read_vocabulary(MODEL)


def _segmentations(text: bytes, pieces: dict[bytes, int]):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in pieces:
            yield from ([pieces[text[:n]], *rest] for rest in _segmentations(text[n:], pieces))


def _pieces(vocabulary) -> dict[bytes, int]:
    text = {0: b""}
    for key, node in sorted(zip(vocabulary.steps.tolist(), vocabulary.nodes.tolist(), strict=True), key=lambda k: k[1]):
        text[node] = text[key >> 8] + bytes([key & 255])
    return {t: int(vocabulary.piece[n]) for n, t in text.items() if vocabulary.piece[n] >= 0}


def test_words_weigh_as_much_as_all_their_segmentations(vocabulary):
    pieces, words = _pieces(vocabulary), ["the", "straße", "x", "字", "tioning", "a" * 9, " "]
    counts = np.random.default_rng(1).random(len(vocabulary.opens)) * 50
    weights = lattice.fitted(vocabulary.opens, counts, 9000)
    cuts = [list(_segmentations(b" " + w.encode(), pieces)) for w in words]
    found = lattice.Lattice(words, vocabulary)
    paths = [[math.exp(sum(weights.piece[p] for p in cut) + weights.stop) for cut in ways] for ways in cuts]
    assert np.exp(found.likelihood(weights)) == pytest.approx([sum(p) for p in paths], rel=1e-9)
    uses = Counter()
    for ways, path in zip(cuts, paths, strict=True):
        for cut, p in zip(ways, path, strict=True):
            for piece in cut:
                uses[piece] += p / sum(path)
    expected = found.uses(weights)
    assert {i: expected[i] for i in np.flatnonzero(expected > 1e-300)} == pytest.approx(dict(uses), rel=1e-9)


def test_piece_weights_are_probabilities(vocabulary):
    weights = lattice.fitted(vocabulary.opens, np.ones(len(vocabulary.opens)), 5000)
    first, later = np.exp(weights.piece[vocabulary.opens]).sum(), np.exp(weights.piece[~vocabulary.opens]).sum()
    assert first == pytest.approx(1)
    assert later + math.exp(weights.stop) == pytest.approx(1)


def test_counts_and_base_scores_equal_plain_counting(spark):
    docs = documents(spark)
    learn = docs["doc_id"] % 3 != 0
    rows = [(r.doc_id, "".join(c.lower() if c < "\x80" else c for c in r.text or "")) for r in docs.collect()]
    cut = [(i, [w for w in t.replace("\n", " ").replace("\t", " ").split(" ") if w]) for i, t in rows]
    seen, train = Counter(), 0
    for i, words in cut:
        if i is not None and i % 3:
            seen.update([*words, None])
            train += len(words) + 1
    want = []
    for i, words in cut:
        base = sum(math.log10((seen[w] + 1) / (train + len(seen) + 1)) for w in [*words, None])
        want.append((str(i), len(words) + 1, sum(seen[w] > 0 for w in [*words, None]), train, round(base, 6)))
    found = lattice.score_texts(docs, learn, MODEL, group="key").collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(want)
    assert all(r.score < 0 for r in found)


def test_held_out_texts_score_better_than_by_word_counts(spark):
    rng = random.Random(11)
    # two made-up languages that share no word
    texts = [sentence(rng, 60) for _ in range(600)]
    rows = [(i, t.translate(str.maketrans("adrmts", "öpßklf")) if i % 2 else t, i % 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang int")
    found = lattice.score_texts(docs, ~lattice.held_out(), MODEL, group="lang").where(lattice.held_out()).collect()
    assert len(found) > 50
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_without_training_texts(spark):
    docs = documents(spark)
    found = lattice.score_texts(docs, F.col("doc_id") < 0, MODEL).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in found} == {(0, 0, 0.0)}
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert lattice.score_texts(empty(spark), F.col("doc_id") < 0, MODEL).count() == 0
