"""Token counts, token-id files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tests.llm.texts import documents, empty

from workforce.llm import packing, token_counts, token_files


def _ids(name: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_piece_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark)
    rows = docs.collect()
    pieces = SentencePieceProcessor(model_file=model)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(pieces.encode(r.text or ""))) for r in rows)
    assert Counter(map(tuple, token_counts.count_pieces(docs, model).collect())) == want
    assert token_counts.count_pieces(empty(spark), model).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip_from_any_place(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 101).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    for start, stop in [(0, 101), (3, 50), (100, 101), (9, 9)]:
        assert (token_files.unpack_ids(packed, bits, start, stop) == ids[start:stop]).all()


def test_token_files_hold_all_documents_in_order(spark, scratch):
    path = f"{scratch}/token-files"
    docs = documents(spark)
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    rows = docs.collect()
    want = Counter((r.doc_id, tuple([*x, 2])) for r, x in zip(rows, _ids("word_bpe_49k.json", [r.text for r in rows]), strict=True))
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4") for r in found]
    assert Counter((r.doc_id, tuple(x.tolist())) for r, x in zip(found, ids, strict=True)) == want
    assert [r.start for r in found] == [0, *np.cumsum([len(x) for x in ids])[:-1].tolist()]
    assert [r.doc_id for r in found] == sorted([r.doc_id for r in rows], key=lambda x: (x is not None, x))
    flat = np.concatenate(ids)
    assert (token_files.read_ids(spark, path, 70, 700) == flat[70:700]).all()


def test_token_files_of_no_documents(spark, scratch):
    path = f"{scratch}/no-token-files"
    token_files.write_token_files(empty(spark), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_the_fullest_combination_is_found():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        sums = {0}
        rest = sorted(lengths)[:-1]
        for x in rest:
            sums |= {s + x for s in sums}
        best = max(lengths) + max(s for s in sums if s + max(lengths) <= 40)
        chosen = packing.fullest(dict(Counter(lengths)), 40)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= Counter(lengths)[k] for k, n in chosen.items())


def test_packed_pieces_hold_every_token_once(spark, scratch):
    docs, capacity = documents(spark), 128
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.collect()
    want = Counter()
    for r, ids in zip(rows, _ids("byte_bpe_50k.json", [r.text for r in rows]), strict=True):
        ids = [*ids, 2]
        first = (len(ids) - 1) % capacity + 1
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        want.update((r.doc_id, i, a, b - a, np.array(ids[a:b], "<u4").tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)))
    found = packing.pack_texts(docs, os.path.dirname(path), capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in found) == want
    docs.write.parquet(f"{scratch}/packing/documents.parquet")
    sums = packing.packed_documents(spark, f"{scratch}/packing", os.path.dirname(path), capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in sums) == Counter((*x[:4], zlib.crc32(x[4])) for x in want.elements())
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert len(ends) <= -(-sum(ends.values()) // capacity) + 2
    assert packing.pack_texts(empty(spark)).count() == 0
