"""SimHash near-duplicate groups, found through the anchor points of a covering code.

A 64-bit fingerprint summarises the word shingles of a text. Fingerprints that
differ in few bits are linked, and linked documents form groups.

The anchors are the words of the Hamming code of length 63, times a free last
bit: every fingerprint is at most one bit away from exactly one anchor. Two
fingerprints within ``max_bits`` have a fingerprint midway between them, so
both reach its anchor within the covering radius plus half the threshold,
rounded up. Each fingerprint is copied to all anchors in that reach, and only
fingerprints at one anchor are compared. An anchor's reach is a small ball, so
it holds at most 2,081 different fingerprints when ``max_bits`` is 2, however
many documents there are; equal fingerprints are merged before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.components import components
from workforce.llm.tokens import small_batches
from workforce.session import materialize
from workforce.sources import read_table

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text; 0 if it has no words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # of bytes: A to Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED):
        bits = np.unpackbits(hashes[i : i + COUNTED].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long holding the 64 bits) of every text; a null text has no words."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {slim.schema['key'].dataType.simpleString()}, fingerprint long"
    return slim.mapInArrow(make, schema).withColumnRenamed("key", key)


def anchor_of(values: np.ndarray) -> np.ndarray:
    """The anchor nearest to each value: itself, or the value with the bit flipped that the code's parity checks name."""
    syndrome = np.zeros(values.shape, np.uint64)
    for check in range(6):
        mask = np.uint64(sum(1 << bit for bit in range(63) if (bit + 1) >> check & 1))
        syndrome |= (np.bitwise_count(values & mask) & 1).astype(np.uint64) << np.uint64(check)
    wrong = syndrome > 0
    return np.where(wrong, values ^ (np.uint64(1) << (syndrome - wrong)), values)


def anchors_near(values: np.ndarray, max_bits: int) -> np.ndarray:
    """One row per value: the anchors of all points within half of ``max_bits``, rounded up (with repeats)."""
    flips = [0] + [sum(1 << b for b in c) for r in range(1, (max_bits + 1) // 2 + 1) for c in combinations(range(BITS), r)]
    return anchor_of(values[:, None] ^ np.array(flips, np.uint64)[None, :])


def links_at_anchor(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one anchor, the smallest one that it reaches over links at this anchor."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    label = values.view(np.int64)
    while True:
        smaller = np.where(near, label[None, :], np.iinfo(np.int64).max).min(1)
        if (smaller == label).all():
            return label
        label = smaller


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints of ``distinct`` (column ``fingerprint``, each once) within ``max_bits``: ``a``, ``b``."""

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in np.array_split(frame["fingerprint"].to_numpy(), len(frame) // 4096 + 1):
                anchors = np.sort(anchors_near(part.view(np.uint64), max_bits), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                row, column = np.nonzero(new)
                yield pd.DataFrame({"anchor": anchors[row, column].view(np.int64), "fingerprint": part[row]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group in frame["group"]:
                values = np.asarray(group, np.int64)
                label = links_at_anchor(values.view(np.uint64), max_bits)
                linked = label != values
                if linked.any():
                    yield pd.DataFrame({"a": values[linked], "b": label[linked]})

    at_anchor = distinct.select("fingerprint").mapInPandas(reach, "anchor long, fingerprint long")
    groups = at_anchor.groupBy("anchor").agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1)
    return groups.select("group").mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id") -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``, the smallest key it reaches over links.

    Texts without words (null, empty, blank) have fingerprint 0 and are linked
    like any other. Repeated rows stay and share their group; null keys never
    name a group that has another key.
    """
    marked = materialize(fingerprints(docs, shingle, key), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    labels = components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("vertex", "fingerprint")
    members = labels.join(distinct, "fingerprint")
    named = members.join(members.groupBy("label").agg(F.min("first").alias("component_id")), "label")
    named = named.select("fingerprint", F.col("component_id").alias("_linked"))
    every = distinct.join(named, "fingerprint", "left")
    every = every.select("fingerprint", F.coalesce("_linked", "first").alias("component_id"))
    return marked.join(every, "fingerprint").select(key, "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
