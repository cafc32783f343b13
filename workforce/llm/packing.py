"""Packing of token sequences: minimum bin slack over the counts of each length.

Only how many pieces have each length decides which lengths go together, and
there are at most ``capacity`` lengths however large the corpus is. So the
counts are planned in one place, and every piece then finds its sequence by its
rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.common import vocabulary_path
from workforce.llm.tokens import encode_texts, small_batches
from workforce.session import materialize
from workforce.sources import read_table

VOCABULARY = "byte_bpe_50k.json"


class Use(NamedTuple):
    """How the next ``times * each`` pieces of a length are spread over ``times`` sequences from ``sequence`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``capacity`` that uses the longest one.

    Subset sums are the set bits of an integer: adding a length shifts it.
    Longer lengths are preferred, which leaves the short ones for later gaps.
    """
    longest = max(counts)
    room, full = capacity - longest, (1 << (capacity - longest + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, size = min(counts[length] - (length == longest), room // length), 1
        while left > 0:  # powers of two make every number of copies
            size = min(size, left)
            steps.append((length, size, reached))
            reached |= (reached << length * size) & full
            left, size = left - size, size * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for length, size, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + size
            total -= length * size
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[Use]:
    """Sequences for all pieces: the fullest combination is taken out as often as the counts allow, until none is left."""
    counts, used = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0)
    uses, sequence = [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in chosen.items():
            uses.append(Use(length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return sorted(uses)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, add ``end_id``, and cut what is longer than ``capacity`` into pieces.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian, 32 bits). All pieces but the
    first are full. Null texts are empty: they hold the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            ids, sizes = encode_texts(batch.column("text"), definition)
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            length = np.where(piece == 0, first[row], capacity)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            values = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            columns = [batch.column("key").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), values]
            yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids"])

    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    pieces = slim.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row a ``sequence_id`` and an ``offset`` so that few sequences of ``capacity`` hold all lengths.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; its other
    columns are kept; wide ones are written once and may be shuffled. Offsets in a sequence have no
    gaps. Rows of one length are interchangeable, so ties need no order. An
    empty table gives an empty table; other lengths fail the job.

    Each task numbers its rows per length while they are written once; the
    tasks' counts (one row per task and length) give each task's first rank.
    """
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            rank = pd.Series(lengths).groupby(lengths).cumcount().to_numpy() + seen[lengths]
            task = np.full(len(lengths), TaskContext.get().partitionId(), np.int32)
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank), pa.array(task)], [*names, "_rank", "_task"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = materialize(pieces.mapInArrow(number, f"{schema}, _rank long, _task int"), "pieces")
    per_task = numbered.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))

    table = np.array(plan(counts, capacity), np.int64).reshape(-1, 5)
    length, rank, each, sequence, offset = table.T
    by_length = np.searchsorted(length, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at, ranks = np.empty(len(lengths), np.int64), ranks.to_numpy()
        for x, rows in lengths.groupby(lengths).indices.items():
            low, high = by_length[x], by_length[x + 1]
            at[rows] = low + np.searchsorted(rank[low:high], ranks[rows], side="right") - 1
        turn, slot = np.divmod(ranks - rank[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + turn, "offset": offset[at] + slot * length[at]})

    ranked = numbered.join(first, ["length", "_task"]).withColumn("_at", place("length", F.col("_rank") + F.col("_first")))
    return ranked.select(*names, "_at.sequence_id", "_at.offset")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """All documents as pieces of training sequences of ``capacity`` tokens, with each piece's checksum and place."""
    docs = read_table(spark, data_dir, "documents")
    pieces = cut_documents(docs, vocabulary_path(VOCABULARY, tokenizer_dir), end_id, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode, cut and pack ``docs``: every piece with its ids (little-endian, 32 bits) and its place."""
    return pack(cut_documents(docs, vocabulary_path(VOCABULARY, tokenizer_dir), end_id, capacity), capacity)
