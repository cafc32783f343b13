"""Removal of long repeated passages: every byte inside a string of ``LENGTH`` bytes that also starts elsewhere.

A suffix array over the whole corpus would sort text that never repeats, so the
windows of ``LENGTH`` bytes are first grouped by a core: of the ``SPAN``
strings of ``CORE`` bytes inside a window, the one with the smallest hash.
Equal windows have their core at the same place, so

* a core that occurs once rules out all its windows;
* a stretch of windows that occurs twice as a whole repeats in full;
* only stretches that share a core and differ around it go into suffix arrays,
  with the core as a single symbol. Windows whose suffixes are neighbours there
  and agree over ``SPAN`` symbols are equal.

A core shared by very many different stretches is split over several suffix
arrays, whose windows are then matched by a digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.suffixes import suffix_array
from workforce.session import materialize
from workforce.sources import read_table

LENGTH, CORE = 400, 250
SPAN = LENGTH - CORE + 1
#: Windows looked at together in one long text, different stretches of a core per part, stretches sorted together.
CHUNK, PART, SORTED = 1 << 20, 2000, 4000
#: Symbols from here on stand for cores; smaller ones are bytes.
CORE_SYMBOL = 257
BASE = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
RUN = "text_hash long, row_hash long, first long, last long, at long, core long, stretch long"
ROW, PIECE = ["text_hash", "row_hash"], ["core", "part", "parts", "stretch"]


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, for one chunk of text."""
    n = CHUNK + LENGTH
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.array([1] + [b] * n, np.uint64)) for b in (BASE, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest of every ``span`` neighbours, the leftmost of equal ones."""
    at, width = np.arange(len(hashes)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        width += step
    return at


def stretches(text: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of neighbouring windows with one core: first and last window, place and hash of the core, hash of the stretch."""
    up, down = powers()
    for start in range(0, len(text) - LENGTH + 1, CHUNK):
        part = text[start : start + CHUNK + LENGTH - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(SYMBOLS[part] * up[: len(part)], dtype=np.uint64)])
        cores = mixed((sums[CORE:] - sums[:-CORE]) * down[: len(part) - CORE + 1])
        at = smallest(cores, SPAN)
        ends = np.append(np.flatnonzero(np.diff(at)), len(at) - 1)
        first, at = np.append(0, ends[:-1] + 1), at[ends]
        whole = (sums[ends + LENGTH] - sums[first]) * down[first] + (at - first).astype(np.uint64) * np.uint64(BASE)
        yield np.stack([first + start, ends + start, at + start, cores[at].view(np.int64), mixed(whole).view(np.int64)])


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts, each with the two hashes that identify its row."""
    for batch in batches:
        for text_hash, row_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            for found in stretches(np.frombuffer(text, np.uint8)):
                keys = [np.full(found.shape[1], k) for k in (text_hash, row_hash)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, *found)], [*ROW, "first", "last", "at", "core", "stretch"])


def cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after the core of each wanted stretch of a text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted"), strict=True):
            wanted = pa.RecordBatch.from_struct_array(wanted.values)
            places = zip(*(wanted.column(n).to_pylist() for n in ("first", "at", "last")), strict=True)
            sides = [(text[a:b], text[b + CORE : c + LENGTH]) for a, b, c in places]
            left, right = (pa.array(x, pa.binary()) for x in zip(*sides, strict=True))
            yield pa.RecordBatch.from_arrays([*(wanted.column(n) for n in PIECE), left, right], [*PIECE, "left", "right"])


def shared_lengths(cores: list[int], sides: list[bytes]) -> np.ndarray:
    """How many first bytes each side has in common with another side of its core, at most."""
    order = sorted(range(len(sides)), key=lambda i: (cores[i], sides[i]))
    numbers = [int.from_bytes(x.ljust(SPAN, b"\0"), "big") for x in sides]
    longest = [0] * len(sides)
    for a, b in pairwise(order):
        if cores[a] == cores[b]:
            equal = SPAN - (((numbers[a] ^ numbers[b]).bit_length() + 7) >> 3)
            equal = min(equal, len(sides[a]), len(sides[b]))
            longest[a], longest[b] = max(longest[a], equal), max(longest[b], equal)
    return np.array(longest, np.int64)


def trimmed(pieces: pd.DataFrame) -> pd.DataFrame:
    """Cut off what no other stretch of the core has on that side, and leave out what is then too short for a window.

    Cores in several parts stay whole, as the other parts' stretches are elsewhere.
    """
    cores, whole = pieces["core"].tolist(), pieces["parts"].to_numpy() > 1
    size = pieces["left"].map(len).to_numpy()
    left = np.where(whole, size, shared_lengths(cores, [x[::-1] for x in pieces["left"]]))
    right = np.where(whole, SPAN, shared_lengths(cores, pieces["right"].tolist()))
    cut = size - left
    pieces = pieces.assign(
        left=[x[n:] for x, n in zip(pieces["left"], cut, strict=True)],
        right=[x[:n] for x, n in zip(pieces["right"], right, strict=True)],
        cut=cut,
    )
    lengths = pieces["left"].map(len) + pieces["right"].map(len)
    return pieces[lengths >= SPAN - 1].reset_index(drop=True)


def equal_windows(pieces: pd.DataFrame) -> pd.DataFrame:
    """Windows that several stretches share, found in one suffix array over all ``pieces``.

    Returns runs of them: ``core``, ``stretch``, ``first`` and ``last`` window,
    counted within the stretch. For cores in several parts, one window of every
    kind follows with a ``digest``, to be matched with the other parts.
    """
    pieces = trimmed(pieces)
    cores = pd.factorize(pieces["core"])[0] + CORE_SYMBOL
    left, right = pieces["left"].map(len).to_numpy(np.int64), pieces["right"].map(len).to_numpy(np.int64)
    sizes = left + right + 2
    starts = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum() + SPAN, np.int64)
    joined = b"".join(x + b"\0" + y + b"\0" for x, y in zip(pieces["left"], pieces["right"], strict=True))
    text[: len(joined)] = np.frombuffer(joined, np.uint8).astype(np.int64) + 1
    text[starts + left], text[starts + sizes - 1] = cores, 0  # 0 ends every piece
    windows = left + right - SPAN + 2
    piece = np.repeat(np.arange(len(pieces)), windows)
    window = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    number = np.full(len(text), -1)
    number[starts[piece] + window] = np.arange(len(piece))

    order = suffix_array(text)
    order = order[number[order] >= 0]
    spans = np.lib.stride_tricks.sliding_window_view(text, SPAN)
    same = np.zeros(len(order) + 1, bool)  # equal to the one before
    for a in range(1, len(order), 10_000):
        b = min(a + 10_000, len(order))
        same[a:b] = (spans[order[a:b]] == spans[order[a - 1 : b - 1]]).all(axis=1)
    at = number[order]
    known = np.zeros(len(order) + 2, bool)
    known[at + 1] = same[:-1] | same[1:]
    window = window + pieces["cut"].to_numpy(np.int64)[piece]
    edge = np.append(np.append(True, np.diff(piece) != 0), True) if len(piece) else np.ones(1, bool)
    first = np.flatnonzero(known[1:-1] & (edge[:-1] | ~known[:-2]))
    last = np.flatnonzero(known[1:-1] & (edge[1:] | ~known[2:]))

    split = np.flatnonzero(~same[:-1] & (pieces["parts"].to_numpy() > 1)[piece[at]])
    # the symbol of a core differs between parts
    digests = [blake2b(np.minimum(spans[i], CORE_SYMBOL).astype("<u2").tobytes(), digest_size=16).digest() for i in order[split]]
    rows, split = np.append(first, at[split]), at[split]
    found = pieces[["core", "stretch"]].iloc[piece[rows]].reset_index(drop=True)
    return found.assign(first=window[rows], last=window[np.append(last, split)], digest=[None] * len(first) + digests)


def sort_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Collect pieces in the order of their cores until there are enough to sort, without dividing the part of a core."""
    held = pd.DataFrame()
    for frame in frames:
        held = pd.concat([held, frame], ignore_index=True)
        begins = np.flatnonzero(held["core"].diff().ne(0) | held["part"].diff().ne(0))
        if len(held) >= SORTED and begins[-1]:
            yield equal_windows(held[: begins[-1]].reset_index(drop=True))
            held = held[begins[-1] :]
    if len(held):
        yield equal_windows(held.reset_index(drop=True))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Repeated windows of ``texts`` (``text_hash``, ``row_hash``, binary ``text``) as a list ``spans`` of byte ranges per row."""
    runs = materialize(texts.mapInArrow(find_stretches, RUN), "stretches")
    # written tables on both sides of the joins let Spark divide a core that very many rows share
    often = materialize(runs.groupBy("core").count().where("count > 1").select("core"), "cores")
    runs = materialize(runs.join(often, "core", "left_semi"), "repeated-cores")
    one = [F.first(n).alias(n) for n in (*ROW, "first", "last", "at")]
    kinds = materialize(runs.groupBy("core", "stretch").agg(F.count("*").alias("n"), *one), "different-stretches")

    parts = kinds.groupBy("core").agg(F.count("*").alias("m")).where("m > 1")
    parts = parts.select("core", F.ceil(F.col("m") / PART).cast("int").alias("parts"))
    wanted = kinds.join(parts, "core").withColumn("part", F.expr("cast(pmod(stretch, parts) as int)"))
    wanted = wanted.groupBy(*ROW).agg(F.collect_list(F.struct(*PIECE, "first", "at", "last")).alias("wanted"))
    pieces = texts.join(wanted, ROW).select("text", "wanted")
    pieces = pieces.mapInArrow(cut_surroundings, "core long, part int, parts int, stretch long, left binary, right binary")
    pieces = pieces.repartition("core", "part").sortWithinPartitions("core", "part")
    found = "core long, stretch long, first long, last long, digest binary"
    found = materialize(pieces.mapInPandas(sort_pieces, found), "equal-windows")

    windows = found.where("digest is not null")
    linked = windows.groupBy("core", "digest").count().where("count > 1").select("core", "digest")
    covered = kinds.where("n > 1").select("core", "stretch", F.lit(0).alias("from"), (F.col("last") - F.col("first")).alias("to"))
    for part in (found.where("digest is null"), windows.join(linked, ["core", "digest"], "left_semi")):
        covered = covered.union(part.select("core", "stretch", "first", "last"))
    covered = materialize(covered, "covered-windows")
    span = F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + LENGTH).alias("end"))
    return runs.join(covered, ["core", "stretch"]).groupBy(*ROW).agg(F.collect_set(span).alias("spans"))


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            parts, done, n = [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > done or not n:
                    parts.append(text[done : span["start"]])
                    n += 1
                done = max(done, span["end"])
            kept.append(b"".join([*parts, text[done:]]))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take every byte out of the texts that lies in a string of ``LENGTH`` bytes which also starts anywhere else.

    Returns ``doc_id``, ``kept`` (the remaining bytes; a cut may divide a
    character), ``n_removed`` and ``n_spans`` (removed runs) for every row.
    All copies of a passage go, the first one too. Texts that are null or
    shorter than ``LENGTH`` keep everything; repeated rows count as copies, and
    an empty table gives an empty one.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    keys = F.xxhash64(text).alias("text_hash"), F.xxhash64(docs["doc_id"], text).alias("row_hash")
    texts = docs.select(*keys, docs["doc_id"], text.cast("binary").alias("text"))
    spans = repeated_spans(texts.select(*ROW, "text"))
    cut = texts.join(spans, ROW, "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut.mapInArrow(cut_out, f"doc_id {kind}, kept binary, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing long repeated passages leaves of every document, with a digest of the remaining bytes."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = (F.length("kept") + F.col("n_removed")).alias("n_bytes")
    return cut.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
