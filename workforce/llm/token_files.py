"""Token-id files: documents as fixed-width packed ids, in blocks that can be read at random.

A file set is a folder with two Parquet tables. ``blocks`` has one row per
block: its shard and place in it, the ids before it in the shard, the keys and
lengths of its documents, and the packed ids, each stored in the fewest bits
that hold every id of the vocabulary. ``shards`` has the number of ids before
each shard, so a position in the whole set leads to one block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.common import vocabulary_path
from workforce.llm.tokens import encode_texts, small_batches
from workforce.session import new_run_dir
from workforce.sources import read_table

#: A block is closed once it holds this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 16
BLOCKS = "shard int, block int, start long, bits int, doc_ids array<long>, lengths array<long>, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest bit first, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    wide = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(wide.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed run; only their own bytes are read."""
    if stop <= start:
        return np.empty(0, "<u4")
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits
    raw = np.frombuffer(packed, np.uint8)[first // 8 : (stop * bits + 7) // 8]
    flat = np.unpackbits(raw, bitorder="little")[first % 8 :][: (stop - start) * bits]
    return (flat.reshape(-1, bits).astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(1).astype("<u4")


def vocabulary_bits(definition: str) -> int:
    """Fewest bits that hold the largest id of a tokenizer definition."""
    parts = json.loads(definition)
    ids = [*parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])]
    return max(1, max(ids).bit_length())


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, add ``end_id``, and store the ids below ``path`` in ascending key order.

    Documents are dealt by key ranges, so each task writes one shard of
    neighbouring keys in a stream of blocks; only the shards' sizes are
    gathered afterwards. Null keys come first; rows that share a key stay
    separate documents; a null or empty text is stored as the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    bits = vocabulary_bits(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        keys, lengths, parts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            packed = pack_ids(np.concatenate(parts), bits)
            values = [[shard], [block], [start], [bits], [keys], [lengths], [packed]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "block", "start", "bits", "doc_ids", "lengths", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

        for batch in small_batches(batches, "text"):
            ids, sizes = encode_texts(batch.column("text"), definition)
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id)
            ends += np.arange(1, len(ends) + 1)
            at = 0
            for k, end in zip(batch.column("key").to_pylist(), ends.tolist(), strict=True):
                keys.append(k)
                lengths.append(end - at)
                parts.append(ids[at:end])
                held, at = held + end - at, end
                if held >= BLOCK_IDS:
                    yield row()
                    block, start = block + 1, start + held
                    keys, lengths, parts, held = [], [], [], 0
        if keys:
            yield row()

    slim = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    ordered = slim.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    stored = docs.sparkSession.read.parquet(f"{path}/blocks")
    sizes = stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # one row per shard
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("shard", F.coalesce(before, F.lit(0)).cast("long").alias("shard_start")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` (32-bit, little-endian)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                flat = unpack_ids(row["ids"], row["bits"], 0, int(ends[-1]))
                ids = [flat[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    shards = spark.read.parquet(f"{path}/shards")
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(shards), "shard")  # one row per written file
    blocks = blocks.withColumn("start", F.col("start") + F.col("shard_start")).drop("shard_start")
    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of the whole set; reads only the blocks that hold them."""
    shards = spark.read.parquet(f"{path}/shards")
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(shards), "shard")
    first = F.col("start") + F.col("shard_start")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    rows = blocks.where((first < stop) & (first + size > start)).select(first.alias("first"), size.alias("n"), "bits", "ids")
    found = [
        unpack_ids(bytes(r["ids"]), r["bits"], max(0, start - r["first"]), min(r["n"], stop - r["first"]))
        for r in rows.orderBy("first").collect()
    ]
    return np.concatenate(found) if found else np.empty(0, "<u4")


def document_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents as token-id files and read them back: where each lies, its length and its checksum."""
    path = new_run_dir(spark, "token-files")
    vocabulary = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
