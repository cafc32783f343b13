"""Token counts: how many pieces a sentence-piece vocabulary makes of each text, without making the ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.common import vocabulary_path
from workforce.llm.tokens import remembered, small_batches, words_of
from workforce.sources import read_table

SPACE_MARK = "▁"


def _piece_counter(model: bytes):
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return lambda words: [len(ids) for ids in pieces.encode(words, num_threads=1)]


def count_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of UTF-8 bytes and of tokens of each text: ``key``, ``n_bytes``, ``n_tokens``.

    The texts of a batch are cut into pre-tokens. Pieces are counted once per
    distinct pre-token (and remembered for later batches), looked up for the
    batch's per-document pre-token frequencies, and summed per document. No
    row moves between tasks and no ids are kept. The vocabulary file is read
    where the job is started and sent along with the tasks.

    One row per input row, so repeated rows and null keys stay; a null text
    counts as empty, with no bytes and no tokens. Other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            # the library reads the mark as a space
            n_words, words = words_of(pc.replace_substring(texts, SPACE_MARK, " "))
            counter = remembered(("pieces", hash(model)), lambda: _piece_counter(model))
            pieces = np.array(counter(words.dictionary.to_pylist()), np.int64)
            # one number per (document, pre-token), so that each pair is looked up once with its frequency
            pairs = np.repeat(np.arange(len(n_words)), n_words) * len(pieces) + words.indices.to_numpy()
            pairs, frequency = np.unique(pairs, return_counts=True)
            document, word = np.divmod(pairs, len(pieces))
            totals = np.bincount(document, weights=frequency * pieces[word], minlength=len(n_words))
            n_bytes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), n_bytes, pa.array(totals.astype(np.int64))], ["key", "n_bytes", "n_tokens"]
            )

    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {slim.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return slim.mapInArrow(count, schema).withColumnRenamed("key", key)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = count_pieces(docs, vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
