"""Benchmark decontamination: find every place where a document repeats a window of a benchmark item.

A window is ``WINDOW`` consecutive words of an item, or a whole shorter item.
Both sides are reduced to fingerprints by winnowing: of every ``SPAN``
neighbouring k-gram hashes the smallest is kept. A full window holds exactly
``SPAN`` k-grams, so equal windows always share a fingerprint. Documents that
share one are read again, and there each hit is extended to whole windows,
compared word by word. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.common import ascii_lower, each
from workforce.session import materialize
from workforce.sources import read_table

WINDOW, GRAM = 10, 5
SPAN = WINDOW - GRAM + 1
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The benchmark's side of a join is broadcast up to this many rows of a few dozen bytes; a larger one is shuffled.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A to Z in lower case; null has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def runs(words: Column, size: int) -> Column:
    """All runs of ``size`` consecutive words, each as one text; none if there are fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))


def gram_hashes(words: Column) -> Column:
    """Hash of every k-gram, in order."""
    starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(GRAM)]))


def winnowed(hashes: Column) -> Column:
    """The smallest hash of every ``SPAN`` neighbours, each value once; none if there are fewer."""
    starts = F.when(F.size(hashes) >= SPAN, F.sequence(F.lit(1), F.size(hashes) - (SPAN - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, SPAN))))


def checked_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for the small side of a join: broadcast after a look at its size, else left to a shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows in ``docs`` (``_row``, ``text``): ``_row``, ``first`` and ``last`` word, ``item_id``."""
    item_words = items.select("item_id", words_of(items["text"]).alias("words")).where(F.size("words") > 0)
    item_words = materialize(item_words, "benchmark-words")
    short = [r["n"] for r in item_words.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct().collect()]
    sizes = sorted(short) + [WINDOW]  # at most WINDOW sizes

    def windows(words: Column) -> Column:
        return F.when(F.size(words) >= WINDOW, runs(words, WINDOW)).otherwise(F.array(F.array_join(words, " ")))

    wanted = item_words.select("item_id", each(F.array_distinct(windows(F.col("words")))).alias("window")).distinct()
    wanted = checked_broadcast(materialize(wanted, "benchmark-windows"))

    # words and hashes are columns of their own, so that they are computed once per row and not once per run
    long_items = item_words.where(F.size("words") >= WINDOW).withColumn("hashes", gram_hashes(F.col("words")))
    whole_items = item_words.where(F.size("words") < WINDOW).select(F.xxhash64(F.array_join("words", " ")).alias("print"))
    item_prints = long_items.select(each(winnowed(F.col("hashes"))).alias("print")).union(whole_items).distinct()
    item_prints = checked_broadcast(materialize(item_prints, "benchmark-fingerprints"))

    prints = docs.select("_row", words_of(docs["text"]).alias("words")).withColumn("hashes", gram_hashes(F.col("words")))
    whole = [F.transform(runs(F.col("words"), n), lambda w: F.xxhash64(w)) for n in sorted(short)]
    prints = prints.select("_row", each(F.concat(winnowed(F.col("hashes")), *whole)).alias("print"))
    suspects = materialize(prints.join(item_prints, "print", "left_semi").select("_row").distinct(), "suspects")

    found = None
    suspected = docs.join(suspects, "_row", "left_semi").select("_row", words_of(docs["text"]).alias("words"))
    for size in sizes:
        places = suspected.select("_row", F.posexplode_outer(runs(F.col("words"), size)).alias("first", "window"))
        hits = places.join(wanted, "window").select("_row", "first", (F.col("first") + size - 1).alias("last"), "item_id")
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How far benchmark windows cover each document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``n_items`` and ``items`` (ids of items found, sorted as texts). Rows that
    share id and text get the same result each. Null texts and items have no
    words; items with a null id mark words but aren't listed.
    """
    docs = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text")).alias("_row"))
    hits = materialize(benchmark_hits(docs, items).distinct(), "benchmark-hits")
    before = Window.partitionBy("_row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("_row", "first", "last").distinct()
    spans = spans.withColumn("done", F.coalesce(F.max("last").over(before), F.lit(-1)))
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("done"), F.col("first") - 1))
    covered = spans.groupBy("_row").agg(F.sum(fresh).alias("n_hit"))
    named = hits.groupBy("_row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    counted = docs.select("doc_id", "_row", F.size(words_of(docs["text"])).cast("long").alias("n_words"))
    found = counted.join(covered.join(named, "_row"), "_row", "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        items_found.alias("items"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
