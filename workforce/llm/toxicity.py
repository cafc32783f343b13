"""Toxicity scores from confirmed toxic examples and unlabelled text.

Learning from positive and unlabelled examples: the risk of calling clean text
toxic is estimated on unlabelled text, less the share that the toxic examples
among it account for. That share follows from the class prior. The estimate is
kept from going negative, which is where such training would start to overfit.

The model sees word forms and word beginnings, each as present or absent, so
that inflected forms of one stem count together and long texts score no higher
than short ones for their length alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.tokens import small_batches, words_of
from workforce.session import materialize
from workforce.sources import read_table

TOKEN = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
#: Bounds of what is learnt from: examples of each kind (a sample by key hash beyond them) and word features.
MAX_TOXIC, MAX_UNLABELLED, MAX_FEATURES = 4_000, 16_000, 2_000
#: A feature must occur in so many toxic examples, and be as frequent there by chance once in 3,000 times (e^-8). Neither
#: bound grows with the number of examples, so that words of a language with few of them are learnt from, too.
LEAST_TOXIC, LEAST_EVIDENCE = 3, 8.0
#: The prior is taken a little low: the examples then account for most toxic texts in the unlabelled ones, never for more.
CAUTION = 0.9


class Model(NamedTuple):
    """Features and their weights; without features, everything scores 0."""

    weights: dict[str, float]
    bias: float


def features_of(word: str) -> set[str]:
    """The word forms in a run without spaces, and their beginnings (marked with a hyphen)."""
    found = set()
    for token in TOKEN.findall(word.lower()):
        found.add(token)
        found.update(token[:n] + "-" for n in BEGINNINGS if len(token) > n)
    return found


def present(texts: pa.Array, index: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str] | None]:
    """Distinct pairs of text number and feature number; features are numbered by ``index``, or as they come."""
    n_words, words = words_of(texts)
    new: dict[str, int] = {}
    owner, feature = [], []
    for i, word in enumerate(words.dictionary.to_pylist()):
        for f in features_of(word):
            number = new.setdefault(f, len(new)) if index is None else index.get(f)
            if number is not None:
                owner.append(i)
                feature.append(number)
    owner, feature = np.array(owner, np.int64), np.array(feature, np.int64)
    size = len(new) if index is None else len(index)
    per_word = np.bincount(owner, minlength=len(words.dictionary))
    first = np.cumsum(per_word) - per_word
    codes = words.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(n_words)), n_words)
    hit = per_word[codes] > 0
    codes, text = codes[hit], text[hit]
    n = per_word[codes]
    at = np.repeat(first[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    pairs = np.unique(np.repeat(text, n) * max(size, 1) + feature[at]) if len(at) else np.empty(0, np.int64)
    return *np.divmod(pairs, max(size, 1)), list(new) if index is None else None


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", 4 << 20):
        text, feature, names = present(pc.fill_null(batch.column("text"), ""))
        member = [batch.column(c).to_numpy(zero_copy_only=False)[text] for c in ("toxic", "pool")]
        counts = [np.bincount(feature[m], minlength=len(names)) for m in member]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *map(pa.array, counts)], ["feature", "toxic", "pool"])


def non_negative_fit(
    x: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 4000, rate: float = 0.05, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Fit a logistic classifier with the non-negative risk estimator.

    Rows of ``x`` are distinct combinations of 0/1 features; ``toxic`` and
    ``unlabelled`` say how often each occurs among the two kinds of examples.
    """
    row, column = np.nonzero(x)  # a text has few of the features
    toxic, unlabelled = prior * toxic / toxic.sum(), unlabelled / unlabelled.sum()
    w, b = np.zeros(x.shape[1]), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(row, w[column], len(x)) + b, -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = (unlabelled - toxic) * p
        if (unlabelled - toxic) @ np.logaddexp(0, z) >= 0:
            slope = toxic * (p - 1) + clean
        else:  # walk the clean part back up and leave the toxic part alone
            slope = -clean
        grad = np.append(np.bincount(column, slope[row], len(w)) + decay * w, slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Learn from the rows of ``labels`` (``doc_id``, ``toxic``) for which ``usable`` holds, and the texts of ``docs``.

    Labels only say which texts are toxic examples and how common those are.
    Null texts are empty. Labels without a text, null labels and null keys are
    passed over. Without toxic examples the model is empty.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n, n_toxic = known.where("toxic is not null").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return Model({}, 0.0)
    prior = CAUTION * min(max(n_toxic / n, 1e-3), 0.9)
    n_texts = docs.select("doc_id").where(usable).count()

    def one_of(total: int, most: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / max(total, 1)))

    examples = known.where((F.col("toxic") == 1) & one_of(n_toxic, MAX_TOXIC, 1)).select("doc_id").distinct()
    examples = examples.withColumn("toxic", F.lit(True))
    texts = docs.where(usable).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(examples), "doc_id", "left")  # MAX_TOXIC rows, give or take sampling noise
    sample = sample.select("text", F.col("toxic").isNotNull().alias("toxic"), one_of(n_texts, MAX_UNLABELLED, 2).alias("pool"))
    sample = materialize(sample.where("toxic or pool").distinct(), "toxicity-examples")

    p, u = sample.agg(F.count_if("toxic"), F.count_if("pool")).first()
    if not p or not u:
        return Model({}, 0.0)
    counts = sample.mapInArrow(_count_features, "feature string, toxic long, pool long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("pool").alias("pool"))
    share, usual = F.col("toxic") / p, (F.col("pool") + 1) / (u + 2)
    absent = F.greatest(1 - share, F.lit(1e-9))
    evidence = p * (share * F.ln(share / usual) + absent * F.ln(absent / (1 - usual)))
    useful = counts.where((F.col("toxic") >= LEAST_TOXIC) & (share > usual) & (evidence >= LEAST_EVIDENCE))
    ranked = useful.orderBy(evidence.desc(), "feature").limit(MAX_FEATURES)
    names = [r["feature"] for r in ranked.select("feature").collect()]
    if not names:
        return Model({}, 0.0)
    index = {f: i for i, f in enumerate(names)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            text, feature, _ = present(batch.column("text"), index)
            dense = np.zeros((batch.num_rows, len(index)), np.uint8)
            dense[text, feature] = 1
            packed = [r.tobytes() for r in np.packbits(dense, axis=1)]
            columns = [batch.column("toxic"), batch.column("pool"), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "pool", "bits"])

    found = sample.mapInArrow(rows, "toxic boolean, pool boolean, bits binary").groupBy("bits")
    found = found.agg(F.count_if("toxic").alias("toxic"), F.count_if("pool").alias("pool")).orderBy("bits").toPandas()
    x = np.unpackbits(np.frombuffer(b"".join(map(bytes, found["bits"])), np.uint8).reshape(len(found), -1), axis=1)[:, : len(index)]
    w, b = non_negative_fit(x, found["toxic"].to_numpy(), found["pool"].to_numpy(), prior)
    return Model(dict(zip(names, w.tolist(), strict=True)), b)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every text; a null text scores like an empty one."""
    index = {f: i for i, f in enumerate(model.weights)}
    weights = np.array([*model.weights.values()], np.float64)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            total = np.zeros(batch.num_rows)
            if index:
                number, feature, _ = present(pc.fill_null(batch.column("text"), ""), index)
                total = np.bincount(number, weights[feature], batch.num_rows) + model.bias
                total = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(total)], ["key", "score"])

    slim = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {slim.schema['key'].dataType.simpleString()}, score double"
    return slim.mapInArrow(each, schema).withColumnRenamed("key", key)


def keep_below(docs: DataFrame, model: Model, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns, in one pass."""
    index = {f: i for i, f in enumerate(model.weights)}
    if not index:
        return docs
    weights = np.array([*model.weights.values()], np.float64)
    most = np.log(threshold / (1 - threshold))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            number, feature, _ = present(pc.fill_null(batch.column(text), ""), index)
            total = np.bincount(number, weights[feature], batch.num_rows) + model.bias
            yield batch.filter(pa.array(total < most))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by key, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document and whether it reaches ``threshold``; held-out labels are not learnt from."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
