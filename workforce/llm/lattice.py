"""Language-model scores from every way to cut words into subword pieces.

The pieces come from an existing vocabulary. A word's probability is the sum
over all its segmentations of the products of their pieces' weights, found with
one forward pass over the word. Vocabulary scores give the first weights, which
are then fitted to the words of the training texts. A word of the training
texts is one more edge of the lattice, weighted by its frequency; the mass left
for unseen words follows from the number of words seen once.

Texts of one group (a language, say) have weights of their own. A text's
probability is the sum over all groups, so its own group need not be known. Words
that a text has used already become likelier in it.

Every distinct word is looked up and weighted once for the whole corpus, and
its results go to the batches of texts in which it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.common import vocabulary_path
from workforce.llm.tokens import small_batches
from workforce.session import materialize
from workforce.sources import read_table

#: Text of a batch that is scored together, words of a lattice pass, and a task's words with their places.
BATCH_BYTES, PASS_WORDS, TASK_WORDS = 16 << 20, 20_000, 500_000
#: How often piece weights are fitted anew, and what every piece counts beforehand.
REFITS, PRIOR = 2, 0.1
#: The most groups of texts with weights of their own.
GROUPS = 8
#: After so many words, a text's own words tell as much about the next one as the model.
OWN_WORDS = 2000
SPACE = 32


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as a trie over bytes. Words are read with a space before them, which ``opens`` marks in a piece."""

    steps: np.ndarray  # sorted (node << 8 | byte)
    nodes: np.ndarray  # node that each step leads to
    piece: np.ndarray  # piece that ends at a node, -1 for none
    opens: np.ndarray
    scores: np.ndarray

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece that occurs in ``text`` (bytes)."""
        at = np.arange(len(text))
        node = np.zeros(len(text), np.int64)
        found, length = [], 0
        while len(at):
            key = node << 8 | text[at + length]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            goes = self.steps[place] == key
            at, node, length = at[goes], self.nodes[place[goes]], length + 1
            ends = self.piece[node] >= 0
            found.append((at[ends], at[ends] + length, self.piece[node[ends]]))
            inside = at + length < len(text)
            at, node = at[inside], node[inside]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


@dataclass(frozen=True)
class Weights:
    """Natural logs: each piece's weight where it can stand, and that of ending a word after a piece."""

    piece: np.ndarray
    stop: float


def ranked_weights(scores: np.ndarray) -> np.ndarray:
    """First weights from vocabulary scores: the piece of rank r gets 1 / r."""
    rank = np.empty(len(scores))
    rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
    return 1 / rank


def fitted(opens: np.ndarray, counts: np.ndarray, words: float) -> Weights:
    """Weights in proportion to ``counts`` of pieces over ``words`` words, for opening and for continuing pieces."""
    counts = counts + PRIOR
    stop = (words + PRIOR) / (counts.sum() + 2 * PRIOR)
    sums = np.where(opens, counts[opens].sum(), counts[~opens].sum() / (1 - stop))
    return Weights(np.log(counts / sums), float(np.log(stop)))


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a sentence-piece vocabulary file; every single byte is one, so any text can be cut."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        text = model.id_to_piece(i).replace("\u2581", " ")
        if " " not in text[1:]:
            scores[text.encode()] = model.get_score(i)
    lowest = min(scores.values(), default=0.0)
    for b in range(256):
        scores.setdefault(bytes([b]), lowest - 1)
    steps, piece = {}, [-1]
    for i, text in enumerate(scores):
        node = 0
        for b in text:
            key = node << 8 | b
            if key not in steps:
                steps[key] = len(piece)
                piece.append(-1)
            node = steps[key]
        piece[node] = i
    keys = np.array(sorted(steps))
    opens = np.array([t[0] == SPACE for t in scores])
    nodes = np.array([steps[k] for k in keys.tolist()])
    return Vocabulary(keys, nodes, np.array(piece), opens, np.array(list(scores.values())))


def path_sums(source: np.ndarray, target: np.ndarray, weight: np.ndarray, step: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """Log of the summed path weights from the ``begin`` places to every place.

    ``step`` is the distance of an edge's target from where its word begins; all
    words advance together, one place at a time.
    """
    total = np.full(size, -np.inf)
    total[begin] = 0.0
    order = np.lexsort((target, step))
    source, target, weight, step = source[order], target[order], weight[order], step[order]
    groups = np.flatnonzero(np.diff(target, prepend=-1))
    cuts = np.append(np.flatnonzero(np.diff(step[groups], prepend=-1)), len(groups)).tolist()
    bounds = np.append(groups, len(target))
    for a, b in zip(cuts, cuts[1:], strict=False):
        lo, hi = bounds[a], bounds[b]
        sums = total[source[lo:hi]] + weight[lo:hi]
        total[target[groups[a:b]]] = np.logaddexp.reduceat(sums, groups[a:b] - lo)
    return total


class Lattice:
    """All segmentations of ``words``, for weighing them in several ways."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        text = np.frombuffer((" " + " ".join(words)).encode(), np.uint8)
        begins = np.flatnonzero(text == SPACE)
        ends = np.append(begins[1:], len(text))
        start, end, self.piece = vocabulary.find(text)
        self.word = np.cumsum(text == SPACE)[start] - 1
        # One place more than bytes for each word, as the end of a word is not the start of the next.
        self.size, number = len(text) + len(words), np.arange(len(words))
        self.begins, self.ends = begins + number, ends + number
        self.source, self.target = start + self.word, end + self.word

    def _forward(self, weights: Weights) -> np.ndarray:
        step = self.target - self.begins[self.word]
        return path_sums(self.source, self.target, weights.piece[self.piece], step, self.begins, self.size)

    def likelihood(self, weights: Weights) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        return self._forward(weights)[self.ends] + weights.stop

    def uses(self, weights: Weights) -> np.ndarray:
        """How often each piece is expected to be used in the words."""
        forward, weight = self._forward(weights), weights.piece[self.piece]
        backward = path_sums(self.target, self.source, weight, self.ends[self.word] - self.source, self.ends, self.size)
        used = forward[self.source] + weight + backward[self.target] - forward[self.ends][self.word]
        return np.bincount(self.piece, np.exp(used), len(weights.piece))


def words_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Number of words per text, every word as a number, and the distinct words; A to Z in lower case."""
    plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[\t-\r]", " ")
    lists = pc.split_pattern(plain, " ")
    flat = lists.flatten().dictionary_encode()
    codes, distinct = flat.indices.to_numpy(), flat.dictionary.to_pylist()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    if "" in distinct:
        blank = distinct.index("")
        distinct[blank] = distinct[-1]
        keep = codes != blank
        codes, text = np.where(codes == len(distinct) - 1, blank, codes)[keep], text[keep]
        distinct.pop()
    return np.bincount(text, minlength=len(texts)), codes, distinct


def word_lists(docs: DataFrame, groups: int) -> DataFrame:
    """Texts (``key``, ``text``, ``group``) cut into words, in batches: a row for each text and for each distinct word of a batch.

    ``words`` holds a text's words as their numbers in the batch; ``seen0``,
    ``seen1``, ... count a word in the batch's texts of each group (none where ``group`` is null).
    """
    kind = docs.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(small_batches(batches, "text", BATCH_BYTES)):
            counts, codes, distinct = words_of_texts(batch.column("text"))
            n, m = batch.num_rows, len(distinct)
            group = np.repeat(pc.fill_null(batch.column("group"), groups).to_numpy(), counts)
            seen = np.bincount(group * m + codes, minlength=(groups + 1) * m).reshape(groups + 1, m)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(codes, pa.int32()))
            columns = {
                "batch": pa.array(np.full(n + m, first + i)),
                "key": pa.concat_arrays([batch.column("key"), pa.nulls(m, batch.column("key").type)]),
                "words": pa.concat_arrays([lists, pa.nulls(m, lists.type)]),
                "code": pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array(np.arange(m), pa.int32())]),
                "word": pa.concat_arrays([pa.nulls(n, pa.string()), pa.array(distinct, pa.string())]),
            }
            for g in range(groups):
                columns[f"seen{g}"] = pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(seen[g], pa.int64())])
            yield pa.RecordBatch.from_pydict(columns)

    seen = "".join(f", seen{g} long" for g in range(groups))
    return docs.mapInArrow(cut, f"batch long, key {kind}, words array<int>, code int, word string{seen}")


def refit(words: DataFrame, vocabulary: Vocabulary, weights: list[Weights], counts: list[int]) -> list[Weights]:
    """Fit each group's weights to its words, each distinct word once; ``counts`` says how many there are."""

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), len(vocabulary.opens)))
        for batch in batches:
            for g, old in enumerate(weights):
                seen = batch.column("word").filter(pc.greater(batch.column(f"seen{g}"), 0)).to_pylist()
                for i in range(0, len(seen), PASS_WORDS):
                    total[g] += Lattice(seen[i : i + PASS_WORDS], vocabulary).uses(old)
        g, piece = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"g": g, "piece": piece, "uses": total[g, piece]})

    sums = words.mapInArrow(expected, "g long, piece long, uses double").groupBy("g", "piece").agg(F.sum("uses").alias("uses"))
    found = sums.toPandas()  # as many rows as the vocabulary has pieces, for each group
    uses = np.zeros((len(weights), len(vocabulary.opens)))
    uses[found["g"], found["piece"]] = found["uses"]
    return [fitted(vocabulary.opens, u, n) if n else w for u, n, w in zip(uses, counts, weights, strict=True)]


def group_numbers(docs: DataFrame, learn: Column, group: str | None) -> tuple[Column, list[int]]:
    """Each text's group as a number (null: not learnt from), and the number of texts learnt from in each.

    The most frequent values of ``group`` are groups of their own, the others one together.
    """
    learn = F.coalesce(learn, F.lit(False))
    if group is None:
        return F.when(learn, F.lit(0)), [docs.where(learn).count()]
    sizes = docs.where(learn).groupBy(group).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), group)
    own = sizes.limit(GROUPS - 1).collect()
    rest = docs.where(learn).count() - sum(r["n"] for r in own)
    number = F.lit(len(own))
    for i, r in enumerate(own):
        number = F.when(F.col(group).eqNullSafe(F.lit(r[group])), F.lit(i)).otherwise(number)
    return F.when(learn, number), [*(r["n"] for r in own), *([rest] if rest or not own else [])]


def score_texts(
    docs: DataFrame, learn: Column, vocabulary: str, key: str = "doc_id", text: str = "text", group: str | None = None
) -> DataFrame:
    """Log10 probability of every text under the lattice model and under plain word counts.

    Both models learn from the texts for which ``learn`` is true. A text is its
    words (between white space, A to Z in lower case) and an end. ``group`` names a column
    whose values have vocabularies of their own, such as the language; it
    is read for training texts only. Returns for each row ``key``, ``n_tokens`` (the end
    included), ``n_known`` (those that occur in the training texts),
    ``train_tokens``, ``base_score`` (add-one word counts) and ``score``.

    Null reads as the empty text, and a null ``learn`` as false. Repeated rows are
    scored, and learnt from, each time. Without training texts, pieces keep weights by
    vocabulary rank. ``vocabulary`` is the path of a sentence-piece file on the driver.
    """
    number, learnt = group_numbers(docs, learn, group)
    groups = range(len(learnt))
    lists = word_lists(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), number.alias("group")), len(learnt))
    lists = materialize(lists, "word-lists")
    # Each word's rows stand together with its totals, so its weight is found once and needs no join.
    asked = lists.where("word is not null")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, asked.count() // TASK_WORDS)
    alike = Window.partitionBy("word")
    seen = [F.sum(f"seen{g}").over(alike).alias(f"seen{g}") for g in groups]
    first = (F.col("batch") == F.min("batch").over(alike)).alias("first")
    places = materialize(asked.repartition(tasks, "word").select("batch", "code", "word", *seen, first), "word-places")
    words = places.where("first")
    everywhere = sum(F.col(f"seen{g}") for g in groups)
    facts = words.agg(
        F.count_if(everywhere > 0).alias("distinct"),
        *[F.coalesce(F.sum(f"seen{g}"), F.lit(0)).alias(f"all{g}") for g in groups],
        *[F.count_if(F.col(f"seen{g}") > 0).alias(f"distinct{g}") for g in groups],
        *[F.count_if(F.col(f"seen{g}") == 1).alias(f"once{g}") for g in groups],
    ).first()
    pieces = read_vocabulary(vocabulary)
    ranked = ranked_weights(pieces.scores)
    weights = [fitted(pieces.opens, ranked / ranked.sum() * 1e6, 4e5)] * len(learnt)
    for _ in range(REFITS if facts["distinct"] else 0):
        weights = refit(words, pieces, weights, [facts[f"distinct{g}"] for g in groups])

    total = [facts[f"all{g}"] for g in groups]
    unseen = [(facts[f"once{g}"] + 1) / (total[g] + 2) if total[g] else 1.0 for g in groups]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").dictionary_encode()
            lattice, code = Lattice(word.dictionary.to_pylist(), pieces), word.indices.to_numpy()
            counts = [batch.column(f"seen{g}").to_numpy() for g in groups]
            columns = {"of": batch.column("batch"), "code": batch.column("code"), "seen": sum(counts)}
            for g in groups:
                with np.errstate(divide="ignore"):
                    known = np.log(counts[g] / max(total[g], 1) * (1 - unseen[g]))
                cut = lattice.likelihood(weights[g])[code] + np.log(unseen[g])
                columns[f"weight{g}"] = np.logaddexp(known, cut).astype(np.float32)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "of long, code int, seen long" + "".join(f", weight{g} float" for g in groups)
    answers = places.drop("first").mapInArrow(weigh, schema)

    texts = sum(learnt)
    train_tokens = sum(total) + texts
    base = np.log10(train_tokens + facts["distinct"] + (texts > 0) + 1.0)
    share = np.log((np.array(learnt) + 1) / (texts + len(learnt)))
    ending = (np.array(learnt) + 1) / (np.array(total) + np.array(learnt) + 2)

    def add_up(texts_of: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("code").to_numpy())
        seen = answers.column("seen").to_numpy()[order]
        lists = texts_of.column("words").combine_chunks()
        counts = pc.list_value_length(lists).to_numpy()
        codes, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(counts)), counts)

        # A word that the text has used before is likelier: its earlier uses count beside its weight.
        pair = row * max(len(seen), 1) + codes
        order_of_uses = np.argsort(pair, kind="stable")
        first = np.flatnonzero(np.diff(pair[order_of_uses], prepend=-1))
        before = np.arange(len(pair)) - np.repeat(first, np.diff(np.append(first, len(pair))))
        again, before = order_of_uses[before > 0], np.log(before[before > 0])
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.bincount(row, np.log1p(place / OWN_WORDS), len(counts))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values[codes], len(counts))

        score = np.full(len(counts), -np.inf)
        for g in groups:
            weight = answers.column(f"weight{g}").to_numpy()[order].astype(float)
            gain = np.logaddexp(0.0, before - np.log(OWN_WORDS) - weight[codes[again]])
            words = per_text(weight) + np.bincount(row[again], gain, len(counts)) - length
            score = np.logaddexp(score, words + counts * np.log(1 - ending[g]) + np.log(ending[g]) + share[g])
        return pa.table(
            {
                "key": texts_of.column("key"),
                "n_tokens": pa.array(counts + 1, pa.int64()),
                "n_known": pa.array(per_text(seen > 0).astype(np.int64) + (texts > 0)),
                "train_tokens": pa.array(np.full(len(counts), train_tokens, np.int64)),
                "base_score": per_text(np.log10(seen + 1.0) - base) + np.log10(texts + 1.0) - base,
                "score": score / np.log(10),
            }
        )

    kind = lists.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    cut = lists.where("words is not null").select("batch", "key", "words")
    scored = cut.groupBy("batch").cogroup(answers.groupBy("of")).applyInArrow(add_up, schema)
    return scored.withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from training: the checksum of the id leaves remainder 2 when divided by seven."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def document_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents under a model learnt from those not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    scored = score_texts(docs, ~held_out(), vocabulary_path("piece_bpe_32k.model", tokenizer_dir), group="lang")
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
