"""Fast exact tokenisation inside tasks: every distinct word is encoded once.

Cutting a text at single spaces between two non-blank characters never changes
the tokens of the vocabularies used here: byte-level and word-end vocabularies
split there before merging, and no piece of the sentence-piece vocabulary spans
such a place. So a batch of texts becomes a dictionary of distinct words plus
one index per word; the library encodes the dictionary, and the texts' tokens
are gathered from it.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

CUT = re.compile(r" (?<=\S )(?=\S)")
#: Texts with other white space around a space are cut by CUT, the rest by a plain split.
IRREGULAR = r" [\s\p{Z}\x0b\x1c-\x1f\x85]|[\s\p{Z}\x0b\x1c-\x1f\x85] |^ | $"
#: Words remembered between the batches of a Python worker, and the longest word worth remembering.
REMEMBERED, LONGEST = 300_000, 64
#: Memory of a Python worker for words and their ids.
REMEMBERED_BYTES = 48 << 20
JOINED = 50

Encode = Callable[[list[str]], list[int]]
#: The ids of several words in one array, and how many each word has.
Ids = tuple[np.ndarray, np.ndarray]


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Number of words of each text, and all words in order, as a dictionary array."""
    odd = pc.fill_null(pc.match_substring_regex(texts, IRREGULAR), False)
    lists = pc.split_pattern(texts, " ")
    if pc.any(odd).as_py():
        odd = odd.to_numpy(zero_copy_only=False)
        cut = pa.array([CUT.split(t) for t in texts.filter(pa.array(odd)).to_pylist()], lists.type)
        place = np.where(odd, len(texts) + np.cumsum(odd) - 1, np.arange(len(texts)))
        lists = pa.concat_arrays([lists, cut]).take(pa.array(place))
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False), lists.flatten().dictionary_encode()


class WordMemory:
    """Encodes distinct words with ``encode`` and remembers a bounded number of the results."""

    def __init__(self, encode: Encode):
        self.encode, self.known = encode, {}

    def __call__(self, words: list[str]) -> list[int]:
        known = self.known
        missing = [w for w in words if w not in known]
        new = dict(zip(missing, self.encode(missing), strict=True)) if missing else {}
        found = [known[w] if w in known else new[w] for w in words]
        if len(known) + len(new) <= REMEMBERED:
            known.update((w, v) for w, v in new.items() if len(w) <= LONGEST)
        return found


#: What this Python worker remembers, and the stage that it is for.
_MEMORIES: dict[object, WordMemory | IdMemory] = {}
_STAGE: list[int] = []


def forget_other_stages() -> None:
    """Drop what was remembered for another stage: workers live on, but later work may never need it."""
    task = TaskContext.get()
    stage = task.stageId() if task else -1
    if _STAGE != [stage]:
        _MEMORIES.clear()
        _STAGE[:] = [stage]
        return_memory()


def remembered(key: object, make: Callable[[], Encode]) -> WordMemory:
    """The memory of this Python worker for ``key``, made on first use and kept for later tasks of the stage."""
    if key not in _MEMORIES:
        _MEMORIES[key] = WordMemory(make())
    return _MEMORIES[key]


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, computed for all at once."""
    if not len(words):
        return np.empty(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    text = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    lengths = np.diff(ends)
    powers = np.cumprod(np.full(lengths.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(text)) - np.repeat(ends[:-1], lengths)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers[place])])
    return sums[ends[1:]] - sums[ends[:-1]]


class IdMemory:
    """Token ids of distinct words, remembered between batches in a few flat arrays of bounded size."""

    def __init__(self, encode: Callable[[list[str]], Ids]):
        self.encode = encode
        self.hashes, self.words = np.empty(0, np.uint64), pa.array([], pa.string())
        self.flat, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int32)

    def __call__(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words in one array, their sizes, and the place of each of ``words`` among them."""
        hashes, known = word_hashes(words), len(self.sizes)
        place, found = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        if known:
            place = np.minimum(np.searchsorted(self.hashes, hashes), known - 1)
            alike = np.flatnonzero(self.hashes[place] == hashes)
            same = pc.equal(words.take(pa.array(alike)), self.words.take(pa.array(place[alike])))
            found[alike] = same.to_numpy(zero_copy_only=False)
        missing = np.flatnonzero(~found)
        new = words.take(pa.array(missing))
        flat, sizes = self.encode(new.to_pylist())
        place[missing] = known + np.arange(len(missing))
        flat, sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
        if self.words.nbytes + self.flat.nbytes + 12 * known < REMEMBERED_BYTES:
            short = pc.less_equal(pc.binary_length(new), LONGEST).to_numpy(zero_copy_only=False)
            kept = np.concatenate([np.arange(known), known + np.flatnonzero(short)])
            hashes = np.concatenate([self.hashes, hashes[missing]])[kept]
            order = np.argsort(hashes)
            self.hashes, self.flat, self.sizes = hashes[order], gather(flat, sizes, kept[order]), sizes[kept[order]]
            self.words = pa.concat_arrays([self.words, new]).take(pa.array(kept[order]))
        return flat, sizes, place


def remembered_ids(definition: str, lead: str) -> IdMemory:
    """This Python worker's ids under one vocabulary, made on first use and kept for later tasks of the stage."""
    key = (hash(definition), lead)
    if key not in _MEMORIES:
        _MEMORIES[key] = IdMemory(library_encoder(definition, lead))
    return _MEMORIES[key]


def library_encoder(definition: str, lead: str) -> Callable[[list[str]], Ids]:
    """Encode words with the tokenizers library, each with ``lead`` before it.

    Words are handed over in short joined runs with a special token between
    them, which the library always treats as a boundary.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    special = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special]

    def each(words: list[str]) -> Ids:
        found = [x.ids for x in tokenizer.encode_batch_fast([lead + w for w in words], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int32)

    def runs(words: list[str]) -> Ids:
        stop, mark = special[0]
        joined = [mark.join([lead + w for w in words[i : i + JOINED]]) + mark for i in range(0, len(words), JOINED)]
        parts = []
        for i in range(0, len(joined), JOINED):  # the library's results are many times as large as the ids
            ids = [x.ids for x in tokenizer.encode_batch_fast(joined[i : i + JOINED], add_special_tokens=False)]
            parts.append(np.fromiter(chain.from_iterable(ids), "<u4", sum(map(len, ids))))
        ids = np.concatenate(parts)
        return ids[ids != stop], np.diff(np.flatnonzero(ids == stop), prepend=-1).astype(np.int32) - 1

    def encode(words: list[str]) -> Ids:
        if not words:
            return np.empty(0, "<u4"), np.empty(0, np.int32)
        together = "\n".join(words)
        if special and not any(s in together for _, s in special):
            return runs(words)
        alone = np.array([not special or any(s in w for _, s in special) for w in words], bool)
        flat, sizes = each([w for w, a in zip(words, alone, strict=True) if a])
        if not alone.all():
            rest = runs([w for w, a in zip(words, alone, strict=True) if not a])
            flat, sizes = np.concatenate([rest[0], flat]), np.concatenate([rest[1], sizes])
        order = np.argsort(np.argsort(alone, kind="stable"))  # those encoded alone come last
        return gather(flat, sizes, order), sizes[order]

    return encode


def encode_texts(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and the number of ids of each text (null reads as empty)."""
    texts = pc.fill_null(texts, "")
    counts, words = words_of(texts)
    if not len(texts):
        return np.empty(0, "<u4"), np.empty(0, np.int64)
    firsts = np.cumsum(counts) - counts  # each text's first word has no space before it
    codes = words.indices.to_numpy().astype(np.int64)
    opening, opened = np.unique(codes[firsts], return_inverse=True)
    flat, sizes, place = remembered_ids(definition, " ")(words.dictionary)
    first_flat, first_sizes, first_place = remembered_ids(definition, "")(words.dictionary.take(pa.array(opening)))
    codes = place[codes]
    codes[firsts] = len(sizes) + first_place[opened]
    flat, sizes = np.concatenate([flat, first_flat]), np.concatenate([sizes, first_sizes]).astype(np.int64)
    return gather(flat, sizes, codes), np.add.reduceat(sizes[codes], firsts)


def gather(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the entries ``codes`` of a list of arrays stored flat with their ``sizes``."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[codes]
    ends = np.cumsum(taken)
    return flat[np.repeat(starts[codes] - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column`` (one row at least)."""
    forget_other_stages()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
    return_memory()


def return_memory() -> None:
    """Give memory that this worker no longer uses back to the system, for the tasks beside and after it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory
    if trim:
        trim(0)
