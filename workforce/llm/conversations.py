"""The tree of conversation beginnings: who shares which turns, and what sharing saves.

Every distinct sequence of first turns is a node. Conversations are sorted by
their turns, so that each node's conversations stand together, and cut into
shards. A shard writes its tree as balanced parentheses: the closing
parenthesis of a node delimits its subtree, and ranks and running totals give
leaves, members and savings inside it.

Only the first and the last conversation of a shard (its spines) can share
nodes with other shards. Their nodes are handed on with what hangs below them
and merged in the same way, until one shard holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.session import materialize

#: A shard is closed at this many turns, but holds at least so many rows.
SHARD_TURNS, SHARD_ROWS = 200_000, 16
#: Up to this many merged nodes are broadcast to name the parents of others (under 100 MB).
BROADCAST_NODES = 500_000
#: Bytes by which a turn is known.
TURN = 16
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: What hangs below a node of a spine: conversations, children, leaves, savings and the smallest conversation.
BELOW = ["members", "children", "leaves", "saved", "least"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
#: A shard's results: finished nodes, spines, and conversations that end at nodes of its spines.
OUTPUT = {
    "kind": "string", **dict.fromkeys(NODE[:-1], "long"), "ends_sha256": "string", "node": "binary", "parent": "binary",
    "path": "binary", "words": "array<long>", "start": "long", **dict.fromkeys([*BELOW, "ids"], "array<long>"),
}
ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def closing_places(opens: np.ndarray) -> np.ndarray:
    """Where each node's parenthesis closes: the next place with less excess than its opening one.

    Minima of the excess are kept for blocks of 2, 4, 8, ... places. A search climbs
    to the first block on its right that goes low enough and descends into it;
    the searches of all nodes move together.
    """

    def pad(values: np.ndarray) -> np.ndarray:
        return np.append(values, np.full(len(values) % 2, np.iinfo(np.int32).max, np.int32))

    excess = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
    lows = [pad(excess)]
    while len(lows[-1]) > 2:
        lows.append(pad(lows[-1].reshape(-1, 2).min(axis=1)))
    opened = np.flatnonzero(opens)
    limit, at = excess[opened], opened + 1
    height = np.zeros(len(opened), np.int64)
    climbing = np.arange(len(opened))
    for level, low in enumerate(lows):
        here, bound = at[climbing], limit[climbing]
        step = (low[here] >= bound) & (here % 2 == 0)
        here = here + step
        hit = low[here] < bound
        at[climbing] = np.where(hit, here, here // 2 + 1)
        height[climbing] = level + ~hit
        climbing = climbing[~hit]
        if not len(climbing):
            break
    for level in range(len(lows) - 1, 0, -1):
        sinking = np.flatnonzero(height == level)
        left = at[sinking] * 2
        at[sinking] = left + (lows[level - 1][left] >= limit[sinking])
        height[sinking] = level - 1
    return at


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of equal turns at the start of two paths."""
    if b.startswith(a):
        return len(a) // TURN
    x, y = np.frombuffer(a, "V16"), np.frombuffer(b, "V16")
    n = min(len(x), len(y))
    return int(np.argmin(np.append(x[:n] == y[:n], False)))


def node_key(path: bytes, depth: int) -> bytes:
    """A short name for the node that ``depth`` turns of ``path`` lead to."""
    return hashlib.md5(path[: depth * TURN]).digest()


def id_digest(ids: Iterator[int]) -> str:
    """SHA-256 of the numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def output_rows(kind: str, count: int, **columns: object) -> pa.RecordBatch:
    """A batch of ``kind`` with the given columns; the others are null."""
    arrays = [
        pa.array([kind] * count, pa.string()) if name == "kind"
        else pa.array(columns[name], ARROW[t]) if name in columns
        else pa.nulls(count, ARROW[t])
        for name, t in OUTPUT.items()
    ]
    return pa.RecordBatch.from_arrays(arrays, list(OUTPUT))


def shard_tree(rows: list[dict], bottom: bool, top: bool) -> Iterator[pa.RecordBatch]:
    """The tree over ``rows``, sorted by path: finished nodes, then the spines unless this is the ``top`` shard.

    A row has a ``path``, the ``words`` of its turns and, for its nodes from
    depth ``start`` on, what hangs below them. In a ``bottom`` shard each row is one conversation.
    """
    runs, parents, words, keys = [1], [-1], [0], [b""]
    stack, first, previous, at = [0], [], b"", []
    for row in rows:
        path = row["path"]
        depth, shared = len(path) // TURN, shared_turns(previous, path)
        runs += [len(stack) - 1 - shared, depth - shared]
        new = list(range(len(parents), len(parents) + depth - shared))
        del stack[shared + 1 :]
        parents += [stack[-1], *new[:-1]] if new else []
        stack += new
        words += row["words"][shared:]
        if not bottom:
            keys += [node_key(path, d) for d in range(shared + 1, depth + 1)]
        at += stack[row["start"] :]
        first, previous = first or list(stack), path
    opens = np.repeat(np.arange(len(runs) + 1) % 2 == 0, [*runs, len(stack)])
    opened, at = np.flatnonzero(opens), np.array(at)
    count, parents = len(parents), np.array(parents)
    end = np.arange(count) + (closing_places(opens) - opened + 1) // 2

    given = {c: np.concatenate([r[c] for r in rows]).astype(np.int64) for c in BELOW}
    below = {c: np.zeros(count, np.int64) for c in BELOW}
    below["least"][:] = NOBODY
    for c in BELOW:
        (np.minimum if c == "least" else np.add).at(below[c], at, given[c])

    def inside(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[:-1]

    members = inside(below["members"])
    childless = ~opens[opened + 1] & (below["children"] == 0)
    leaves = inside(childless + below["leaves"])
    saved = inside((members - 1) * np.array(words) + below["saved"])
    children = np.bincount(parents[1:], minlength=count) + below["children"]
    least, depth = below["least"].copy(), np.cumsum(np.where(opens, 1, -1))[opened] - 1
    by_depth = np.argsort(depth, kind="stable")
    starts = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    for d in range(depth.max(), 0, -1):
        level = by_depth[starts[d] : starts[d + 1]]
        np.minimum.at(least, parents[level], least[level])

    shared_nodes = np.zeros(count, bool)
    if not top:
        shared_nodes[first] = shared_nodes[stack] = True
    names = {n: node_key(rows[0]["path"], d) for d, n in enumerate(first)} | {n: node_key(previous, d) for d, n in enumerate(stack)}
    ids = {}
    if bottom:  # rows of one path stand together, by conversation
        cuts = np.flatnonzero(np.diff(at)) + 1
        ids = dict(zip(at[np.concatenate([[0], cuts])].tolist(), np.split(given["least"], cuts), strict=True))
    done = np.flatnonzero(~shared_nodes)
    above = parents[done]
    waits = (above >= 0) & shared_nodes[above]
    known = (above >= 0) & ~waits
    yield output_rows(
        "node", len(done), conv_id=least[done], depth=depth[done], n_convs=members[done], n_children=children[done],
        n_leaves=leaves[done], saved_tokens=saved[done],
        parent_conv_id=pa.array(least[above], mask=~known),
        parent=[names[p] if w else None for p, w in zip(above.tolist(), waits.tolist(), strict=True)],
        ends_sha256=[id_digest(ids[n].tolist()) if n in ids else NO_ENDS for n in done.tolist()] if bottom else [None] * len(done),
        node=[None] * len(done) if bottom else [node_key(b"", 0) if n == 0 else keys[n] for n in done.tolist()],
    )
    if top:
        return
    hanging = done[waits]
    for c, values in (("members", members), ("children", np.ones(count, np.int64)), ("leaves", leaves), ("saved", saved)):
        np.add.at(below[c], parents[hanging], values[hanging])
    np.minimum.at(below["least"], parents[hanging], least[hanging])
    spines = [(rows[0]["path"], first, 0), (previous, stack, shared_turns(rows[0]["path"], previous) + 1)]
    for path, nodes, start in spines:
        if start < len(nodes):
            lists = {c: [below[c][nodes[start:]]] for c in BELOW}
            yield output_rows("spine", 1, path=[path], words=[[words[n] for n in nodes[1:]]], start=[start], **lists)
    ending = [n for n in ids if shared_nodes[n]]
    yield output_rows(
        "ends", len(ending), node=[names[n] for n in ending], conv_id=[int(ids[n][0]) for n in ending], ids=[ids[n] for n in ending]
    )


def shards(batches: Iterator[pa.RecordBatch], bottom: bool, top: bool, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into shards and build their trees."""
    rows, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            turns += len(row["words"])
            if not top and turns >= limit and len(rows) >= SHARD_ROWS:
                yield from shard_tree(rows, bottom, top)
                rows, turns = [], 0
    if rows:
        yield from shard_tree(rows, bottom, top)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all conversations that end at a node, from lists of them in ascending order."""
    node, digest = None, None
    for batch in batches:
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            text = ",".join(map(str, ids)).encode()
            if name == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})
            node, digest = name, hashlib.sha256(text)
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role, text) in order of ``turn``, null first.

    Null role or text becomes empty. Rows with equal turn are ordered by role and
    text and all kept, repeats included. Rows without ``conv_id`` are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by_conversation = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return by_conversation.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_tree(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (role, text) of ``conversations`` (``conv_id``, ``turns``).

    ``conv_id`` is the smallest conversation that starts so and, with ``depth``
    (the number of turns), names the node; ``parent_conv_id`` belongs to the node
    one turn shorter, null for the root, where all conversations meet. ``n_convs``
    counts the conversations that start so, ``n_children`` the ways they go on,
    ``n_leaves`` the ends without continuation below. ``saved_tokens`` is the
    number of words that need not be processed again if every shared
    beginning in the subtree is processed once. ``ends_sha256`` is the digest of
    the conversations that end here (comma-joined, ascending).

    Conversations without turns (empty or null) end at the root. Each ``conv_id`` may occur
    once. No conversations give no rows. A task holds about ``shard_turns`` turns at a
    time, or 16 conversations where those are longer.
    """

    def text(turn: Column, part: str) -> Column:
        return F.coalesce(turn[part], F.lit(""))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digest = F.transform(
        turns, lambda t: F.md5(F.concat(F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")))
    )
    counts = F.transform(turns, lambda t: F.regexp_count(text(t, "text"), F.lit(WORD)).cast("long"))
    zero = F.array(F.lit(0).cast("long"))
    rows = conversations.where("conv_id is not null").select(
        F.unhex(F.array_join(digest, "")).alias("path"), counts.alias("words"), F.size(turns).cast("long").alias("start"),
        F.array(F.lit(1).cast("long")).alias("members"), zero.alias("children"), zero.alias("leaves"), zero.alias("saved"),
        F.array(F.col("conv_id").cast("long")).alias("least"),
    )
    rows, levels, top = materialize(rows, "paths"), [], False
    schema = ", ".join(f"{c} {t}" for c, t in OUTPUT.items())
    while not top:
        bottom, order = not levels, ["path", F.element_at("least", 1)]
        if bottom:
            spread = rows.repartitionByRange(*order)
        else:  # two spines remain of each shard; few enough rows a task make them fewer with every pass
            size = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("words")).alias("turns")).first()
            tasks = min(size["rows"] // (4 * SHARD_ROWS), (size["turns"] or 0) // (4 * shard_turns))
            top = tasks <= 1
            spread = rows.repartition(1) if top else rows.repartitionByRange(tasks, *order)
        build = partial(shards, bottom=bottom, top=top, limit=shard_turns)
        levels.append(materialize(spread.sortWithinPartitions(*order).mapInArrow(build, schema), "conversation-tree"))
        rows = levels[-1].where("kind = 'spine'").select("path", "words", "start", *BELOW)

    ends = levels[0].where("kind = 'ends'").select("node", "conv_id", "ids").repartition("node")
    ends = ends.sortWithinPartitions("node", "conv_id").mapInArrow(digests, "node binary, digest string")
    merged = levels[1]
    for level in levels[2:]:
        merged = merged.unionByName(level)
    merged = merged.where("kind = 'node'").join(ends, "node", "left")
    merged = materialize(merged.withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest"), "merged-nodes")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_name"))
    if merged.count() <= BROADCAST_NODES:
        names = F.broadcast(names)
    nodes = levels[0].where("kind = 'node'").select(*NODE, "parent").unionByName(merged.select(*NODE, "parent"))
    waiting = nodes.where("parent is not null").drop("parent_conv_id").join(names, "parent")
    waiting = waiting.withColumnRenamed("_name", "parent_conv_id").select(*NODE)
    return nodes.where("parent is null").select(*NODE).unionByName(waiting)
