"""The tree of conversation beginnings compared with counting every beginning."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from workforce.llm import conversations


def _tree(threads):
    """Nodes by their definition: every first part of every conversation."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in threads.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)

    def below(node):
        return [node, *(x for child in children[node] for x in below(child))]

    out = set()
    for node, who in members.items():
        subtree = below(node)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in subtree if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in subtree)
        out.add((min(who), len(node), parent, len(who), len(children[node]), leaves, saved, digest))
    return out


@pytest.mark.parametrize(("count", "shard_turns"), [(300, 200_000), (4000, 20)])
def test_nodes_equal_those_counted_one_by_one(spark, count, shard_turns):
    # made-up chats; few distinct turns, so that beginnings repeat
    rng = random.Random(count)
    texts = ["a b", "c", "", "hi  there\tall"]
    threads = {-5: tuple(("user", f"turn {i}") for i in range(200))}
    for c in range(count):
        # a third of the conversations are equal
        equal = (("user", "hi there"), ("bot", "yes"))
        other = tuple((rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randint(0, 6)))
        threads[c] = equal if c % 3 == 0 else other
    rows = [(c, [{"role": r, "text": t} for r, t in turns], "x") for c, turns in threads.items()]
    data = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    found = [tuple(r) for r in conversations.prefix_tree(data.repartition(5), shard_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _tree(threads)


def test_turns_are_ordered_and_odd_rows_kept(spark):
    rows = [(1, 2, "user", "later"), (1, None, None, "first"), (1, 1, "bot", None), (1, 1, "a", "tie"), (1, 1, "a", "tie"), (None, 1, "x", "y")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = conversations.conversation_turns(data).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in turns] == [
        (1, [("", "first"), ("a", "tie"), ("a", "tie"), ("bot", ""), ("user", "later")])
    ]


def test_conversations_without_turns_end_at_the_root(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    found = conversations.prefix_tree(spark.createDataFrame([(7, []), (3, None)], schema)).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
    assert conversations.prefix_tree(spark.createDataFrame([], schema)).count() == 0


def test_closing_places_match_a_stack():
    rng = random.Random(2)
    for size in (1, 2, 3, 17, 500):
        opens, left, depth = [True], size - 1, 1
        while left or depth > 1:
            go = left and (depth == 1 or rng.random() < 0.5)
            opens.append(bool(go))
            left, depth = left - bool(go), depth + (1 if go else -1)
        opens.append(False)
        stack, want = [], {}
        for i, o in enumerate(opens):
            if o:
                stack.append(i)
            else:
                want[stack.pop()] = i
        found = conversations.closing_places(np.array(opens))
        assert found.tolist() == [want[i] for i in sorted(want)]
