"""The trie of conversations against prefixes counted one by one, on small made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from podium.llm import conversation_trie, jobs

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def counted(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (n - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((len(node), min(members[node]), min(members[node[:-1]]) if node else None, n, len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return rows


def nodes(paths) -> set[tuple]:
    found = conversation_trie.prefix_nodes(paths).join(conversation_trie.ended_conversations(paths), "key", "left").select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256").collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_every_prefix(spark, seed):
    dice = random.Random(seed)
    # Made-up chats over few texts, so that they share openings of all lengths; one is long, many are copies.
    texts = ["", "a", "bb", "é漢字"]
    chats = {c * 1000: [(dice.choice(["user", ""]), dice.choice(texts)) for _ in range(dice.randrange(1, 14))] for c in range(150)}
    chats |= {c: chats[1000] for c in range(1, 60)} | {77: [("user", "a")] * 70, 78: [("user", "a")] * 33}
    rows = [(c, i, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "x"))
    dice.shuffle(rows)
    turns = conversation_trie.turn_keys(spark.createDataFrame(rows, SCHEMA))
    assert nodes(conversation_trie.conversation_paths(turns)) == counted(chats)


def test_forks(spark):
    # Made-up turns: one without a number comes first, and a conversation that only has turns it gives up.
    rows = [(100, None, "user", "hello", "x"), (100, 1, "user", "b", "x"), (100, 2, "user", "c", "x"), (105, 1, "user", "own", "x"),
            (205, 1, "user", "alone", "x")]
    turns = conversation_trie.turn_keys(spark.createDataFrame(rows, SCHEMA))
    paths = {r.conv_id: len(r["keys"]) for r in conversation_trie.conversation_paths(jobs.forked_turns(turns)).collect()}
    import zlib
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in (100, 105, 205)}
    assert paths == {100: 3, 105: min(taken[105], 3) + max(0, 1 - taken[105]), 205: max(0, 1 - taken[205])}


def test_no_conversations(spark):
    turns = conversation_trie.turn_keys(spark.createDataFrame([], SCHEMA))
    assert nodes(conversation_trie.conversation_paths(turns)) == set()
