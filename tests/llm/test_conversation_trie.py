"""The prefix trie against a plain version that keeps every opening in a dictionary."""

import hashlib

import pytest

from reelstack.llm import conversation_trie
from reelstack.llm.conversation_trie import Shard, build_trie, conversation_paths

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def plain(conversations):
    """Rows of the trie of {id: [(role, text), ...]}, sorted."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    rows, below = [], {}
    for opening in sorted(members, key=len, reverse=True):
        found, own = members[opening], children.get(opening, [])
        size = len(opening[-1][1].encode()) if opening else 0
        leaves = sum(below[x][0] for x in own) or 1
        saved = sum(below[x][1] for x in own) + (len(found) - 1) * size
        below[opening] = leaves, saved
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        rows.append(
            (min(found), len(opening), parent, len(found), len(own), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(rows, key=lambda r: r[:2])


def made_up_conversations():
    """Made-up chats: many copies of one, a common first turn, a long one and odd turns."""
    hello = ("user", "hello")
    found = {c: [hello, ("assistant", "hi"), ("user", "bye")] for c in range(40, 100)}
    found |= {c: [hello, ("assistant", f"ä{c % 3}"), ("user", str(c))] for c in range(10, 40)}
    found |= {5: [hello] * 60, 7: [hello] * 61, 8: [], 9: [("", "")], 3: [("userh", "ello")], -2: [hello]}
    return found


@pytest.mark.parametrize("shard_turns", [7, 50, 10_000])
def test_equals_plain_version(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "LEAST_TURNS", shard_turns)
    monkeypatch.setattr(conversation_trie, "ENDS", 4)
    conversations = made_up_conversations()
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted((tuple(r) for r in build_trie(turns, ids, shard_turns).collect()), key=lambda r: r[:2])
    assert got == plain(conversations)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, 0, "user", "b"), (1, None, None, None), (1, 0, "user", "b"), (None, 0, "user", "x"), (2, 5, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted((tuple(r) for r in build_trie(turns).collect()), key=lambda r: r[:2])
    assert got == plain({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert build_trie(turns.limit(0)).count() == 0


def test_parts_of_shards_add_up(spark):
    conversations = made_up_conversations()
    turns = [(c, i, *t) for c, ts in conversations.items() for i, t in enumerate(ts)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    paths = sorted((bytes(r["path"]), r["conv_id"]) for r in conversation_paths(turns).collect())
    found = []
    for low, high in ((0, 30), (30, 31), (31, len(paths))):
        shard = Shard(paths[low][0] if low else None, paths[high][0] if high < len(paths) else None)
        for path, conv_id in paths[low:high]:
            shard.add(path, conv_id)
        shard.end()
        found += [r for r in shard.rows if r.get("depth") == 0]
    assert len(found) == 3
    root = plain({c: t for c, t in conversations.items() if t})
    root = next(r for r in root if r[1] == 0)
    sums = tuple(sum(r[x] for r in found) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    assert sums == root[3:7]
