"""The trie of conversation beginnings against a plain listing of all of them. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from veil.llm.prefix_trie import FastTrie, conversation_trie, gather_turns, two_fattest

TURNS = "conv_id {}, turn long, role string, text string, path string"


def plain_trie(conversations: dict) -> set:
    """Every beginning with its figures, from all beginnings of all conversations."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    for begun in members:
        if begun:
            children[begun[:-1]] += 1
    for begun, ids in members.items():
        for d in range(len(begun) + 1):
            leaves[begun[:d]] += children[begun] == 0
            saved[begun[:d]] += (len(ids) - 1) * len(begun[-1][1].encode()) if begun else 0
    digest = {b: hashlib.sha256(",".join(str(c) for c in sorted(ids) if conversations[c] == b).encode()).hexdigest() for b, ids in members.items()}
    return {
        (min(ids), len(b), min(members[b[:-1]]) if b else None, len(ids), children[b], leaves[b], saved[b], digest[b]) for b, ids in members.items()
    }


@pytest.mark.parametrize("id_type,trie_turns", [("long", 1 << 19), ("long", 3), ("string", 1 << 19)])
def test_trie_equals_all_beginnings(spark, id_type, trie_turns):
    draw = random.Random(5)
    convs = {}
    for k in range(120):
        start = convs[3000 * draw.randrange(k)][: draw.randrange(12)] if k > 3 else ()
        turns = start + tuple((draw.choice(["user", ""]), draw.choice(["yes", "no", "", "näh"])) for _ in range(draw.randrange(6)))
        convs[k * 3000] = turns or (("user", "yes"),)
    convs = {str(c) if id_type == "string" else c: turns for c, turns in convs.items()}
    # some empty roles and texts are null, and the first turn has no number
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without an id", "x"))
    found = conversation_trie(gather_turns(spark.createDataFrame(rows, TURNS.format(id_type))), trie_turns)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(convs)


def test_conversations_without_turns(spark):
    schema = "conv_id long, turns array<struct<key: binary, bytes: long>>"
    found = conversation_trie(spark.createDataFrame([(4, []), (3, None), (9, [(b"a", 5)])], schema)).collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_bytes) for r in found} == {(3, 0, 3, 1, 0), (9, 1, 1, 1, 0)}
    assert conversation_trie(spark.createDataFrame([], schema)).collect() == []


def test_the_place_of_a_conversation_takes_few_lookups():
    class Counting(dict):
        reads = 0

        def get(self, *args):
            Counting.reads += 1
            return super().get(*args)

    def path(turns):
        return [bytes(turns[:d]) for d in range(len(turns) + 1)]

    trie = FastTrie(b"")
    for branch in range(200):  # one branch after each of 200 turns
        turns = [1] * branch + [2] * 50
        trie.insert(path(turns), [0] * 300)
    trie.by_handle = Counting(trie.by_handle)
    for branch in range(200):
        Counting.reads = 0
        run = trie.exit_run(path([1] * branch + [2] * 50))
        assert (run.low, run.high, run.path[run.high]) == (min(branch, 198), branch + 50, bytes([1] * branch + [2] * 50))
        assert Counting.reads <= 9
    assert [two_fattest(a, b) for a, b in [(0, 1), (0, 7), (4, 7), (6, 7), (7, 12)]] == [1, 4, 6, 7, 8]
