"""The tree of shared openings against one built turn by turn, on made-up conversations."""

import hashlib
import random

import pytest

from finmart.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, id string, path int"


def plain_tree(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    longer = {}
    for opening in members:
        if opening:
            longer.setdefault(opening[:-1], []).append(opening)
    leaves, saved, rows = {}, {}, set()
    for opening in sorted(members, key=len, reverse=True):
        own, below = members[opening], longer.get(opening, [])
        leaves[opening] = sum(leaves[x] for x in below) or 1
        saved[opening] = sum(saved[x] for x in below) + (
            (len(own) - 1) * len(opening[-1][1].encode()) if opening else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(opening))
        rows.add((min(own), len(opening), min(members[opening[:-1]]) if opening else None, len(own), len(below),
                  leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Invented chats: many copies of one, a long one, unanswered ones, and texts that are null, empty or not ASCII."""
    rng = random.Random(8)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "hi", "Grüße 漢字", "x" * 300)]
    found = {c: [rng.choice(turns[:3] if d < 2 else turns) for d in range(rng.randrange(6))] for c in range(150)}
    common = [turns[0], turns[1], turns[4]]
    found |= {c: common for c in range(1000, 4000, 7)}
    return found | {-5: common[:2], 9000: turns * 400, 9001: turns * 400 + [turns[1]], 9002: []}


@pytest.mark.parametrize("block_rows", [1, 5, 1 << 14])
def test_tree_equals_one_built_turn_by_turn(spark, conversations, block_rows):
    rows = [(c, d or None, role or None, text or None, "clash", 1) for c, turns in conversations.items()
            for d, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    # These rows belong to a conversation that is not asked for.
    turns = spark.createDataFrame([*rows, (77777, 1, "user", "hi", "", 0)], SCHEMA).repartition(5)
    found = prefix_tree(turns, ids, block_rows=block_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(conversations)


def test_repeated_turns_count_and_rows_without_id_do_not(spark):
    rows = [(1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (2, 0, "user", "a", "", 0), (None, 0, "user", "a", "", 0)]
    found = {r.depth: (r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (1, 2, 1), 1: (1, 2, 1), 2: (1, 1, 0)}


def test_no_conversation_has_no_opening(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).count() == prefix_tree(empty, empty).count() == 0
