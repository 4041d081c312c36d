"""The conversation trie against one built from whole tuples of turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from heatwatch.llm.conversation_trie import SpillingQueue, conversation_trie, numbered_turns, trie_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns() -> list[tuple]:
    """Invented chats with shared beginnings, copies, null fields, repeated rows and equal turn numbers."""
    rng, rows = random.Random(3), []
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hello", "hello", "é", "", None, "a" * 200]), "x"))
    rows += [(100 + i, turn, "user", "one of many copies", "x") for i in range(40) for turn in range(4)]
    rows += [(7, None, "user", "first", "x"), (7, None, "user", "first", "x"), (8, 1, "b", "tied", "x"), (8, 1, "a", "tied", "x"), (None, 1, "a", "lost", "x")]
    return rows


def expected(rows: list[tuple], turnless=()) -> set[tuple]:
    conversations = defaultdict(list, {conv: [] for conv in turnless})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(turns)) for conv, turns in conversations.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])

    def totals(node: tuple) -> tuple[int, int]:
        below = [totals(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(n for n, _ in below) or 1, own + sum(saved for _, saved in below)

    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if paths[c] == node).encode()).hexdigest()
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *totals(n), digest(n)) for n in [*members]}


def test_matches_tuples_of_turns(spark):
    rows = made_up_turns()
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({*found}) and {tuple(row) for row in found} == expected(rows)


def test_conversations_longer_than_a_shard_and_without_turns(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([(conv,) for conv in {row[0] for row in rows if row[0] is not None} | {-5, 1000}], "conv_id long")
    found = trie_nodes(numbered_turns(turns), known, band=2).collect()
    assert {tuple(row) for row in found} == expected(rows, turnless=[-5, 1000])


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("most", [1, 7, 10_000])
def test_queue_keeps_its_order_while_it_spills(most):
    rng, queue, held = random.Random(most), SpillingQueue(most), []
    for _ in range(3000):
        if held and rng.random() < 0.4:
            assert queue.first() == min(held)
            held.remove(queue.pop())
        else:
            held.append((rng.randint(0, 50), rng.randint(0, 50)))
            queue.push(held[-1])
    assert [queue.pop() for _ in held] == sorted(held) and queue.first() is None
