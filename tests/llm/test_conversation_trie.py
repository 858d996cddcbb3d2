"""The conversation trie against a plain version that lists every prefix."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dinerflow.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, level int, block int"


def plain(conversations):
    """``conversations``: lists of (role, text) by id."""
    nodes = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(c)
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        yield (
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(q[:-1] == path for q in nodes if q), len(childless),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )


def made_up(seed):
    """Conversations made up for the test: few distinct turns, some longer than two blocks of columns."""
    draw = random.Random(seed)
    found = {}
    for c in draw.sample(range(-50, 5000), 60):
        start = found[draw.choice(list(found))] if found and draw.random() < 0.7 else []
        found[c] = start[: draw.randint(0, 20)] + [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no, thanks", "é" * 30])) for _ in range(draw.choice([0, 1, 3, 18]))]
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_every_prefix_is_a_node(spark, seed):
    conversations = made_up(seed)
    rows = [(c, i or None, role or None, text, 1, 2) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1, 2)], SCHEMA)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert sorted(map(tuple, got)) == sorted(plain(conversations))


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 1, 2)] * 2 + [(2, 0, "user", "a", 1, 2)], SCHEMA)
    assert sorted(map(tuple, conversation_trie(turns).collect())) == sorted(plain({1: [("user", "a")] * 2, 2: [("user", "a")]}))
    assert conversation_trie(turns.where(F.lit(False))).count() == 0
