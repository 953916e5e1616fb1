"""Conversations here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lutetia.llm.prefixes import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def all_prefixes(talks):
    """Every node from a table of all prefixes of all conversations."""
    members = defaultdict(list)
    for conv_id, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node)).encode()).hexdigest())
            for node, ids in members.items()}


@pytest.mark.parametrize("run_turns", [1, 40, 500_000])
def test_equals_a_table_of_all_prefixes(spark, run_turns):
    draw = random.Random(5)
    words = ["", "yes", "no", "é" * 3, "long " * 5000]
    talks = {i: [(draw.choice(["user", "bot"]), draw.choice(words)) for _ in range(draw.randrange(7))] for i in range(300)}
    talks |= {i: [("user", "hello"), ("bot", "hi")] for i in range(1000, 1600)}
    talks[2000] = [("user", "again")] * 400
    rows = [(i, t, role or None, text or None, "x") for i, said in talks.items() for t, (role, text) in enumerate(said)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = conversation_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(7), ids, run_turns).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == all_prefixes(talks)


def test_null_turns_come_first_and_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, None, None, ""), (1, 0, "user", "b", ""), (None, 0, "user", "lost", "")]
    found = conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, found)) == all_prefixes({1: [("", ""), ("user", "b"), ("user", "b")]})


def test_empty_table(spark):
    assert conversation_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
