"""The trie of conversations against counting every prefix. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cabflow.llm import prefix_trie
from cabflow.llm.prefix_trie import build_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth string"


def plain(conversations: dict[int, list[tuple[str, str]]]):
    """Nodes of all prefixes, with sums over every pair of a node and a node below it."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        return [p, *[q for child in children[p] for q in below(child)]]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]),
                   sum(not children[q] for q in below(p)), sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below(p) if q),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
                  for p, m in members.items())


def rows_of(spark, conversations, parts=6):
    rows = [(c, t, role or None, text or None, "clash", "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    empty = [(c,) for c, turns in conversations.items() if not turns]
    return (spark.createDataFrame(rows, SCHEMA).repartition(parts),
            spark.createDataFrame(empty, "conv_id bigint"))


def result(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: (r[0], r[1], r[2] is not None, *map(str, r[2:])))


@pytest.mark.parametrize("most", [prefix_trie.MOST_PREFIXES, 5])
def test_trie_equals_counting_prefixes(spark, most):
    rnd = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "hi"), ("", ""), ("user", "one two three"), ("user", "hello  there ")]
    made_up = {c: [turns[0]] * (c % 3 > 0) + rnd.choices(turns, k=rnd.randrange(6)) for c in range(1, 300)}
    made_up |= {1000 + c: [turns[3]] * 40 + [turns[c % 2]] * c for c in range(9)} | {5000: [], 10: []}
    if most == 5:
        # Small tries that are sent on after every batch must add up as well.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = result(build_trie(*rows_of(spark, made_up), most))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(plain(made_up), key=lambda r: (r[0], r[1], r[2] is not None, *map(str, r[2:])))


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "second"), (1, 0, "user", "second"), (None, 0, "user", "lost")]
    got = result(build_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")))
    assert got == plain({1: [("user", "first"), ("user", "second"), ("user", "second")]})


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []
