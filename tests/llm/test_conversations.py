"""Prefix trees of branching conversations against brute force; all turns are made up."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from aurum.llm import conversations
from aurum.llm.conversations import BASES, PRIME, Run, power, prefix_tree, times

SCHEMA = "conv_id long, turn long, role string, text string, depth int, first string"


def brute(rows, heads):
    """Nodes by the rebuilt sequences themselves."""
    original = {}
    digest = lambda role, text: hashlib.sha256(f"{len(role)}:{role}:{text}".encode()).digest()
    for name, number, role, text, *_ in rows:
        if name is not None:
            original.setdefault(name, []).append((number is not None, number or 0, digest(role or "", text or ""), role or "", text or ""))
    turns = {name: [t[3:] for t in sorted(found)] for name, found in original.items()}
    rebuilt = {name: tuple(turns.get(base, [])[:head] + turns[name][head:]) for name, base, head in heads if name in turns}
    nodes = {}
    for name, sequence in rebuilt.items():
        for depth in range(len(sequence) + 1):
            nodes.setdefault(sequence[:depth], []).append(name)
    found = []
    for prefix, members in nodes.items():
        subtree = [p for p in nodes if p[:len(prefix)] == prefix]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes)
        ends = ",".join(map(str, sorted(m for m in members if rebuilt[m] == prefix)))
        found.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
                      sum(len(p) == len(prefix) + 1 for p in subtree), sum(map(leaf, subtree)),
                      sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in subtree if p),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    random.seed(8)
    say = lambda: (random.choice(["user", "assistant", None]), random.choice(["a b", "c", "", None, "d e f\tg", "hello"]))
    rows = [(name, turn if turn or name % 2 else None, *say(), 1, "x") for name in range(61) for turn in range(random.randrange(1, 6))]
    rows += [(name, turn, "user", "same again", 1, "x") for name in range(80, 130) for turn in range(4)]
    rows += [(200, turn, *say(), 1, "x") for turn in range(150)] + [(201, turn, "user", "t%d" % (turn % 9), 1, "x") for turn in range(90)]
    rows += [rows[3], rows[3], (None, 1, "user", "no conversation", 1, "x")]
    random.shuffle(rows)
    names = sorted({row[0] for row in rows if row[0] is not None})
    return rows, [(name, name - name % 20, zlib.crc32(str(name).encode()) % 4) for name in names]


@pytest.mark.parametrize("parts, stretch", [(8, 1024), (40, 4)])
def test_tree_matches_brute_force(spark, tables, monkeypatch, parts, stretch):
    """Many parts and short stretches split single conversations over tasks."""
    rows, heads = tables
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    monkeypatch.setattr(conversations, "WIDE", 20)
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts < 40)
    try:
        found = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(heads, "conv_id long, base_id long, head long"))
        assert sorted(map(tuple, found.collect()), key=str) == brute(rows, heads)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_missing_bases_and_long_heads(spark):
    rows = [(5, 0, "user", "one", 1, ""), (5, 1, "user", "two", 1, ""), (6, 0, "user", "three", 1, ""), (7, 0, "user", "one", 1, "")]
    heads = [(5, 99, 2), (6, 5, 10), (7, 5, 1)]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(heads, "conv_id long, base_id long, head long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows, heads)


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(turns, spark.createDataFrame([], "conv_id long, base_id long, head long")).collect() == []


def test_arithmetic_modulo_the_prime():
    random.seed(9)
    a, b = ([0, 1, PRIME - 1] + [random.randrange(PRIME) for _ in range(500)] for _ in range(2))
    b.reverse()
    assert times(np.array(a, np.uint64), np.array(b, np.uint64)).tolist() == [x * y % PRIME for x, y in zip(a, b)]
    exponents = [*range(-3, 40), 10**9]
    assert power(BASES[0], np.array(exponents)).tolist() == [pow(BASES[0], e, PRIME) for e in exponents]


def test_runs_go_on_only_within_a_conversation():
    assert Run(1, 2, 3, 4).then(Run(2, 1, 5, 6)) == Run(2, 1, 5, 6)
    joined = Run(1, 2, 3, 4).then(Run(1, 1, 5, 6))
    assert joined == Run(1, 3, (3 + 5 * BASES[0] ** 2) % PRIME, (4 + 6 * BASES[1] ** 2) % PRIME)
