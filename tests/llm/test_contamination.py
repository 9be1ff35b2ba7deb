"""Benchmark passages against brute force over words, on made-up texts."""

import random
import re

import pytest

from aurum.llm import contamination
from aurum.llm.contamination import benchmark_passages, remove_contaminated

SCHEMA = "doc_id long, text string, row string, found long, items string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items):
    own, covered, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ()
        for at in range(len(own) - size + 1):
            if tuple(own[at:at + size]) in windows:
                covered |= set(range(at, at + size))
                names.add(str(name))
    return len(own), covered, sorted(names)


@pytest.fixture(scope="module")
def tables():
    random.seed(3)
    some = lambda count: " ".join(random.choice(["ab", "Éa", "c1", "d", "the"]) + random.choice(["", "x", ","]) for _ in range(count))
    items = [(i, some(size)) for i, size in enumerate([30, 12, 10, 9, 1, 40, 25])]
    items += [(7, None), (8, ""), (9, "?! ..."), (10, items[0][1]), (11, "again " * 15), (None, some(14)), items[1]]
    texts = [some(60) + " " + items[k][1] + "; " + some(20) for k in (0, 1, 2, 3, 5, 12)]
    texts += [items[0][1].upper().replace(" ", " -\n"), items[5][1][10:90], "again " * 300, None, "", "\x00 ! ", some(3000)]
    texts += [" ".join(items[6][1].split()[:9]), " ".join(items[6][1].split()[:10]), texts[0]]
    rows = [(i, text, "r", 5, None) for i, text in enumerate(texts)]
    return rows + [rows[0], (None, texts[1], None, None, "")], items


@pytest.mark.parametrize("shard, portion, size", [(1 << 20, 1 << 22, 1 << 24), (64, 20, 200)])
def test_passages_match_brute_force(spark, tables, monkeypatch, shard, portion, size):
    """Small shards, portions and batches give the same: one text spans several of them."""
    rows, items = tables
    monkeypatch.setattr(contamination, "PASS", portion)
    docs, bench = spark.createDataFrame(rows, SCHEMA).coalesce(1), spark.createDataFrame(items, "item_id long, text string")
    if shard == 64:  # in this process: workers don't see the changed sizes
        monkeypatch.setattr(contamination, "SHARD", shard)
        found = [(0, [], []) for _ in rows]
        for suffixes in contamination._passes(bench, 10):
            found = [(r["n_words"], r["spans"], r["items"]) for r in contamination._search(
                [row[1] for row in rows], [(spans, names) for _, spans, names in found], suffixes, 10)]
    else:
        found = [(r["n_words"], r["spans"], r["items"]) for r in benchmark_passages(docs, bench).collect()]
    named = [(str(name), text) for name, text in items]
    for (_, text, *_), (count, spans, names) in zip(rows, found, strict=True):
        covered = {at for span in spans for at in range(span["start"], span["start"] + span["length"])}
        assert (count, covered, names) == brute(text, named)
    assert sum(bool(names) for *_, names in found) > 8


def test_removal_keeps_clean_rows_whole(spark, tables):
    rows, items = tables
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = remove_contaminated(docs, bench)
    named = [(str(name), text) for name, text in items]
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(
        str(r) for r in docs.collect() if not brute(r["text"], named)[2])


def test_empty_tables(spark, tables):
    rows, items = tables
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_passages(docs.limit(0), bench).collect() == []
    found = benchmark_passages(docs, bench.limit(0)).collect()
    assert [r["n_words"] for r in found] == [len(words(r[1])) for r in rows]
    assert not any(r["items"] or r["spans"] for r in found)
