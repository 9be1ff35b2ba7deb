"""Duplicate removal against brute force, on small tables with odd rows."""

import hashlib
import os
import random
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from aurum.llm import repeated_strings
from aurum.llm.embeddings import near_vectors
from aurum.llm.hashing import shingles
from aurum.llm.near_duplicates import keep_one_of_each, near_duplicates
from aurum.llm.repeated_strings import remove_repeated_strings
from aurum.llm.storage import stored
from aurum.session import work_dir

DOCS = "doc_id long, text string, node string, doc string"


def words(count: int, seed: int) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices("abcdefghij", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def docs():
    base, other, line = words(300, 1), words(200, 2), " ".join(words(70, 3))
    near = base.copy()
    near[20], near[150] = "changed", "too"
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(other) + " " + line, line + "\nend",
             None, "", " \n ", "one", "ONE", "a" * 500, "é" * 130, " ".join(words(3000, 4) + base[:120])]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, " ".join(other), None, None), (7, "one two", "x", "y")]


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(spark, docs):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + 2]) for i in range(max(1, len(found) - 1))} if found else set()

    sets = [shingles(row[1]) for row in docs]
    links = [(i, j) for i, j in combinations(range(len(docs)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    roots = components(links, range(len(docs)))
    least = {}
    for i, root in roots.items():
        least[root] = min((x for x in (least.get(root), docs[i][0]) if x is not None), default=None)
    expected = sorted((str(docs[i][0]), len(sets[i]), str(least[roots[i]])) for i in range(len(docs)))
    found = near_duplicates(spark.createDataFrame(docs, DOCS), shingle_words=2).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == expected


def test_one_row_of_each_group_stays(spark, docs):
    left = keep_one_of_each(spark.createDataFrame(docs, DOCS))
    assert left.columns == ["doc_id", "text", "node", "doc"]
    ids = sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None)
    assert ids == [0, 3, 4, 5, 6, 7, 7, 8, 10, 11, 12]


def test_repeated_strings_match_brute_force(spark, docs):
    data = [(row[1] or "").encode() for row in docs]
    seen = {}
    for d, text in enumerate(data):
        for i in range(len(text) - 199):
            seen.setdefault(text[i:i + 200], []).append((d, i))
    gone = [bytearray(len(text)) for text in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d][i:i + 200] = b"\1" * 200
    expected = sorted((str(docs[d][0]), len(text), sum(gone[d]), bytes(gone[d]).replace(b"\0", b" ").decode().split().__len__(),
                       hashlib.sha256(bytes(b for b, g in zip(text, gone[d]) if not g)).hexdigest())
                      for d, text in enumerate(data))
    found = remove_repeated_strings(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found) == expected


def test_parts_of_long_texts_have_all_anchors(monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK", 1000)
    text = " ".join(words(600, 10))
    for size in range(1990, 2610):
        whole = repeated_strings.prefix_sums(repeated_strings.byte_codes(text[:size].encode()))
        found = []
        for at, sums, before in repeated_strings._parts(text[:size]):
            where, _ = repeated_strings.anchors(sums)
            found += (where[(where >= before) & (where < before + 1000)] + at - before).tolist()
        assert found == repeated_strings.anchors(whole)[0].tolist()


def test_blocks_of_long_texts_are_listed_once(monkeypatch):
    texts = [" ".join(words(1500, seed)) for seed in range(20, 40)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(20)), "text": texts})
    every = SimpleNamespace(value=b"\xff" * (repeated_strings.FILTER_BITS // 8))

    def listed():
        return [tuple(row.values()) for found in repeated_strings._block_rows(every)([batch]) for row in found.to_pylist()]

    whole = listed()
    monkeypatch.setattr(repeated_strings, "BLOCK", 1000)
    assert len(set(whole)) == len(whole) and sorted(listed()) == sorted(whole)


def test_used_tables_are_deleted(spark, docs):
    before = set(os.listdir(work_dir(spark).removeprefix("file:")))
    left = remove_repeated_strings(spark.createDataFrame(docs, DOCS))
    made = set(os.listdir(work_dir(spark).removeprefix("file:"))) - before
    assert {name.split("-")[0] for name in made} == {"spans"}
    assert left.count() == len(docs)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = [(centres[i % 12] + rng.normal(size=16) * 0.12 * (i % 5)).tolist() for i in range(240)]
    rows = [(i, p) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                    (903, [1.0, None]), (904, []), (905, [1.0, 2.0]), (5, points[5])]
    used = np.array(points + [points[5]])
    unit = used / np.linalg.norm(used, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    by_id = {r["vec_id"]: r["n_links"] for r in found}
    assert len(found) == len(rows) and all(by_id[i] == 0 for i in range(900, 906))
    truth = {i: int(near[i].sum()) - 1 for i in range(240)}
    assert sum(by_id[i] for i in truth) >= 0.95 * sum(truth.values())
    assert all(by_id[i] <= truth[i] for i in truth)


def test_no_link_between_spread_out_vectors_is_lost(spark):
    rng = np.random.default_rng(4)
    first, away = rng.normal(size=(2, 1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away -= (away * first).sum(axis=1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    points = np.concatenate((first, 0.901 * first + np.sqrt(1 - 0.901 ** 2) * away))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sum(r["n_links"] for r in found) == 3000
