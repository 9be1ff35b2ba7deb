"""Filter audits against brute force, on made-up texts."""

import random
import re
from itertools import permutations

import pytest

from aurum.llm.filter_audit import audit_filters, filter_masks, range_starts
from aurum.llm.tries import Trie, is_least

SCHEMA = "doc_id long, text string, lang string, part int, mask string, at int"


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fail in zip("ABCD", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text))) if fail}


@pytest.fixture(scope="module")
def tables():
    random.seed(5)
    some = lambda count: " ".join("w%d" % random.randrange(3000) for _ in range(count))
    long = some(400)
    texts = [some(150), some(99), some(100) + " $", some(120).upper(), "again " * 120, "Again \x0b*" * 150, None, "", " ", long]
    texts += [long + " %d" % n for n in range(40)] + [long] * 60 + [some(130)[:n] for n in (100, 101, 700)]
    rows = [(i, text, random.choice(["en", "de", None, ""]), 1, "x", None) for i, text in enumerate(texts)]
    random.shuffle(rows)
    rows += [rows[0], (None, long, "en", None, None, None), (None, "null twice", "en", None, None, None)]
    rows += [rows[-1], (500, "W " * 20_000 + "end", "de", None, None, None)]
    labels = [(i, i % 3 % 2, i % 5 // 4) for i in range(0, 120, 2)] + [(0, 0, 0), (1, None, 1), (1, None, 1), (None, 1, 1)]
    return rows, labels


def expected_failures(rows):
    least = {}
    for name, text, *_ in rows:
        if name is not None:
            least[text or ""] = min(name, least.get(text or "", name))
    return [fails(text or "") | ({"E"} if (text or "") in least and least[text or ""] != name else set())
            for name, text, *_ in rows]


def test_effects_match_brute_force(spark, tables):
    rows, labels = tables
    found = audit_filters(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    failures, expected, shapley = expected_failures(rows), {}, {}
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    for part in {row[2] or "" for row in rows}:
        own = [(row[0], fail) for row, fail in zip(rows, failures) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [i for i, fail in own if name in fail and not fail & before]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                expected[part, "".join(order), step] = (
                    sum(not fail & (before | {name}) for _, fail in own), len(removed),
                    sum(name in fail and bool(fail & before) for _, fail in own), sum(fail == {name} for _, fail in own),
                    sum(i in good for i in removed), sum(i in toxic for i in removed))
    assert found == {key: value + (shapley[key[0], key[1][key[2] - 1]],) for key, value in expected.items()}


def test_masks_of_a_shuffled_table(spark, tables):
    rows, _ = tables
    found = filter_masks(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    as_text = lambda pairs: sorted((str(name), sum(1 << "ABCDE".index(f) for f in fail)) for name, fail in pairs)
    assert as_text((row[0], fail) for row, fail in zip(rows, expected_failures(rows))) == sorted(
        (str(r["doc_id"]), r["mask"]) for r in found)


def test_empty_tables(spark, tables):
    docs, labels = spark.createDataFrame(tables[0], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels).collect() == []
    assert {r["good_lost"] for r in audit_filters(docs, labels).collect()} == {0}


def test_trie_ends_are_texts():
    random.seed(6)
    trie, least, ends = Trie(), {}, []
    for _ in range(3000):
        text, name = bytes(random.choices(b"ab", k=random.randrange(9))), random.choice([None, *range(50)])
        least.setdefault(text, []).append(name)
        ends.append((text, name, trie.insert(text, name)))
    for text, name, node in ends:
        known = [n for n in least[text] if n is not None]
        assert is_least(node, name) == (name == min(known, default=None))


def test_ranges_start_at_short_beginnings():
    assert range_starts([("apple pie", 1), ("apple tart", 1), ("bread", 1)], 3) == [("apple t", -1 << 63), ("b", -1 << 63)]
    same = range_starts([("same", n) for n in range(100)], 4)
    assert same == [("same", 25), ("same", 50), ("same", 75)]
    assert range_starts([], 4) == []
