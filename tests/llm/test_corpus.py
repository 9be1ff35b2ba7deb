"""Quality rules, mixing, packing, scoring, languages and licences on small tables."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aurum.llm.curriculum import curriculum, training_order
from aurum.llm.language_model import score_texts
from aurum.llm.languages import page_languages, page_text
from aurum.llm.licences import TEMPLATES, aligned, licence_notices
from aurum.llm.packing import pack_documents
from aurum.llm.quality import good_documents, quality_rules
from aurum.llm.tokens import token_ids, tokenizer_path

ODD = [None, "", "  \n", "a b c a b c", "x\nx\n\nx y", "$5 <b>|</b>\x0bé ß", "same " * 90]


def corpus(count: int) -> list[tuple]:
    random.seed(4)
    common = "the of and to in is that it was for".split()
    texts = [" ".join(random.choice(common) if random.random() < 0.5 else "w%d" % random.randrange(900)
                      for _ in range(random.randrange(60, 400))) for _ in range(count)]
    return [(i, t, "s%d" % (i % 4) if i % 9 else None, True) for i, t in enumerate(texts + ODD)] + [(None, "null id", "s1", None)]


SCHEMA = "doc_id long, text string, source string, size boolean"


def test_rule_counts_match_a_plain_count(spark):
    rows = corpus(20)
    good = spark.createDataFrame([(i,) for i in range(15)] + [(None,)], "doc_id long")
    found = quality_rules(spark.createDataFrame(rows, SCHEMA), good).collect()
    assert len(found) == len(rows)
    for row in found:
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(corpus(120), SCHEMA).drop("size")
    rows = curriculum(docs).collect()
    total = sum(r["size"] for r in rows)
    assert abs(sum(r["taken"] for r in rows) - 1.5 * total) <= 5
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(len((r["text"] or "").split()) for r in training_order(docs).collect()) == sum(r["taken"] for r in rows)


def test_packing_is_a_round_trip(spark):
    rows = corpus(60) + [(500, " ".join("word%d" % i for i in range(4000)), None, None), (501, "Ünï ① ﬁ é <|endoftext|> 12's \x1c\x00", None, None)]
    tokenizer = Tokenizer.from_file(tokenizer_path(os.environ["TOKENIZER_DIR"]))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t, _, _ in rows}
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    covered, sequences = Counter(), {}
    for p in pieces:
        part = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(part.tobytes()) and p["doc_tokens"] == len(ids[p["doc_id"]])
        covered[p["doc_id"]] += p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert covered == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_model_beats_word_counts_on_held_out_texts(spark):
    # Word order follows a rule, which counts alone can't see.
    random.seed(6)
    order, texts = "the of and to in is that it was for".split(), []
    for _ in range(300):
        at, words = 0, []
        for _ in range(200):
            at = (at + 1) % len(order) if random.random() < 0.7 else random.randrange(len(order))
            words.append(order[at] if random.random() < 0.8 else "w%d" % random.randrange(900))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts + ODD)), "doc_id long, text string")
    rows = [r for r in score_texts(docs).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in rows) / sum(r["n_tokens"] for r in rows)
    assert gain > 0.1


def test_evidence_decides_the_language(spark):
    examples = spark.createDataFrame([("en", "the quick brown fox and the lazy dog " * 20),
                                      ("de", "der schnelle braune fuchs und der faule hund " * 20)], "lang string, text string")
    pages = [(1, "https://a.example.de/x", '<html lang="de"><p>der hund und der fuchs</p></html>'),
             (2, "https://b.example.com/x", "<html><p>the dog and the fox</p></html>"),
             (3, "https://a.example.de/y", '<html lang="de"></html>'), (4, None, None), (5, "", "")]
    found = page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), examples).collect()
    languages = {r["page_id"]: r["language"] for r in found}
    assert (languages[1], languages[2], languages[3], len(found)) == ("de", "en", "de", 5)


def test_alignment_keeps_order_and_equal_words():
    random.seed(2)
    for _ in range(50):
        text, template = (random.choices("abcdefgh", k=random.randrange(12)) for _ in range(2))
        pairs = aligned(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_notices_are_found_in_long_texts(spark):
    text = "filler words " * 3000 + "Licensed under the Apache Licence, Version 2.0. " + "more text " * 50
    rows = [(1, text), (2, "no notice here"), (3, None), (4, ""), (5, "Licensed under CC BY-NC 4.0.")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(1, "Apache-2.0"), (5, "CC-BY-NC-4.0")]


def test_each_usual_notice_is_told_from_its_relatives(spark):
    """Comment marks, line breaks and a name stand between the words, as in source files."""
    rows = [(name, "# Copyright 2020 A. Writer\n# " + re.sub(r"((?:\S+ ){7}\S+) ", r"\1\n# ", text) + "\nimport os")
            for name, text in sorted(TEMPLATES.items())]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["licence"]) for r in licence_notices(frame).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(rows)]


def test_page_text_of_whole_and_broken_pages():
    hidden = re.compile(r"<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
    random.seed(9)
    pieces = ["<nav>", "</NAV >", "<!--", "-->", "<p a='1'>", "</p>", "<", ">", "word", " ", "<script>", "</script>", "<navy>", "</nav"]
    for _ in range(3000):
        html = "".join(random.choices(pieces, k=random.randrange(12)))
        assert page_text(html) == hidden.sub(" ", html), html
    start = time.process_time()
    assert page_text("<nav>" * 400_000 + "<!--" * 400_000).split() == ["<!--" * 400_000]
    assert time.process_time() - start < 20


def test_order_keeps_columns_named_like_its_counts(spark):
    names = ["size", "source_size", "target", "taken", "copies", "position"]
    frame = spark.createDataFrame([(1, "a b c", "s", *names)], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    found = training_order(frame).collect()
    assert found and all(list(row)[2:] == ["s", *names] for row in found)


@pytest.mark.parametrize("job", [curriculum, pack_documents, score_texts, licence_notices, training_order])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_toxic_texts_go_and_clean_ones_stay(spark):
    """Insults and texts are made up; half of the documents are labelled."""
    random.seed(12)
    word = lambda: "w%d" % min(int(random.expovariate(0.01)), 5000)
    docs, labels = [], []
    for i in range(600):
        text = [word() for _ in range(120)]
        toxic = i % 5 == 0
        if toxic:
            for insult in random.sample(["Blockhead.", "nitwit", "DOLT", "oaf,"], 3):
                text[random.randrange(120)] = insult
        docs.append((i, " ".join(dict.fromkeys(text)), toxic))
        if i % 2:
            labels.append((i, 1, int(toxic)))
    docs.append((None, "nitwit " * 3, None))
    marked = spark.createDataFrame(labels + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame(docs, "doc_id long, text string, expected boolean")
    found = quality_rules(frame, good_documents(marked), threshold=-9.0, marked=marked).collect()
    assert len(found) == len(docs)
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 2 == 0 and not r["base_failed"]]
    toxic = [r for r in held_out if r["expected"]]
    assert len(toxic) > 40 and sum(not r["kept"] for r in toxic) >= 0.95 * len(toxic)
    clean = [r for r in held_out if not r["expected"]]
    assert sum(r["kept"] for r in clean) >= 0.99 * len(clean)
    assert quality_rules(frame.limit(0), good_documents(marked), marked=marked).count() == 0


def test_tokens_of_words_of_any_length_are_the_tokenizers():
    text = "Gold gold's \n" + "xq" * 60 + " a.b,c " + "12345678" * 9 + " \u00c9t\u00e9 \u6771\u4eac <|x|> end"
    want = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert token_ids(text, tokenizer_path()).tolist() == want
