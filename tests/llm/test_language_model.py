"""The language model's vocabulary and probabilities."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from aurum.llm.language_model import DIMENSIONS, SHARED, finished, log_probabilities, score_texts, untrained, vocabulary


def test_every_word_has_a_context_of_its_own(spark):
    # 500 equally frequent words, made up for the test, each mostly followed by the next one.
    random.seed(3)
    texts = []
    for _ in range(250):
        at, words = random.randrange(500), []
        for _ in range(200):
            at = (at + 1) % 500 if random.random() < 0.9 else random.randrange(500)
            words.append(f"w{at}")
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs).collect()

    counts = Counter(w for i, text in enumerate(texts) if crc32(str(i).encode()) % 10 for w in [*text.split(), None])
    total = log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for row in rows:
        expected = sum(log10(counts[w] + 0.1) - total for w in [*texts[row["doc_id"]].split(), None])
        assert row["base_score"] == pytest.approx(expected)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out) > 0.5


def test_probabilities_after_any_words_sum_to_one():
    rng = np.random.default_rng(1)
    words = vocabulary(np.arange(2000, dtype=np.uint64), np.arange(2000, 0, -1), 300)
    table = untrained(words)
    table[words.parts[0]:, :DIMENSIONS] = rng.normal(0, 1, (len(table) - words.parts[0], DIMENSIONS))
    every = np.arange(2001)
    for before, last in ((0, 1), (1999, 2000 + SHARED), (2005, 77)):
        logs = log_probabilities(finished(table, words), words, np.full(2001, before), np.full(2001, last), every)
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)
