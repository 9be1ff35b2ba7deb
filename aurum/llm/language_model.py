"""Scoring texts with a log-bilinear model trained by noise-contrastive estimation.

The model predicts the next word from the two before it.  The ``VOCABULARY``
most frequent words have vectors of their own.  The others are predicted as
one word, told apart by their smoothed counts, and share vectors by hash where
they stand before a word.  Words of similar frequency form classes: a word's
probability is that of its class times its own within the class, so that exact
probabilities take a few hundred products instead of one per word.

Spark trains the model on every training text: tasks start from the same
vectors, each learns from its own texts, and what they learnt is averaged.
"""

from __future__ import annotations

from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.hashing import word_hashes
from aurum.llm.storage import dropped, stored
from aurum.session import ship_package

VOCABULARY = 1 << 15
LEAST = 3  # times that a word with vectors of its own occurs
SHARED = 1 << 12  # vectors for the other words where they stand before a word
ALONE = 96  # most frequent words, each a class of its own
DIMENSIONS = 16  # the last one is the bias
FREQUENT = 1 << 18  # counts sent to every task at most
SMOOTHING = 0.1
NOISE_CLASSES, NOISE_WORDS = 32, 64  # drawn for each step
STEP = 512  # words learnt from at once
RATE = 0.15
TASK_WORDS = 1 << 22  # words that one task learns from
FEW_WORDS, MOST_PASSES = 1 << 21, 12  # smaller corpora are learnt from several times
ROUNDS = ((0, 1), (1, 4), (4, 16))  # sixteenths of the texts learnt from between two averages
AT_ONCE = 1 << 16  # words handled at once
BLOCK = 1 << 8  # vectors averaged at once

ONE_END = np.uint64(1)  # stands for the end token among the word hashes


class Words(NamedTuple):
    """The vocabulary, by falling frequency, and its classes of neighbouring words.

    All other words are one word more, the last, with a class of its own.
    """
    hashes: np.ndarray
    edges: np.ndarray  # first word of each class, then the number of words
    kinds: np.ndarray  # class of each word
    word_shares: np.ndarray  # share of each word in its class
    class_shares: np.ndarray

    @property
    def inputs(self) -> int:
        """Vectors for one place before a word; the last stands for places before the text."""
        return len(self.hashes) + SHARED + 1

    @property
    def parts(self) -> tuple[int, int]:
        """Where the vectors of predicted words and of classes begin."""
        return 2 * self.inputs, 2 * self.inputs + len(self.kinds)


def vocabulary(hashes: np.ndarray, counts: np.ndarray, others: int) -> Words:
    """Classes of words given by falling count; ``others`` is how often other words occur."""
    edges = list(range(min(ALONE, len(hashes)) + 1))
    while edges[-1] < len(hashes):
        edges.append(min(len(hashes), edges[-1] + int(4 * edges[-1] ** 0.5)))
    edges = np.array([*edges, len(hashes) + 1])
    counts = np.append(counts, others) + SMOOTHING
    kinds = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    totals = np.bincount(kinds, counts)
    return Words(hashes, edges, kinds, counts / totals[kinds], totals / totals.sum())


def untrained(words: Words) -> np.ndarray:
    """Vectors of a model that only knows the words' shares.

    In order: words two places before, words one place before, predicted words
    and classes.  The column after each vector sums up its squared gradients.
    """
    table = np.zeros((words.parts[1] + len(words.class_shares), DIMENSIONS + 1), np.float32)
    table[:words.parts[0], :-2] = np.random.default_rng(5).normal(0, 0.3, (words.parts[0], DIMENSIONS - 1))
    table[:words.inputs, -2] = 1  # multiplies the bias of what follows
    table[:, -1] = 1
    return table


def _squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("rd,rd->r", rows, rows) / DIMENSIONS


def learner(vectors: np.ndarray, squares: np.ndarray, words: Words, random: np.random.Generator):
    """Steps of noise-contrastive estimation, which change the vectors in place.

    Each step tells the true words and classes from noise, drawn by the words'
    shares.  A context word that comes several times in a step learns from one
    of its places.
    """
    first_word, first_class = words.parts
    classes, class_squares = vectors[first_class:], squares[first_class:]
    by_class = np.cumsum(words.class_shares)[:-1]
    by_word = np.cumsum(words.word_shares * words.class_shares[words.kinds])[:-1]
    class_offset, word_offset = (np.float32(np.log(x)) for x in (NOISE_CLASSES, NOISE_WORDS))

    def step(before: np.ndarray, last: np.ndarray, true: np.ndarray) -> None:
        count = len(true)
        rows = np.concatenate((before, last + words.inputs, true + first_word))
        values = vectors.take(rows, axis=0)
        context, own_word = values[:count] + values[count:2 * count], values[2 * count:]
        kinds = words.kinds.take(true)
        own_class = classes.take(kinds, axis=0)
        some_classes = np.searchsorted(by_class, random.random(NOISE_CLASSES))
        some_words = np.searchsorted(by_word, random.random(NOISE_WORDS)) + first_word
        noise = np.concatenate((classes[some_classes], vectors[some_words]))

        chance = lambda scores: 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        class_error = 1 - chance(np.einsum("bd,bd->b", context, own_class) - class_offset)
        word_error = 1 - chance(np.einsum("bd,bd->b", context, own_word) - word_offset)
        shifted = noise.copy()
        shifted[:NOISE_CLASSES, -1] -= class_offset
        shifted[NOISE_CLASSES:, -1] -= word_offset
        wrong = context @ -shifted.T
        np.exp(np.minimum(wrong, 60, out=wrong), out=wrong)
        wrong += 1
        np.divide(-1, wrong, out=wrong)

        to_context = wrong @ noise
        to_context += own_class * class_error[:, None]
        to_context += own_word * word_error[:, None]
        to_context[:, -1] = 0
        to_noise = wrong.T @ context
        true_classes = np.zeros((len(classes), count), np.float32)
        true_classes[kinds, np.arange(count)] = class_error
        to_classes = true_classes @ context
        np.add.at(to_classes, some_classes, to_noise[:NOISE_CLASSES])

        class_squares[:] += _squares(to_classes)
        classes[:] += to_classes * (RATE / np.sqrt(class_squares))[:, None]
        grown, own = _squares(to_context), word_error * word_error * _squares(context)
        sums = squares.take(rows) + np.concatenate((grown, grown, own))
        rates = RATE / np.sqrt(sums)
        values[:count] += to_context * rates[:count, None]
        values[count:2 * count] += to_context * rates[count:2 * count, None]
        values[2 * count:] += context * (rates[2 * count:] * word_error)[:, None]
        vectors[rows], squares[rows] = values, sums
        to_words = to_noise[NOISE_CLASSES:]
        squares[some_words] += _squares(to_words)
        vectors[some_words] += to_words * (RATE / np.sqrt(squares[some_words]))[:, None]
    return step


def finished(table: np.ndarray, words: Words) -> np.ndarray:
    """The trained vectors, with the logs of the shares in the biases."""
    vectors = table[:, :-1].copy()
    vectors[words.parts[0]:, -1] += np.log(np.concatenate((words.word_shares, words.class_shares)))
    return vectors


def _log_shares(context: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of the chosen output after each context, among all ``outputs``."""
    found = np.empty(len(context))
    step = max(1, (1 << 18) // len(outputs))
    for at in range(0, len(context), step):
        scores = context[at:at + step] @ outputs.T
        if scores.max() > 60 or scores.min() < -60:
            scores -= scores.max(axis=1, keepdims=True)
        own = scores[np.arange(len(scores)), chosen[at:at + step]]
        found[at:at + step] = own - np.log(np.exp(scores, out=scores).sum(axis=1))
    return found


def log_probabilities(vectors: np.ndarray, words: Words, before: np.ndarray, last: np.ndarray, true: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability after the two words before it."""
    first_word, first_class = words.parts
    context = vectors.take(before, axis=0) + vectors.take(last + words.inputs, axis=0)
    kinds = words.kinds[true]
    found = _log_shares(context, vectors[first_class:], kinds)
    order = np.argsort(kinds.astype(np.int16), kind="stable")
    bounds = np.searchsorted(kinds[order], np.arange(len(words.edges)))
    for kind in np.flatnonzero((np.diff(words.edges) > 1) & (np.diff(bounds) > 0)):
        rows, (start, end) = order[bounds[kind]:bounds[kind + 1]], words.edges[kind:kind + 2]
        found[rows] += _log_shares(context.take(rows, axis=0), vectors[first_word + start:first_word + end], true[rows] - start)
    return found


def _tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), ONE_END)


def _word_counts(batches):
    for batch in batches:
        texts = [_tokens(text) for text in batch.column("text").to_pylist()]
        words, counts = np.unique(np.concatenate(texts), return_counts=True) if texts else (np.zeros(0, np.uint64),) * 2
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))],
                                         names=["word", "count"])


def _together(batches):
    """Some texts' tokens at a time, as one array, and where each text starts."""
    for batch in batches:
        waiting, count = [], 0
        for text in batch.column("text"):
            waiting.append(_tokens(text.as_py()))
            count += len(waiting[-1])
            if count >= AT_ONCE:
                yield np.concatenate(waiting), np.cumsum([0, *map(len, waiting[:-1])])
                waiting, count = [], 0
        if waiting:
            yield np.concatenate(waiting), np.cumsum([0, *map(len, waiting[:-1])])


def _places(hashes: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sought hashes stand among sorted ones, and which do."""
    if not len(hashes):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    at = np.minimum(np.searchsorted(hashes, sought), len(hashes) - 1)
    return at, hashes[at] == sought


def _examples(words: Words, own: np.ndarray, inverse: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Numbers of the words two before, one before and at each token, given as distinct hashes and their places."""
    order = np.argsort(words.hashes)
    at, known = _places(words.hashes[order], own)
    numbers = len(words.hashes) + (own % np.uint64(SHARED)).astype(np.int64)
    numbers[known] = order[at[known]]
    numbers = numbers[inverse]
    outside = np.full(2, words.inputs - 1)
    last, before = np.append(outside[:1], numbers[:-1]), np.append(outside, numbers)[:len(numbers)]
    last[starts] = before[starts] = outside[0]
    before[np.minimum(starts + 1, len(before) - 1)[np.r_[starts[1:] - starts[:-1], len(numbers) - starts[-1]] > 1]] = outside[0]
    return before, last, np.minimum(numbers, len(words.hashes))


def _learnt(shared, passes: int, seed: int):
    """What one task's texts change in the vectors, in blocks."""
    def run(batches):
        words, table = shared.value
        task = TaskContext.get().partitionId()
        random = np.random.default_rng((seed, task))
        vectors, squares = table[:, :-1].copy(), table[:, -1].copy()
        step = learner(vectors, squares, words, random)
        parts = (_examples(words, *np.unique(tokens, return_inverse=True), starts) for tokens, starts in _together(batches))
        if passes > 1:
            parts = chain.from_iterable(repeat(list(parts), passes))
        for part in parts:
            order = random.permutation(len(part[0]))
            part = [column[order] for column in part]
            for at in range(0, len(order), STEP):
                step(*(column[at:at + STEP] for column in part))
        change = np.column_stack((vectors, squares)) - table
        blocks = range(0, len(change), BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), pa.array([task] * len(blocks), pa.int32()),
             pa.array([change[at:at + BLOCK].tobytes() for at in blocks], pa.binary())], names=["block", "task", "change"])
    return run


def _averaged(block: pa.Table) -> pa.Table:
    """The mean change of each vector, weighted by how much each task learnt about it."""
    block = block.sort_by("task")
    total, weights = 0.0, 0.0
    for change in block.column("change"):
        change = np.frombuffer(change.as_py(), np.float32).reshape(-1, DIMENSIONS + 1).astype(float)
        total, weights = total + change * change[:, -1:], weights + change[:, -1]
    mean = total / np.maximum(weights, 1e-9)[:, None]
    mean[:, -1] = weights / len(block)
    return pa.table({"block": block.column("block")[:1], "change": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def train(texts: DataFrame, words: Words, tokens: int) -> np.ndarray:
    """Vectors of the model, learnt from every text (column ``text``); ``tokens`` is their length."""
    table, context = untrained(words), texts.sparkSession.sparkContext
    passes = min(MOST_PASSES, max(1, FEW_WORDS // max(tokens, 1)))
    part = F.pmod(F.xxhash64("text"), F.lit(16))
    for seed, (start, end) in enumerate(ROUNDS if tokens > TASK_WORDS else ((0, 16),)):
        shared = context.broadcast((words, table))
        tasks = -(-tokens * (end - start) // (16 * TASK_WORDS))
        changes = stored(texts.where((part >= start) & (part < end)).coalesce(max(1, tasks))
                         .mapInArrow(_learnt(shared, passes, seed), "block long, task int, change binary")
                         .groupBy("block").applyInArrow(_averaged, "block long, change binary"), "vectors")
        for row in changes.collect():
            change = np.frombuffer(row["change"], np.float32).reshape(-1, DIMENSIONS + 1)
            table[row["block"]:row["block"] + len(change)] += change
        dropped(changes)
        shared.destroy()
    return finished(table, words)


def _scores(shared):
    """Sums over the tokens of each text; words without a known count are listed."""
    def run(batches):
        counted, logs, words, vectors = shared.value
        for batch in batches:
            columns, listed, sizes = [[] for _ in range(5)], [[], []], []
            for tokens, starts in _together([batch]):
                own, inverse = np.unique(tokens, return_inverse=True)
                at, known = _places(counted, own)
                logged = np.where(known, logs[at], 0.0)[inverse]
                examples = _examples(words, own, inverse, starts)
                model = np.concatenate([log_probabilities(vectors, words, *(x[i:i + AT_ONCE] for x in examples))
                                        for i in range(0, len(tokens), AT_ONCE)]) / np.log(10)
                other = examples[2] == len(words.hashes)
                for column, values in zip(columns, (np.ones(len(tokens), np.int64), known[inverse].astype(np.int64), logged,
                                                    model + logged * other, other.astype(np.int64))):
                    column.append(np.add.reduceat(values, starts))
                unknown = np.flatnonzero(~known[inverse])
                text = np.searchsorted(starts, unknown, "right") - 1
                pairs, times = np.unique(text * len(own) + inverse[unknown], return_counts=True)
                listed[0].append(own[pairs % len(own)].view(np.int64))
                listed[1].append(times)
                sizes.append(np.bincount(pairs // len(own), minlength=len(starts)))
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
            rest = pa.StructArray.from_arrays([pa.array(join(x).astype(np.int64)) for x in listed], names=["word", "times"])
            bounds = np.append(0, np.cumsum(join(sizes))).astype(np.int32)
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), batch.column("key"),
                 *(pa.array(join(c), t) for c, t in zip(columns, types)),
                 pa.ListArray.from_arrays(pa.array(bounds), rest)],
                names=["doc_id", "held_out", "key", "n_tokens", "n_known", "logs", "model", "n_other", "rest"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under word counts alone.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The tenth
    of the documents whose CRC-32 of the id divides by 10 is held out from
    training (null ids too).  Tokens are lower-cased words and one end; null
    and empty texts are the end alone.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word counts) and ``score`` (the model's, which is
    normalised over known words and one unknown).  Repeated rows are scored
    alike.  Without training documents every word is unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
        (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0).alias("held_out"))
    training = docs.where("not held_out").select("text")
    counts = stored(training.mapInArrow(_word_counts, "word long, count long")
                    .groupBy("word").agg(F.sum("count").alias("count")), "words")

    # The most frequent words whose number stays within the bound.
    spread = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).limit(FREQUENT).collect()
    train_tokens, vocabulary_size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least, room = (spread[0]["count"] + 1 if spread else 1), FREQUENT
    for row in spread:
        room -= row["words"]
        if room < 0:
            break
        least = row["count"]
    top = counts.where(F.col("count") >= least).toPandas().sort_values(["count", "word"], ascending=[False, True])
    words, times = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)

    own = min(VOCABULARY, int((times >= LEAST).sum()))
    other_tokens, other_words = train_tokens - int(times[:own].sum()), vocabulary_size - own
    named = vocabulary(words[:own], times[:own], other_tokens)
    vectors = train(training, named, train_tokens)

    order = np.argsort(words)
    known = (words[order], np.log10(times[order] + SMOOTHING)) if len(words) else (words, np.zeros(1))
    shared = spark.sparkContext.broadcast((*known, named, vectors))
    scored = stored(docs.mapInArrow(_scores(shared), """
        doc_id long, held_out boolean, key long, n_tokens long, n_known long, logs double, model double,
        n_other long, rest array<struct<word: long, times: long>>"""), "scored")

    rest = (scored.dropDuplicates(["key"]).select("key", F.explode("rest").alias("one"))
            .select("key", F.col("one.word").alias("word"), F.col("one.times").alias("times"))
            .join(counts.where(F.col("count") < least), "word", "left")
            .groupBy("key").agg(
                F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    of_all = float(np.log10(train_tokens + SMOOTHING * (vocabulary_size + 1)))
    of_other = float(np.log10(other_tokens + SMOOTHING * (other_words + 1)))
    return (scored.drop("rest").join(rest, "key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * of_all).alias("base_score"),
        (F.col("model") + more - F.col("n_other") * of_other).alias("score")))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
