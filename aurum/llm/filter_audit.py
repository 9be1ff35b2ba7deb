"""What text filters remove, alone and in every order.

Each document gets a mask of the filters that it fails.  Whether its text
repeats a smaller id's is found by compressed tries: texts are dealt to tasks
by ranges of their beginnings, so equal texts meet in one trie.  The rest is
arithmetic on at most 32 masks per part of the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.storage import stored
from aurum.llm.tries import Trie, is_least
from aurum.session import ship_package

# A: few words, B: repeated words, C: capitals, D: symbols, E: repeats a text.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # per cent of the words
MOST_CAPITALS = 10  # per cent of the characters
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
REPEATED = 1 << FILTERS.index("E")

HEAD = 64  # characters that order texts; a hash orders those with the same ones
KEYS = 20  # texts sampled for each range
RANGE_BYTES = 1 << 26  # text per range, and so per trie
NEARBY_BYTES = 1 << 25  # distinct text that a task remembers before the shuffle
PIECE = 1 << 20  # bytes split into words at once

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MASKS = "doc_id {id}, part string, mask int, text string, at int"
_COUNTS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_rules(text: str) -> int:
    """A mask of the filters A to D that a text fails; an empty one fails A only."""
    data, count, distinct, at = text.encode(), 0, set(), 0
    while at < len(data):
        gap = _SPACE.search(data, at + PIECE)
        end = gap.start() if gap else len(data)
        words = data[at:end].split()  # at the same six characters
        count += len(words)
        distinct.update(words)
        at = end
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (count < LEAST_WORDS, 100 * len(distinct) < LEAST_DISTINCT * count,
             100 * capitals > MOST_CAPITALS * len(text), len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << n for n, fail in enumerate(fails) if fail)


def range_starts(keys: list[tuple[str, int]], ranges: int) -> list[tuple[str, int]]:
    """Where ranges of texts start: the shortest beginnings that tell neighbours apart.

    Texts with the same first ``HEAD`` characters are told apart by their
    hashes, so copies of one template spread over many ranges.
    """
    keys, starts = sorted(set(keys)), []
    for cut in sorted({len(keys) * n // ranges for n in range(1, ranges)} - {0}):
        before, head = keys[cut - 1][0], keys[cut][0]
        short = head[:len(commonprefix([before, head])) + 1]
        starts.append(keys[cut] if before == head else (short, -1 << 63))
    return starts


def _mark(batches: Iterator[pa.RecordBatch], starts: list, ranges: int) -> Iterator[pa.RecordBatch]:
    """Adds masks and ranges; drops texts known to repeat a smaller id's in the same task."""
    trie, turn = Trie(), 0
    for batch in batches:
        names, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        if trie.size > NEARBY_BYTES:
            trie = Trie()
        nodes = [trie.insert(text.encode(), name) for text, name in zip(texts, names)]
        masks, at = [failed_rules(text) for text in texts], []
        for row, (node, name, number) in enumerate(zip(nodes, names, batch["number"].to_pylist())):
            if is_least(node, name):
                at.append(bisect_right(starts, (texts[row][:HEAD], number)))
            else:
                masks[row] |= REPEATED
                texts[row] = None
                turn += 1
                at.append(turn % ranges)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(masks, pa.int32()), pa.array(texts, pa.string()),
             pa.array(at, pa.int32())], names=["doc_id", "part", "mask", "text", "at"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range: all texts into a trie, then a look at each row's end for a smaller id."""
    trie, rows = Trie(), []
    for batch in batches:
        names = batch["doc_id"].to_pylist()
        rows.append((batch.select(["doc_id", "part", "mask"]), [
            None if text is None else trie.insert(text.encode(), name)
            for text, name in zip(batch["text"].to_pylist(), names)]))
    for batch, nodes in rows:
        repeats = [node is not None and not is_least(node, name)
                   for node, name in zip(nodes, batch["doc_id"].to_pylist())]
        masks = batch["mask"].to_numpy() | np.where(repeats, REPEATED, 0).astype(np.int32)
        yield batch.set_column(2, "mask", pa.array(masks, pa.int32()))


def filter_masks(docs: DataFrame) -> DataFrame:
    """Which filters each document (``doc_id``, ``text``, ``lang``) fails: ``doc_id``, ``part``, ``mask``.

    Bit 0 of ``mask`` stands for filter A, bit 4 for E.  A null text is empty,
    a null language is the part ''.  Of equal texts, all but those with the
    smallest id fail E; a null id counts as the largest.  Rows with equal ids
    and texts don't repeat each other.  Other columns are ignored.  A task
    holds the distinct texts of one range.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.xxhash64(text).alias("number"))
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    sample = rows.sample(min(1.0, KEYS * ranges / max(count, 1)), seed=1)
    starts = range_starts([tuple(key) for key in sample.select(F.substring("text", 1, HEAD), "number").collect()], ranges)
    schema = _MASKS.format(id=docs.schema["doc_id"].dataType.simpleString())
    marked = rows.mapInArrow(partial(_mark, starts=starts, ranges=ranges), schema)
    return marked.repartitionById(ranges, "at").mapInArrow(_compare, marked.select("doc_id", "part", "mask").schema)


def order_effects(masks: np.ndarray, counts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """What each filter removes at each step of each order, from document counts per mask."""
    effects, totals = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        gone = np.zeros(len(masks), bool)
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails = masks & bit > 0
            now, gone, again = fails & ~gone, gone | fails, fails & gone
            removed = int(counts[now].sum())
            totals[name] += removed
            effects.append(("".join(order), step, int(counts[~gone].sum()), removed, int(counts[again].sum()),
                            int(counts[masks == bit].sum()), int(good[now].sum()), int(toxic[now].sum())))
    return [effect + (totals[effect[0][effect[1] - 1]],) for effect in effects]


def _part_effects(key: tuple, rows: pa.Table) -> pa.Table:
    numbers = [rows[name].to_numpy() for name in ("mask", "counts", "good", "toxic")]
    columns = zip(*order_effects(*numbers))
    names = [field.split()[0] for field in _COUNTS.split(", ")]
    columns = [pa.array(c, pa.string() if n == 0 else pa.int32() if n == 1 else pa.int64()) for n, c in enumerate(columns)]
    return pa.table([pa.array([key[0].as_py()] * len(columns[0])), *columns], names=names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each order: a row per part, order and step.

    ``docs`` as for ``filter_masks``; ``labels`` (``doc_id``, ``quality``,
    ``toxic``) say which documents are good or toxic; of repeated labels one is
    enough.  ``removed`` counts the documents that a step removes,
    ``redundant`` those that fail its filter but were gone already,
    ``unique_fails`` those that fail it alone, ``good_lost`` and
    ``toxic_lost`` the labelled ones removed; ``shapley`` sums ``removed``
    over all orders.  An empty table has no parts and gives no rows.
    """
    masks = stored(filter_masks(docs), "filter-masks")
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                         F.max(F.expr("int(toxic = 1)")).alias("toxic")).where("good = 1 or toxic = 1")
    nothing = F.lit(0).cast("long")
    totals = masks.groupBy("part", "mask").agg(F.count("*").alias("counts"), nothing.alias("good"), nothing.alias("toxic"))
    marked = (masks.join(marks, "doc_id").groupBy("part", "mask")
              .agg(nothing.alias("counts"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))
    sums = (totals.unionByName(marked).groupBy("part", "mask")
            .agg(*[F.coalesce(F.sum(name), nothing).alias(name) for name in ("counts", "good", "toxic")]))
    return sums.groupBy("part").applyInArrow(_part_effects, _COUNTS)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The effects of five filters on all documents, in every order."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
