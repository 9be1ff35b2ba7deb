"""Training documents that hold passages of benchmark items, found by suffix arrays.

The words of the training texts are sorted shard by shard into suffix arrays.
Every suffix of every benchmark item is then looked up in each shard by binary
search, which gives all places where its first words stand verbatim.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.hashing import shingles, word_hashes
from aurum.session import ship_package

WINDOW = 10  # words that must stand verbatim in a document
SHARD = 1 << 20  # words sorted into one suffix array; an order packs into 64 bits up to this size
PASS = 1 << 22  # benchmark words looked up in one pass over the documents
BATCH_BYTES = 1 << 24  # text read at once, unless one document is longer

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

FOUND = ("n_words long, spans array<struct<start: long, length: long>>, items array<string>")


def passage_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters, digits and non-ASCII characters, A-Z read as a-z."""
    return word_hashes((text or "").encode().translate(LETTERS).decode())


class Suffixes(NamedTuple):
    """Suffixes of benchmark items, each different beginning once."""

    words: np.ndarray
    starts: np.ndarray  # where each beginning stands in ``words``
    sizes: np.ndarray  # its words: the window, or the whole of a shorter item
    holders: np.ndarray  # which of ``sets`` holds it
    sets: list[tuple[str, ...]]  # ids of items that share a beginning


def suffixes_of(items: Iterable[tuple], window: int) -> Suffixes:
    """The suffixes of (id, text) items that a document is searched for."""
    texts, found, at = [np.zeros(0, np.uint64)], {}, 0
    for name, text in items:
        words = passage_words(text)
        size = min(window, len(words))
        for place, key in enumerate(shingles(words, window).tolist()):
            found.setdefault((size, key), (at + place, set()))[1].add(str(name))
        texts.append(words)
        at += len(words)
    sets: dict[tuple, int] = {}
    holders = [sets.setdefault(tuple(sorted(names)), len(sets)) for _, names in found.values()]
    return Suffixes(np.concatenate(texts), np.array([start for start, _ in found.values()], np.int64),
                    np.array([size for size, _ in found], np.int64), np.array(holders, np.int64), list(sets))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` words, by doubling."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    bits, known = np.uint64(len(words).bit_length()), 1
    places = np.arange(len(words), dtype=np.uint64)
    order = np.sort(rank << bits | places) & ((np.uint64(1) << bits) - np.uint64(1))
    while known < depth and len(words) > known:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:] + np.uint64(1)
        packed = np.sort(((rank << bits) + after) << bits | places)
        order = packed & ((np.uint64(1) << bits) - np.uint64(1))
        keys = packed >> bits
        rank[order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1]))).astype(np.uint64)
        known *= 2
    return order.astype(np.int64)


def places_of(suffixes: Suffixes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (place, suffix) pairs where a document word starts the beginning of a benchmark suffix."""
    if not len(words) or not len(suffixes.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = int(suffixes.sizes.max())
    order = suffix_array(words, depth)
    # Past the end stands a word that no text has.
    text, test = (np.append(w, np.zeros(depth, np.uint64)) for w in (words, suffixes.words))

    def bound(upper: bool) -> np.ndarray:
        low, high = np.zeros(len(suffixes.starts), np.int64), np.full(len(suffixes.starts), len(order))
        for _ in range(len(order).bit_length()):
            middle = (low + high) >> 1
            at = order[np.minimum(middle, len(order) - 1)]
            later, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
            for step in range(depth):
                left = np.flatnonzero(equal & (step < suffixes.sizes))
                if not len(left):
                    break
                mine, theirs = test[suffixes.starts[left] + step], text[at[left] + step]
                later[left] = mine > theirs
                equal[left] = mine == theirs
            right = (later | equal if upper else later) & (low < high)
            high = np.where(right, high, np.where(low < high, middle, high))
            low = np.where(right, middle + 1, low)
        return low

    first, last = bound(False), bound(True)
    counts = last - first
    which = np.repeat(np.arange(len(counts)), counts)
    return order[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]], which


def _spans(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0]))))
    return [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]


def _search(texts: list, earlier: list[tuple], suffixes: Suffixes, window: int) -> list[dict]:
    """What documents hold: an entry per text, merged with what earlier passes found."""
    gap = np.zeros(1, np.uint64)  # no match runs from one text into the next
    parts = [passage_words(text) for text in texts]
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = ends - [len(p) + 1 for p in parts]
    words = np.concatenate([w for part in parts for w in (part, gap)])
    change, held = np.zeros(len(words) + 1, np.int64), [set(items) for _, items in earlier]
    for row, (spans, _) in enumerate(earlier):
        for span in spans:
            change[starts[row] + span["start"]] += 1
            change[starts[row] + span["start"] + span["length"]] -= 1
    step = SHARD - window
    for begin in range(0, len(words), step):
        places, which = places_of(suffixes, words[begin:begin + step + window - 1])
        places, which = places[places < step] + begin, which[places < step]
        change += np.bincount(places, minlength=len(change))
        change -= np.bincount(places + suffixes.sizes[which], minlength=len(change))
        rows = np.searchsorted(ends, places, "right")
        for pair in np.unique(rows * len(suffixes.sets) + suffixes.holders[which]).tolist():
            held[pair // len(suffixes.sets)].update(suffixes.sets[pair % len(suffixes.sets)])
    covered = (np.cumsum(change) > 0).astype(np.int8)
    touched = np.add.reduceat(covered, starts, dtype=np.int64)
    return [{"n_words": len(part), "items": sorted(items),
             "spans": _spans(covered[start:start + len(part)]) if hit else []}
            for part, items, start, hit in zip(parts, held, starts, touched)]


def _scan(batches: Iterator[pa.RecordBatch], suffixes: Suffixes, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
            part = batch.slice(at, end - at)
            earlier = [(row["spans"], row["items"]) for row in part["found"].to_pylist()]
            found = _search(part["text"].to_pylist(), earlier, suffixes, window)
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["text"], pa.array(found, part.schema.field("found").type)], names=["row", "text", "found"])
            at = end


def _passes(items: DataFrame, window: int) -> Iterator[Suffixes]:
    """The benchmark in portions of about ``PASS`` words, so that no task holds more."""
    portion, size, any_yet = [], 0, False
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        portion.append(tuple(row))
        size += len(row["text"]) // 4
        if size > PASS:
            yield suffixes_of(portion, window)
            portion, size, any_yet = [], 0, True
    if portion or not any_yet:
        yield suffixes_of(portion, window)


def _searched(docs: DataFrame, row: Column, items: DataFrame, window: int) -> DataFrame:
    ship_package(docs.sparkSession)
    nothing = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), FOUND)
    frame = docs.select(row.alias("row"), F.col("text").cast("string").alias("text"), nothing.alias("found"))
    for suffixes in _passes(items, window):
        frame = frame.mapInArrow(partial(_scan, suffixes=suffixes, window=window), frame.schema)
    return frame


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents (``doc_id``, ``text``) repeat benchmark items (``item_id``, ``text``) word for word.

    An item occurs where ``window`` consecutive words of it do; a shorter one
    where all its words do.  Case, punctuation and white space don't count.
    One row per document, repeated rows included: ``doc_id``, ``n_words``,
    ``spans`` (word offsets and lengths of the maximal runs that items cover)
    and ``items`` (ids as text, sorted, each once).  Null and empty texts have
    no words; such items occur nowhere.  Other columns are ignored.  Shuffles
    nothing; a task holds one shard's suffix array and one portion of the items.
    """
    found = _searched(docs, F.struct("doc_id"), items, window)
    return found.select("row.doc_id", "found.*")


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns, whatever their names."""
    found = _searched(docs, F.struct(*[F.col(f"`{name}`") for name in docs.columns]), items, window)
    return found.where(F.size("found.items") == 0).select("row.*")


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("items") > 0).alias("contaminated"), "spans")
