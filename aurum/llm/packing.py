"""Packing documents into sequences next to lexically related ones.

Whole windows are cut off long documents.  What remains is dealt to shards of
related texts; in each, an inverted index with BM25 weights finds unused
neighbours for a seed document, which fill its window.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.hashing import seeds
from aurum.llm.storage import stored
from aurum.llm.tokens import token_ids, tokenizer_path
from aurum.session import ship_package

WINDOW = 2048
END = 1  # id that ends every document
SHARD = 2048  # remainders in one index
QUERY_TERMS = 32  # most telling tokens of a seed
NEIGHBOURS = 64  # neighbours tried before one is cut to fit
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

_ORDER = seeds(1 << 16, 31)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _cut(path: str):
    """Whole windows, and remainders with their ids and a key that related texts share."""
    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(text, path), np.uint16(END))
                for at in range(0, len(ids), WINDOW):
                    part = ids[at:at + WINDOW]
                    full = len(part) == WINDOW
                    rows.append((doc, at, len(part), _crc(part) if full else None, len(ids),
                                 None if full else part.tobytes(), int(_ORDER[part].min() >> np.uint64(1))))
            types = [pa.int64()] * 5 + [pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "topic"])
    return run


class _Index:
    """A BM25 index over the remainders of one shard."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        terms, self.docs = np.divmod(pairs, len(texts))
        self.terms, self.starts, spread = np.unique(terms, return_index=True, return_counts=True)
        self.ends = self.starts + spread
        rarity = np.log1p((len(texts) - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * sizes[self.docs] / sizes.mean())
        self.weights = np.repeat(rarity, spread) * counts * (K1 + 1) / (counts + norm)
        place = np.repeat(np.arange(len(self.terms)), spread)
        order = np.lexsort((-self.weights, self.docs))
        self.own, self.bounds = place[order], np.searchsorted(self.docs[order], np.arange(len(texts) + 1))
        self.size = len(texts)

    def scores(self, doc: int) -> np.ndarray:
        """BM25 of every document for the most telling terms of one."""
        terms = self.own[self.bounds[doc]:self.bounds[doc + 1]][:QUERY_TERMS]
        hits = np.concatenate([np.arange(self.starts[t], self.ends[t]) for t in terms])
        return np.bincount(self.docs[hits], self.weights[hits], self.size)


def fill_windows(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Sequences of (text, first, last) that hold each id of the texts once.

    All are full windows but the last ones, whose lengths are powers of two.
    """
    index = _Index(texts)
    first = np.zeros(len(texts), int)
    left = np.array([len(t) for t in texts])
    out = []
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        window, space = [], WINDOW

        def put(text, most):
            nonlocal space
            size = min(left[text], most)
            window.append((int(text), int(first[text]), int(first[text] + size)))
            first[text] += size
            left[text] -= size
            space -= size

        put(seed, space)
        if space:
            near = np.argsort(-np.where(left > 0, index.scores(seed), -1.0), kind="stable")
            near = near[left[near] > 0]
            for text in near[:NEIGHBOURS]:
                if 0 < left[text] <= space:
                    put(text, space)
            for text in near:
                if not space:
                    break
                if left[text]:
                    put(text, space)
        out.append(window)
    # Only the last window can be short.
    window = out.pop()
    while window:
        size = sum(last - start for _, start, last in window)
        space, part, rest = 1 << (size.bit_length() - 1), [], []
        for text, start, last in window:
            cut = min(last, start + space)
            space -= cut - start
            part += [(text, start, cut)] * (cut > start)
            rest += [(text, cut, last)] * (last > cut)
        out.append(part)
        window = rest
    return out


def _pack(batches):
    task, number = TaskContext.get().partitionId() << 40, 0
    held: list[dict] = []

    def flush():
        nonlocal number
        texts = [np.frombuffer(row["ids"], "<u2") for row in held]
        rows = []
        for window in fill_windows(texts):
            offset = 0
            for text, first, last in window:
                row = held[text]
                rows.append((row["doc_id"], row["start"] + first, last - first, _crc(texts[text][first:last]),
                             row["doc_tokens"], task + number, offset))
                offset += last - first
            number += 1
        held.clear()
        return rows

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*rows)],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["ids"] is None:
                rows.append((row["doc_id"], row["start"], row["length"], row["ids_crc32"], row["doc_tokens"],
                             task + number, 0))
                number += 1
                continue
            held.append(row)
            if len(held) == SHARD:
                rows += flush()
        if rows:
            yield batch_of(rows)
    if held:
        yield batch_of(flush())


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 tokens, without padding.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    document is its token ids and one end id; null and empty texts are that
    id alone.  Every id lies in exactly one piece: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Sequences are full, or a power of two long
    at the end of a shard.  Repeated rows and null ids are packed one by one.
    Shards hold a bounded number of remainders, and equal texts spread over
    several of them.
    """
    ship_package(docs.sparkSession)
    cut = stored(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_path(tokenizer_dir)), f"{PIECES}, ids binary, topic long"), "pieces")
    return (cut.withColumn("spread", F.xxhash64("doc_id", "start"))
            .repartitionByRange("topic", "spread").sortWithinPartitions("topic", "spread", "ids_crc32", "length")
            .mapInArrow(_pack, f"{PIECES}, sequence_id long, offset long"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
