"""Long byte strings that occur more than once, by a family of suffix indexes.

Suffixes are taken at anchors, positions that any equal 200-byte strings
choose alike.  New batches of documents get their own sorted index, which is
scanned against the existing levels for shared suffixes; levels of equal size
merge, so that each suffix is rewritten a logarithmic number of times.  Only
around shared suffixes are longer and longer strings compared, down to single
bytes.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.hashing import BLOCK, GOLDEN, byte_codes, mix, prefix_sums, slice_hashes
from aurum.llm.storage import dropped, split_by_keys, stored
from aurum.session import ship_package

LENGTH = 200  # bytes of a string that counts as a repeat
GRAM = 50  # bytes that name a suffix
REACH = LENGTH - GRAM  # a string starts at most this far before its anchor
STEP = 38  # string starts compared as one block
WIDEST = 64  # a block is written as its first start times this, plus the number of further starts
BATCHES = 4
FILTER_BITS = 1 << 27


def _running(values: np.ndarray, width: int, choose) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = choose(out[:-step], out[step:])
        done += step
    return out


def anchors(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and names of the smallest gram of every 200-byte string, ties included."""
    size = len(sums) - 1
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - GRAM + 1)
    names = slice_hashes(sums, at, at + GRAM)
    least = _running(names, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    chosen = np.flatnonzero(_running(np.concatenate((edge, least, edge)), REACH + 1, np.maximum) == names)
    return chosen, names[chosen]


def blocks(sums: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring string starts around anchors.

    Returns for each block its first and last start, the name of the bytes
    that all its strings share and the name of all bytes they cover.
    """
    size = len(sums) - 1
    begin = (at[:, None] - REACH + np.arange(0, REACH + 1, STEP)).ravel()
    first, last = np.maximum(begin, 0), np.minimum(begin + STEP - 1, size - LENGTH)
    fits = first <= last
    begin, first, last = begin[fits], first[fits], last[fits]
    core = slice_hashes(sums, begin + STEP - 1, begin + LENGTH)
    shape = ((first - begin) * STEP + last - begin).astype(np.uint64)
    return first, last, core, mix(slice_hashes(sums, first, last + LENGTH) ^ (shape * GOLDEN))


def _parts(text: str | None):
    """Offsets and prefix sums of overlapping parts, so that long texts need little memory."""
    data = (text or "").encode()
    for at in range(0, max(1, len(data)), BLOCK):
        yield at, prefix_sums(byte_codes(data[max(0, at - 2 * LENGTH):at + BLOCK + 2 * LENGTH])), at - max(0, at - 2 * LENGTH)


def _passes(mask: np.ndarray, names: np.ndarray) -> np.ndarray:
    slot = names & np.uint64(FILTER_BITS - 1)
    return (mask[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _rows(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    arrays = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in arrays], names=names)


def _suffixes(batches):
    for batch in batches:
        names = []
        for text in batch.column("text").to_pylist():
            # Parts overlap: the same anchor found twice would look like a repeat.
            for at, sums, before in _parts(text):
                where, found = anchors(sums)
                names.append(found[(where >= before) & (where < before + BLOCK)])
        yield _rows([names], ["suffix"])


def _block_rows(shared):
    def run(batches):
        mask = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            out = [[], [], [], []]
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                found = [[], [], []]
                for at, sums, before in _parts(text):
                    where, names = anchors(sums)
                    where = where[(where >= before) & (where < before + BLOCK) & _passes(mask, names)]
                    if len(where):
                        first, last, core, whole = blocks(sums, where)
                        for column, values in zip(found, ((first + at - before) * WIDEST + last - first, core, whole)):
                            column.append(values)
                if found[0]:
                    # Blocks of close anchors may be the same block, also in two parts.
                    block, one = np.unique(np.concatenate(found[0]), return_index=True)
                    for column, values in zip(out, (np.full(len(one), doc, np.int64), block,
                                                    *(np.concatenate(x)[one] for x in found[1:]))):
                        column.append(values)
            yield _rows(out, ["doc", "block", "core", "whole"])
    return run


def _string_rows(batches):
    """Names of all 200-byte strings of the listed blocks."""
    for batch in batches:
        out = [[], [], []]
        for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "blocks"))):
            data = text.encode()
            starts = np.unique(np.concatenate([np.arange(b // WIDEST, b // WIDEST + b % WIDEST + 1) for b in found]))
            for at in range(0, len(data), BLOCK):
                own = starts[(starts >= at) & (starts < at + BLOCK)]
                if len(own):
                    sums = prefix_sums(byte_codes(data[at:at + BLOCK + LENGTH]))
                    out[0].append(np.full(len(own), doc, np.int64))
                    out[1].append(own)
                    out[2].append(slice_hashes(sums, own - at, own - at + LENGTH))
        yield _rows(out, ["doc", "first", "string"])


def _cut(batches):
    """Digest of what is left of each text."""
    for batch in batches:
        removed, runs, digests, rest = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, at, count, gone, parts = text.encode(), -1, 0, 0, []
            end = 0
            for span in sorted((s // WIDEST, s // WIDEST + s % WIDEST + LENGTH) for s in spans or []):
                if span[0] > at:
                    count += 1
                    parts.append(data[end:span[0]])
                    gone += span[1] - span[0]
                elif span[1] > end:
                    gone += span[1] - end
                at = end = max(end, span[1])
            parts.append(data[end:])
            left = b"".join(parts)
            removed.append(gone)
            runs.append(count)
            digests.append(hashlib.sha256(left).hexdigest())
            rest.append(left)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array(digests), pa.array(rest, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


class SuffixIndex:
    """Sorted tables of suffix names whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []  # batches merged, table

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in one batch; returns the suffixes that it repeats, in itself or from earlier ones."""
        counts = stored(suffixes.groupBy("suffix").count().sortWithinPartitions("suffix"), "suffixes")
        shared = counts.where("count > 1").select("suffix")
        own = counts.select("suffix")
        for _, level in self.levels:
            shared = shared.unionByName(own.join(level.select("suffix"), "suffix"))
        shared = stored(shared, "shared")
        size, merged = 1, [counts]
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            own = own.unionByName(merged[-1].select("suffix"))
            size *= 2
        if size > 1:
            counts = stored(own.distinct().sortWithinPartitions("suffix"), "suffixes")
            dropped(*merged)
        self.levels.append((size, counts))
        return shared

    def drop(self) -> None:
        """Free the space of all levels."""
        dropped(*(level for _, level in self.levels))
        self.levels = []


def _filter_of(names: DataFrame) -> bytes:
    """A bit for each name's slot: 16 MB at most, whatever the number of names."""
    slot = F.expr(f"{names.columns[0]} & {FILTER_BITS - 1}")
    bits = stored(names.select(slot.alias("slot")).distinct()
                  .groupBy(F.shiftright("slot", 15).alias("page"))
                  .agg(F.expr("bitmap_construct_agg(slot & 32767)").alias("bits")), "bits")
    out = bytearray(FILTER_BITS // 8)
    for row in bits.collect():
        out[row["page"] * 4096:(row["page"] + 1) * 4096] = row["bits"]
    dropped(bits)
    return bytes(out)


def remove_repeated_strings(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """What is left of each text without every 200-byte string that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are
    UTF-8 bytes and null counts as empty.  Matches lie inside one document and
    may overlap; all copies go.  Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept`` (the remaining bytes).  Repeated rows remove
    each other.  Null ids are kept.  Long texts are read in overlapping parts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text"))
    texts = docs.select("doc", "text")

    index, shared = SuffixIndex(), []
    suffixes = docs.select("text", F.pmod("doc", F.lit(batches)).alias("batch"))
    for number in range(batches):
        shared.append(index.add(suffixes.where(F.col("batch") == number).select("text").mapInArrow(_suffixes, "suffix long")))
    mask = spark.sparkContext.broadcast(_filter_of(reduce(DataFrame.unionByName, shared)))
    index.drop()
    dropped(*shared)

    found = stored(texts.mapInArrow(_block_rows(mask), "doc long, block long, core long, whole long"), "blocks")
    # Blocks with the same bytes have the same core.
    classes = stored(found.groupBy("whole").agg(
        F.count("*").alias("copies"), F.min("core").alias("core"), F.min(F.struct("doc", "block")).alias("one")), "classes")
    open_cores = (classes.groupBy("core").agg(F.sum("copies").alias("all"), F.min("copies").alias("least"))
                  .where("all > 1 and least = 1").select("core"))

    # Where only part of a block repeats, its strings are compared one by one.
    asked = stored(classes.join(open_cores, "core").groupBy("one.doc").agg(F.collect_list("one.block").alias("blocks")), "asked")
    some, _ = split_by_keys(texts, "doc", asked.select("doc"))
    strings = stored(some.dropDuplicates(["doc"]).join(asked, "doc").mapInArrow(
        _string_rows, "doc long, first long, string long"), "strings")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    parts = strings.join(again, "string").groupBy("doc").agg(F.collect_set(F.col("first") * WIDEST).alias("parts"))

    # All of a document's blocks but those that stand nowhere else.
    single = classes.where("copies = 1").groupBy("one.doc").agg(F.collect_list("one.block").alias("single"))
    none = F.array().cast("array<bigint>")
    spans = stored(
        found.groupBy("doc").agg(F.collect_set("block").alias("blocks")).join(single, "doc", "left").join(parts, "doc", "left")
        .select("doc", F.array_union(F.array_except("blocks", F.coalesce("single", none)), F.coalesce("parts", none)).alias("spans"))
        .where(F.size("spans") > 0), "spans")
    dropped(found, classes, asked, strings)
    docs = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    some, clean = split_by_keys(docs, "doc", spans.select("doc"))
    cut = some.join(spans, "doc", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return cut.unionByName(clean.select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.col("text").cast("binary").alias("kept")))


def run_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document."""
    return remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
