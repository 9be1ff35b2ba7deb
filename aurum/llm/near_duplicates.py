"""Near-duplicate documents: SetSketch registers, banded, estimated, then verified.

Every distinct shingle set becomes one node.  Its sketch holds truncated
minima of exponentially distributed hashes on a logarithmic scale: sketches
of parts merge by taking the larger registers, and equal registers grow more
likely with similarity.  Sets that share a band of registers are candidates;
a joint likelihood over the registers discards the unlikely ones; the rest
are compared on their full texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.hashing import seeds, shingles, word_hashes
from aurum.llm.storage import connected_components, possibly_in, split_by_keys, stored
from aurum.session import ship_package

BANDS, ROWS = 28, 4
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 65535
MARGIN = 0.14  # about four standard errors of the estimate near similarity 0.8
CHUNK = 256  # sets of one bucket compared at once

_ADD, _TIMES = seeds(REGISTERS, 11), seeds(REGISTERS, 13) | np.uint64(1)


def registers(values: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: one 16-bit register per hash function."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 1024):
        block = (values[at:at + 1024, None] ^ _ADD) * _TIMES
        least = np.minimum(least, block.min(axis=0))
    drawn = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64.0000001) / RATE
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, TOP).astype("<u2")


def likely_similarity(left, right, left_size, right_size) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches with known set sizes."""
    more = (left > right).sum(axis=1)[:, None]
    less = (left < right).sum(axis=1)[:, None]
    share = (left_size / (left_size + right_size))[:, None]
    tried = np.linspace(0, 1, 51)[None, :]
    level = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = level(share - (1 - share) * tried), level(1 - share - share * tried)
    same = np.clip(1 - up - down, 1e-9, 1)
    likelihood = more * np.log(up) + less * np.log(down) + (left.shape[1] - more - less) * np.log(same)
    return tried[0][likelihood.argmax(axis=1)]


def _sketches(size: int):
    def run(batches):
        for batch in batches:
            counts, keys, marks = [], [], []
            for text in batch.column("text").to_pylist():
                found = np.unique(shingles(word_hashes(text), size))
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                marks.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "node", "registers"])
    return run


def _likely(marks, marks2, sizes, sizes2, a, b, similarity: float) -> np.ndarray:
    """Which of the pairs (a, b) may reach the similarity."""
    near = (marks[a] == marks2[b]).mean(axis=1) >= similarity - 2 * MARGIN
    near[near] = likely_similarity(marks[a[near]], marks2[b[near]], sizes[a[near]], sizes2[b[near]]) >= similarity - MARGIN
    return near


def _marks(items) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(x["registers"] for x in items), "<u2").reshape(-1, REGISTERS),
            np.array([x["n_shingles"] for x in items], float))


def _likely_pairs(similarity: float):
    def run(batches):
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("left", "right"))
            if left:
                at = np.arange(len(left))
                near = pa.array(_likely(*(x for pair in zip(_marks(left), _marks(right)) for x in pair), at, at, similarity))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["node"] for x in side], pa.binary()).filter(near) for side in (left, right)],
                    names=["a", "b"])
    return run


def _links_across(size: int, similarity: float):
    """Links between different groups in two chunks of a bucket: one for each set and group."""
    percent = round(100 * similarity)

    def run(batches):
        for batch in batches:
            found = set()
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                left, right = row["left"], row["right"]
                (marks, sizes), (marks2, sizes2) = _marks(left), _marks(right)
                _, groups = np.unique([x["component"] for x in left + right], return_inverse=True)
                own, other = groups[:len(left)], groups[len(left):]
                sets = None
                for i in range(len(left)):
                    apart = np.flatnonzero(other != own[i])
                    apart = apart[_likely(marks, marks2, sizes, sizes2, np.full(len(apart), i), apart, similarity)]
                    if not len(apart):
                        continue
                    if sets is None:
                        sets = [np.unique(shingles(word_hashes(x["text"]), size)) for x in right]
                    mine = np.unique(shingles(word_hashes(left[i]["text"]), size))
                    theirs = np.concatenate([sets[j] for j in apart])
                    place = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
                    starts = np.cumsum([0, *(len(sets[j]) for j in apart[:-1])])
                    both = np.add.reduceat((mine[place] == theirs).astype(np.int64), starts)
                    linked = apart[100 * both >= percent * (len(mine) + sizes2[apart] - both)]
                    for j in linked[np.unique(other[linked], return_index=True)[1]]:
                        found.add((left[i]["node"], right[j]["node"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], names=["a", "b"])
    return run


def _confirmed(size: int, percent: int):
    """The pairs whose texts are similar enough."""
    def run(batches):
        known, last = {}, None
        for batch in batches:
            keep = []
            for b, left, right in zip(*(batch.column(c).to_pylist() for c in ("b", "text_a", "text_b"))):
                if b != last:
                    last, known = b, np.unique(shingles(word_hashes(right), size))
                other = np.unique(shingles(word_hashes(left), size))
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``similarity``; groups are what
    links reach.  Returns one row per input row: ``doc_id``, ``text_key`` (MD5
    of the text), ``n_shingles``, ``component`` (the group's name; null without
    words), ``component_id`` (smallest ``doc_id`` of the group) and ``kept``
    (whether the row has that id).

    A text with fewer words than a shingle is one shingle.  Null, empty and
    blank texts have none and are linked with nothing.  Null ids are kept as
    they are and never chosen while the group has another.  Repeated rows are
    each returned.  Texts count in full, whatever their length.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    sketches = stored(docs.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, text_key binary, n_shingles long, node binary, registers binary"), "sketches")
    nodes = (sketches.where("n_shingles > 0").groupBy("node")
             .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
                  F.first("registers").alias("registers")))
    nodes = stored(nodes, "sets")

    width = 2 * ROWS
    bands = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.col("registers").substr(i * width + 1, F.lit(width))))).alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("members"), F.min("node").alias("pivot"))
    members = stored(bands.join(buckets.where("members > 1"), "band"), "buckets")

    compared = members.select("node").distinct()
    texts = nodes.select("node", "text_key").join(compared, "node")
    texts = stored(
        possibly_in(docs.select("text_key", "text"), "text_key", texts.select("text_key"))
        .dropDuplicates(["text_key"]).join(texts, "text_key").select("node", "text"), "texts")

    # First each set against the smallest of its buckets: few pairs join most of a group.
    marks = nodes.select("node", F.struct("node", "n_shingles", "registers").alias("mark"))
    text = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    links = (members.where("node != pivot").select("node", "pivot").distinct()
             .join(marks.withColumnRenamed("mark", "left"), "node")
             .join(marks.select(F.col("node").alias("pivot"), F.col("mark").alias("right")), "pivot")
             .select("left", "right").mapInArrow(_likely_pairs(similarity), "a binary, b binary")
             .join(text("a"), "a").join(text("b"), "b")
             .mapInArrow(_confirmed(shingle_words, round(100 * similarity)), "a binary, b binary"))
    links = stored(links, "confirmed")
    groups = stored(connected_components(links), "groups")

    # Then all sets of a bucket that are still in different groups, chunk against chunk.
    # No pairs are listed: a chunk's texts travel together, and only links come out.
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    chunks = (placed.join(mixed, "band").join(nodes.drop("text_key"), "node").join(texts, "node")
              .withColumn("chunk", F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / CHUNK)))
              .groupBy("band", "chunk").agg(F.collect_list(
                  F.struct("node", "n_shingles", "registers", "component", "text")).alias("items")))
    chunks = stored(chunks, "chunks")
    more = (chunks.select("band", F.col("chunk").alias("first"), F.col("items").alias("left"))
            .join(chunks.select("band", F.col("chunk").alias("second"), F.col("items").alias("right")), "band")
            .where("first <= second").select("left", "right")
            .mapInArrow(_links_across(shingle_words, similarity), "a binary, b binary"))
    groups = stored(connected_components(links.unionByName(more)), "groups")

    placed = sketches.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (placed.join(smallest, "component", "left")
            .withColumn("component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")))
            .select("doc_id", "text_key", "n_shingles", "component", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Exactly one row stays also where ids are null or repeat.  Texts without
    words all stay.  Rows outside groups are neither changed nor shuffled.
    """
    found = near_duplicates(docs, shingle_words, similarity).where("component is not null")
    order = F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", "text_key")
    groups = (found.groupBy("component").agg(F.count("*").alias("rows"), F.min(order).alias("pick"))
              .where("rows > 1"))
    marked = stored(found.join(groups, "component").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
        ((F.col("text_key") == F.col("pick.text_key")) & F.col("doc_id").eqNullSafe(F.col("pick.doc_id"))).alias("_stays"))
        .distinct(), "marked")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id",
                       F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    some, alone = split_by_keys(rows, "text_key", marked.select("_key"))
    some = some.join(marked, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    once = some.where("_stays").dropDuplicates(["text_key", "doc_id"])
    return (alone.select("_row").unionByName(some.where("_stays is null").select("_row"))
            .unionByName(once.select("_row")).select("_row.*"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (near_duplicates(docs, shingle_words=2, similarity=0.8)
            .select("doc_id", "n_shingles", "component_id", "kept"))
