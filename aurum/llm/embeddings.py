"""Near-duplicate vectors by product quantisation.

Vectors are dealt to coarse inverted lists and stored as codes of what the
list's centre leaves.  A query reads its nearest lists and estimates distances
from lookup tables.  Those that may be near, given how far each code is from
its vector, are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.storage import connected_components, stored
from aurum.session import ship_package

SAMPLE = 20_000  # vectors that the centres and codes are fitted on, at most
LIST_SIZE = 256  # vectors that a list should hold
MOST_LISTS = 1024
PROBES = 48
PARTS, CODES = 8, 64
CHUNK = 512  # queries compared at once
MEMBERS = 2048  # vectors in one part of a list
PAIRS = 1 << 16  # pairs whose cosine is taken at once


def _centres(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Centres of a few rounds of k-means."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(8):
        near = _nearest(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    away = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(away, axis=1, kind="stable")[:, :count]


def _unit(vectors) -> np.ndarray:
    out = np.array(vectors, np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _code(shared, kind: str):
    """Home list, lists to probe and residual codes of each vector."""
    def run(batches):
        lists, books = shared.value
        edges = np.linspace(0, lists.shape[1], len(books) + 1).astype(int)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _unit(batch.column("embedding").to_pylist())
            probes = _nearest(points, lists, PROBES)
            rest = points - lists[probes[:, 0]]
            codes = np.column_stack([_nearest(rest[:, a:b], book, 1)[:, 0]
                                     for a, b, book in zip(edges, edges[1:], books)]).astype(np.uint8)
            coded = np.column_stack([book[codes[:, k]] for k, book in enumerate(books)])
            errors = np.linalg.norm(rest - coded, axis=1)
            raw = np.array(batch.column("embedding").to_pylist(), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec"), batch.column("copies"), pa.array([p.tobytes() for p in raw], pa.binary()),
                 pa.array(probes[:, 0].astype(np.int32)), pa.array(list(probes.astype(np.int32)), pa.list_(pa.int32())),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                names=["vec", "copies", "point", "home", "probes", "codes", "error"])
    return run


class _Members(NamedTuple):
    """One part of an inverted list."""

    vecs: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    probes: np.ndarray
    codes: np.ndarray
    errors: np.ndarray


def _points(column: pa.Array, kind: str) -> np.ndarray:
    return _unit(np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1))


def _members(batches: list[pa.RecordBatch], kind: str) -> _Members:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    return _Members(rows["vec"].to_numpy(), rows["copies"].to_numpy(), _points(rows["point"], kind),
                    np.array(rows["probes"].to_pylist()), codes, rows["error"].to_numpy())


def _near(points: np.ndarray, vecs: np.ndarray, homes: np.ndarray, members: _Members, centre: np.ndarray,
          books: list[np.ndarray], cosine: float) -> np.ndarray:
    """Which queries are linked with which members, as a matrix; a pair met in both lists counts once."""
    rest, away = points - centre, np.zeros((len(points), len(members.vecs)))
    edges = np.linspace(0, points.shape[1], len(books) + 1).astype(int)
    for k, (a, b, book) in enumerate(zip(edges, edges[1:], books)):
        away += ((rest[:, None, a:b] - book) ** 2).sum(axis=2)[:, members.codes[:, k]]
    # A code is off by its error at most, so no near vector is lost here.
    near = away <= (np.sqrt(max(0.0, 2 - 2 * cosine)) + members.errors + 1e-6) ** 2
    near &= vecs[:, None] != members.vecs
    a, b = np.nonzero(near)
    near[:] = False
    for at in range(0, len(a), PAIRS):
        left, right = a[at:at + PAIRS], b[at:at + PAIRS]
        close = np.einsum("ij,ij->i", points[left], members.points[right]) >= cosine
        left, right = left[close], right[close]
        once = (vecs[left] < members.vecs[right]) | ~(members.probes[right] == homes[left][:, None]).any(axis=1)
        near[left[once], right[once]] = True
    return near


def _roots(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest vector that each row and column reaches through the matrix."""
    most = np.iinfo(np.int64).max
    while True:
        to_left = np.minimum(left, np.where(near, right, most).min(axis=1))
        to_right = np.minimum(right, np.where(near, to_left[:, None], most).min(axis=0))
        if (to_left == left).all() and (to_right == right).all():
            return left, right
        left, right = to_left, to_right


def _links(shared, cosine: float, kind: str):
    """Links between the queries and the members of each part of a list.

    A part's members come first and are kept; its queries follow in small
    batches.  Gives (vec, its smallest linked relative here, number of linked vectors).
    """
    def run(batches):
        lists, books = shared.value
        key, held, members = None, [], None
        for batch in batches:
            marks = np.column_stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("list", "part", "asks")])
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                *now, asks = marks[start].tolist()
                if now != key:
                    key, held, members = now, [], None
                if not asks:
                    held.append(batch.slice(start, end - start))
                    continue
                if not held:
                    continue
                members = members or _members(held, kind)
                for at in range(start, end, CHUNK):
                    rows = batch.slice(at, min(CHUNK, end - at))
                    vecs, copies = rows["vec"].to_numpy(), rows["copies"].to_numpy()
                    near = _near(_points(rows["point"], kind), vecs, rows["home"].to_numpy(), members, lists[key[0]], books, cosine)
                    asked, met = near.any(axis=1), near.any(axis=0)
                    if not asked.any():
                        continue
                    near = near[asked][:, met]
                    names = vecs[asked], members.vecs[met]
                    for found in zip(names, _roots(near, *names), (near @ members.copies[met], copies[asked] @ near)):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["vec", "root", "links"])
    return run


def _linked(vectors: DataFrame, cosine: float) -> DataFrame:
    """(vec, root, links) for vectors of one length."""
    spark = vectors.sparkSession
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec"), "vec").limit(SAMPLE).select("embedding").collect()
    points = _unit([row["embedding"] for row in sample])
    lists = _centres(points, min(MOST_LISTS, -(-total // LIST_SIZE)), 1)
    rest = points - lists[_nearest(points, lists, 1)[:, 0]]
    edges = np.linspace(0, points.shape[1], min(PARTS, points.shape[1]) + 1).astype(int)
    books = [_centres(rest[:, a:b], CODES, 2) for a, b in zip(edges, edges[1:])]
    shared = spark.sparkContext.broadcast((lists, books))
    kind = "<f4" if "float" in vectors.schema["embedding"].dataType.simpleString() else "<f8"
    coded = stored(vectors.mapInArrow(
        _code(shared, kind), "vec long, copies long, point binary, home int, probes array<int>, codes binary, error double"), "codes")
    # One row per list, so a few thousand at most.
    parts = F.broadcast(coded.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count("*") / MEMBERS).alias("parts")))
    members = coded.withColumn("list", F.col("home")).join(parts, "list").withColumn(
        "part", F.pmod(F.xxhash64("vec"), F.col("parts"))).withColumn("asks", F.lit(False))
    queries = (coded.select("vec", "copies", "point", "home", F.explode("probes").alias("list")).join(parts, "list")
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("asks", F.lit(True)))
    order = ["list", "part", "asks"]
    return (members.unionByName(queries, allowMissingColumns=True).drop("parts").repartition("list", "part")
            .sortWithinPartitions(*order).mapInArrow(_links(shared, cosine, kind), "vec long, root long, links long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Cosines are exact, in double precision.  Vectors that are null, empty, zero
    or hold null or non-finite numbers are linked with nothing, nor are those
    of different lengths.  Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` that links reach) and ``kept``.  Repeated rows are linked with each
    other.  Centres and codes are fitted on at most ``SAMPLE`` vectors; every
    vector is indexed and asks its ``PROBES`` nearest lists.
    """
    ship_package(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", "embedding", F.when(
        usable, F.xxhash64("vec_id", "embedding")).alias("vec")), "vectors")
    known = stored(rows.where("vec is not null").groupBy("vec").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "known")
    found = known.sparkSession.createDataFrame([], "vec long, root long, links long")
    for row in known.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect():
        found = found.unionByName(_linked(known.where(F.size("embedding") == row["size"]), cosine))
    found = stored(found, "vector-links")
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec", "root")).withColumnRenamed("node", "vec")
    placed = (known.select("vec", "vec_id", "copies").join(groups, "vec", "left").join(counts, "vec", "left")
              .withColumn("component", F.coalesce("component", "vec")))
    least = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    placed = placed.join(least, "component").select(
        "vec", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(placed, "vec", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
