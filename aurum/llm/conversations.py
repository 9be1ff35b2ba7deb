"""The prefix tree of conversations that branch off one another.

A branch starts with the first turns of another conversation.  No branch is
written out: a fingerprint of turns is a polynomial modulo a prime, so that of
a head and that of the turns after it combine into the fingerprint of both.
Equal fingerprints are the same node of the tree; the digests of the last
turns, kept with them, prove it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.storage import stored
from aurum.session import ship_package

PRIME = (1 << 61) - 1
BASES = (1_481_765_933_076_211_437, 903_148_925_604_417_221)  # random residues, one per half of a fingerprint
WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 1024  # depths summed in one window
WIDE = 1000  # nodes with over a thousandth of all nodes as children are looked up apart
PIECE = 1 << 16  # ids joined into one row

KEY = ["depth", "first", "second"]
_PREFIXES = "conv_id long, place long, first long, second long, turn binary, words long, part int"
_MEMBERS = ("conv_id long, depth long, first long, second long, parent_first long, parent_second long, "
            "turn binary, words long, ends boolean")


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of residues modulo ``PRIME``."""
    low, half = np.uint64((1 << 31) - 1), np.uint64(31)
    a, b = np.asarray(a, np.uint64), np.asarray(b, np.uint64)
    middle = (a & low) * (b >> half) + (a >> half) * (b & low)
    total = ((a >> half) * (b >> half) * np.uint64(2) + (middle >> np.uint64(30))
             + ((middle & np.uint64((1 << 30) - 1)) << half) + (a & low) * (b & low))
    return _reduced(total)


def _reduced(values: np.ndarray) -> np.ndarray:
    values = (values & np.uint64(PRIME)) + (values >> np.uint64(61))
    return np.where(values >= PRIME, values - np.uint64(PRIME), values)


def power(base: int, exponents: np.ndarray) -> np.ndarray:
    """Powers modulo ``PRIME``, negative ones included."""
    result, square = np.ones(len(exponents), np.uint64), base
    inverse, left = pow(base, -1, PRIME), np.abs(exponents)
    square = np.where(exponents < 0, np.uint64(inverse), np.uint64(base))
    while (left > 0).any():
        result = np.where(left & 1, times(result, square), result)
        square, left = times(square, square), left >> 1
    return result


def _sums(terms: np.ndarray) -> np.ndarray:
    """Running sums modulo ``PRIME``."""
    low = np.cumsum(terms & np.uint64((1 << 31) - 1))
    high = np.cumsum(terms >> np.uint64(31))
    return _reduced(times(_reduced(high), np.uint64(1 << 31)) + _reduced(low))


def _minus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _reduced(a + (np.uint64(PRIME) - b))


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _turn_codes(turns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two residues from each turn's digest."""
    codes = np.frombuffer(b"".join(turns.to_pylist()), "<u8").reshape(-1, 4)
    return _reduced(codes[:, 0]), _reduced(codes[:, 1])


class Run(NamedTuple):
    """The turns of a conversation so far: how many, and their fingerprint."""

    conv_id: int | None = None
    count: int = 0
    first: int = 0
    second: int = 0

    def then(self, later: Run) -> Run:
        """Both in a row, if ``later`` goes on with the same conversation; else ``later``."""
        if later.conv_id != self.conv_id:
            return later
        halves = [(mine + theirs * pow(base, self.count, PRIME)) % PRIME
                  for mine, theirs, base in zip(self[2:], later[2:], BASES)]
        return Run(self.conv_id, self.count + later.count, *halves)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and fingerprints of the sorted turns of one part, counted from its start.

    The last row, without a turn, holds what the next part goes on from.
    """
    part, run = TaskContext.get().partitionId(), Run()
    for batch in batches:
        if not batch.num_rows:
            continue
        names = _numbers(batch, "conv_id")
        starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        which = np.cumsum(np.isin(np.arange(len(names)), starts)) - 1
        carried = (which == 0) & (names == run.conv_id) if run.conv_id is not None else np.zeros(len(names), bool)
        places = np.arange(len(names)) - starts[which] + 1 + np.where(carried, run.count, 0)
        halves = []
        for codes, base, before in zip(_turn_codes(batch["turn"]), BASES, run[2:]):
            sums = _sums(times(codes, power(base, places)))
            earlier = np.concatenate((np.zeros(1, np.uint64), sums))[starts[which]]
            halves.append(_reduced(_minus(sums, earlier) + np.where(carried, np.uint64(before), np.uint64(0))).astype(np.int64))
        run = Run(int(names[-1]), int(places[-1]), int(halves[0][-1]), int(halves[1][-1]))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(places), *map(pa.array, halves), batch["turn"], batch["words"],
             pa.array(np.full(len(names), part, np.int32))], names=["conv_id", "place", "first", "second", "turn", "words", "part"])
    if run.conv_id is not None:
        row = dict(zip(("conv_id", "place", "first", "second"), run), turn=None, words=None, part=part)
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("conv_id", pa.int64()), ("place", pa.int64()), ("first", pa.int64()), ("second", pa.int64()),
            ("turn", pa.binary()), ("words", pa.int64()), ("part", pa.int32())]))


def _join_parts(batches: Iterator[pa.RecordBatch], before: dict[int, Run]) -> Iterator[pa.RecordBatch]:
    """Counts conversations that began in an earlier part from their own start."""
    for batch in batches:
        columns = {name: _numbers(batch, name).copy() for name in ("conv_id", "place", "first", "second", "part")}
        for part in np.unique(columns["part"]).tolist():
            run = before[part]
            rows = np.flatnonzero((columns["part"] == part) & (columns["conv_id"] == run.conv_id)) if run.count else []
            if len(rows):
                for name, base, earlier in zip(("first", "second"), BASES, run[2:]):
                    shift = np.uint64(pow(base, run.count, PRIME))
                    columns[name][rows] = _reduced(times(columns[name][rows], shift) + np.uint64(earlier))
                columns["place"][rows] += run.count
        yield pa.RecordBatch.from_arrays(
            [batch[name] if name in ("turn", "words") else pa.array(columns[name]) for name in batch.schema.names],
            names=batch.schema.names)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The place of every turn in its conversation, and the fingerprint of all turns up to it.

    Turns are sorted over many tasks, also within one conversation.  A task
    fingerprints its part alone; the driver combines one total per part.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    slim = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("turn"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "turns")
    order = ["conv_id", "number", "turn"]
    parts = stored(slim.repartitionByRange(*order).sortWithinPartitions(*order).drop("number")
                   .mapInArrow(_scan, _PREFIXES), "turn-parts")
    before, run = {}, Run()
    for total in parts.where("turn is null").orderBy("part").collect():
        before[total["part"]] = run
        run = run.then(Run(*total[:4]))
    return parts.where("turn is not null").mapInArrow(partial(_join_parts, before=before), _PREFIXES)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of branches, from those of the head and of the turns after it."""
    for batch in batches:
        head, taken = _numbers(batch, "head"), _numbers(batch, "taken")
        depth, columns = _numbers(batch, "place") - head + taken, []
        for name, codes, base in zip(("first", "second"), _turn_codes(batch["turn"]), BASES):
            whole, skipped, started = (_numbers(batch, prefix + name).astype(np.uint64) for prefix in ("", "skipped_", "head_"))
            value = _reduced(times(_minus(whole, skipped), power(base, taken - head)) + started)
            columns.append((value, _minus(value, times(codes, power(base, depth)))))
        (first, before_first), (second, before_second) = columns
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(depth), *[pa.array(c.astype(np.int64)) for c in (first, second, before_first, before_second)],
             batch["turn"], batch["words"], pa.array(depth == _numbers(batch, "length"))],
            names=[field.split()[0] for field in _MEMBERS.split(", ")])


def branch_members(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """A row per branch and depth: the node of the prefix tree that it passes.

    ``branches`` (``conv_id``, ``base_id``, ``head``) says with how many turns
    of which conversation each conversation starts; its own first ``head``
    turns are replaced.  The root is at depth 0.
    """
    prefixes = stored(turn_prefixes(turns), "turn-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("turns"))
    marks = prefixes.select("conv_id", "place", "first", "second")
    renamed = lambda name, place, prefix: marks.toDF(name, place, f"{prefix}_first", f"{prefix}_second")
    zero = F.lit(0).cast("long")
    found = (branches.join(lengths, "conv_id")
             .join(lengths.toDF("base_id", "base_turns"), "base_id", "left")
             .withColumn("taken", F.least("head", F.coalesce("base_turns", zero)))
             .join(renamed("conv_id", "head", "skipped"), ["conv_id", "head"], "left")
             .join(renamed("base_id", "taken", "head"), ["base_id", "taken"], "left")
             .withColumn("length", F.col("taken") + F.greatest(F.col("turns") - F.col("head"), zero))
             .select("conv_id", "base_id", "head", "taken", "length", *[
                 F.coalesce(f"{prefix}_{half}", zero).alias(f"{prefix}_{half}")
                 for prefix in ("skipped", "head") for half in ("first", "second")]))
    found = stored(found, "branches")
    own = found.drop("base_id").join(prefixes.drop("part"), "conv_id").where("place > head")
    nothing = [zero.alias(name) for name in ("head", "taken", "skipped_first", "skipped_second", "head_first", "head_second")]
    heads = (found.where("taken > 0").select("conv_id", "base_id", "length", F.col("taken").alias("_taken"))
             .join(prefixes.drop("part").withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= _taken")
             .select("conv_id", "length", "place", "first", "second", "turn", "words", *nothing))
    roots = found.selectExpr("conv_id", "0L depth", "0L first", "0L second", "0L parent_first", "0L parent_second",
                             "cast(null as binary) turn", "0L words", "length = 0 ends")
    return own.unionByName(heads).mapInArrow(_combine, _MEMBERS).unionByName(roots)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of a node joined by commas, up to ``PIECE`` in a row."""
    for batch in batches:
        found = []
        columns = [batch[name].to_pylist() for name in (*KEY, "conv_id")]
        for key, rows in groupby(zip(*columns), lambda row: row[:3]):
            names = [row[3] for row in rows]
            found += [(*key, names[at], ",".join(map(str, names[at:at + PIECE]))) for at in range(0, len(names), PIECE)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=[*KEY, "conv_id", "ids"]) if found else (
            pa.RecordBatch.from_pylist([], pa.schema([(n, pa.int64()) for n in (*KEY, "conv_id")] + [("ids", pa.string())])))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, piece after piece."""
    kind = pa.schema([(name, pa.int64()) for name in KEY] + [("ends_sha256", pa.string())])
    key, digest = None, None
    for batch in batches:
        done = []
        for *now, ids in zip(*[batch[name].to_pylist() for name in (*KEY, "ids")]):
            if now == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = now, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in done], kind)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, (*key, digest.hexdigest())))], kind)


def _earlier_savings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``above``: what nodes with the same smallest member save nearer to the root."""
    stretch = F.expr(f"depth div {STRETCH}")
    inside = Window.partitionBy("conv_id", "_stretch").orderBy("depth")
    outside = Window.partitionBy("conv_id").orderBy("_stretch")
    nodes = nodes.withColumn("_stretch", stretch)
    sums = nodes.groupBy("conv_id", "_stretch").agg(F.sum("saved").alias("_sum")).withColumn(
        "_before", F.sum("_sum").over(outside) - F.col("_sum")).drop("_sum")
    return (nodes.join(sums, ["conv_id", "_stretch"])
            .withColumn("above", F.sum("saved").over(inside) - F.col("saved") + F.col("_before"))
            .select(*KEY, "above"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their parents' ``conv_id``; no node's children crowd one task."""
    parent = nodes.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_first"),
                          F.col("second").alias("parent_second"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    key, wide = ["depth", "parent_first", "parent_second"], F.col("n_children") * WIDE > nodes.count()
    few = F.broadcast(parent.where(wide).drop("n_children"))  # fewer than WIDE rows
    others = nodes.join(few.select(*key), key, "left_anti").join(parent.where(~wide).drop("n_children"), key, "left")
    return nodes.join(few, key).unionByName(others)


def prefix_tree(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of all branches, one row each.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``, in the order of
    ``turn``, null first, then of their content's digest; null roles and texts
    are empty, rows without ``conv_id`` are left out, repeated rows are turns
    of their own.  ``branches`` as for ``branch_members``, one per conversation.

    A node is a distinct sequence of ``depth`` turns.  ``conv_id`` is its
    smallest member, ``parent_conv_id`` its parent's (root: null), ``n_convs``
    the number of members, ``n_children`` and ``n_leaves`` count the nodes
    right below and the childless ones in the subtree.  ``saved_tokens`` are
    the words that the subtree stores once instead of once per member;
    ``ends_sha256`` is over the ids that end here, ascending, joined by commas.
    """
    members = stored(branch_members(turns, branches), "members")
    same = F.min("turn").eqNullSafe(F.max("turn")) & (F.min("parent_first") == F.max("parent_first")) & (
        F.min("parent_second") == F.max("parent_second"))
    nodes = members.groupBy(*KEY).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("parent_first").alias("parent_first"),
        F.min("parent_second").alias("parent_second"),
        F.when(same, F.max("words")).otherwise(F.raise_error(F.lit("different turns share a fingerprint"))).alias("words"))
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_first").alias("first"),
        F.col("parent_second").alias("second")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, KEY, "left").fillna(0, "n_children")
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "nodes")

    # Each node counts once, with its smallest member; all members of a node
    # together then give what its subtree holds, and a little from above it.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = members.select("conv_id", *KEY).join(owned, "conv_id").groupBy(*KEY).agg(
        F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves"))
    above = _earlier_savings(nodes.where("n_convs > 1"))
    order = [*KEY, "conv_id"]
    pieces = stored(members.where("ends").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_pieces, "depth long, first long, second long, conv_id long, ids string"), "ends")
    digests = pieces.repartition(*KEY).sortWithinPartitions(*order).mapInArrow(
        _digests, "depth long, first long, second long, ends_sha256 string")
    return (_with_parents(nodes).join(below, KEY).join(above, KEY, "left").join(digests, KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.when(F.col("n_convs") > 1, F.col("below") - F.col("above")).otherwise(F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def run_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, where groups of twenty start alike.

    Each starts with up to three turns of its group's first conversation, as
    many as its id's checksum says.
    """
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    branches = ids.select("conv_id", F.expr("conv_id - conv_id % 20").alias("base_id"),
                          (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).alias("head"))
    return prefix_tree(turns, branches)
