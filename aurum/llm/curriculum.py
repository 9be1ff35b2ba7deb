"""Mixing sources to target weights by a curriculum that changes over time.

Each source has a weight that moves linearly during training.  The integral
of its weight is the share of words it gives in total; the inverse of the
running integral says when each of its words is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)  # mean weights, dealt to the sources in turn
TILTS = (-0.5, 0.0, 0.5)  # above 0: heavy at first, light at the end
BUDGET = 1.5  # words the mix takes, as a multiple of all words
REPEATS = 2  # times a document may be taken
BUCKET_DOCS = 1000  # documents of a source that one window sorts

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in order of code point, null last, get the weights in turn.  A
    target stops at ``repeats`` times the source's size; what is above goes to
    the others by weight.  The windows here see one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(WEIGHTS)))
    pick = lambda values: F.get(F.array(*map(F.lit, values)), turn)
    sources = sources.withColumn("weight", pick(WEIGHTS)).withColumn("tilt", pick(TILTS))
    full = F.col("source_size") * float(repeats)
    before = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # The common level is the highest one that holds while the smaller sources are full.
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("_level", left / weights)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(full, F.col("_level") * F.col("weight"))).drop("_level"))


def curriculum(docs: DataFrame, budget: float = BUDGET, repeats: int = REPEATS,
               columns: list[str] | None = None) -> DataFrame:
    """``docs`` with what the mix takes of each document, and when.

    Needs ``doc_id``, ``text`` and ``source``; ``columns`` (default: all) stay.  Adds
    ``size`` (words of the text; null and empty: 0), ``source_size``,
    ``target`` (words the mix wants of the source), ``taken`` (words it takes
    of the document, repeats counted) and ``copies``: for each time that it is
    taken, its ``position`` in training from 0 to 1 and its ``words``.  Sources
    are read in a fixed pseudo-random order, as often as the target needs; the
    last document is taken in part, so a source's words meet its target.  Null
    is a source of its own.  Repeated rows and ids count separately.  Documents
    without words are taken never.
    """
    added = ("size", "source_size", "target", "taken", "copies")
    own = [c for c in columns or docs.columns if c not in added]
    rows = docs.select(F.struct(*own).alias("_row"), F.col("source").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id").alias("_key"))
    sources = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")),
        budget, repeats)
    rows = (rows.join(sources.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_bucket", F.floor((F.col("_key") / 2.0 ** 64 + 0.5) * F.ceil(F.col("_docs") / BUCKET_DOCS))))

    # Words before each document in its source: whole buckets first, then inside the bucket.
    sums = (rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
            .withColumn("_offset", F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_words"))
            .select(F.col("_source").alias("_of"), F.col("_bucket").alias("_at"), "_offset"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("_start", F.sum("size").over(inside) - F.col("size"))
            .join(sums, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_at")))
            .withColumn("_start", F.col("_start") + F.col("_offset")))

    wanted = F.round("target").cast("long")

    def copy(turn: int):
        start = F.col("_start") + turn * F.col("source_size")
        share, tilt = start / F.greatest(wanted, F.lit(1)), F.col("tilt")
        due = 2 * share / (1 + tilt + F.sqrt(F.greatest((1 + tilt) ** 2 - 4 * tilt * share, F.lit(0.0))))
        return F.struct(due.alias("position"),
                        F.greatest(F.least(F.col("size"), wanted - start), F.lit(0)).cast("long").alias("words"))

    copies = F.filter(F.array(*[copy(turn) for turn in range(repeats)]), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return (rows.withColumn("copies", copies).withColumn("taken", taken)
            .select("_row.*", *added))


def training_order(docs: DataFrame) -> DataFrame:
    """The mix itself: a row per taken copy with the columns of ``docs``, in training order.

    A copy taken in part keeps its first words, joined by single spaces.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc")  # its names can't clash with the counts
    copies = curriculum(docs.select("doc_id", "text", "source", rest), columns=["doc_id", "text", "_doc"]).select(
        "*", F.explode("copies").alias("_copy"))
    start = F.array_join(F.slice(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""),
                                 F.lit(1), F.col("_copy.words").cast("int")), " ")
    text = F.when(F.col("_copy.words") < F.col("size"), start).otherwise(F.col("text"))
    return (copies.withColumn("text", text).orderBy("_copy.position", "doc_id")
            .select(*[F.col(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns]))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in the order of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return (curriculum(docs, columns=["doc_id"]).select("doc_id", "size", "source_size", "target", "taken",
                                    F.get("copies", F.lit(0))["position"].alias("position"))
            .orderBy("position", "doc_id"))
