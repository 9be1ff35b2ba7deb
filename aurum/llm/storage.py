"""Written intermediate tables, bounded pre-filters and connected components."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.session import fresh_path

SLOTS = 1 << 18
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks it ran, and later
    steps know the table's real size.  The shuffle files that led to it are
    freed at once.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _written[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more; others are left alone."""
    for table in tables:
        path = _written.pop(table, None)
        if path:
            spark = table.sparkSession
            where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def possibly_in(frame: DataFrame, column: str, keys: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows whose key may occur in ``keys`` (one column); no such row is lost.

    The broadcast side holds at most ``slots`` hash slots whatever the number
    of keys, so it can't outgrow memory.  An exact join follows.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(slots)).cast("int")
    taken = keys.select(slot(keys.columns[0]).alias("_slot")).distinct()
    return (frame.withColumn("_slot", slot(column))
            .join(F.broadcast(taken), "_slot", "left_semi").drop("_slot"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type.  Returns ``node`` and
    ``component``, one row per node with a link to another node.  Each round
    ties the larger neighbours of every node, then its smaller ones, to the
    smallest of them, until only stars are left.  All state stays in tables.
    """
    first, second = links.columns
    edges = (links.where(F.col(first) != F.col(second))
             .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
             .distinct())
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        far = (both.where("low > high").join(least, "high")
               .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = far.groupBy("high").agg(F.min("low").alias("least"))
        near = far.join(least, "high").where("low != least").select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        after = stored(near.unionByName(least.withColumnRenamed("least", "low")).distinct(), "links")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return after.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        edges, before = after, state


def split_by_keys(frame: DataFrame, column: str, keys: DataFrame, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur in ``keys`` (one column), and those whose key surely doesn't.

    Only the first part needs an exact join, so the second isn't shuffled.
    The broadcast side holds at most ``slots`` slots.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(slots)).cast("int")
    taken = F.broadcast(keys.select(slot(keys.columns[0]).alias("_slot")).distinct())
    frame = frame.withColumn("_slot", slot(column))
    return (frame.join(taken, "_slot", "left_semi").drop("_slot"),
            frame.join(taken, "_slot", "left_anti").drop("_slot"))
