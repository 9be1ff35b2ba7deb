"""Structured Streaming jobs over the tick topic and the raw price table.

Every job is a ``readStream`` query with a checkpoint, drained with
``trigger(availableNow=True)`` when run as a batch catch-up.  Sinks that must
be idempotent per micro-batch are written from ``foreachBatch`` into
partitions keyed by the batch id with dynamic partition overwrite, so a
retried batch replaces exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.schemas import TABLES
from aurum.session import is_directory


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder's ``<name>.parquet`` read as a file stream with its declared schema.

    The table may be a single file or a directory of part files; new files
    arriving in the directory are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, target):
        return reader.parquet(target)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The tick topic read from Kafka from the earliest offset, values as text."""
    settings = {"startingOffsets": "earliest", "failOnDataLoss": "true", **options}
    return (spark.readStream.format("kafka").options(**settings).load()
            .selectExpr("topic", "partition", "offset", "timestamp", "key",
                        "CAST(value AS STRING) AS value"))


def drain(query_builder, checkpoint: str):
    """Start a streaming write with a checkpoint, process all available input, stop."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
