"""Streaming ingestion: the tick topic into the raw price table.

``consume_ticks_to_raw`` is the long-lived consumer: every micro-batch is
validated, conformed and stamped, valid ticks are appended to the raw table
(partitioned by ingestion date, like every other writer's) and rejects to a
reject table with their record position and reason.  Offsets live in the
checkpoint and advance only after the batch is written, so a failed write
fails the batch and a restart neither skips nor repeats records.  Before a
batch writes, its write time is noted; when it is tried again, it keeps that
time and adds only the rows that the first attempt didn't get to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.schemas import RAW_PRICE_COLUMNS
from aurum.session import path_exists
from aurum.sources.messages import conform_ticks, stamp_ticks, validate_ticks
from aurum.sources.tables import stored_on_days_of, table_exists, write_raw_prices

NATURAL_KEY = ["metal", "ingestion_timestamp", "airflow_run_id"]


def _write_time(spark: SparkSession, batches_path: str, batch_id: int) -> tuple[int, bool]:
    """When a batch was first written, in epoch microseconds, and whether that was before now."""
    path = f"{batches_path}/batch_id={batch_id}"
    noted = lambda: spark.read.schema("write_time long").parquet(path).agg(F.min("write_time")).first()[0]
    earlier = noted() if path_exists(spark, path) else None
    if earlier is not None:
        return earlier, True
    spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("write_time")).write.mode("append").parquet(path)
    return noted(), False


def write_tick_batch(table: str, rejects_path: str, batches_path: str | None = None):
    """The ``foreachBatch`` function of the consumer: store valid ticks and rejects.

    ``batches_path`` (default: ``<rejects_path>_batches``) keeps the write
    time of each batch.
    """
    batches_path = batches_path or f"{rejects_path.rstrip('/')}_batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        validated = validate_ticks(batch).persist()
        try:
            write_time, again = _write_time(spark, batches_path, batch_id)
            ticks = stamp_ticks(conform_ticks(validated), F.timestamp_micros(F.lit(write_time))).select(*RAW_PRICE_COLUMNS)
            if again and table_exists(spark, table):
                written = stored_on_days_of(spark, ticks, table).where(
                    F.unix_micros("processed_at") == F.lit(write_time))
                ticks = ticks.exceptAll(written.select(*RAW_PRICE_COLUMNS))
            write_raw_prices(spark, ticks, table)
            (validated.where(~F.col("valid"))
             .select("topic", "partition", "offset", "value", "reason")
             .withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(rejects_path))
        finally:
            validated.unpersist()

    return write


def consume_ticks_to_raw(source: DataFrame, table: str, rejects_path: str,
                         checkpoint: str, available_now: bool = True):
    """Start the consumer over a stream of topic records; returns the query.

    ``table`` may hold rows of other writers; they aren't touched.

    With ``available_now`` it processes everything available and stops (a
    catch-up run); otherwise it keeps running every few seconds.
    """
    writer = (source.writeStream.foreachBatch(write_tick_batch(table, rejects_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="5 seconds")
    return writer.start()


def dedup_tick_stream(source: DataFrame, watermark: str | None = None) -> DataFrame:
    """Valid, conformed records with each natural key passed on once.

    Without ``watermark`` a key is remembered for as long as the query lives,
    so a record however late never emits its key twice; the state holds one
    entry per poll and metal and is kept in the RocksDB state store, on disk.
    With ``watermark`` (for example ``"2 days"``) keys are forgotten once the
    event time has moved that far past them, which bounds the state; a copy
    arriving later than that is passed on again.
    """
    conformed = conform_ticks(validate_ticks(source))
    if watermark:
        deduped = (conformed.withWatermark("ingestion_timestamp", watermark)
                   .dropDuplicatesWithinWatermark(NATURAL_KEY))
    else:
        deduped = conformed.dropDuplicates(NATURAL_KEY)
    return deduped.select("partition", "offset", "metal", "price_usd", "ingestion_timestamp",
                          "airflow_run_id")
