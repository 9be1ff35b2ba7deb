"""Ingestion plans: landed responses to ticks, and ticks into the raw table.

``poll -> publish`` turns each landed response into one message per metal
on the tick topic; the consumer (see ``aurum.streaming.ingest``) validates
and stores them.  When no topic is wanted, ``ingest_quotes_to_raw`` fuses
both: responses are decoded, unpivoted, validated, stamped and appended to
the raw table in one batch job.  ``load_raw_layer`` brings all three ways of
writing into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.ids import tick_key_id
from aurum.operators.dedup import without_stored_polls
from aurum.schemas import RAW_PRICE_COLUMNS
from aurum.session import path_exists
from aurum.sources.messages import REASON_BAD_PRICE, REASON_MISSING_PRICE
from aurum.sources.quotes import DEFAULT_METALS, poll_quotes_to_ticks
from aurum.sources.tables import read_raw_table, write_raw_prices
from aurum.streaming.ingest import consume_ticks_to_raw


def price_problem(price) -> F.Column:
    """Why a tick's price is unusable (missing or non-finite), NULL when usable."""
    return (F.when(price.isNull(), F.lit(REASON_MISSING_PRICE))
            .when(F.isnan(price) | (F.abs(price) == F.lit(float("inf"))), F.lit(REASON_BAD_PRICE)))


def ingest_quotes_to_raw(spark: SparkSession, responses: DataFrame, table: str,
                         metals=DEFAULT_METALS, rejects_path: str | None = None) -> DataFrame:
    """Append the ticks of landed responses to the raw table; return the table.

    Rejected responses and unusable ticks are written to ``rejects_path``
    (default: ``<table>_rejects``) with a reason.  Ticks of polls that the
    table already holds, whoever wrote them, are skipped, and so are rejects
    that were written before: a rerun over the same input adds no rows.
    """
    ticks, rejected_responses = poll_quotes_to_ticks(responses, metals)
    checked = ticks.withColumn("reason", price_problem(F.col("price_usd")))
    rejects_path = rejects_path or f"{table.rstrip('/')}_rejects"
    none = F.lit(None).cast("string")
    rejects = rejected_responses.select(
        F.lit("response").alias("kind"), "fetched_at", "run_id", none.alias("metal"), "body", "reason",
    ).unionByName(checked.where(F.col("reason").isNotNull()).select(
        F.lit("tick").alias("kind"), F.col("ingestion_timestamp").alias("fetched_at"),
        F.col("airflow_run_id").alias("run_id"), "metal", none.alias("body"), "reason"))
    if path_exists(spark, rejects_path):
        rejects = rejects.exceptAll(spark.read.schema(rejects.schema).parquet(rejects_path))
    rejects.write.mode("append").parquet(rejects_path)
    stamped = (checked.where(F.col("reason").isNull())
               .withColumn("event_id", tick_key_id(F.col("metal"), F.col("ingestion_timestamp"),
                                                   F.col("airflow_run_id")))
               .withColumn("processed_at", F.current_timestamp())
               .select(*RAW_PRICE_COLUMNS))
    write_raw_prices(spark, without_stored_polls(spark, stamped, table), table)
    return read_raw_table(spark, table)


def load_raw_layer(spark: SparkSession, ticks: DataFrame, topic: DataFrame, responses: DataFrame,
                   table: str, state_path: str, metals=DEFAULT_METALS) -> DataFrame:
    """Fill one raw price table from stored ticks, the tick topic and landed responses.

    ``ticks`` are appended as they are, ``topic`` (a stream of records) is
    consumed to its end, and ``responses`` add the polls that are still
    missing.  Rejects and the stream's checkpoint are kept below
    ``state_path``.  Returns the whole table.
    """
    write_raw_prices(spark, ticks, table)
    consume_ticks_to_raw(topic, table, f"{state_path}/topic_rejects", f"{state_path}/checkpoint").awaitTermination()
    return ingest_quotes_to_raw(spark, responses, table, metals, f"{state_path}/response_rejects")
