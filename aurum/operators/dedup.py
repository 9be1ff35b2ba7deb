"""Identifiers and deduplication of ticks by their natural key.

A poll of one metal is identified by ``(metal, ingestion_timestamp,
airflow_run_id)``, NULL equal to NULL.  Redelivered messages and exact
repeated rows share that key; ticks of different polls never do, even when
prices are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.ids import tick_key_id
from aurum.schemas import RAW_PRICE_COLUMNS
from aurum.sources.tables import read_raw_table, stored_on_days_of, table_exists, write_raw_prices

NATURAL_KEY = ("metal", "ingestion_timestamp", "airflow_run_id")
_REST = ("event_id", "price_usd", "api_timestamp")


def stamp_tick_ids(raw: DataFrame) -> DataFrame:
    """Add ``tick_id`` (from the natural key) and ``stamped_at`` (one time per batch)."""
    return raw.select("event_id", "metal", "ingestion_timestamp", "airflow_run_id",
                      tick_key_id(F.col("metal"), F.col("ingestion_timestamp"),
                                  F.col("airflow_run_id")).alias("tick_id"),
                      F.current_timestamp().alias("stamped_at"))


def dedup_raw_ticks(raw: DataFrame) -> DataFrame:
    """One row per natural key: the one processed first (then the least event_id).

    Grouping treats NULLs as equal.  The choice is a struct minimum, so
    copies collapse in the partial aggregate before the shuffle, however
    many there are of one key.
    """
    chosen = raw.groupBy(*NATURAL_KEY).agg(
        F.min(F.struct("processed_at", *_REST)).alias("c"))
    return chosen.select(F.col("c.event_id").alias("event_id"), "metal",
                         F.col("c.price_usd").alias("price_usd"),
                         F.col("c.api_timestamp").alias("api_timestamp"), "ingestion_timestamp",
                         F.col("c.processed_at").alias("processed_at"), "airflow_run_id")


def _key_match(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in NATURAL_KEY]


def without_stored_polls(spark: SparkSession, ticks: DataFrame, table: str) -> DataFrame:
    """Ticks of polls that the raw table doesn't hold yet, by natural key, null equal to null.

    Reads the keys of the days that ``ticks`` has rows for.
    """
    if not table_exists(spark, table):
        return ticks
    stored = stored_on_days_of(spark, ticks, table).select(*NATURAL_KEY)
    return ticks.join(stored, _key_match(ticks, stored), "left_anti")


def merge_new_ticks(spark: SparkSession, batch: DataFrame, target_path: str) -> DataFrame:
    """Insert into a deduplicated tick table only the polls it does not hold yet.

    Batch rows whose natural key is already in the target are dropped (a
    null-safe anti join); of the remaining rows each key contributes its
    first-processed row.  Existing rows never change, so merging the same
    batch again adds nothing.  Returns the target table after the merge.
    """
    write_raw_prices(spark, without_stored_polls(spark, dedup_raw_ticks(batch), target_path), target_path)
    return read_raw_table(spark, target_path).select(*RAW_PRICE_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.

DEDUP_RAW_TICKS_SQL = """
SELECT event_id, metal, price_usd, api_timestamp, ingestion_timestamp, processed_at, airflow_run_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY metal, ingestion_timestamp, airflow_run_id
                               ORDER BY processed_at, event_id) AS rn
  FROM raw_prices)
WHERE rn = 1
"""
