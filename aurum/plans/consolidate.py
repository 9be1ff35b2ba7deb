"""Build the table of clean five-minute prices and keep what couldn't be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators.consolidated import consolidated_prices, judged_ticks


def consolidate_prices(raw: DataFrame, prices_path: str, rejects_path: str) -> None:
    """Write five-minute prices by date, and unusable ticks by ``reason``.

    Each call replaces the days and reasons that it has rows for, so a job
    that is repeated after a failure leaves no row twice.
    """
    ticks = judged_ticks(raw)
    prices = consolidated_prices(ticks.where("reason is null").drop("reason"))
    _replace(prices.withColumn("price_date", F.to_date("slot_start")), prices_path, "price_date", "metal", "slot_start")
    _replace(ticks.where("reason is not null"), rejects_path, "reason", "processed_at")


def _replace(rows: DataFrame, path: str, partition: str, *order: str) -> None:
    (rows.hint("rebalance", partition).sortWithinPartitions(partition, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
