"""One clean price per metal and five minutes, from the ticks of all pollers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.text import strip
from aurum.functions.time import BUCKET_US, bucket_start
from aurum.operators.dedup import dedup_raw_ticks

TS = "ingestion_timestamp"


def judged_ticks(raw: DataFrame) -> DataFrame:
    """Ticks with their metal tidied and ``reason``: why a tick can't be used, null for usable ones.

    White space around a metal goes and its letters become capitals.  Reasons
    are ``no_time``, ``no_metal`` and ``bad_price`` (null, not finite, or not above zero).
    """
    good_price = (F.col("price_usd") > 0) & (F.col("price_usd") < float("inf"))  # NaN counts as greater
    metal = F.upper(strip(F.col("metal")))
    return raw.withColumn("reason", F.when(F.col(TS).isNull(), "no_time")
                          .when(F.coalesce(metal, F.lit("")) == "", "no_metal")
                          .when(~F.coalesce(good_price, F.lit(False)), "bad_price")).withColumn(
        "metal", F.when(F.col("reason").isNull(), metal).otherwise(F.col("metal")))


def consolidated_prices(usable: DataFrame, length_us: int = BUCKET_US) -> DataFrame:
    """Median price and number of polls per metal and slot of usable ticks.

    Redelivered ticks count once.  They collapse before the first shuffle; the
    median then keeps each distinct price of a metal's slot with its count.
    """
    polls = dedup_raw_ticks(usable)
    return (polls.groupBy("metal", bucket_start(F.col(TS), length_us).alias("slot_start"))
            .agg(F.median("price_usd").alias("price_usd"), F.count("*").alias("polls")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.

CONSOLIDATED_PRICES_SQL = r"""
WITH t AS (
  SELECT * REPLACE (upper(regexp_replace(metal, '^\s+|\s+$', '', 'g')) AS metal) FROM raw_prices
  WHERE ingestion_timestamp IS NOT NULL AND price_usd > 0 AND isfinite(price_usd)),
p AS (
  SELECT metal, ingestion_timestamp, arg_min(price_usd, (processed_at, event_id)) AS price_usd
  FROM t WHERE metal != '' GROUP BY metal, ingestion_timestamp, airflow_run_id)
SELECT metal, to_timestamp(floor(epoch(ingestion_timestamp) / 300) * 300) AS slot_start,
       median(price_usd) AS price_usd, count(*) AS polls
FROM p GROUP BY ALL
"""
