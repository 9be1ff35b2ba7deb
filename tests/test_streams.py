"""Streams drain to the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aurum import jobs, streaming
from aurum.operators import prices
from aurum.session import fresh_path
from aurum.sources import messages, read_table
from aurum.streaming import ingest as stream_ingest
from tests.conftest import same_rows


def test_dedup_stream_emits_each_key_once(spark, odd):
    got = jobs.run_dedup_tick_stream(spark, odd)
    conformed = messages.conform_ticks(messages.validate_ticks(read_table(spark, odd, "tick_messages")))
    keys = ["metal", "ingestion_timestamp", "airflow_run_id"]
    assert got.count() == conformed.select(*keys).distinct().count()
    assert got.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_live_views_equal_batch_views(spark, odd):
    raw = read_table(spark, odd, "raw_prices")
    latest = jobs.run_stream_latest_prices(spark, odd)
    assert same_rows(latest.collect(), prices.latest_tick(raw).select(
        "metal", "event_id", "price_usd", "ingestion_timestamp").collect())
    spikes = jobs.run_stream_volatility_spikes(spark, odd)
    assert same_rows(spikes.collect(), prices.volatility_spikes(raw).collect())


def test_dedup_stream_with_a_watermark_bounds_state(spark, sf001):
    out = fresh_path(spark, "test-dedup-watermark")
    source = streaming.stream_table(spark, sf001, "tick_messages")
    deduped = stream_ingest.dedup_tick_stream(source, watermark="2 days")
    streaming.drain(deduped.writeStream.format("parquet").option("path", f"{out}/data")
                    .outputMode("append"), f"{out}/_checkpoint")
    got = spark.read.parquet(f"{out}/data")
    keys = ["metal", "ingestion_timestamp", "airflow_run_id"]
    # One batch: every key with an event time is emitted exactly once.
    want = (messages.conform_ticks(messages.validate_ticks(read_table(spark, sf001, "tick_messages")))
            .where(F.col("ingestion_timestamp").isNotNull()).select(*keys).distinct().count())
    assert got.where(F.col("ingestion_timestamp").isNotNull()).count() == want


@pytest.mark.parametrize("name, table", [
    ("run_dedup_tick_stream", "tick_messages"), ("run_stream_latest_prices", "raw_prices"),
    ("run_stream_window_counts", "raw_prices"), ("run_stream_session_windows", "raw_prices"),
    ("run_stream_volatility_spikes", "raw_prices")])
def test_jobs_go_on_after_a_stop(spark, odd, name, table):
    """Half of the rows arrive after the first run; a third run finds nothing new."""
    job, base = getattr(jobs, name), fresh_path(spark, "test-restart")
    rows = read_table(spark, odd, table)
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0  # copies of a row arrive together
    rows.where(half).write.parquet(f"{base}/in/{table}.parquet")
    job(spark, f"{base}/in", base=f"{base}/out").count()
    rows.where(~half).write.mode("append").parquet(f"{base}/in/{table}.parquet")
    drop = ["partition", "offset", "price_usd"] if table == "tick_messages" else []  # any one of the copies
    expected = job(spark, odd).drop(*drop).collect()
    for _ in range(2):
        assert same_rows(job(spark, f"{base}/in", base=f"{base}/out").drop(*drop).collect(), expected)
