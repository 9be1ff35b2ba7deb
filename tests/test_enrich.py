"""Analysis runs: gate, five rows per run, stored completions and idempotent reruns."""

from __future__ import annotations

from pyspark.sql import functions as F
from aurum.sources import read_table


def test_live_enrichment_equals_the_backfill_of_closed_sessions(spark, data_root):
    from aurum import jobs
    folder = f"{data_root}/sf0.001"
    live_rows = jobs.run_stream_enrichment(spark, folder)
    back = jobs.run_enrich_backfill(spark, folder)
    newest = read_table(spark, folder, "raw_prices").agg(F.max("ingestion_timestamp")).first()[0]
    closed = back.where(F.col("as_of") <= F.lit(newest))
    cols = ["run_id", "question", "answer", "data_window_start", "data_window_end"]
    assert live_rows.select(*cols).exceptAll(closed.select(*cols)).count() == 0
    assert live_rows.count() == closed.count()
