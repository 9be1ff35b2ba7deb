"""Stored tables: round trips, idempotent appends, merges and partition pruning."""

from __future__ import annotations

from pyspark.sql import functions as F

from aurum import jobs, streaming
from aurum.operators.dedup import dedup_raw_ticks
from aurum.plans import ingest
from aurum.schemas import RAW_PRICE_COLUMNS
from aurum.session import fresh_path
from aurum.sources import exports, read_table
from tests.conftest import  same_rows


def test_export_round_trip(spark, odd):
    analysis = read_table(spark, odd, "enriched_analysis")
    base = fresh_path(spark, "test-exports")
    written = {r.report: r for r in exports.export_reports_json(spark, analysis, base).collect()}
    assert set(written) == set(exports.REPORTS)
    for name, build in exports.REPORTS.items():
        want = build(analysis)
        back = exports.read_exported_report(spark, written[name].path, want.schema)
        assert back.count() == written[name].row_count == want.count()
        assert want.exceptAll(back).count() == 0
    line = spark.read.text(written["momentum_tracker"].path).first().value
    assert " UTC\"" in line and "." in line.split("run_at\":\"")[1][:27]


def test_all_writers_share_one_raw_table(spark, odd):
    base = fresh_path(spark, "test-layer")
    load = lambda ticks: ingest.load_raw_layer(
        spark, ticks, streaming.stream_table(spark, odd, "tick_messages"),
        read_table(spark, odd, "quote_responses"), f"{base}/raw", f"{base}/state")
    raw = read_table(spark, odd, "raw_prices")
    table = load(raw)
    rejects = spark.read.parquet(f"{base}/state/response_rejects").count()
    consumed = jobs.run_consume_ticks_to_raw(spark, odd)
    polled = jobs.run_ingest_quotes_to_raw(spark, odd)
    content = [name for name in table.columns if name not in ("event_id", "processed_at")]
    key = ["metal", "ingestion_timestamp", "airflow_run_id"]
    earlier = {tuple(r) for r in raw.select(*key).union(consumed.select(*key)).collect()}
    expected = [tuple(r) for part in (raw.withColumn("ingestion_date", F.to_date("ingestion_timestamp")), consumed)
                for r in part.select(*content).collect()]
    expected += [tuple(r[c] for c in content) for r in polled.collect() if tuple(r[k] for k in key) not in earlier]
    assert same_rows(table.select(*content).collect(), expected)
    assert raw.exceptAll(table.select(*RAW_PRICE_COLUMNS)).count() == 0
    again = load(raw.limit(0))  # the stream and the responses once more
    assert again.count() == len(expected)
    assert spark.read.parquet(f"{base}/state/response_rejects").count() == rejects > 0


def test_export_never_replaces_files(spark, odd):
    import pytest
    analysis = read_table(spark, odd, "enriched_analysis")
    target = fresh_path(spark, "test-export-once")
    exports.export_report(exports.REPORTS["ratio_history"](analysis), target)
    with pytest.raises(Exception):
        exports.export_report(exports.REPORTS["ratio_history"](analysis), target)
