"""Physical plans: pushdown, pruning, no Python in the price path, bounded shuffles."""

from __future__ import annotations

from aurum import jobs
from aurum.functions.time import to_micros
from aurum.operators import prices
from aurum.sources import read_table
from tests.conftest import same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_queries_stay_in_the_jvm(spark, sf001):
    for job in (jobs.run_market_snapshot, jobs.run_volatility_spikes, jobs.run_snapshot_history,
                jobs.run_render_history_chunks, jobs.run_sentiment_history):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_session_filter_reaches_the_scan(spark, sf001):
    raw = read_table(spark, sf001, "raw_prices")
    plan = _plan(prices.market_snapshot(raw, to_micros("2026-05-01 12:00:00")))
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), GreaterThanOrEqual(ingestion_timestamp" in plan
    assert "ReadSchema: struct<event_id:string,metal:string,price_usd:double,ingestion_timestamp" in plan


def test_snapshot_is_one_aggregate_without_window(spark, sf001):
    raw = read_table(spark, sf001, "raw_prices")
    plan = _plan(prices.market_snapshot(raw, to_micros("2026-05-01 12:00:00")))
    assert "Window" not in plan and "partial_max" in plan


def test_ticks_are_joined_before_they_are_copied_to_their_sessions(spark, sf001):
    plan = jobs.run_session_change_history(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")


def test_the_fixed_part_of_a_chunk_is_written_once_per_tick(spark, sf001):
    plan = jobs.run_render_history_chunks(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")
    assert plan.index("Generate inline") < plan.index("Time: ")
