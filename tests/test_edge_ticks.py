"""Hand-computed cases on a few ticks around one session (as_of 2026-01-05 12:00)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aurum.functions.time import to_micros
from aurum.operators import history, prices, signals
from tests.conftest import canon, raw_frame, ts

AS_OF = to_micros("2026-01-05 12:00:00")

# Ticks made up for the test, one per case.
EDGE = [
    ("e01", "XAU", 1000.0, "2026-01-05 05:55"),  # outside the session, W2's predecessor
    ("e02", "XAU", 2000.0, "2026-01-05 06:00"),  # on the inclusive bound
    ("e03", "XAU", 2004.0, "2026-01-05 09:00"),  # below the spike threshold
    ("e04", "XAU", 2020.0, "2026-01-05 11:55"),  # upward spike
    ("e05", "XAG", 80.0, "2026-01-05 06:00"),    # no predecessor
    ("e06", "XAG", 80.0, "2026-01-05 09:00"),    # flat
    ("e07", "XAG", 79.0, "2026-01-05 11:55"),    # downward spike
    ("e08", "XPT", 0.0, "2026-01-05 06:00"),     # zero base
    ("e09", "XPT", 2100.0, "2026-01-05 11:55"),  # change is NULL
    ("e10", "XPD", 1500.0, "2026-01-05 09:00"),  # only tick
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, EDGE)


def test_lookback_and_gate(raw):
    assert prices.lookback_ticks(raw, AS_OF).count() == 9
    gate = prices.freshness_gate(raw, AS_OF).collect()
    assert [(r.row_count, r.is_fresh) for r in gate] == [(3, True)]


def test_market_snapshot_order_values_and_icons(raw):
    rows = prices.market_snapshot(raw, AS_OF).collect()
    assert [(r.metal, r.session_pct_change, r.trend_icon) for r in rows] == [
        ("XAU", 1.0, "▲"), ("XPD", 0.0, "▬"), ("XAG", -1.25, "▼"), ("XPT", None, "▬")]


def test_volatility_spikes(raw):
    rows = prices.volatility_spikes(raw).collect()
    assert sorted((r.metal, r.price_usd, r.pct_change) for r in rows) == [
        ("XAG", 79.0, -1.25), ("XAU", 2000.0, 100.0), ("XAU", 2020.0, 0.7984)]


def test_spike_threshold_is_strict(spark):
    exact = raw_frame(spark, [("a", "XAU", 1000.0, "2026-01-05 06:00"),
                              ("b", "XAU", 1003.0, "2026-01-05 06:05")])
    above = raw_frame(spark, [("a", "XAU", 1000.0, "2026-01-05 06:00"),
                              ("b", "XAU", 1003.0004, "2026-01-05 06:05")])
    assert prices.volatility_spikes(exact).count() == 0
    assert [r.pct_change for r in prices.volatility_spikes(above).collect()] == [0.3]


def test_window_bounds(raw):
    row = prices.window_bounds(raw, AS_OF).first()
    assert canon(row.data_window_start) == canon(ts("2026-01-05 06:00"))
    assert canon(row.data_window_end) == canon(ts("2026-01-05 11:55"))
    assert row.tick_count == 9


def test_spike_coordination(raw):
    rows = {dt.datetime.fromtimestamp(r.bucket_start.timestamp(), dt.timezone.utc)
            .strftime("%H:%M"): r for r in signals.spike_coordination(raw).collect()}
    assert rows["06:00"].scope == "ISOLATED" and rows["06:00"].n_spiking == 1
    assert rows["11:55"].scope == "PARTIAL" and rows["11:55"].same_direction is False


def test_half_session_momentum(raw):
    got = {r.metal: r.momentum for r in signals.half_session_momentum(raw, AS_OF).collect()}
    assert got == {"XAU": "ACCELERATING", "XAG": "ACCELERATING", "XPT": None, "XPD": None}


def test_decoupling_sentiment(raw):
    rows = {r.metal: r for r in signals.decoupling_sentiment(raw, AS_OF).collect()}
    assert rows["XAU"].decoupled is True and rows["XAG"].decoupled is True
    assert rows["XPD"].decoupled is False and rows["XPT"].decoupled is None
    assert rows["XAU"].peer_pct == pytest.approx(-0.625)
    assert {r.sentiment for r in rows.values()} == {"RISK_OFF"}


def test_ratio_trajectory(raw):
    rows = signals.ratio_trajectory(raw, AS_OF).orderBy("bucket_start").collect()
    assert [r.ratio for r in rows] == [25.0, 25.05, 25.5696]
    assert rows[-1].ratio_pct_change == 2.278 and rows[-1].b_strength == "WEAKER"


def test_trend_summary(raw):
    got = {r.metal: r.trend for r in signals.trend_summary(raw, AS_OF).collect()}
    assert got == {"XAU": "UP", "XAG": "DOWN", "XPD": "SIDEWAYS", "XPT": None}


def test_history_at_one_session_equals_the_single_session(raw):
    as_of = F.timestamp_micros(F.lit(AS_OF))
    snap = history.snapshot_history(raw).where(F.col("as_of") == as_of).drop("as_of")
    single = prices.market_snapshot(raw, AS_OF).select(*snap.columns)
    assert sorted(map(tuple, snap.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
    trend = signals.trend_summary_history(raw).where(F.col("as_of") == as_of).drop("as_of")
    assert sorted(map(tuple, trend.collect()), key=str) == sorted(
        map(tuple, signals.trend_summary(raw, AS_OF).collect()), key=str)


def test_sliding_sessions_place_each_tick_twelve_times(raw):
    counts = history.sliding_sessions(raw).groupBy("event_id").count().collect()
    assert {r["count"] for r in counts} == {12}
    at = history.sliding_sessions(raw).where(
        F.col("as_of") == F.timestamp_micros(F.lit(AS_OF))).count()
    assert at == prices.lookback_ticks(raw, AS_OF).count()


def test_segmented_lag_equals_plain_lag_across_segments(spark):
    # Ticks far apart in time, so consecutive ticks sit in different segments.
    rows = [(f"t{i:02d}", "XAU", 1000.0 + (i % 7) * 3.1,
             f"2026-01-{1 + i // 5:02d} {(i * 5) % 24:02d}:00") for i in range(40)]
    raw = raw_frame(spark, rows)
    got = {r.event_id: r.prev_price for r in prices.tick_change(raw).collect()}
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    want = {r[0]: (ordered[i - 1][2] if i else None) for i, r in enumerate(ordered)}
    assert got == want


def test_repeated_copies_keep_their_rows_and_predecessors(spark):
    rows = [("a", "XAU", 1000.0, "2026-01-05 06:00")] + \
        [("b", "XAU", 1010.0, "2026-01-05 06:05")] * 50 + [("c", "XAU", 1010.5, "2026-01-05 06:10")]
    changes = prices.tick_change(raw_frame(spark, rows)).collect()
    copies = [r for r in changes if r.event_id == "b"]
    assert len(changes) == 52 and len(copies) == 50
    assert sorted(r.prev_price for r in copies) == [1000.0] + [1010.0] * 49
    assert [r.prev_price for r in changes if r.event_id == "c"] == [1010.0]
    spikes = prices.volatility_spikes(raw_frame(spark, rows)).collect()
    assert [(r.price_usd, r.pct_change) for r in spikes] == [(1010.0, 1.0)]
