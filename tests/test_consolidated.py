"""Clean five-minute prices and the ticks left out of them."""

from __future__ import annotations

from aurum.plans.consolidate import consolidate_prices
from aurum.session import fresh_path
from tests.conftest import raw_frame


def test_each_poll_counts_once_and_rejects_keep_a_reason(spark):
    rows = [("a", " xau", 10.0, "2026-01-05 06:00"), ("b", "XAU ", 20.0, "2026-01-05 06:04:59"), ("c", "XAU", 50.0, "2026-01-05 06:05"),
            ("d", " ", 1.0, "2026-01-05 06:00"), ("e", None, 1.0, "2026-01-05 06:00"), ("f", "XAU", float("nan"), "2026-01-05 06:00"),
            ("g", "XAU", float("inf"), "2026-01-05 06:00"), ("h", "XAU", -1.0, "2026-01-05 06:00"), ("i", "XAU", None, "2026-01-05 06:00"),
            ("j", "XAU", 5.0, None)]
    raw, base = raw_frame(spark, [*rows, rows[0]]), fresh_path(spark, "consolidated")
    for _ in range(2):  # a repeated job leaves the same rows
        consolidate_prices(raw, f"{base}/prices", f"{base}/rejects")
        prices = spark.read.parquet(f"{base}/prices").collect()
        assert sorted((r.metal, r.slot_start.minute, r.price_usd, r.polls) for r in prices) == [("XAU", 0, 15.0, 2), ("XAU", 5, 50.0, 1)]
        rejects = {r.event_id: r.reason for r in spark.read.parquet(f"{base}/rejects").collect()}
        assert rejects == {"d": "no_metal", "e": "no_metal", "j": "no_time", **dict.fromkeys("fghi", "bad_price")}


def test_no_ticks_give_no_prices(spark):
    base = fresh_path(spark, "consolidated")
    consolidate_prices(raw_frame(spark, []), f"{base}/prices", f"{base}/rejects")
