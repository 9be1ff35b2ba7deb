"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from aurum.functions.time import latest_close
from aurum.operators import history, prices, signals
from aurum.sources import read_table
from tests.conftest import same_rows


@pytest.mark.parametrize("partitions", [1, 7, 31])
def test_partitioning_does_not_change_results(spark, odd, partitions):
    raw = read_table(spark, odd, "raw_prices")
    shuffled = raw.repartition(partitions)
    as_of = latest_close(raw)
    for build in (lambda r: prices.market_snapshot(r, as_of), prices.volatility_spikes,
                  prices.latest_tick, history.snapshot_history, signals.momentum_label_history,
                  lambda r: prices.tick_change(r, segment_us=15 * 60 * 1_000_000)):
        assert same_rows(build(raw).collect(), build(shuffled).collect())


def test_segment_width_does_not_change_tick_changes(spark, odd):
    raw = read_table(spark, odd, "raw_prices")
    minute, day = 60 * 1_000_000, 24 * 3600 * 1_000_000
    assert same_rows(prices.tick_change(raw, segment_us=minute).collect(),
                     prices.tick_change(raw, segment_us=day).collect())
