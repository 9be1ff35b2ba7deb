"""Log repair, late ticks, quoted prices and crowded hours on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aurum.operators import history, prices
from aurum.operators.quoted_prices import quoted_price_check
from aurum.plans.repair import read_log, repair_analysis_log, write_log
from aurum.schemas import COMPLETIONS, ENRICHED_ANALYSIS, QUESTIONS, RAW_PRICES
from aurum.session import fresh_path
from tests.conftest import raw_frame, same_rows, ts

AT, START, END = ts("2026-04-01 12:00:05"), ts("2026-04-01 06:01"), ts("2026-04-01 11:58")


@pytest.fixture(scope="module")
def log_tables(spark):
    questions = spark.createDataFrame([(1, "trend?"), (2, "ratio?")], QUESTIONS)
    completions = spark.createDataFrame([
        ("shifted", AT, "Sure.\n1. UP\n2. flat", None), ("kept", AT, "no numbers at all", None),
        ("old", AT, "1. a\n2. b", None), ("failed", AT, None, "timeout")], COMPLETIONS)
    rows = [("shifted", AT, "trend?", "Sure.", START, END), ("shifted", AT, "ratio?", "flat", START, AT),
            ("kept", AT, "trend?", "no numbers at all", START, END), ("old", AT, "retired?", "a", START, END),
            ("failed", AT, "trend?", "x", START, END)]
    return spark.createDataFrame(rows, ENRICHED_ANALYSIS), completions, questions


def test_answers_move_under_their_questions(spark, log_tables):
    rows, completions, questions = log_tables
    log = fresh_path(spark, "test-log")
    write_log(spark, rows, log)
    found = repair_analysis_log(spark, log, completions, questions).collect()
    expected = [(*r, False) for r in map(tuple, rows.collect()) if r[0] != "shifted"]
    expected += [("shifted", AT, "trend?", "UP", START, AT, True), ("shifted", AT, "ratio?", "flat", START, AT, False)]
    assert same_rows(found, expected)
    again = repair_analysis_log(spark, log, completions, questions).collect()
    assert same_rows([tuple(r)[:6] for r in again], [tuple(r)[:6] for r in found]) and not any(r.changed for r in again)


def test_a_failed_repair_changes_nothing(spark, log_tables):
    rows, _, _ = log_tables
    log = fresh_path(spark, "test-log-failure")
    write_log(spark, rows, log)
    broken = rows.withColumn("answer", F.when(F.col("run_id") != "old", F.col("answer")).otherwise(
        F.raise_error(F.lit("stopped midway"))))
    with pytest.raises(Exception, match="stopped midway"):
        write_log(spark, broken, log)
    assert read_log(spark, log).count() == rows.count()
    write_log(spark, rows.limit(2), log)
    assert read_log(spark, log).count() == 2


def test_late_ticks_count_from_the_moment_of_the_run(spark):
    tick = lambda name, price, at, stored: (name, "XAU", price, None, ts(at), ts(stored), "run")
    raw = spark.createDataFrame([
        tick("a", 100.0, "2026-04-01 06:00", "2026-04-01 06:01"), tick("b", 110.0, "2026-04-01 11:00", "2026-04-01 11:59:59"),
        tick("c", 120.0, "2026-04-01 11:30", "2026-04-01 12:00"), tick("d", 1.0, "2026-04-01 12:00", "2026-04-03 12:00")], RAW_PRICES)
    runs = spark.createDataFrame([(name, at, "q", "a", None, None) for name, at in (
        ("noon", AT), ("noon", ts("2026-04-01 13:00")), ("before", ts("2026-04-01 11:59")), ("after", ts("2026-04-01 12:30")))],
        ENRICHED_ANALYSIS)
    found = {r.run_id: tuple(r)[2:] for r in history.late_data_impact(runs, raw).collect()}
    assert found == {"before": ("XAU", 1, 0.0, 10.0, True), "noon": ("XAU", 1, 10.0, 20.0, True), "after": ("XAU", 1, 9.091, -99.091, True)}


def test_quotes_find_the_nearest_price_of_their_own_time(spark):
    raw = raw_frame(spark, [("a", "XAU", 4650.124, "2026-04-01 06:01"), ("b", None, 90.0, "2026-04-01 09:00"),
                            ("c", "XAG", 70.0, "2026-04-01 11:58"), ("early", "XAG", 80.0, "2026-04-01 06:00:59.999999"),
                            ("late", "XAG", 80.0, "2026-04-01 11:58:00.000001"), ("nan", "XAG", float("nan"), "2026-04-01 09:00")])
    text = "From $4,650.12 to $80. Then $80.00, $1,2,3 and 70 $ or $ 70."
    rows = [("r", AT, "q", text, START, END), ("r", AT, "q", text, START, END), ("none", AT, "q", "$5", AT, AT), ("r", AT, "x", "N/A", START, END)]
    found = quoted_price_check(spark.createDataFrame(rows, ENRICHED_ANALYSIS), raw).collect()
    assert same_rows(found, [("r", "q", 4650.12, 4650.124, True), ("r", "q", 80.0, 70.0, False), ("r", "q", 123.0, 90.0, False),
                             ("none", "q", 5.0, None, False)])


def test_one_hour_of_one_metal_is_spread_over_tasks(spark):
    start = ts("2026-04-01 10:00")
    rows = [("id%05d" % (n * 7919 % 5000), "XAU", 100.0 + n % 37, None, start + dt.timedelta(microseconds=n // 2 * 1_400_000), start, "r")
            for n in range(5000)] + [("x", "XAU", 1.0, None, start + dt.timedelta(days=3), start, "r")]
    ticks = spark.createDataFrame(rows, RAW_PRICES).select("event_id", "metal", "ingestion_timestamp", "price_usd")
    segments = prices._segments(ticks, prices.HOUR_US, 100).groupBy("_seg").count().collect()
    assert len(segments) > 40 and max(s["count"] for s in segments) <= 110
    found = prices.previous_price(ticks, segment_ticks=100).collect()
    order = sorted(rows, key=lambda r: (r[4], r[0]))
    before = {row[0]: earlier[2] for earlier, row in zip(order, order[1:])}
    assert {r.event_id: r.prev_price for r in found} == {row[0]: before.get(row[0]) for row in rows}
