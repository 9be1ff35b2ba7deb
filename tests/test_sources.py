"""Landed responses and topic messages: decoding, acceptance, validation, round trips."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from aurum.plans.ingest import ingest_quotes_to_raw
from aurum.schemas import TICK_MESSAGES
from aurum.session import fresh_path
from aurum.sources import quotes, read_table
from aurum.sources import messages as msg
from tests.conftest import canon, ts

# Response bodies as a provider might send them; all made up for the test.
BODIES = [
    '{"success":true,"timestamp":1767614100,"rates":{"USDXAU":2020.0,"USDXAG":79.0,"EUR":0.9}}',
    '{"success":true,"timestamp":0,"rates":{"USDXAU":1.5,"USDXPT":null}}',
    '{"success":true,"rates":{"USDXPD":1600.0}}',
    '{"success":true,"timestamp":1767614100}',
    '{"success":false,"error":{"code":101,"info":"bad key"}}',
    '{"success":"true","rates":{"USDXAU":1.0}}',
    '<html><body>502 Bad Gateway</body></html>',
    '',
    None,
    '{"success":true,"rates":{"USDXAU":20',
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(b, ts("2026-01-05 11:55:00.123456"), f"scheduled__{i}") for i, b in enumerate(BODIES)]
    rows.append(rows[0])  # an exact repeat of a landed row
    return spark.createDataFrame(rows, "body string, fetched_at timestamp, run_id string")


def test_accept_and_reject_reasons(responses):
    got = [(r.run_id, r.accepted, r.has_rates, r.reason)
           for r in quotes.check_quote_responses(responses).collect()]
    assert sorted(set(got)) == sorted({
        ("scheduled__0", True, True, None), ("scheduled__1", True, True, None),
        ("scheduled__2", True, True, None), ("scheduled__3", True, False, None),
        ("scheduled__4", False, False, "not_successful"),
        ("scheduled__5", False, False, "not_successful"),
        ("scheduled__6", False, False, "unparseable"), ("scheduled__7", False, False, "unparseable"),
        ("scheduled__8", False, False, "unparseable"), ("scheduled__9", False, False, "unparseable")})
    assert len(got) == len(BODIES) + 1


def test_unpivot_configured_symbols(responses):
    ticks = quotes.unpivot_quote_rates(quotes.check_quote_responses(responses), "XAU, XAG,XPT,XPD,")
    got = sorted((r.airflow_run_id, r.metal, r.price_usd, canon(r.api_timestamp))
                 for r in ticks.collect())
    assert got == sorted([
        ("scheduled__0", "XAU", 2020.0, canon(ts("2026-01-05 11:55:00"))),
        ("scheduled__0", "XAG", 79.0, canon(ts("2026-01-05 11:55:00"))),
        ("scheduled__1", "XAU", 1.5, None), ("scheduled__1", "XPT", None, None),
        ("scheduled__2", "XPD", 1600.0, None)], key=str)


def test_unpivot_all_symbols_ignores_inverse_keys(responses):
    ticks = quotes.unpivot_quote_rates(quotes.check_quote_responses(responses), None)
    assert sorted(r.metal for r in ticks.collect()) == ["XAG", "XAU", "XAU", "XPD", "XPT"]


def test_fused_ingest_is_rerun_safe(spark, responses):
    path = fresh_path(spark, "test-ingest")
    first = ingest_quotes_to_raw(spark, responses, path).collect()
    again = ingest_quotes_to_raw(spark, responses, path).collect()
    assert len(first) == len(again) == 4  # the NULL price is rejected, not written
    assert len({r.event_id for r in again}) == 4
    rejects = spark.read.parquet(f"{path}_rejects")
    assert rejects.where(F.col("reason") == "missing_price").count() >= 1


# Message values as they might appear on the topic; all made up for the test.
VALUES = [
    '{"metal": "XAU", "price_usd": 2020.5, "api_timestamp": "2026-01-05T13:55:00", '
    '"ingestion_timestamp": "2026-01-05T11:55:00.123456", "airflow_run_id": "r1"}',
    '{"metal": "xau ", "price_usd": 0, "ingestion_timestamp": "2026-01-05T11:55:00"}',
    '{"price_usd": -1, "extra": {"k": [1, 2, 3]}}',
    '{"metal": "XAU", "price_usd": null}',
    '{"metal": "XAU"}',
    '{"metal": "XAU", "price_usd": "3.5"}',
    '{"metal": "XAU", "price_usd": NaN}',
    '{oops',
    '[1, 2]',
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [("commodity_prices", 0, i, ts("2026-01-05 11:55:01"), None, v)
            for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, TICK_MESSAGES)


def test_validation_reasons(topic):
    got = {r.offset: (r.valid, r.reason) for r in msg.validate_ticks(topic).collect()}
    assert got == {0: (True, None), 1: (True, None), 2: (True, None),
                   3: (False, "missing_price"), 4: (False, "missing_price"),
                   5: (False, "bad_price"), 6: (False, "bad_price"),
                   7: (False, "corrupt"), 8: (False, "corrupt")}


def test_conform_reads_naive_text_as_utc(topic):
    rows = {r.offset: r for r in msg.conform_ticks(msg.validate_ticks(topic)).collect()}
    assert canon(rows[0].ingestion_timestamp) == canon(ts("2026-01-05 11:55:00.123456"))
    assert canon(rows[0].api_timestamp) == canon(ts("2026-01-05 13:55:00"))
    assert rows[1].metal == "xau " and rows[1].price_usd == 0.0
    assert rows[2].metal is None and rows[2].ingestion_timestamp is None
    assert rows[2].ingestion_date is None


def test_read_keeps_undecodable_text(topic):
    rows = {r.offset: r for r in msg.read_tick_messages(topic).collect()}
    assert rows[7].corrupt == "{oops" and rows[7].metal is None
    assert rows[0].corrupt is None and rows[0].ingestion_timestamp == "2026-01-05T11:55:00.123456"
    assert math.isnan(rows[6].price_usd) and rows[5].price_usd is None


def test_stamped_ids_follow_the_natural_key(topic):
    stamped = msg.stamp_ticks(msg.conform_ticks(msg.validate_ticks(topic.union(topic))))
    ids = {}
    for r in stamped.collect():
        ids.setdefault((r.metal, canon(r.ingestion_timestamp), r.airflow_run_id), set()).add(r.event_id)
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == len(ids)


def test_publish_round_trip_keeps_nulls_and_micros(spark, sf001):
    raw = read_table(spark, sf001, "raw_prices")
    decoded = msg.decode_tick_values(msg.encode_tick_messages(raw))
    cols = ["metal", "price_usd", "api_timestamp", "ingestion_timestamp", "airflow_run_id"]
    assert raw.select(*cols).exceptAll(decoded.select(*cols)).count() == 0
    one = json.loads(msg.encode_tick_messages(raw.where(F.col("api_timestamp").isNull())
                                              .limit(1)).first().value)
    assert set(one) == set(cols) and one["api_timestamp"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validation_matches_python_json(spark, request, folder):
    path = request.getfixturevalue(folder)
    topic = read_table(spark, path, "tick_messages")
    got = {(r.partition, r.offset): r.reason for r in msg.validate_ticks(topic).collect()}
    for r in topic.select("partition", "offset", "value").collect():
        try:
            obj = json.loads(r.value)
        except (TypeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            want = "corrupt"
        elif obj.get("price_usd") is None:
            want = "missing_price"
        elif isinstance(obj["price_usd"], bool) or not isinstance(obj["price_usd"], (int, float)) \
                or not math.isfinite(obj["price_usd"]):
            want = "bad_price"
        else:
            want = None
        assert got[(r.partition, r.offset)] == want, r.value[:200]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_response_decoding_matches_python_json(spark, request, folder):
    path = request.getfixturevalue(folder)
    responses = read_table(spark, path, "quote_responses")
    got = quotes.read_quote_responses(responses).select(
        "body", "parsed", "success", "epoch_seconds", "rates").collect()
    for r in got:
        try:
            obj = json.loads(r.body)
        except (TypeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            assert (r.parsed, r.success, r.epoch_seconds, r.rates) == (False, None, None, None)
            continue
        assert r.parsed is True
        success = obj.get("success")
        assert r.success == (success if isinstance(success, bool) else None)
        stamp = obj.get("timestamp")
        want_ts = stamp if isinstance(stamp, int) and not isinstance(stamp, bool) else None
        assert r.epoch_seconds == want_ts
        rates = obj.get("rates")
        if isinstance(rates, dict) and all(v is None or isinstance(v, (int, float))
                                           for v in rates.values()):
            assert r.rates == {k: (None if v is None else float(v)) for k, v in rates.items()}
        elif rates is None:
            assert r.rates is None
