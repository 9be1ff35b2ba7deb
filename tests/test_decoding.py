"""Strict decoding: odd values made up for the test keep the good ones beside them."""

import datetime as dt

from aurum.sources.exports import read_report_exports
from aurum.sources.messages import _wall_time, read_tick_messages, validate_ticks
from aurum.sources.quotes import check_quote_responses, read_quote_responses, unpivot_quote_rates


def test_one_textual_rate_keeps_the_others(spark):
    body = '{"success": true, "timestamp": 5, "rates": {"USDXAU": 2000.5, "USDXAG": "n/a"}}'
    rows = spark.createDataFrame([(body, None, "r")], "body string, fetched_at timestamp, run_id string")
    ticks = {r["metal"]: r["price_usd"] for r in unpivot_quote_rates(check_quote_responses(rows)).collect()}
    assert ticks == {"XAU": 2000.5, "XAG": None}


def test_only_whole_json_objects_decode(spark):
    values = {'{"price_usd": 1.5}': True, "{'price_usd': 1.5}": False, '{"price_usd": 1.5} x': False,
              '{"price_usd": 1.5},{"price_usd": 2}': False, "[]": False, "": False,
              '{"price_usd": "NaN"}': False}
    rows = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, timestamp timestamp, value string")
    assert {r["value"]: r["valid"] for r in validate_ticks(rows).collect()} == values
    assert read_tick_messages(rows).where("offset = 6").first()["price_usd"] is None


def test_times_keep_what_is_written(spark):
    texts = {"2026-03-18T11:55:00.25+02:00": dt.datetime(2026, 3, 18, 11, 55, 0, 250000),
             "2026-03-18 11:55": dt.datetime(2026, 3, 18, 11, 55), "11:55": None, "soon": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", _wall_time("t").cast("string").alias("at"))
    found = {r["t"]: r["at"] and dt.datetime.fromisoformat(r["at"]) for r in rows.collect()}
    assert found == texts


def test_exports_are_arrays_of_objects_only(spark):
    files = {"[]": [], "[null]": [False], '[{"answer": "a"}] x': [False], '[{"answer": "a"}]': [True]}
    for content, expected in files.items():
        rows = spark.createDataFrame([("exports/latest/1/a.json", content)], "path string, content string")
        assert [r["ok"] for r in read_report_exports(rows).collect()] == expected, content


def test_rates_are_numbers_only(spark):
    """Texts that read like numbers aren't rates; the body is made up."""
    body = '{"success": true, "rates": {"a": " 7d", "b": "12.5", "c": null, "d": 5, "e": {"x": 1}, "f": true, "g": -1.25e2}}'
    rows = spark.createDataFrame([(body, None, "r")], "body string, fetched_at timestamp, run_id string")
    assert read_quote_responses(rows).first()["rates"] == {
        "a": None, "b": None, "c": None, "d": 5.0, "e": None, "f": None, "g": -125.0}


def test_a_nested_field_does_not_hide_the_price(spark):
    values = ['{"price_usd": 5, "source": {"price_usd": "5.0"}}', '{"price_usd": "5"}', '{"price_usd": "Infinity"}']
    rows = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, timestamp timestamp, value string")
    assert [r["price_usd"] for r in read_tick_messages(rows).orderBy("offset").collect()] == [5.0, None, None]
    assert [r["reason"] for r in validate_ticks(rows).orderBy("offset").collect()] == [None, "bad_price", "bad_price"]
