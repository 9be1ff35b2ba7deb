"""Cross-checks of stored answers against computed labels."""

from __future__ import annotations

from aurum.operators import checks, tracing
from aurum.schemas import ENRICHED_ANALYSIS, QUOTE_RESPONSES, RAW_PRICES, TICK_MESSAGES
from tests.conftest import raw_frame, ts

TICKS = [
    ("a1", "XAU", 2000.0, "2026-01-05 06:00"), ("a2", "XAU", 2002.0, "2026-01-05 08:00"),
    ("a3", "XAU", 2040.0, "2026-01-05 11:50"), ("s1", "XAG", 80.0, "2026-01-05 06:00"),
    ("s2", "XAG", 80.0, "2026-01-05 11:50"),
]
# Answers written for the test, in the style of stored model output.
ANSWERS = [
    ("r1", "for gold (XAU), is momentum accelerating or cooling?", "Momentum is accelerating."),
    ("r2", "for gold (XAU), is momentum accelerating or cooling?", "Gold is cooling off."),
    ("r3", "for gold (XAU), is momentum accelerating or cooling?", "Steady, then accelerating."),
    ("r4", "for gold (XAU), is momentum accelerating or cooling?", "N/A"),
    ("q1", "How did the XAU/XAG ratio move?", "Silver is weaker relative to gold."),
]


def test_momentum_and_ratio_verdicts(spark):
    raw = raw_frame(spark, TICKS)
    analysis = spark.createDataFrame(
        [(rid, ts("2026-01-05 12:01:30"), q, a, ts("2026-01-05 06:00"), ts("2026-01-05 11:50"))
         for rid, q, a in ANSWERS],
        "run_id string, run_at timestamp, question string, answer string, "
        "data_window_start timestamp, data_window_end timestamp")
    got = {r.run_id: (r.computed, r.verdict) for r in
           checks.momentum_answer_check(analysis, raw).collect()}
    assert got == {"r1": ("ACCELERATING", "agrees"), "r2": ("ACCELERATING", "contradicts"),
                   "r3": ("ACCELERATING", "ambiguous"), "r4": ("ACCELERATING", "no_label")}
    ratio = {r.run_id: (r.computed, r.verdict) for r in
             checks.ratio_answer_check(analysis, raw).collect()}
    assert ratio == {"q1": ("WEAKER", "agrees")}


def test_trend_verdicts_per_metal(spark):
    raw = raw_frame(spark, TICKS)
    # A trend answer written for the test.
    answer = "XAU UP, XAG: DOWN; overall XAU: UP ($2000 to $2040). XPT SIDEWAYS"
    analysis = spark.createDataFrame(
        [("t1", ts("2026-01-05 12:00:40"), "Label each metal UP, DOWN or SIDEWAYS.", answer,
          ts("2026-01-05 06:00"), ts("2026-01-05 11:50"))],
        "run_id string, run_at timestamp, question string, answer string, "
        "data_window_start timestamp, data_window_end timestamp")
    got = {r.metal: (r.computed, r.named, r.verdict)
           for r in checks.trend_answer_check(analysis, raw).collect()}
    assert got["XAU"] == ("UP", ["UP"], "agrees")
    assert got["XAG"] == ("SIDEWAYS", ["DOWN"], "contradicts")
    assert got["XPT"][2] == "not_computed" and got["XPD"][2] == "not_computed"


def test_mood_and_decoupled_metals(spark):
    """Gold rises against three falling metals; the answers are made up."""
    ticks = [(f"{metal}{n}", metal, price, f"2026-01-05 {6 + 5 * n:02d}:00") for metal, last in
             (("XAU", 101.0), ("XAG", 98.0), ("XPT", 98.0), ("XPD", 98.0)) for n, price in enumerate((100.0, last))]
    said = {"Gold decoupled from the rest: risk-off.": ("agrees", ["XAU"], True),
            "Golden days. Silver held 1.5 and moved against gold!\nRisk on": ("contradicts", ["XAG"], False),
            "Gold rose. The rest decoupled. RISK-OFF or neutral?": ("ambiguous", [], False), " N/A ": ("no_label", [], None)}
    rows = [(str(n), ts("2026-01-05 12:01"), "Any metals decoupled, is the mood Risk-on?", answer, None, None) for n, answer in enumerate(said)]
    rows += [rows[0], ("late", ts("2026-03-05 12:01"), "risk-on?", "neutral", None, None), ("other", ts("2026-01-05 12:01"), "trend?", "UP", None, None)]
    found = checks.sentiment_answer_check(spark.createDataFrame(rows, ENRICHED_ANALYSIS), raw_frame(spark, ticks)).collect()
    assert {r.run_id: (r.sentiment_verdict, r.answer_metals, r.metals_match) for r in found} == {
        **{str(n): value for n, value in enumerate(said.values())}, "late": ("not_computed", [], None)}
    assert len(found) == 5 and {r.sentiment for r in found} == {"RISK_OFF", None}


def test_spikes_that_answers_miss_or_misjudge(spark):
    """Gold and silver spike in the same five minutes; the answers are made up."""
    ticks = [(f"{metal}{n}", metal, price, f"2026-01-05 08:0{n}") for metal in ("XAU", "XAG") for n, price in enumerate((100.0, 101.0))]
    said = {"Isolated: gold moved 0.4%.": (["XAG"], "contradicts"), "Not coordinated. XAU, silver": ([], "no_label"),
            "Isolated, not coordinated\nSilvery": (["XAG", "XAU"], "contradicts"), "isolated or Coordinated?": (["XAG", "XAU"], "ambiguous")}
    rows = [(str(n), ts("2026-01-05 12:01"), "Any move above 0.3%?", answer, None, None) for n, answer in enumerate(said)]
    rows += [rows[0], ("late", ts("2026-03-05 12:01"), "0.3%?", "isolated", None, None), ("other", ts("2026-01-05 12:01"), "3%?", "", None, None)]
    found = checks.spike_answer_check(spark.createDataFrame(rows, ENRICHED_ANALYSIS), raw_frame(spark, ticks)).collect()
    assert {r.run_id: (r.missed_metals, r.scope_verdict) for r in found} == {
        **{str(n): value for n, value in enumerate(said.values())}, "late": ([], "not_computed")}
    assert len(found) == 5 and {r.scope for r in found} == {"PARTIAL", None}


def test_lost_polls_name_the_step_they_did_not_reach(spark):
    at = ts("2026-01-05 12:00")
    body = '{"success": true, "rates": {"USDXAU": 5, "USDXAG": 6, "USDXPT": 7, "USDXPD": null}}'
    responses = spark.createDataFrame([(body, at, "run")], QUOTE_RESPONSES)
    message = lambda offset, metal: ("t", 0, offset, at, None, '{"metal": %s, "price_usd": 5, "airflow_run_id": "run"}' % metal)
    topic = spark.createDataFrame([message(0, '"XAU"'), message(1, '"XAU"'), message(2, '"XAG"'), message(3, "null")], TICK_MESSAGES)
    stored = [("e", "XAU", 5.0, None, at, at, "run"), ("e", "XAU", 5.0, None, at, at, "run"), ("f", None, 5.0, None, at, at, None)]
    found = tracing.trace_polls(responses, topic, spark.createDataFrame(stored, RAW_PRICES)).collect()
    assert {(r.airflow_run_id, r.metal): (r.quoted, r.sent, r.stored, r.first_stored_at is None, r.lost_at) for r in found} == {
        ("run", "XAU"): (1, 2, 1, False, None), ("run", "XAG"): (1, 1, 0, True, "STORE"), ("run", "XPT"): (1, 0, 0, True, "TOPIC"),
        ("run", None): (0, 1, 0, True, "STORE"), (None, None): (0, 0, 1, False, None)}
