"""Cross-checks of stored model answers against labels computed from the prices.

A run stamped at ``run_at`` analysed the session ending at the half-hour at
or before it.  For the momentum and the gold/silver ratio questions, the
label the answer names is read from its text and compared with the label
the price tables give for that session:

* ``agrees``: the computed label is the only one the answer names;
* ``contradicts``: the answer names only other labels;
* ``ambiguous``: the answer names several labels;
* ``no_label``: the answer names none (including 'N/A');
* ``not_computed``: the prices give no label for that session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.text import strip
from aurum.functions.time import SCHEDULE_US, floor_to
from aurum.operators.prices import VOLATILITY_SPIKES_SQL
from aurum.operators.reports import MOMENTUM_MARKER, RATIO_PATTERN
from aurum.operators.signals import (
    DEFAULT_METALS, MOMENTUM_LABEL_HISTORY_SQL, RATIO_TRAJECTORY_HISTORY_SQL,
    TREND_SUMMARY_HISTORY_SQL, momentum_label_history, ratio_trajectory_history,
    sentiment_history, session_spikes, trend_summary_history,
)

# Answer words that name each momentum label, and each silver-strength label.
MOMENTUM_WORDS = (("ACCELERATING", "accelerat"), ("COOLING", "cool"), ("STEADY", "steady"))
RATIO_WORDS = (("STRONGER", "stronger"), ("WEAKER", "weaker"), ("FLAT", "unchanged"))


def named_labels(answer: Column, words: tuple[tuple[str, str], ...]) -> Column:
    """Labels whose word appears in the answer (case-insensitive), in label order."""
    text = F.lower(F.coalesce(answer, F.lit("")))
    found = F.array(*[F.when(text.contains(word), F.lit(label)) for label, word in words])
    return F.filter(found, lambda x: x.isNotNull())


def verdict(computed: Column, named: Column) -> Column:
    return (F.when(computed.isNull(), F.lit("not_computed"))
            .when(F.size(named) == 0, F.lit("no_label"))
            .when(F.size(named) > 1, F.lit("ambiguous"))
            .when(F.array_contains(named, computed), F.lit("agrees"))
            .otherwise(F.lit("contradicts")))


def _check(answers: DataFrame, computed: DataFrame, words) -> DataFrame:
    runs = answers.withColumn("as_of", F.timestamp_micros(floor_to(F.col("run_at"), SCHEDULE_US)))
    joined = runs.join(computed, "as_of", "left")
    named = named_labels(F.col("answer"), words)
    return joined.select("run_id", "run_at", "as_of", "computed", named.alias("named"),
                         verdict(F.col("computed"), named).alias("verdict"))


def momentum_answer_check(analysis: DataFrame, raw: DataFrame, metal: str = "XAU") -> DataFrame:
    """Each stored momentum answer against the computed momentum of gold in its session."""
    answers = analysis.where(F.col("question").contains(MOMENTUM_MARKER)).select(
        "run_id", "run_at", "answer")
    labels = (momentum_label_history(raw).where(F.col("metal") == metal)
              .select("as_of", F.col("momentum").alias("computed")))
    return _check(answers, labels, MOMENTUM_WORDS)


def ratio_answer_check(analysis: DataFrame, raw: DataFrame) -> DataFrame:
    """Each stored ratio answer against silver's strength at the end of its session."""
    answers = analysis.where(F.col("question").like(RATIO_PATTERN)).select(
        "run_id", "run_at", "answer")
    path = ratio_trajectory_history(raw)
    last = Window.partitionBy("as_of").orderBy(F.col("bucket_start").desc())
    labels = (path.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
              .select("as_of", F.col("b_strength").alias("computed")))
    return _check(answers, labels, RATIO_WORDS)


# The trend question is the one asking for UP, DOWN or SIDEWAYS labels.
TREND_PATTERN = "%UP%DOWN%SIDEWAYS%"
TREND_LABELS = ("UP", "DOWN", "SIDEWAYS")


def metal_label_pattern(metal: str) -> str:
    """Regex for a label given right after a metal's symbol (``XAU UP``, ``XAU: DOWN``)."""
    return rf"\b{metal}[: ]+({'|'.join(TREND_LABELS)})\b"


def trend_answer_check(analysis: DataFrame, raw: DataFrame,
                       metals: tuple[str, ...] = DEFAULT_METALS) -> DataFrame:
    """Per stored trend answer and listed metal: the labels it gives that metal,
    the trend the prices give for the session, and the verdict.

    One row per (run, listed metal); the fan-out is bounded by the metal list.
    """
    answers = analysis.where(F.col("question").like(TREND_PATTERN)).select(
        "run_id", "run_at", "answer",
        F.timestamp_micros(floor_to(F.col("run_at"), SCHEDULE_US)).alias("as_of"))
    per_metal = answers.select("*", F.explode(F.array(*[F.lit(m) for m in metals])).alias("metal"))
    named = F.coalesce(F.col("answer"), F.lit(""))
    labels = F.lit(None).cast("array<string>")
    for m in metals:
        labels = F.when(F.col("metal") == m, F.regexp_extract_all(
            named, F.lit(metal_label_pattern(m)), 1)).otherwise(labels)
    trends = (trend_summary_history(raw.where(F.col("metal").isin(list(metals))))
              .select("as_of", "metal", F.col("trend").alias("computed")))
    joined = per_metal.withColumn("named", F.array_sort(F.array_distinct(labels))) \
        .join(trends, ["as_of", "metal"], "left")
    return joined.select("run_id", "run_at", "as_of", "metal", "computed", "named",
                         verdict(F.col("computed"), F.col("named")).alias("verdict"))


# Whole words that name a mood, and each metal.
MOODS = (("RISK_ON", "risk[- ]on"), ("RISK_OFF", "risk[- ]off"), ("NEUTRAL", "neutral"))
METAL_WORDS = (("XAG", "xag|silver"), ("XAU", "xau|gold"), ("XPD", "xpd|palladium"), ("XPT", "xpt|platinum"))
# A sentence ends at a line end, or after . ! ? before white space.
SENTENCE_END = r"\n|(?<=[.!?])(?=\s)"


def sentiment_answer_check(analysis: DataFrame, raw: DataFrame) -> DataFrame:
    """Each stored answer to the decoupling question against the computed mood and decoupled metals.

    An answer calls a metal decoupled if its symbol or name stands before
    "decoupled" or "moved against" in one sentence.  ``metals_match`` is null
    for unanswered questions and sessions without computed metals.
    """
    answers = analysis.distinct().where(F.lower("question").contains("risk-on")).select(
        "run_id", "question", "answer", F.timestamp_micros(floor_to(F.col("run_at"), SCHEDULE_US)).alias("as_of"))
    moods = F.array_compact(F.array(*[F.when(F.col("answer").rlike(rf"(?i)\b(?:{words})\b"), F.lit(label))
                                      for label, words in MOODS]))
    sentences = F.split("answer", SENTENCE_END)
    metals = F.array_compact(F.array(*[
        F.when(F.exists(sentences, _says_decoupled(words)), F.lit(metal)) for metal, words in METAL_WORDS]))
    joined = answers.join(sentiment_history(raw).select("as_of", "sentiment", "decoupled_metals"), "as_of", "left")
    return joined.select(
        "run_id", "question", "as_of", "sentiment", verdict(F.col("sentiment"), moods).alias("sentiment_verdict"),
        "decoupled_metals", metals.alias("answer_metals"),
        F.when(strip(F.col("answer")) != "N/A", metals == F.col("decoupled_metals")).alias("metals_match"))


def _says_decoupled(words: str):
    pattern = rf"(?is)\b(?:{words})\b.*\b(?:decoupled|moved against)\b"
    return lambda sentence: sentence.rlike(pattern)


SCOPES = (("ISOLATED", "isolated"), ("COORDINATED", "coordinated"))


def spike_answer_check(analysis: DataFrame, raw: DataFrame) -> DataFrame:
    """Each stored answer to the volatility question against the spikes of its session.

    ``missed_metals`` spiked but stand in the answer neither by symbol nor by
    name.  A scope that follows "not" in its sentence isn't taken as claimed.
    """
    answers = analysis.distinct().where(F.col("question").contains("0.3%")).select(
        "run_id", "question", "answer", F.timestamp_micros(floor_to(F.col("run_at"), SCHEDULE_US)).alias("as_of"))
    claims = F.transform(F.split("answer", SENTENCE_END), lambda x: F.split(x, r"(?i)\bnot\b", 2)[0])
    scopes = F.array_compact(F.array(*[F.when(F.exists(claims, _names(word)), F.lit(label)) for label, word in SCOPES]))
    named = F.array_compact(F.array(*[F.when(_names(words)(F.col("answer")), F.lit(metal)) for metal, words in METAL_WORDS]))
    joined = answers.join(session_spikes(raw), "as_of", "left").withColumn(
        "spiking_metals", F.coalesce("spiking_metals", F.array().cast("array<string>")))
    return joined.select("run_id", "question", "as_of", "spiking_metals",
                         F.array_except("spiking_metals", F.coalesce(named, F.array())).alias("missed_metals"),
                         "scope", verdict(F.col("scope"), scopes).alias("scope_verdict"))


def _names(words: str):
    return lambda text: text.rlike(rf"(?i)\b(?:{words})\b")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests, built on the history queries' SQL.

def _verdict_sql(words: tuple[tuple[str, str], ...]) -> str:
    named = ", ".join(f"CASE WHEN contains(lower(coalesce(a.answer, '')), '{w}') THEN '{label}' END"
                      for label, w in words)
    return f"""
  SELECT a.run_id, a.run_at, a.as_of, c.computed,
         list_filter([{named}], lambda x: x IS NOT NULL) AS named
  FROM a LEFT JOIN c ON a.as_of = c.as_of"""


def _final_sql() -> str:
    return """
SELECT run_id, run_at, as_of, computed, named,
       CASE WHEN computed IS NULL THEN 'not_computed' WHEN len(named) = 0 THEN 'no_label'
            WHEN len(named) > 1 THEN 'ambiguous' WHEN list_contains(named, computed) THEN 'agrees'
            ELSE 'contradicts' END AS verdict
FROM v"""


def _answers_sql(condition: str) -> str:
    return f"""a AS (
  SELECT run_id, run_at, answer, to_timestamp(floor(epoch(run_at) / 1800) * 1800) AS as_of
  FROM enriched_analysis WHERE {condition})"""


def _momentum_sql() -> str:
    return f"""
WITH m AS ({MOMENTUM_LABEL_HISTORY_SQL}),
c AS (SELECT as_of, momentum AS computed FROM m WHERE metal = 'XAU'),
{_answers_sql("question LIKE '%momentum accelerating or cooling%'")},
v AS ({_verdict_sql(MOMENTUM_WORDS)})
{_final_sql()}
"""


def _ratio_sql() -> str:
    return f"""
WITH r AS ({RATIO_TRAJECTORY_HISTORY_SQL}),
c AS (SELECT as_of, arg_max(b_strength, bucket_start) AS computed FROM r GROUP BY as_of),
{_answers_sql("question LIKE '%XAU/XAG%ratio%'")},
v AS ({_verdict_sql(RATIO_WORDS)})
{_final_sql()}
"""


def _trend_sql() -> str:
    cases = " ".join(
        f"WHEN '{m}' THEN regexp_extract_all(coalesce(a.answer, ''), '{metal_label_pattern(m)}', 1)"
        for m in DEFAULT_METALS)
    listed = ", ".join(f"'{m}'" for m in DEFAULT_METALS)
    return f"""
WITH t AS ({TREND_SUMMARY_HISTORY_SQL}),
a AS (
  SELECT run_id, run_at, answer, to_timestamp(floor(epoch(run_at) / 1800) * 1800) AS as_of
  FROM enriched_analysis WHERE question LIKE '{TREND_PATTERN}'),
m AS (SELECT unnest([{listed}]) AS metal),
v AS (
  SELECT a.run_id, a.run_at, a.as_of, m.metal, t.trend AS computed,
         list_sort(list_distinct(CASE m.metal {cases} END)) AS named
  FROM a CROSS JOIN m LEFT JOIN t ON t.as_of = a.as_of AND t.metal = m.metal)
SELECT run_id, run_at, as_of, metal, computed, named,
       CASE WHEN computed IS NULL THEN 'not_computed' WHEN len(named) = 0 THEN 'no_label'
            WHEN len(named) > 1 THEN 'ambiguous' WHEN list_contains(named, computed) THEN 'agrees'
            ELSE 'contradicts' END AS verdict
FROM v
"""


MOMENTUM_ANSWER_CHECK_SQL = _momentum_sql()
RATIO_ANSWER_CHECK_SQL = _ratio_sql()
TREND_ANSWER_CHECK_SQL = _trend_sql()

SPIKE_ANSWER_CHECK_SQL = rf"""
WITH v AS ({VOLATILITY_SPIKES_SQL}),
a AS (
  SELECT DISTINCT *, to_timestamp(floor(epoch(run_at) / 1800) * 1800) AS as_of,
         list_transform(regexp_split_to_array(regexp_replace(answer, '([.!?])\s', '\1' || chr(10), 'g'), '\n'),
                        lambda x: regexp_split_to_array(x, '(?i)\bnot\b')[1]) AS claims
  FROM enriched_analysis WHERE contains(question, '0.3%')),
m(metal, words) AS (VALUES ('XAG', 'xag|silver'), ('XAU', 'xau|gold'), ('XPD', 'xpd|palladium'), ('XPT', 'xpt|platinum')),
e AS (SELECT DISTINCT as_of FROM a),
t AS (
  SELECT DISTINCT as_of FROM e JOIN raw_prices r
  ON r.ingestion_timestamp >= as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < as_of JOIN m USING (metal)),
b AS (
  SELECT as_of, floor(epoch(v.ingestion_timestamp) / 300) AS bucket, list(DISTINCT metal) AS metals
  FROM e JOIN v ON v.ingestion_timestamp >= as_of - INTERVAL 6 HOUR AND v.ingestion_timestamp < as_of JOIN m USING (metal)
  GROUP BY ALL),
s AS (SELECT as_of, list_sort(list_distinct(flatten(list(metals)))) AS metals, max(len(metals)) AS n FROM b GROUP BY ALL),
c AS (
  SELECT a.*, coalesce(s.metals, []) AS spiking,
         CASE WHEN t.as_of IS NULL THEN NULL WHEN n IS NULL THEN 'NONE' WHEN n = 1 THEN 'ISOLATED'
              WHEN n = 4 THEN 'COORDINATED' ELSE 'PARTIAL' END AS scope,
         len(list_filter(claims, lambda x: regexp_matches(x, '(?i)\bisolated\b'))) > 0 AS isolated,
         len(list_filter(claims, lambda x: regexp_matches(x, '(?i)\bcoordinated\b'))) > 0 AS coordinated
  FROM a LEFT JOIN t USING (as_of) LEFT JOIN s USING (as_of))
SELECT run_id, question, as_of, spiking AS spiking_metals,
       list_filter(spiking, lambda x: NOT regexp_matches(answer, '(?i)\b(' || CASE x WHEN 'XAG' THEN 'xag|silver'
         WHEN 'XAU' THEN 'xau|gold' WHEN 'XPD' THEN 'xpd|palladium' ELSE 'xpt|platinum' END || ')\b')) AS missed_metals,
       scope, CASE WHEN scope IS NULL THEN 'not_computed' WHEN isolated AND coordinated THEN 'ambiguous'
                   WHEN NOT isolated AND NOT coordinated THEN 'no_label'
                   WHEN scope = CASE WHEN isolated THEN 'ISOLATED' ELSE 'COORDINATED' END THEN 'agrees'
                   ELSE 'contradicts' END AS scope_verdict
FROM c
"""
