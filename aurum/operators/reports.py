"""Reports over the analysis table (one row per question per run).

These are the saved queries the team runs against ``enriched_analysis``:
the latest run, the history of answers to the momentum and ratio questions,
and the quality monitors that flag incomplete runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.text import strip
from aurum.operators.sizing import DEFAULT_BROADCAST_ROWS
from aurum.schemas import ANALYSIS_COLUMNS

# Text that identifies the momentum question and the ratio question.
MOMENTUM_MARKER = "momentum accelerating or cooling"
RATIO_PATTERN = "%XAU/XAG%ratio%"
EXPECTED_QUESTIONS = 5


def latest_session_results(analysis: DataFrame) -> DataFrame:
    """Every row of the latest run: greatest run_at, ties to the greatest run_id.

    The latest run is one row computed by a global max (a partial aggregate);
    the semi join against that single row is broadcast.
    """
    latest = analysis.agg(F.max(F.struct("run_at", "run_id")).alias("k")).select(
        F.col("k.run_id").alias("run_id"))
    return (analysis.join(F.broadcast(latest), "run_id", "left_semi")
            .select(*ANALYSIS_COLUMNS).orderBy("run_at"))


def momentum_tracker(analysis: DataFrame) -> DataFrame:
    """Stored answers to the gold momentum question, newest first."""
    return (analysis.where(F.col("question").contains(MOMENTUM_MARKER))
            .select("run_at", F.col("answer").alias("momentum_analysis"))
            .orderBy(F.col("run_at").desc()))


def ratio_history(analysis: DataFrame) -> DataFrame:
    """Stored answers to the gold/silver ratio question, newest first."""
    return (analysis.where(F.col("question").like(RATIO_PATTERN))
            .select("run_at", F.col("answer").alias("ratio_analysis"))
            .orderBy(F.col("run_at").desc()))


def rag_quality_monitor(analysis: DataFrame, expected: int = EXPECTED_QUESTIONS) -> DataFrame:
    """Runs with fewer stored rows than questions, with the shortfall, newest first.

    Every stored row counts (repeats and 'N/A' answers included).
    """
    per_run = analysis.groupBy("run_id").agg(F.min("run_at").alias("run_at"),
                                             F.count(F.lit(1)).alias("completed_questions"))
    return (per_run.where(F.col("completed_questions") < expected)
            .select("run_id", "run_at", "completed_questions",
                    (F.lit(expected) - F.col("completed_questions")).alias("failed_questions"))
            .orderBy(F.col("run_at").desc()))


def rag_quality_monitor_strict(analysis: DataFrame, questions: DataFrame) -> DataFrame:
    """Runs without a real answer to every current question, newest first.

    A question counts as answered when the run has a row for its exact text
    whose answer, stripped of white space, is not 'N/A'.  The question set
    is counted first; within the broadcast bound it is shipped to every
    task to mark current questions, beyond it the semi join shuffles.
    """
    current = questions.select("question").distinct()
    n_questions = questions.count()
    marker = F.broadcast(current) if n_questions <= DEFAULT_BROADCAST_ROWS else current
    answered = (analysis.where(strip(F.col("answer")) != F.lit("N/A"))
                .join(marker, "question", "left_semi")
                .groupBy("run_id").agg(F.count_distinct("question").alias("completed_questions")))
    runs = analysis.groupBy("run_id").agg(F.min("run_at").alias("run_at"))
    completed = F.coalesce(F.col("completed_questions"), F.lit(0)).cast("long")
    return (runs.join(answered, "run_id", "left")
            .select("run_id", "run_at", completed.alias("completed_questions"),
                    (F.lit(n_questions).cast("long") - completed).alias("failed_questions"))
            .where(F.col("failed_questions") > 0)
            .orderBy(F.col("run_at").desc()))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.

LATEST_SESSION_RESULTS_SQL = """
SELECT run_id, run_at, question, answer, data_window_start, data_window_end
FROM enriched_analysis
WHERE run_id = (SELECT run_id FROM enriched_analysis ORDER BY run_at DESC, run_id DESC LIMIT 1)
ORDER BY run_at
"""

MOMENTUM_TRACKER_SQL = """
SELECT run_at, answer AS momentum_analysis FROM enriched_analysis
WHERE question LIKE '%momentum accelerating or cooling%'
ORDER BY run_at DESC
"""

RATIO_HISTORY_SQL = """
SELECT run_at, answer AS ratio_analysis FROM enriched_analysis
WHERE question LIKE '%XAU/XAG%ratio%'
ORDER BY run_at DESC
"""

RAG_QUALITY_MONITOR_SQL = """
SELECT run_id, min(run_at) AS run_at, count(*) AS completed_questions,
       5 - count(*) AS failed_questions
FROM enriched_analysis GROUP BY run_id HAVING count(*) < 5
ORDER BY run_at DESC
"""

RAG_QUALITY_MONITOR_STRICT_SQL = """
WITH runs AS (SELECT run_id, min(run_at) AS run_at FROM enriched_analysis GROUP BY run_id),
ok AS (
  SELECT run_id, count(DISTINCT question) AS n FROM enriched_analysis
  WHERE regexp_replace(answer, '^\\s+|\\s+$', '', 'g') <> 'N/A'
    AND question IN (SELECT question FROM questions)
  GROUP BY run_id)
SELECT runs.run_id, runs.run_at, coalesce(ok.n, 0) AS completed_questions,
       (SELECT count(DISTINCT question) FROM questions) - coalesce(ok.n, 0) AS failed_questions
FROM runs LEFT JOIN ok ON runs.run_id = ok.run_id
WHERE (SELECT count(DISTINCT question) FROM questions) - coalesce(ok.n, 0) > 0
ORDER BY run_at DESC
"""
