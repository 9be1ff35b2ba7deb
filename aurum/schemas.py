"""Explicit schemas of every stored and transient table.

Nothing is inferred: JSON is decoded with fixed schemas and Parquet is read
with the declared columns so that a file missing a column still yields the
stored shape (the column comes back null).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, FloatType, IntegerType, LongType,
    MapType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QUOTE_RESPONSES = _schema(
    ("body", StringType()), ("fetched_at", TimestampType()), ("run_id", StringType()))

# The decoded part of a provider response that the pipeline reads.
QUOTE_BODY = _schema(
    ("success", BooleanType()), ("timestamp", LongType()),
    ("rates", MapType(StringType(), DoubleType(), True)))

TICK_MESSAGES = _schema(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("timestamp", TimestampType()), ("key", BinaryType()), ("value", StringType()))

# The five fields of one tick message on the topic.
TICK_MESSAGE = _schema(
    ("metal", StringType()), ("price_usd", DoubleType()), ("api_timestamp", StringType()),
    ("ingestion_timestamp", StringType()), ("airflow_run_id", StringType()))

RAW_PRICES = _schema(
    ("event_id", StringType()), ("metal", StringType()), ("price_usd", DoubleType()),
    ("api_timestamp", TimestampType()), ("ingestion_timestamp", TimestampType()),
    ("processed_at", TimestampType()), ("airflow_run_id", StringType()))

RAW_PRICE_COLUMNS = [f.name for f in RAW_PRICES.fields]

ENRICHED_ANALYSIS = _schema(
    ("run_id", StringType()), ("run_at", TimestampType()), ("question", StringType()),
    ("answer", StringType()), ("data_window_start", TimestampType()),
    ("data_window_end", TimestampType()))

ANALYSIS_COLUMNS = [f.name for f in ENRICHED_ANALYSIS.fields]

COMPLETIONS = _schema(
    ("run_id", StringType()), ("as_of", TimestampType()), ("completion", StringType()),
    ("error", StringType()))

CHUNK_VECTORS = _schema(
    ("chunk_id", StringType()), ("session_id", StringType()), ("as_of", TimestampType()),
    ("text", StringType()), ("embedding", ArrayType(FloatType(), True)))

QUERY_VECTORS = _schema(
    ("query_id", StringType()), ("text", StringType()),
    ("embedding", ArrayType(FloatType(), True)))

QUESTIONS = _schema(("question_no", IntegerType()), ("question", StringType()))

REPORT_EXPORTS = _schema(
    ("path", StringType()), ("content", StringType()), ("exported_at", TimestampType()))

TABLES: dict[str, StructType] = {
    "quote_responses": QUOTE_RESPONSES,
    "tick_messages": TICK_MESSAGES,
    "raw_prices": RAW_PRICES,
    "enriched_analysis": ENRICHED_ANALYSIS,
    "completions": COMPLETIONS,
    "chunk_vectors": CHUNK_VECTORS,
    "query_vectors": QUERY_VECTORS,
    "questions": QUESTIONS,
    "report_exports": REPORT_EXPORTS,
}

# One element of a saved report file (all three report kinds together).
REPORT_RECORD = _schema(
    ("run_id", StringType()), ("run_at", StringType()), ("question", StringType()),
    ("answer", StringType()), ("data_window_start", StringType()),
    ("data_window_end", StringType()), ("momentum_analysis", StringType()),
    ("ratio_analysis", StringType()))

__all__ = [
    "ANALYSIS_COLUMNS", "CHUNK_VECTORS", "COMPLETIONS", "ENRICHED_ANALYSIS",
    "QUERY_VECTORS", "QUESTIONS", "QUOTE_BODY", "QUOTE_RESPONSES", "RAW_PRICES",
    "RAW_PRICE_COLUMNS", "REPORT_EXPORTS", "REPORT_RECORD", "TABLES", "TICK_MESSAGE",
    "TICK_MESSAGES",
]
