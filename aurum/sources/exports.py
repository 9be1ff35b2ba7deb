"""Saved report results as JSON files, and the reader of such files.

Exports are JSON records with every field present (NULL written as null)
and timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS UTC`` text.  Spark writes one
record per line; files kept from elsewhere are one multi-line JSON array per
file and are read from a table of ``(path, content)`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aurum.operators import reports
from aurum.session import use_utc

# Text layout of instants in exported files.
EXPORT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"
REPORTS = {
    "latest_session_results": reports.latest_session_results,
    "momentum_tracker": reports.momentum_tracker,
    "ratio_history": reports.ratio_history,
}
_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": EXPORT_TS_FORMAT}


def export_report(df: DataFrame, path: str) -> None:
    """Write one report result as JSON records (nulls kept, microsecond UTC times).

    The target folder must not exist yet; an export never replaces files.
    """
    df.write.mode("errorifexists").options(**_JSON_OPTIONS).json(path)


def read_exported_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported report folder back with the report's schema."""
    use_utc(spark)
    return spark.read.schema(schema).options(**_JSON_OPTIONS).json(path)


def export_reports_json(spark: SparkSession, analysis: DataFrame, base_path: str) -> DataFrame:
    """Write the latest-run, momentum and ratio reports; describe what was written."""
    use_utc(spark)
    written = []
    for name, build in REPORTS.items():
        result = build(analysis)
        target = f"{base_path.rstrip('/')}/{name}"
        export_report(result, target)
        count = read_exported_report(spark, target, result.schema).count()
        written.append((name, int(count), target))
    return spark.createDataFrame(written, "report string, row_count bigint, path string")


_KIND = r"exports/([^/]+)/"


def _field(element, key: str):
    return F.try_element_at(element, F.lit(key))


def _instant(element, key: str):
    return F.try_to_timestamp(_field(element, key), F.lit(EXPORT_TS_FORMAT))


_ANSWER_FIELD = {"latest": "answer", "momentum": "momentum_analysis", "ratio": "ratio_analysis"}


def read_report_exports(exports: DataFrame) -> DataFrame:
    """One typed row per element of each saved report file.

    A file that is not a JSON array of objects gives one row with ``ok``
    false; an empty array gives no row.  Timestamp text is read as UTC.
    """
    kind = F.regexp_extract("path", _KIND, 1)
    # Wrapped in an array of its own, so that text after the file's array doesn't pass.
    wrapped = F.from_json(F.concat(F.lit("["), F.col("content"), F.lit("]")),
                          "array<array<map<string,string>>>", {"allowSingleQuotes": "false"})
    elements = F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))
    elements = F.when(~F.exists(elements, lambda e: e.isNull()), elements)
    answer_key = (F.when(kind == "momentum", F.lit(_ANSWER_FIELD["momentum"]))
                  .when(kind == "ratio", F.lit(_ANSWER_FIELD["ratio"]))
                  .otherwise(F.lit(_ANSWER_FIELD["latest"])))
    null_ts = F.lit(None).cast("timestamp")
    null_str = F.lit(None).cast("string")
    bad = F.array(F.struct(F.lit(False).alias("ok"), null_str.alias("run_id"),
                           null_ts.alias("run_at"), null_str.alias("question"),
                           null_str.alias("answer"), null_ts.alias("data_window_start"),
                           null_ts.alias("data_window_end")))
    good = F.transform(elements, lambda e: F.struct(
        F.lit(True).alias("ok"), _field(e, "run_id").alias("run_id"),
        _instant(e, "run_at").alias("run_at"), _field(e, "question").alias("question"),
        F.try_element_at(e, answer_key).alias("answer"),
        _instant(e, "data_window_start").alias("data_window_start"),
        _instant(e, "data_window_end").alias("data_window_end")))
    rows = exports.select("path", kind.alias("kind"),
                          F.explode(F.when(elements.isNull(), bad).otherwise(good)).alias("r"))
    return rows.select("path", "kind", "r.ok", "r.run_id", "r.run_at", "r.question", "r.answer",
                       "r.data_window_start", "r.data_window_end")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.

READ_REPORT_EXPORTS_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, 'exports/([^/]+)/', 1) AS kind, content,
         coalesce(json_valid(content) AND json_type(content) = 'ARRAY'
                  AND list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                    lambda e: json_type(e) = 'OBJECT')), false) AS ok
  FROM report_exports),
e AS (
  SELECT path, kind, unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS el
  FROM f WHERE ok)
SELECT path, kind, true AS ok, el->>'$.run_id' AS run_id,
       timezone('UTC', strptime(el->>'$.run_at', '%Y-%m-%d %H:%M:%S.%f UTC')) AS run_at,
       el->>'$.question' AS question,
       CASE kind WHEN 'momentum' THEN el->>'$.momentum_analysis'
                 WHEN 'ratio' THEN el->>'$.ratio_analysis' ELSE el->>'$.answer' END AS answer,
       timezone('UTC', strptime(el->>'$.data_window_start', '%Y-%m-%d %H:%M:%S.%f UTC'))
         AS data_window_start,
       timezone('UTC', strptime(el->>'$.data_window_end', '%Y-%m-%d %H:%M:%S.%f UTC'))
         AS data_window_end
FROM e
UNION ALL
SELECT path, kind, false, NULL, NULL, NULL, NULL, NULL, NULL FROM f WHERE NOT ok
"""
