"""Landed quote-provider responses: decode, accept or reject, unpivot into ticks.

A poller lands every provider response as a row ``(body, fetched_at,
run_id)``.  A good body is ``{"success": true, "timestamp": <epoch s>,
"rates": {"USD<SYM>": <price>, "<SYM>": <inverse>, ...}}``; the USD-quoted
key is the price to use.  Bodies are decoded with fixed schemas and never
inferred.  Whether a body is a JSON object at all is decided by a
string-map parse, which succeeds for any object whatever its field types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.text import json_object

# Rejection reasons of a landed response.
REASON_UNPARSEABLE = "unparseable"
REASON_NOT_SUCCESSFUL = "not_successful"
# The default polled symbols: gold, silver, platinum, palladium.
DEFAULT_METALS = "XAU,XAG,XPT,XPD"
RATE_PREFIX = "USD"


def read_quote_responses(responses: DataFrame) -> DataFrame:
    """Decode bodies: parsed flag, success, epoch seconds and the rates map.

    Fields of a body that is not a JSON object (NULL, empty, HTML, truncated)
    are NULL; other body fields are ignored.
    """
    fields = json_object(F.col("body"))
    typed = F.from_json(F.col("body"), "success boolean, timestamp bigint")
    # Decoded one by one, so that an odd rate (a text, say) is NULL and the others stay.
    rates = F.transform_values(
        F.from_json(F.col("body"), "rates map<string,variant>")["rates"],
        lambda _, rate: F.when(F.schema_of_variant(rate).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                               F.try_variant_get(rate, "$", "double")))
    parsed = fields.isNotNull()
    rates_text = F.ltrim(F.try_element_at(fields, F.lit("rates")))
    rates_object = F.coalesce(F.startswith(rates_text, F.lit("{")), F.lit(False))
    return responses.select(
        "fetched_at", "run_id", parsed.alias("parsed"),
        F.when(parsed, typed["success"]).alias("success"),
        F.when(parsed, typed["timestamp"]).alias("epoch_seconds"),
        F.when(parsed, rates).alias("rates"),
        (parsed & rates_object).alias("_rates_object"),
        "body")


def check_quote_responses(responses: DataFrame) -> DataFrame:
    """Accept responses that decode with ``success`` true; reject the rest with a reason.

    Keeps ``body`` so that rejects can be written apart with their text.
    """
    decoded = read_quote_responses(responses)
    accepted = F.col("parsed") & F.coalesce(F.col("success"), F.lit(False))
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(~F.col("parsed"), F.lit(REASON_UNPARSEABLE))
              .otherwise(F.lit(REASON_NOT_SUCCESSFUL)))
    return decoded.select(
        "fetched_at", "run_id", accepted.alias("accepted"),
        (accepted & F.col("_rates_object")).alias("has_rates"), reason.alias("reason"),
        "body", "epoch_seconds", "rates")


def parse_metals(metals: str | list[str] | tuple[str, ...]) -> list[str]:
    """A comma list (or sequence) of symbols, each trimmed, empty entries dropped."""
    items = metals.split(",") if isinstance(metals, str) else list(metals)
    return [m.strip() for m in items if m and m.strip()]


def unpivot_quote_rates(checked: DataFrame, metals=DEFAULT_METALS) -> DataFrame:
    """One tick per accepted response and listed symbol whose ``USD<SYM>`` key exists.

    ``metals=None`` takes every symbol quoted as ``USD<SYM>`` in each body.
    Exact repeated landed rows count once (collapsed in a partial aggregate
    before the shuffle).  The price is the value as given, NULL kept.
    """
    accepted = (checked.where(F.col("accepted"))
                .select("body", "fetched_at", "run_id", "epoch_seconds", "rates")
                .dropDuplicates(["body", "fetched_at", "run_id"]))
    if metals is None:
        entries = F.filter(F.map_entries("rates"),
                           lambda e: F.startswith(e["key"], F.lit(RATE_PREFIX))
                           & (F.length(e["key"]) > len(RATE_PREFIX)))
        rows = accepted.select("*", F.explode(entries).alias("e")).select(
            "*", F.expr(f"substring(e.key, {len(RATE_PREFIX) + 1})").alias("metal"),
            F.col("e.value").alias("price_usd"))
    else:
        symbols = parse_metals(metals)
        listed = (F.array(*[F.lit(m) for m in symbols]) if symbols
                  else F.array().cast("array<string>"))
        rows = (accepted.select("*", F.explode(listed).alias("metal"))
                .where(F.map_contains_key("rates", F.concat(F.lit(RATE_PREFIX), F.col("metal"))))
                .withColumn("price_usd", F.try_element_at(
                    "rates", F.concat(F.lit(RATE_PREFIX), F.col("metal")))))
    api_ts = F.timestamp_seconds(F.nullif(F.col("epoch_seconds"), F.lit(0)))
    return rows.select("metal", F.col("price_usd").cast("double").alias("price_usd"),
                       api_ts.alias("api_timestamp"),
                       F.col("fetched_at").alias("ingestion_timestamp"),
                       F.col("run_id").alias("airflow_run_id"))


def poll_quotes_to_ticks(responses: DataFrame, metals=DEFAULT_METALS) -> tuple[DataFrame, DataFrame]:
    """Ticks of the configured metals, and the rejected responses with their reason."""
    checked = check_quote_responses(responses)
    rejects = checked.where(~F.col("accepted")).select("fetched_at", "run_id", "body", "reason")
    return unpivot_quote_rates(checked, metals), rejects


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests: fields of accepted bodies by JSON path.

UNPIVOT_QUOTE_RATES_SQL = r"""
WITH d AS (SELECT DISTINCT body, fetched_at, run_id FROM quote_responses
           WHERE json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.success') = 'BOOLEAN' AND body->>'$.success' = 'true'),
k AS (
  SELECT d.*, unnest(json_keys(body, '$.rates')) AS key FROM d
  WHERE json_type(body, '$.rates') = 'OBJECT')
SELECT substr(key, 4) AS metal,
       CAST(json_extract(body, '$.rates."' || key || '"') AS DOUBLE) AS price_usd,
       CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             AND CAST(body->>'$.timestamp' AS BIGINT) <> 0
            THEN to_timestamp(CAST(body->>'$.timestamp' AS BIGINT)) END AS api_timestamp,
       fetched_at AS ingestion_timestamp, run_id AS airflow_run_id
FROM k WHERE key LIKE 'USD%' AND length(key) > 3
"""

CHECK_QUOTE_RESPONSES_SQL = r"""
WITH d AS (
  SELECT fetched_at, run_id, body,
         coalesce(json_valid(body), false) AND coalesce(left(ltrim(body), 1) = '{', false) AS parsed
  FROM quote_responses),
ok AS (
  SELECT fetched_at, run_id,
         coalesce(json_type(body, '$.success') = 'BOOLEAN' AND body->>'$.success' = 'true', false)
           AS accepted,
         coalesce(json_type(body, '$.rates') = 'OBJECT', false) AS rates_object
  FROM d WHERE parsed)
SELECT fetched_at, run_id, accepted, accepted AND rates_object AS has_rates,
       CASE WHEN accepted THEN NULL ELSE 'not_successful' END AS reason
FROM ok
UNION ALL
SELECT fetched_at, run_id, false, false, 'unparseable' FROM d WHERE NOT parsed
"""

POLL_QUOTES_TO_TICKS_SQL = r"""
WITH d AS (SELECT DISTINCT body, fetched_at, run_id FROM quote_responses
           WHERE json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.success') = 'BOOLEAN' AND body->>'$.success' = 'true'),
m AS (SELECT unnest(['XAU', 'XAG', 'XPT', 'XPD']) AS metal)
SELECT m.metal, CAST(json_extract(body, '$.rates."USD' || m.metal || '"') AS DOUBLE) AS price_usd,
       CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             AND CAST(body->>'$.timestamp' AS BIGINT) <> 0
            THEN to_timestamp(CAST(body->>'$.timestamp' AS BIGINT)) END AS api_timestamp,
       fetched_at AS ingestion_timestamp, run_id AS airflow_run_id
FROM d, m
WHERE json_type(body, '$.rates') = 'OBJECT'
  AND list_contains(json_keys(body, '$.rates'), 'USD' || m.metal)
"""
