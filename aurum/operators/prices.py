"""Price analytics over the raw tick table.

A tick is a ``raw_prices`` row; the time axis is ``ingestion_timestamp``
(the poll time) and ticks of one metal are ordered by
``(ingestion_timestamp, event_id)``.  Sessions are trailing ranges
``[as_of - duration, as_of)``.

Scale notes.  A handful of symbols hold most rows (gold alone is about a
tenth), so nothing here partitions the big table by metal alone:

* per-metal results (snapshot, latest tick, session firsts) are aggregates of
  ``struct(ts, event_id, ...)`` minima and maxima, which Spark combines
  map-side before the shuffle;
* the whole-history predecessor of a tick (``previous_price``) is computed in
  time segments per metal and stitched together with a small carry table of
  each segment's last price, so one metal's history is spread over many
  tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.numeric import pct_change, round_half_away, trend_icon
from aurum.functions.time import (
    FRESHNESS_US, HOUR_US, SESSION_US, bucket_start, floor_to, in_window, instant, micros_to_date,
)

TS = "ingestion_timestamp"
# Order of a tick within its metal: time, then id as the tie breaker.
TICK_ORDER = (TS, "event_id")
# Width of the time segments that split one metal's history across tasks, and
# how many different ticks one may hold before it is split further.
DEFAULT_SEGMENT_US = HOUR_US
SEGMENT_TICKS = 100_000


def _ordered(*extra: str):
    """Struct whose natural ordering is the tick order, carrying extra fields."""
    return F.struct(*TICK_ORDER, *extra)


def _date_bounds(df: DataFrame, start_us: int | None, end_us: int | None) -> DataFrame:
    """Add predicates on a date partition column when the table has one."""
    if "ingestion_date" not in df.columns:
        return df
    if start_us is not None:
        df = df.where(F.col("ingestion_date") >= F.lit(micros_to_date(start_us)))
    if end_us is not None:
        df = df.where(F.col("ingestion_date") <= F.lit(micros_to_date(end_us)))
    return df


def lookback_ticks(raw: DataFrame, as_of_us: int, duration_us: int = SESSION_US) -> DataFrame:
    """Rows with ``as_of - duration <= ingestion_timestamp < as_of``, unchanged.

    Repeats and NULL metals stay; NULL times never qualify.  On a table
    partitioned by ``ingestion_date`` the date predicate prunes partitions.
    """
    start = as_of_us - duration_us
    return _date_bounds(raw, start, as_of_us).where(in_window(F.col(TS), start, as_of_us))


def session_ticks(raw: DataFrame, as_of_us: int, duration_us: int = SESSION_US) -> DataFrame:
    """Ticks of a session: rows of the lookback with a metal."""
    return lookback_ticks(raw, as_of_us, duration_us).where(F.col("metal").isNotNull())


def metal_ends(ticks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """First and last tick, and the tick count, of each metal (per extra keys).

    ``first`` and ``last`` are structs of (ts, event_id, price_usd).  Partial
    aggregation collapses hot metals before the shuffle.
    """
    keys = (keys or []) + ["metal"]
    return ticks.groupBy(*keys).agg(
        F.min(_ordered("price_usd")).alias("first"),
        F.max(_ordered("price_usd")).alias("last"),
        F.count(F.lit(1)).alias("tick_count"))


def session_change(raw: DataFrame, as_of_us: int, duration_us: int = SESSION_US) -> DataFrame:
    """Each session tick with its change from the metal's first session price.

    ``(price - first) / first * 100`` rounded half away from zero to 3
    places; 0 for the first tick, NULL on a zero first price.  Ordered by
    time.
    """
    ticks = session_ticks(raw, as_of_us, duration_us)
    firsts = (ticks.groupBy("metal").agg(F.min(_ordered("price_usd")).alias("f"))
              .select("metal", F.col("f.price_usd").alias("first_price")))
    return (ticks.join(firsts, "metal")
            .select("event_id", "metal", "price_usd", TS,
                    round_half_away(pct_change(F.col("price_usd"), F.col("first_price")), 3)
                    .alias("session_pct_change"))
            .orderBy(TS, "event_id"))


def market_snapshot(raw: DataFrame, as_of_us: int, duration_us: int = SESSION_US) -> DataFrame:
    """Latest price of each metal with its session change and a trend icon.

    One grouped aggregate (no window): the first and last tick of each metal
    come from struct minima and maxima.  Sorted by change, NULLs last.
    """
    ends = metal_ends(session_ticks(raw, as_of_us, duration_us))
    change = round_half_away(pct_change(F.col("last.price_usd"), F.col("first.price_usd")), 3)
    return (ends.select(
                "metal",
                F.col("last.price_usd").alias("price_usd"),
                change.alias("session_pct_change"),
                F.col(f"last.{TS}").alias(TS))
            .withColumn("trend_icon", trend_icon(F.col("session_pct_change")))
            .orderBy(F.col("session_pct_change").desc_nulls_last(), "metal"))


def latest_tick(raw: DataFrame) -> DataFrame:
    """The newest tick of each metal by (ingestion_timestamp, event_id)."""
    rest = [c for c in ("price_usd", "api_timestamp", "processed_at", "airflow_run_id")]
    ticks = raw.where(F.col("metal").isNotNull() & F.col(TS).isNotNull())
    newest = ticks.groupBy("metal").agg(F.max(_ordered(*rest)).alias("t"))
    return newest.select(
        F.col("t.event_id").alias("event_id"), "metal", F.col("t.price_usd").alias("price_usd"),
        F.col("t.api_timestamp").alias("api_timestamp"), F.col(f"t.{TS}").alias(TS),
        F.col("t.processed_at").alias("processed_at"),
        F.col("t.airflow_run_id").alias("airflow_run_id"))


def freshness_gate(raw: DataFrame, as_of_us: int, duration_us: int = FRESHNESS_US) -> DataFrame:
    """One row: how many rows arrived in ``[as_of - duration, as_of)``, and whether any did."""
    recent = lookback_ticks(raw, as_of_us, duration_us)
    return (recent.agg(F.count(F.lit(1)).alias("row_count"))
            .select(instant(as_of_us).alias("as_of"), "row_count",
                    (F.col("row_count") > 0).alias("is_fresh")))


def window_bounds(raw: DataFrame, as_of_us: int, duration_us: int = SESSION_US) -> DataFrame:
    """Earliest and latest tick time of the session over all metals; no row if empty."""
    session = lookback_ticks(raw, as_of_us, duration_us)
    return (session.agg(F.min(TS).alias("data_window_start"), F.max(TS).alias("data_window_end"),
                        F.count(F.lit(1)).alias("tick_count"))
            .where(F.col("tick_count") > 0)
            .select(instant(as_of_us).alias("as_of"), "data_window_start", "data_window_end",
                    "tick_count"))


def _segments(ticks: DataFrame, segment_us: int, most_ticks: int) -> DataFrame:
    """Add ``_seg``, which numbers stretches of each metal's time in order.

    Stretches are ``segment_us`` long; one with over ``most_ticks`` ticks (many
    pollers of one metal) is cut into equal parts that hold that many on average.
    """
    ticks = ticks.withColumn("_seg", floor_to(F.col(TS), segment_us))
    crowded = (ticks.groupBy("metal", "_seg").agg(F.ceil(F.count("*") / F.lit(most_ticks)).alias("_parts"))
               .where("_parts > 1"))
    part = F.floor((F.unix_micros(TS) - F.col("_seg")) / (F.lit(float(segment_us)) / F.coalesce("_parts", F.lit(1))))
    return (ticks.join(crowded, ["metal", "_seg"], "left")
            .withColumn("_seg", F.col("_seg") + part).drop("_parts"))


def previous_price(ticks: DataFrame, segment_us: int = DEFAULT_SEGMENT_US,
                   seed: DataFrame | None = None, segment_ticks: int = SEGMENT_TICKS) -> DataFrame:
    """Add ``prev_price``: the price of the same metal's previous tick, however old.

    Exact copies of a row are first collapsed into one row with a count, in
    a partial aggregate before any shuffle, so a tick repeated very many
    times costs one row downstream; the copies come back at the end, each
    after the first having the copy before it (the same price) as
    predecessor.  The window then runs per (metal, time segment), so a hot
    metal's history, and a crowded hour of it, is spread over many tasks.  The first tick of a segment
    takes the last price of the metal's latest earlier non-empty segment
    from a carry table with one row per (metal, segment); that table is tiny
    next to the ticks.  The join and the window share one hash partitioning
    on (metal, segment).  ``seed`` (metal, seed_price) gives the price before
    the first tick when only a later part of the history is processed.
    """
    columns = ticks.columns
    distinct = ticks.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    seg = _segments(distinct, segment_us, segment_ticks)
    carry = (seg.groupBy("metal", "_seg").agg(F.max(_ordered("price_usd")).alias("_last"))
             .withColumn("_carry", F.lag("_last.price_usd")
                         .over(Window.partitionBy("metal").orderBy("_seg")))
             .withColumn("_first_seg", F.min("_seg").over(Window.partitionBy("metal"))))
    if seed is not None:
        carry = (carry.join(seed, "metal", "left")
                 .withColumn("_carry", F.when(F.col("_seg") == F.col("_first_seg"),
                                              F.col("seed_price")).otherwise(F.col("_carry"))))
    carry = carry.select("metal", "_seg", "_carry")
    within = Window.partitionBy("metal", "_seg").orderBy(*TICK_ORDER, "price_usd")
    before = F.lag(F.struct("price_usd")).over(within)
    first_copy = F.when(before.isNull(), F.col("_carry")).otherwise(before["price_usd"])
    linked = seg.join(carry, ["metal", "_seg"]).withColumn("_prev", first_copy)
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    return (linked.select(*columns, "_prev", "price_usd", copies)
            .select(*columns, F.when(F.col("_copy") == 1, F.col("_prev"))
                    .otherwise(F.col("price_usd")).alias("prev_price")))


def history_ticks(raw: DataFrame) -> DataFrame:
    """Ticks with both a metal and a time, as every whole-history query uses them."""
    return raw.where(F.col("metal").isNotNull() & F.col(TS).isNotNull())


def tick_change(raw: DataFrame, segment_us: int = DEFAULT_SEGMENT_US,
                seed: DataFrame | None = None) -> DataFrame:
    """Every tick with its predecessor's price and the unrounded percent change."""
    with_prev = previous_price(history_ticks(raw).select("event_id", "metal", TS, "price_usd"),
                               segment_us, seed)
    return with_prev.select("event_id", "metal", TS, "price_usd", "prev_price",
                            pct_change(F.col("price_usd"), F.col("prev_price")).alias("pct_change"))


def volatility_spikes(raw: DataFrame, threshold: float = 0.3,
                      segment_us: int = DEFAULT_SEGMENT_US) -> DataFrame:
    """Ticks whose unrounded move from the previous tick is strictly beyond the threshold.

    Output change rounded half away from zero to 4 places, newest first.
    """
    changes = tick_change(raw, segment_us)
    return (changes.where(F.abs(F.col("pct_change")) > F.lit(threshold))
            .select("metal", TS, "price_usd",
                    round_half_away(F.col("pct_change"), 4).alias("pct_change"))
            .orderBy(F.col(TS).desc(), "metal"))


def price_bars(raw: DataFrame, length_us: int = HOUR_US) -> DataFrame:
    """Open, high, low and close price of each metal in every interval with a usable tick.

    Usable ticks have a metal, a time and a finite price above 0.  Intervals
    are aligned to the epoch.  ``polls`` counts the different (time, run) pairs.
    """
    ticks = history_ticks(raw).where((F.col("price_usd") > 0) & (F.col("price_usd") < float("inf")))
    bars = ticks.groupBy("metal", bucket_start(F.col(TS), length_us).alias("bar_start")).agg(
        F.min(_ordered("price_usd")).alias("first"), F.max(_ordered("price_usd")).alias("last"),
        F.max("price_usd").alias("high"), F.min("price_usd").alias("low"),
        F.count_distinct(F.struct(TS, "airflow_run_id")).alias("polls"))
    return bars.select("metal", "bar_start", F.col("first.price_usd").alias("open"), "high", "low",
                       F.col("last.price_usd").alias("close"), "polls")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, tables registered as views under their names), used by
# the tests.  The
# session end is the half-hour that closes the newest tick, as in the jobs.

AS_OF_CTE = """p AS (
  SELECT to_timestamp((floor(epoch(max(ingestion_timestamp)) / 1800) + 1) * 1800) AS as_of
  FROM raw_prices)"""

LOOKBACK_TICKS_SQL = f"""
WITH {AS_OF_CTE}
SELECT r.* FROM raw_prices r, p
WHERE r.ingestion_timestamp >= p.as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < p.as_of
"""

SESSION_CHANGE_SQL = f"""
WITH {AS_OF_CTE},
s AS (
  SELECT r.* FROM raw_prices r, p
  WHERE r.metal IS NOT NULL
    AND r.ingestion_timestamp >= p.as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < p.as_of),
c AS (
  SELECT event_id, metal, price_usd, ingestion_timestamp,
         (price_usd - first_value(price_usd) OVER w) / NULLIF(first_value(price_usd) OVER w, 0)
           * 100 AS x
  FROM s
  WINDOW w AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id))
SELECT event_id, metal, price_usd, ingestion_timestamp,
       sign(x) * floor(abs(x) * 1000 + 0.5) / 1000 + 0.0 AS session_pct_change
FROM c ORDER BY ingestion_timestamp
"""

MARKET_SNAPSHOT_SQL = f"""
WITH {AS_OF_CTE},
s AS (
  SELECT r.* FROM raw_prices r, p
  WHERE r.metal IS NOT NULL
    AND r.ingestion_timestamp >= p.as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < p.as_of),
c AS (
  SELECT metal, price_usd, ingestion_timestamp,
         (price_usd - first_value(price_usd) OVER w) / NULLIF(first_value(price_usd) OVER w, 0)
           * 100 AS x,
         row_number() OVER (PARTITION BY metal ORDER BY ingestion_timestamp DESC, event_id DESC)
           AS rn
  FROM s
  WINDOW w AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id)),
r AS (
  SELECT metal, price_usd, sign(x) * floor(abs(x) * 1000 + 0.5) / 1000 + 0.0 AS session_pct_change,
         ingestion_timestamp
  FROM c WHERE rn = 1)
SELECT metal, price_usd, session_pct_change, ingestion_timestamp,
       CASE WHEN session_pct_change > 0 THEN '▲' WHEN session_pct_change < 0 THEN '▼'
            ELSE '▬' END AS trend_icon
FROM r ORDER BY session_pct_change DESC NULLS LAST
"""

LATEST_TICK_SQL = """
SELECT event_id, metal, price_usd, api_timestamp, ingestion_timestamp, processed_at, airflow_run_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY metal
                               ORDER BY ingestion_timestamp DESC, event_id DESC) AS rn
  FROM raw_prices WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL)
WHERE rn = 1
"""

FRESHNESS_GATE_SQL = f"""
WITH {AS_OF_CTE}
SELECT p.as_of, count(r.ingestion_timestamp) AS row_count, count(r.ingestion_timestamp) > 0 AS is_fresh
FROM p LEFT JOIN raw_prices r
  ON r.ingestion_timestamp >= p.as_of - INTERVAL 30 MINUTE AND r.ingestion_timestamp < p.as_of
GROUP BY p.as_of
"""

WINDOW_BOUNDS_SQL = f"""
WITH {AS_OF_CTE}
SELECT p.as_of, min(r.ingestion_timestamp) AS data_window_start,
       max(r.ingestion_timestamp) AS data_window_end, count(*) AS tick_count
FROM raw_prices r, p
WHERE r.ingestion_timestamp >= p.as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < p.as_of
GROUP BY p.as_of
"""

TICK_CHANGE_SQL = """
SELECT event_id, metal, ingestion_timestamp, price_usd,
       lag(price_usd) OVER w AS prev_price,
       (price_usd - lag(price_usd) OVER w) / NULLIF(lag(price_usd) OVER w, 0) * 100 AS pct_change
FROM raw_prices WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id)
"""

VOLATILITY_SPIKES_SQL = """
SELECT metal, ingestion_timestamp, price_usd,
       sign(x) * floor(abs(x) * 10000 + 0.5) / 10000 + 0.0 AS pct_change
FROM (
  SELECT metal, ingestion_timestamp, price_usd,
         (price_usd - lag(price_usd) OVER w) / NULLIF(lag(price_usd) OVER w, 0) * 100 AS x
  FROM raw_prices WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id))
WHERE abs(x) > 0.3
ORDER BY ingestion_timestamp DESC
"""

PRICE_BARS_SQL = """
SELECT metal, to_timestamp(floor(epoch(ingestion_timestamp) / 3600) * 3600) AS bar_start,
       arg_min(price_usd, (ingestion_timestamp, event_id)) AS open, max(price_usd) AS high,
       min(price_usd) AS low, arg_max(price_usd, (ingestion_timestamp, event_id)) AS close,
       count(DISTINCT (ingestion_timestamp, airflow_run_id)) AS polls
FROM raw_prices
WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL AND price_usd > 0 AND isfinite(price_usd)
GROUP BY ALL
"""
