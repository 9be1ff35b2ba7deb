"""Half-hourly six-hour sessions over all history, analysed in one job.

The schedule ends a session at every multiple of 30 minutes (UTC); session
``as_of`` covers ``[as_of - 6 h, as_of)``, so every tick belongs to exactly
twelve sessions.  Rather than copying each tick twelve times before a
shuffle, per-session results that decompose by time (first and last tick,
counts) are first aggregated per (metal, 30-minute slot), which Spark
combines map-side, and only those small slot summaries are fanned out to the
twelve sessions that contain each slot.  Where a result needs every tick of
every session (session changes, chunk text), each tick is joined once to what
its half-hour needs of the twelve sessions, and fanned out after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.numeric import pct_change, round_half_away, trend_icon
from aurum.functions.time import SCHEDULE_US, SESSION_US, bucket_start, floor_to
from aurum.operators.prices import TICK_ORDER, TS, history_ticks

SLOTS_PER_SESSION = SESSION_US // SCHEDULE_US


def session_ends(ts: Column) -> Column:
    """Array of the twelve schedule points whose session covers ``ts``, as timestamps."""
    slot = floor_to(ts, SCHEDULE_US)
    return F.transform(F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)),
                       lambda j: F.timestamp_micros(slot + j.cast("long") * F.lit(SCHEDULE_US)))


def sliding_sessions(raw: DataFrame) -> DataFrame:
    """Every row with a time, once per session that covers it (twelve times).

    Uses Spark's sliding ``window``: six hours long, every 30 minutes,
    aligned to the epoch; ``as_of`` is the window end.
    """
    rows = raw.where(F.col(TS).isNotNull())
    return (rows.select(F.window(TS, "6 hours", "30 minutes").alias("w"),
                        "event_id", "metal", "price_usd", TS)
            .select(F.col("w.end").alias("as_of"), "event_id", "metal", "price_usd", TS))


def slot_summary(ticks: DataFrame) -> DataFrame:
    """Per (metal, 30-minute slot): first and last tick and the tick count."""
    return (ticks.withColumn("slot", floor_to(F.col(TS), SCHEDULE_US))
            .groupBy("metal", "slot")
            .agg(F.min(F.struct(*TICK_ORDER, "price_usd")).alias("first"),
                 F.max(F.struct(*TICK_ORDER, "price_usd")).alias("last"),
                 F.count(F.lit(1)).alias("tick_count")))


def session_summary(ticks: DataFrame) -> DataFrame:
    """Per (as_of, metal): first and last tick and count over the session.

    Built from slot summaries fanned out to the twelve sessions of each slot.
    """
    return sessions_from_slots(slot_summary(ticks))


def sessions_from_slots(slots: DataFrame) -> DataFrame:
    """Combine (metal, slot) summaries into (as_of, metal) session summaries."""
    fanned = slots.select(
        "metal", "first", "last", "tick_count",
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)),
                              lambda j: F.timestamp_micros(
                                  F.col("slot") + j.cast("long") * F.lit(SCHEDULE_US))))
        .alias("as_of"))
    return fanned.groupBy("as_of", "metal").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("tick_count").alias("tick_count"))


def ticks_with_sessions(raw: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Every tick once, with ``sessions``: its twelve session ends and the metal's first price in each.

    Ticks are joined to their own half-hour, so they move at most once and
    are copied only afterwards, where they are.  With ``only``, sessions whose
    ``as_of`` it lacks are left out, and so are ticks without any other.
    """
    ticks = history_ticks(raw).select("event_id", "metal", "price_usd", TS, floor_to(F.col(TS), SCHEDULE_US).alias("slot"))
    summary = session_summary(ticks)
    if only is not None:
        summary = summary.join(only, "as_of", "left_semi")
    firsts = summary.select(
        "metal", F.struct("as_of", F.col("first.price_usd").alias("first_price")).alias("session"),
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)),
                              lambda j: F.unix_micros("as_of") - j.cast("long") * F.lit(SCHEDULE_US))).alias("slot"))
    slots = firsts.groupBy("metal", "slot").agg(F.collect_list("session").alias("sessions"))  # at most twelve
    return ticks.join(slots, ["metal", "slot"]).drop("slot")


def session_pct_change() -> Column:
    """Change of a tick from its metal's first price in the session, in percent."""
    return round_half_away(pct_change(F.col("price_usd"), F.col("first_price")), 3)


def session_change_history(raw: DataFrame) -> DataFrame:
    """Every tick of every session with its change from the metal's first session price."""
    return (ticks_with_sessions(raw).select("event_id", "metal", "price_usd", TS, F.inline("sessions"))
            .select("as_of", "event_id", "metal", "price_usd", TS, session_pct_change().alias("session_pct_change")))


def snapshot_history(raw: DataFrame) -> DataFrame:
    """The market snapshot of every session: last price, change and icon per metal."""
    summary = session_summary(history_ticks(raw))
    change = round_half_away(pct_change(F.col("last.price_usd"), F.col("first.price_usd")), 3)
    return (summary.select("as_of", "metal", F.col("last.price_usd").alias("price_usd"),
                           change.alias("session_pct_change"), F.col(f"last.{TS}").alias(TS))
            .withColumn("trend_icon", trend_icon(F.col("session_pct_change"))))


def session_coverage(raw: DataFrame, metals: tuple[str, ...] = ("XAU", "XAG", "XPT", "XPD")
                     ) -> DataFrame:
    """For every session with rows: which listed metals have ticks and which have none.

    Tells a thin session (a poller missing a metal) apart from a quiet
    market.  Built from one row per (listed metal, slot); the per-session
    sets are bounded by the metal list.
    """
    listed = list(metals)
    rows = raw.where(F.col(TS).isNotNull())
    slots = rows.groupBy(floor_to(F.col(TS), SCHEDULE_US).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(F.col("metal").isin(listed), F.col("metal"))).alias("present"))
    fanned = slots.select("n", "present", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)),
        lambda j: F.timestamp_micros(F.col("slot") + j.cast("long") * F.lit(SCHEDULE_US))))
        .alias("as_of"))
    per_session = fanned.groupBy("as_of").agg(
        F.sum("n").alias("session_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("present")))).alias("present"))
    wanted = F.array(*[F.lit(m) for m in listed])
    return per_session.select("as_of", "session_rows", "present",
                              F.array_sort(F.array_except(wanted, F.col("present"))).alias("missing"),
                              (F.size(F.array_except(wanted, F.col("present"))) == 0)
                              .alias("complete"))


def freshness_gate_history(raw: DataFrame) -> DataFrame:
    """For every session with rows: its row count and the 30-minute gate.

    All rows count, NULL metals and repeats included.  The gate's 30 minutes
    are exactly the session's last slot.
    """
    slots = (raw.where(F.col(TS).isNotNull())
             .groupBy(floor_to(F.col(TS), SCHEDULE_US).alias("slot"))
             .agg(F.count(F.lit(1)).alias("n")))
    fanned = slots.select("n", F.posexplode(F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)))
                          .alias("pos", "j"), "slot")
    fanned = fanned.withColumn("as_of", F.timestamp_micros(
        F.col("slot") + F.col("j").cast("long") * F.lit(SCHEDULE_US)))
    return (fanned.groupBy("as_of")
            .agg(F.sum("n").alias("session_rows"),
                 F.coalesce(F.sum(F.when(F.col("j") == 1, F.col("n"))), F.lit(0)).alias("row_count"))
            .withColumn("is_fresh", F.col("row_count") > 0))


def late_data_impact(analysis: DataFrame, raw: DataFrame) -> DataFrame:
    """What ticks stored after a run had read its session change in that session.

    A run reads its session at ``as_of``, its start floored to the half hour.
    Ticks are summed up by the half hour of their poll and the half hour in
    which they were stored; both are whole sessions' steps, so a summary is
    late for a session as a whole or not at all.  One row per run and metal
    with a late tick; changes are in percent, from first to last tick.
    """
    step = F.lit(SCHEDULE_US)
    tick = F.struct(*TICK_ORDER, "price_usd")
    slots = history_ticks(raw).groupBy(
        "metal", floor_to(F.col(TS), SCHEDULE_US).alias("slot"),
        # From one session length on, a tick is late for all sessions of its slot.
        F.least(floor_to(F.col("processed_at"), SCHEDULE_US), floor_to(F.col(TS), SCHEDULE_US) + F.lit(SESSION_US)).alias("stored"),
    ).agg(F.min(tick).alias("first"), F.max(tick).alias("last"), F.count("*").alias("ticks"))
    sessions = slots.select("*", F.explode(F.sequence(
        F.col("slot") + step, F.col("slot") + F.lit(SESSION_US), step)).alias("end"))
    late = F.col("stored") >= F.col("end")
    change = lambda first, last: round_half_away(pct_change(F.col(f"{last}.price_usd"), F.col(f"{first}.price_usd")), 3)
    impact = sessions.groupBy("end", "metal").agg(
        F.sum(F.when(late, F.col("ticks")).otherwise(0)).alias("late_ticks"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min(F.when(~late, F.col("first"))).alias("seen_first"), F.max(F.when(~late, F.col("last"))).alias("seen_last"),
    ).where("late_ticks > 0").select(
        "end", "metal", "late_ticks", change("seen_first", "seen_last").alias("seen_pct_change"),
        change("first", "last").alias("full_pct_change"))
    runs = analysis.groupBy("run_id").agg(floor_to(F.min("run_at"), SCHEDULE_US).alias("end"))
    return runs.join(impact, "end").select(
        "run_id", F.timestamp_micros("end").alias("as_of"), "metal", "late_ticks", "seen_pct_change", "full_pct_change",
        (~F.col("seen_pct_change").eqNullSafe(F.col("full_pct_change"))).alias("changed"))


def analysis_schedule_audit(analysis: DataFrame, raw: DataFrame, complete_rows: int = 5) -> DataFrame:
    """Every half hour that should have an analysis run or has one, and how that went.

    A run belongs to the half hour in which it started.  ``MISSED``: prices
    were fresh and no run was stored; ``INCOMPLETE``: no run there has
    ``complete_rows`` rows; ``UNEXPECTED``: runs without fresh prices.
    """
    runs = (analysis.groupBy("run_id")
            .agg(bucket_start(F.min("run_at"), SCHEDULE_US).alias("as_of"), F.count("*").alias("rows"))
            .groupBy("as_of").agg(F.count("*").alias("runs"), F.count_if(F.col("rows") < complete_rows).alias("incomplete_runs")))
    gate = freshness_gate_history(raw).select("as_of", "is_fresh")
    zero = F.lit(0).cast("long")
    both = gate.join(runs, "as_of", "full").select(
        "as_of", F.coalesce("is_fresh", F.lit(False)).alias("is_fresh"), F.coalesce("runs", zero).alias("runs"),
        F.coalesce("incomplete_runs", zero).alias("incomplete_runs")).where("is_fresh or runs > 0")
    return both.withColumn("status", F.expr("""
        CASE WHEN NOT is_fresh THEN 'UNEXPECTED' WHEN runs = 0 THEN 'MISSED'
             WHEN runs = incomplete_runs THEN 'INCOMPLETE' ELSE 'DONE' END"""))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.  Sessions are enumerated from each tick's slot.

_SESSION_TICKS_CTE = """t AS (
  SELECT r.*, s.j,
         to_timestamp((floor(epoch(ingestion_timestamp) / 1800) + s.j) * 1800) AS as_of
  FROM raw_prices r, range(1, 13) s(j)
  WHERE ingestion_timestamp IS NOT NULL)"""

SLIDING_SESSIONS_SQL = f"""
WITH {_SESSION_TICKS_CTE}
SELECT as_of, event_id, metal, price_usd, ingestion_timestamp FROM t
"""

SESSION_CHANGE_HISTORY_SQL = f"""
WITH {_SESSION_TICKS_CTE},
c AS (
  SELECT as_of, event_id, metal, price_usd, ingestion_timestamp,
         (price_usd - first_value(price_usd) OVER w) / NULLIF(first_value(price_usd) OVER w, 0)
           * 100 AS x
  FROM t WHERE metal IS NOT NULL
  WINDOW w AS (PARTITION BY as_of, metal ORDER BY ingestion_timestamp, event_id))
SELECT as_of, event_id, metal, price_usd, ingestion_timestamp,
       sign(x) * floor(abs(x) * 1000 + 0.5) / 1000 + 0.0 AS session_pct_change
FROM c
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH {_SESSION_TICKS_CTE},
e AS (
  SELECT as_of, metal,
         arg_min(price_usd, (ingestion_timestamp, event_id)) AS first_price,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS last_price,
         max(ingestion_timestamp) AS last_ts
  FROM t WHERE metal IS NOT NULL GROUP BY as_of, metal),
c AS (
  SELECT as_of, metal, last_price AS price_usd,
         sign(x) * floor(abs(x) * 1000 + 0.5) / 1000 + 0.0 AS session_pct_change,
         last_ts AS ingestion_timestamp
  FROM (SELECT *, (last_price - first_price) / NULLIF(first_price, 0) * 100 AS x FROM e))
SELECT as_of, metal, price_usd, session_pct_change, ingestion_timestamp,
       CASE WHEN session_pct_change > 0 THEN '▲' WHEN session_pct_change < 0 THEN '▼'
            ELSE '▬' END AS trend_icon
FROM c
"""

SESSION_COVERAGE_SQL = f"""
WITH {_SESSION_TICKS_CTE},
s AS (
  SELECT as_of, count(*) AS session_rows,
         coalesce(list_sort(list(DISTINCT metal) FILTER (WHERE metal IN ('XAU', 'XAG', 'XPT', 'XPD'))),
                  []::VARCHAR[]) AS present
  FROM t GROUP BY as_of)
SELECT as_of, session_rows, present,
       list_sort(list_filter(['XAU', 'XAG', 'XPT', 'XPD'], lambda m: NOT list_contains(present, m)))
         AS missing,
       len(list_filter(['XAU', 'XAG', 'XPT', 'XPD'], lambda m: NOT list_contains(present, m))) = 0
         AS complete
FROM s
"""

FRESHNESS_GATE_HISTORY_SQL = f"""
WITH {_SESSION_TICKS_CTE}
SELECT as_of, count(*) AS session_rows, count(*) FILTER (WHERE j = 1) AS row_count,
       count(*) FILTER (WHERE j = 1) > 0 AS is_fresh
FROM t GROUP BY as_of
"""

LATE_DATA_IMPACT_SQL = """
WITH r AS (
  SELECT run_id, to_timestamp(floor(epoch(min(run_at)) / 1800) * 1800) AS as_of
  FROM enriched_analysis GROUP BY run_id),
e AS (
  SELECT run_id, as_of, metal, count(*) FILTER (processed_at >= as_of) AS late_ticks,
         arg_min(price_usd, (ingestion_timestamp, event_id)) FILTER (processed_at < as_of) AS f0,
         arg_max(price_usd, (ingestion_timestamp, event_id)) FILTER (processed_at < as_of) AS l0,
         arg_min(price_usd, (ingestion_timestamp, event_id)) AS f1,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS l1
  FROM r JOIN raw_prices t ON t.ingestion_timestamp >= as_of - INTERVAL 6 HOUR AND t.ingestion_timestamp < as_of
  WHERE metal IS NOT NULL GROUP BY ALL),
x AS (
  SELECT *, (l0 - f0) / NULLIF(f0, 0) * 100 AS c0, (l1 - f1) / NULLIF(f1, 0) * 100 AS c1 FROM e WHERE late_ticks > 0),
c AS (
  SELECT run_id, as_of, metal, late_ticks, sign(c0) * floor(abs(c0) * 1000 + 0.5) / 1000 + 0.0 AS seen,
         sign(c1) * floor(abs(c1) * 1000 + 0.5) / 1000 + 0.0 AS whole FROM x)
SELECT *, seen IS DISTINCT FROM whole FROM c
"""

ANALYSIS_SCHEDULE_AUDIT_SQL = """
WITH r AS (
  SELECT run_id, to_timestamp(floor(epoch(min(run_at)) / 1800) * 1800) AS as_of, count(*) AS n
  FROM enriched_analysis GROUP BY run_id),
a AS (SELECT as_of, count(*) AS runs, count(*) FILTER (n < 5) AS incomplete_runs FROM r GROUP BY as_of),
g AS (SELECT DISTINCT to_timestamp((floor(epoch(ingestion_timestamp) / 1800) + 1) * 1800) AS as_of
      FROM raw_prices WHERE ingestion_timestamp IS NOT NULL)
SELECT coalesce(g.as_of, a.as_of), g.as_of IS NOT NULL, coalesce(runs, 0), coalesce(incomplete_runs, 0),
       CASE WHEN g.as_of IS NULL THEN 'UNEXPECTED' WHEN runs IS NULL THEN 'MISSED'
            WHEN runs = incomplete_runs THEN 'INCOMPLETE' ELSE 'DONE' END
FROM g FULL JOIN a ON g.as_of = a.as_of
"""
