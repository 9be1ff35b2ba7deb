"""The five market questions answered from the tables, per session and over history.

The analysis step only asks a model about volatility spikes, momentum,
decoupling, the gold/silver ratio and trends.  These operators compute the
same subjects deterministically so the model's answers can be checked:

* ``spike_coordination``: spikes per 5-minute bucket, isolated or coordinated;
* ``half_session_momentum``: first against second half move, per metal;
* ``decoupling_sentiment``: metals moving against the group, risk-on/off;
* ``ratio_trajectory``: the gold/silver ratio in 5-minute steps;
* ``trend_summary``: UP / DOWN / SIDEWAYS from first and last price.

Each has a history form that evaluates every half-hourly session at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.numeric import band_label, pct_change, round_half_away
from aurum.functions.time import BUCKET_US, SCHEDULE_US, bucket_start, floor_to, instant
from aurum.operators.history import SLOTS_PER_SESSION, session_ends, session_summary
from aurum.operators.prices import (
    DEFAULT_SEGMENT_US, TICK_ORDER, TS, history_ticks, lookback_ticks, metal_ends,
    session_ticks, volatility_spikes,
)

# The default metals: gold, silver, platinum, palladium.
DEFAULT_METALS = ("XAU", "XAG", "XPT", "XPD")
DEFAULT_BAND = 0.3


# -- trends ------------------------------------------------------------------

def _trend(ends: DataFrame, band: float, keys: list[str]) -> DataFrame:
    pct = round_half_away(pct_change(F.col("last.price_usd"), F.col("first.price_usd")), 3)
    return (ends.select(*keys, "metal", F.col("first.price_usd").alias("start_price"),
                        F.col("last.price_usd").alias("end_price"), pct.alias("pct"))
            .withColumn("trend", band_label(F.col("pct"), band, "UP", "DOWN", "SIDEWAYS")))


def trend_summary(raw: DataFrame, as_of_us: int, band: float = DEFAULT_BAND) -> DataFrame:
    """UP, DOWN or SIDEWAYS per metal from its first and last session price."""
    return _trend(metal_ends(session_ticks(raw, as_of_us)), band, [])


def trend_summary_history(raw: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """The trend label of every metal in every half-hourly session."""
    return _trend(session_summary(history_ticks(raw)), band, ["as_of"])


# -- momentum ----------------------------------------------------------------

def _momentum(ends: DataFrame, keys: list[str]) -> DataFrame:
    first, pivot, last = (F.col("first.price_usd"), F.col("pivot.price_usd"),
                          F.col("last.price_usd"))
    first_half, second_half = pct_change(pivot, first), pct_change(last, pivot)
    label = (F.when(first_half.isNull() | second_half.isNull(), F.lit(None).cast("string"))
             .when(F.abs(second_half) > F.abs(first_half), F.lit("ACCELERATING"))
             .when(F.abs(second_half) < F.abs(first_half), F.lit("COOLING"))
             .otherwise(F.lit("STEADY")))
    return ends.select(*keys, "metal", round_half_away(first_half, 3).alias("first_half_pct"),
                       round_half_away(second_half, 3).alias("second_half_pct"),
                       label.alias("momentum"))


def _halves(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Per metal (and keys): first and last tick and the last tick at or before ``mid``."""
    tick = F.struct(*TICK_ORDER, "price_usd")
    return ticks.groupBy(*keys, "metal").agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"),
        F.max(F.when(F.col(TS) <= F.col("mid"), tick)).alias("pivot"))


def _midpoint(start: Column, end: Column) -> Column:
    """``start + (end - start) / 2`` on the microsecond axis (exact to the micro)."""
    a, b = F.unix_micros(start), F.unix_micros(end)
    return F.timestamp_micros(a + F.floor((b - a) / F.lit(2)).cast("long"))


def half_session_momentum(raw: DataFrame, as_of_us: int) -> DataFrame:
    """Per metal: move before and after the session midpoint, and the momentum label.

    The midpoint is halfway between the earliest and latest tick of the
    whole session (all metals); the pivot is each metal's last price at or
    before it.
    """
    session = lookback_ticks(raw, as_of_us)
    bounds = session.agg(F.min(F.unix_micros(TS)).alias("lo"),
                         F.max(F.unix_micros(TS)).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        mid = F.lit(None).cast("timestamp")
    else:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        mid = instant(lo + (hi - lo) // 2)
    ticks = session.where(F.col("metal").isNotNull()).withColumn("mid", mid)
    return _momentum(_halves(ticks, []), [])


def momentum_label_history(raw: DataFrame) -> DataFrame:
    """The momentum label of every metal in every half-hourly session.

    A session's pivot is its last tick at or before the midpoint.  It is
    assembled from two small parts instead of copying every tick into its
    twelve sessions: the last tick of each whole slot before the midpoint's
    slot (from per-slot summaries fanned out to sessions), and the ticks of
    the midpoint's own slot up to the midpoint (each tick joins only the
    sessions whose midpoint falls in its slot, usually one).
    """
    rows = raw.where(F.col(TS).isNotNull())
    slots = rows.groupBy(floor_to(F.col(TS), SCHEDULE_US).alias("slot")).agg(
        F.min(TS).alias("lo"), F.max(TS).alias("hi"))
    mids = (slots.select("lo", "hi", F.explode(F.transform(
                F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)),
                lambda j: F.timestamp_micros(F.col("slot") + j.cast("long") * F.lit(SCHEDULE_US))))
                .alias("as_of"))
            .groupBy("as_of").agg(_midpoint(F.min("lo"), F.max("hi")).alias("mid"))
            .withColumn("mid_slot", floor_to(F.col("mid"), SCHEDULE_US)))
    ticks = (history_ticks(raw).select("event_id", "metal", "price_usd", TS)
             .withColumn("slot", floor_to(F.col(TS), SCHEDULE_US)))
    tick = F.struct(*TICK_ORDER, "price_usd")
    per_slot = ticks.groupBy("metal", "slot").agg(F.min(tick).alias("first"),
                                                  F.max(tick).alias("last"))
    fanned = per_slot.withColumn("as_of", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(SLOTS_PER_SESSION)),
        lambda j: F.timestamp_micros(F.col("slot") + j.cast("long") * F.lit(SCHEDULE_US)))))
    ends = (fanned.join(mids.select("as_of", "mid_slot"), "as_of")
            .groupBy("as_of", "metal")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.max(F.when(F.col("slot") < F.col("mid_slot"), F.col("last"))).alias("before")))
    in_mid_slot = (ticks.join(mids.select("as_of", "mid", F.col("mid_slot").alias("slot")), "slot")
                   .where(F.col(TS) <= F.col("mid"))
                   .groupBy("as_of", "metal").agg(F.max(tick).alias("at_mid")))
    halves = (ends.join(in_mid_slot, ["as_of", "metal"], "left")
              .withColumn("pivot", F.greatest("before", "at_mid")))
    return _momentum(halves, ["as_of"])


# -- decoupling and sentiment ------------------------------------------------

def _decoupling(changes: DataFrame, keys: list[str], metals: tuple[str, ...],
                band: float) -> DataFrame:
    """Leave-one-out peer means and sentiment from per-metal changes.

    Changes are rounded to 3 places, so they are exact as decimals; sums,
    counts and cross-multiplied comparisons keep the means exact.
    """
    gold = metals[0] if metals else "XAU"
    c = F.col("session_pct_change").cast("decimal(24,3)")
    group = changes.select(*keys, "metal", F.col("session_pct_change"), c.alias("c"))
    # A session's group is its listed metals only, so this window holds at
    # most len(metals) rows per session.
    session = Window.partitionBy(*keys)
    joined = group.select(
        "*", F.sum("c").over(session).alias("s_all"), F.count("c").over(session).alias("n_all"),
        F.max(F.when(F.col("metal") == gold, F.col("c"))).over(session).alias("c_gold"),
        F.max(F.when(F.col("metal") == gold, F.lit(1))).over(session).alias("has_gold"))
    s_peer = F.col("s_all") - F.coalesce(F.col("c"), F.lit(0).cast("decimal(24,3)"))
    n_peer = F.col("n_all") - F.when(F.col("c").isNotNull(), 1).otherwise(0)
    peer = F.when(n_peer > 0, (s_peer.cast("double") / n_peer.cast("double")))
    decoupled = F.when(F.col("c").isNull() | (n_peer == 0), F.lit(None).cast("boolean")).otherwise(
        (F.signum(F.col("c").cast("double")) != F.signum(s_peer.cast("double")))
        & (F.abs(F.col("c") * n_peer.cast("decimal(20,0)") - s_peer)
           > F.lit(band).cast("decimal(10,3)") * n_peer.cast("decimal(20,0)")))
    # Gold against the mean of the other listed metals (cross-multiplied).
    s_other = F.col("s_all") - F.col("c_gold")
    n_other = F.col("n_all") - 1
    lhs = F.col("c_gold") * n_other.cast("decimal(20,0)")
    sentiment = (F.when(F.col("has_gold").isNull() | F.col("c_gold").isNull() | (n_other <= 0),
                        F.lit(None).cast("string"))
                 .when(lhs > s_other, F.lit("RISK_OFF"))
                 .when(lhs < s_other, F.lit("RISK_ON"))
                 .otherwise(F.lit("NEUTRAL")))
    return joined.select(*keys, "metal", "session_pct_change", peer.alias("peer_pct"),
                         decoupled.alias("decoupled"), sentiment.alias("sentiment"))


def decoupling_sentiment(raw: DataFrame, as_of_us: int, band: float = DEFAULT_BAND,
                         metals: tuple[str, ...] = DEFAULT_METALS) -> DataFrame:
    """Metals moving against the others in the session, and the risk mood read from gold."""
    ends = metal_ends(session_ticks(raw, as_of_us).where(F.col("metal").isin(list(metals))))
    changes = ends.select("metal", round_half_away(
        pct_change(F.col("last.price_usd"), F.col("first.price_usd")), 3).alias("session_pct_change"))
    return _decoupling(changes, [], metals, band)


def sentiment_history(raw: DataFrame, band: float = DEFAULT_BAND,
                      metals: tuple[str, ...] = DEFAULT_METALS) -> DataFrame:
    """Risk reading and decoupled metals of every half-hourly session.

    Each session's group is the listed metals only, so the per-session list
    of decoupled metals is bounded by the metal list.
    """
    ends = session_summary(history_ticks(raw).where(F.col("metal").isin(list(metals))))
    changes = ends.select("as_of", "metal", round_half_away(
        pct_change(F.col("last.price_usd"), F.col("first.price_usd")), 3).alias("session_pct_change"))
    per_metal = _decoupling(changes, ["as_of"], metals, band)
    return per_metal.groupBy("as_of").agg(
        F.first("sentiment", ignorenulls=True).alias("sentiment"),
        F.count(F.when(F.col("decoupled"), F.lit(1))).alias("n_decoupled"),
        F.array_sort(F.coalesce(F.collect_list(F.when(F.col("decoupled"), F.col("metal"))),
                                F.array().cast("array<string>"))).alias("decoupled_metals"))


# -- gold / silver ratio -----------------------------------------------------

def _bucket_lasts(ticks: DataFrame, a: str, b: str) -> DataFrame:
    tick = F.struct(*TICK_ORDER, "price_usd")
    return (ticks.withColumn("bucket_start", bucket_start(F.col(TS), BUCKET_US))
            .groupBy("bucket_start")
            .agg(F.max(F.when(F.col("metal") == a, tick)).alias("la"),
                 F.max(F.when(F.col("metal") == b, tick)).alias("lb")))


def _ratio_path(buckets: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("bucket_start") if keys \
        else Window.orderBy("bucket_start")
    pa = F.last(F.col("la.price_usd"), ignorenulls=True).over(w)
    pb = F.last(F.col("lb.price_usd"), ignorenulls=True).over(w)
    path = buckets.select(*keys, "bucket_start", F.try_divide(pa, pb).alias("raw_ratio"))
    first = F.first("raw_ratio", ignorenulls=True).over(w)
    change = round_half_away(pct_change(F.col("raw_ratio"), first), 3)
    strength = (F.when(change.isNull(), F.lit(None).cast("string"))
                .when(change < 0, F.lit("STRONGER")).when(change > 0, F.lit("WEAKER"))
                .otherwise(F.lit("FLAT")))
    return path.select(*keys, "bucket_start", round_half_away(F.col("raw_ratio"), 4).alias("ratio"),
                       change.alias("ratio_pct_change"), strength.alias("b_strength"))


def ratio_trajectory(raw: DataFrame, as_of_us: int, a: str = "XAU", b: str = "XAG") -> DataFrame:
    """The a/b price ratio per 5-minute bucket of the session, carried forward.

    A falling ratio means ``b`` is STRONGER, a rising one WEAKER.  One
    session has at most 72 buckets, so its path is ordered in one task.
    """
    ticks = session_ticks(raw, as_of_us).where(F.col("metal").isin(a, b))
    return _ratio_path(_bucket_lasts(ticks, a, b), [])


def ratio_trajectory_history(raw: DataFrame, a: str = "XAU", b: str = "XAG") -> DataFrame:
    """The ratio path of every half-hourly session.

    The last prices per 5-minute bucket do not depend on the session, so
    they are computed once; each bucket row is then fanned out to its twelve
    sessions and the carry-forward runs per session (at most 72 rows each).
    """
    ticks = history_ticks(raw).where(F.col("metal").isin(a, b))
    buckets = _bucket_lasts(ticks, a, b)
    fanned = buckets.withColumn("as_of", F.explode(session_ends(F.col("bucket_start"))))
    return _ratio_path(fanned, ["as_of"])


# -- spikes across metals ----------------------------------------------------

def spike_scope(n_spiking: Column, n_metals: int) -> Column:
    """How widely a move was shared, from the number of metals that spiked together."""
    return (F.when(n_spiking == 0, F.lit("NONE"))
            .when(n_spiking == 1, F.lit("ISOLATED"))
            .when(n_spiking == n_metals, F.lit("COORDINATED"))
            .otherwise(F.lit("PARTIAL")))


def session_spikes(raw: DataFrame, metals: tuple[str, ...] = DEFAULT_METALS, threshold: float = 0.3) -> DataFrame:
    """Per half-hourly session with ticks of the metals: which of them spiked, and the widest scope.

    Ticks shrink to one row per half-hour and per five minutes with spikes
    before they are spread over the twelve sessions that cover them.
    """
    ticks = raw.where(F.col("metal").isin(list(metals)) & F.col(TS).isNotNull())
    quiet = (ticks.select(bucket_start(F.col(TS), SCHEDULE_US).alias("at")).distinct()
             .withColumn("spiking", F.array().cast("array<string>")))
    moved = (volatility_spikes(ticks, threshold).groupBy(bucket_start(F.col(TS), BUCKET_US).alias("at"))
             .agg(F.collect_set("metal").alias("spiking")))
    return (quiet.unionByName(moved).select("spiking", F.explode(session_ends(F.col("at"))).alias("as_of")).groupBy("as_of")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spiking")))).alias("spiking_metals"),
                 spike_scope(F.max(F.size("spiking")), len(metals)).alias("scope")))


def spike_coordination(raw: DataFrame, metals: tuple[str, ...] = DEFAULT_METALS,
                       threshold: float = 0.3,
                       segment_us: int = DEFAULT_SEGMENT_US) -> DataFrame:
    """Per 5-minute bucket with spikes: how many metals spiked and in which directions."""
    spikes = volatility_spikes(raw.where(F.col("metal").isin(list(metals))), threshold, segment_us)
    per_bucket = (spikes.withColumn("bucket_start", bucket_start(F.col(TS), BUCKET_US))
                  .groupBy("bucket_start")
                  .agg(F.count_distinct("metal").alias("n_spiking"),
                       F.min(F.signum("pct_change")).alias("lo"),
                       F.max(F.signum("pct_change")).alias("hi")))
    return per_bucket.select("bucket_start", "n_spiking", spike_scope(F.col("n_spiking"), len(metals)).alias("scope"),
                             (F.col("lo") == F.col("hi")).alias("same_direction"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), used by the tests.  Single-session queries end at the half-hour that
# closes the newest tick; history queries enumerate sessions from each slot.

_AS_OF = """p AS (
  SELECT to_timestamp((floor(epoch(max(ingestion_timestamp)) / 1800) + 1) * 1800) AS as_of
  FROM raw_prices)"""

_SESSION = f"""{_AS_OF},
s AS (
  SELECT r.* FROM raw_prices r, p
  WHERE r.metal IS NOT NULL
    AND r.ingestion_timestamp >= p.as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < p.as_of)"""

_HISTORY = """h AS (
  SELECT r.*, to_timestamp((floor(epoch(ingestion_timestamp) / 1800) + k.j) * 1800) AS as_of
  FROM raw_prices r, range(1, 13) k(j)
  WHERE ingestion_timestamp IS NOT NULL)"""


def _r(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


TREND_SUMMARY_SQL = f"""
WITH {_SESSION},
e AS (
  SELECT metal, arg_min(price_usd, (ingestion_timestamp, event_id)) AS start_price,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS end_price
  FROM s GROUP BY metal),
c AS (SELECT *, {_r("((end_price - start_price) / NULLIF(start_price, 0) * 100)", 3)} AS pct FROM e)
SELECT metal, start_price, end_price, pct,
       CASE WHEN pct IS NULL THEN NULL WHEN pct > 0.3 THEN 'UP' WHEN pct < -0.3 THEN 'DOWN'
            ELSE 'SIDEWAYS' END AS trend
FROM c
"""

TREND_SUMMARY_HISTORY_SQL = f"""
WITH {_HISTORY},
e AS (
  SELECT as_of, metal, arg_min(price_usd, (ingestion_timestamp, event_id)) AS start_price,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS end_price
  FROM h WHERE metal IS NOT NULL GROUP BY as_of, metal),
c AS (SELECT *, {_r("((end_price - start_price) / NULLIF(start_price, 0) * 100)", 3)} AS pct FROM e)
SELECT as_of, metal, start_price, end_price, pct,
       CASE WHEN pct IS NULL THEN NULL WHEN pct > 0.3 THEN 'UP' WHEN pct < -0.3 THEN 'DOWN'
            ELSE 'SIDEWAYS' END AS trend
FROM c
"""

_MOMENTUM_SELECT = f"""
  SELECT {{keys}} metal, {_r("f", 3)} AS first_half_pct, {_r("g", 3)} AS second_half_pct,
         CASE WHEN f IS NULL OR g IS NULL THEN NULL WHEN abs(g) > abs(f) THEN 'ACCELERATING'
              WHEN abs(g) < abs(f) THEN 'COOLING' ELSE 'STEADY' END AS momentum
  FROM (SELECT *, (pv - first_price) / NULLIF(first_price, 0) * 100 AS f,
               (last_price - pv) / NULLIF(pv, 0) * 100 AS g FROM e)
"""

HALF_SESSION_MOMENTUM_SQL = f"""
WITH {_AS_OF},
a AS (
  SELECT r.* FROM raw_prices r, p
  WHERE r.ingestion_timestamp >= p.as_of - INTERVAL 6 HOUR AND r.ingestion_timestamp < p.as_of),
m AS (
  SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us(min(ingestion_timestamp))
         + (epoch_us(max(ingestion_timestamp)) - epoch_us(min(ingestion_timestamp))) // 2) AS mid
  FROM a),
e AS (
  SELECT metal, arg_min(price_usd, (ingestion_timestamp, event_id)) AS first_price,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS last_price,
         arg_max(price_usd, (ingestion_timestamp, event_id))
           FILTER (WHERE ingestion_timestamp <= m.mid) AS pv
  FROM a, m WHERE metal IS NOT NULL GROUP BY metal)
{_MOMENTUM_SELECT.format(keys="")}
"""

MOMENTUM_LABEL_HISTORY_SQL = f"""
WITH {_HISTORY},
m AS (
  SELECT as_of, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us(min(ingestion_timestamp))
         + (epoch_us(max(ingestion_timestamp)) - epoch_us(min(ingestion_timestamp))) // 2) AS mid
  FROM h GROUP BY as_of),
e AS (
  SELECT h.as_of, metal, arg_min(price_usd, (ingestion_timestamp, event_id)) AS first_price,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS last_price,
         arg_max(price_usd, (ingestion_timestamp, event_id))
           FILTER (WHERE ingestion_timestamp <= m.mid) AS pv
  FROM h JOIN m ON h.as_of = m.as_of WHERE metal IS NOT NULL GROUP BY h.as_of, metal)
{_MOMENTUM_SELECT.format(keys="as_of,")}
"""

_DECOUPLING = """
d AS (
  SELECT {keys} metal, c,
         (sum(c) OVER k - coalesce(c, 0)) AS s_peer,
         (count(c) OVER k - CASE WHEN c IS NULL THEN 0 ELSE 1 END) AS n_peer,
         max(CASE WHEN metal = 'XAU' THEN c END) OVER k AS c_gold,
         max(CASE WHEN metal = 'XAU' THEN 1 END) OVER k AS has_gold,
         sum(c) OVER k AS s_all, count(c) OVER k AS n_all
  FROM c WINDOW k AS (PARTITION BY {part})),
o AS (
  SELECT {keys} metal, c::DOUBLE AS session_pct_change,
         CASE WHEN n_peer > 0 THEN s_peer::DOUBLE / n_peer END AS peer_pct,
         CASE WHEN c IS NULL OR n_peer = 0 THEN NULL
              ELSE sign(c) <> sign(s_peer) AND abs(c * n_peer - s_peer) > 0.3 * n_peer END
           AS decoupled,
         CASE WHEN has_gold IS NULL OR c_gold IS NULL OR n_all - 1 <= 0 THEN NULL
              WHEN c_gold * (n_all - 1) > s_all - c_gold THEN 'RISK_OFF'
              WHEN c_gold * (n_all - 1) < s_all - c_gold THEN 'RISK_ON'
              ELSE 'NEUTRAL' END AS sentiment
  FROM d)"""

DECOUPLING_SENTIMENT_SQL = f"""
WITH {_SESSION},
e AS (
  SELECT metal, arg_min(price_usd, (ingestion_timestamp, event_id)) AS f,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS l
  FROM s WHERE metal IN ('XAU', 'XAG', 'XPT', 'XPD') GROUP BY metal),
c AS (SELECT metal, {_r("((l - f) / NULLIF(f, 0) * 100)", 3)}::DECIMAL(24, 3) AS c FROM e),
{_DECOUPLING.format(keys="", part="1")}
SELECT metal, session_pct_change, peer_pct, decoupled, sentiment FROM o
"""

SENTIMENT_HISTORY_SQL = f"""
WITH {_HISTORY},
e AS (
  SELECT as_of, metal, arg_min(price_usd, (ingestion_timestamp, event_id)) AS f,
         arg_max(price_usd, (ingestion_timestamp, event_id)) AS l
  FROM h WHERE metal IN ('XAU', 'XAG', 'XPT', 'XPD') GROUP BY as_of, metal),
c AS (SELECT as_of, metal, {_r("((l - f) / NULLIF(f, 0) * 100)", 3)}::DECIMAL(24, 3) AS c FROM e),
{_DECOUPLING.format(keys="as_of,", part="as_of")}
SELECT as_of, max(sentiment) AS sentiment, count(*) FILTER (WHERE decoupled) AS n_decoupled,
       coalesce(list_sort(list(metal) FILTER (WHERE decoupled)), []::VARCHAR[]) AS decoupled_metals
FROM o GROUP BY as_of
"""

_RATIO = """
b AS (
  SELECT {keys} to_timestamp(floor(epoch(ingestion_timestamp) / 300) * 300) AS bucket_start,
         arg_max(price_usd, (ingestion_timestamp, event_id)) FILTER (WHERE metal = 'XAU') AS la,
         arg_max(price_usd, (ingestion_timestamp, event_id)) FILTER (WHERE metal = 'XAG') AS lb
  FROM {src} WHERE metal IN ('XAU', 'XAG') GROUP BY ALL),
q AS (
  SELECT {keys} bucket_start,
         last_value(la IGNORE NULLS) OVER w / NULLIF(last_value(lb IGNORE NULLS) OVER w, 0) AS x
  FROM b WINDOW w AS ({part} ORDER BY bucket_start)),
z AS (
  SELECT *, (x - first_value(x IGNORE NULLS) OVER w) / NULLIF(first_value(x IGNORE NULLS) OVER w, 0)
             * 100 AS y
  FROM q WINDOW w AS ({part} ORDER BY bucket_start))"""

RATIO_TRAJECTORY_SQL = f"""
WITH {_SESSION},
{_RATIO.format(keys="", src="s", part="")}
SELECT bucket_start, {_r("x", 4)} AS ratio, {_r("y", 3)} AS ratio_pct_change,
       CASE WHEN y IS NULL THEN NULL WHEN {_r("y", 3)} < 0 THEN 'STRONGER'
            WHEN {_r("y", 3)} > 0 THEN 'WEAKER' ELSE 'FLAT' END AS b_strength
FROM z
"""

RATIO_TRAJECTORY_HISTORY_SQL = f"""
WITH {_HISTORY},
{_RATIO.format(keys="as_of,", src="h", part="PARTITION BY as_of")}
SELECT as_of, bucket_start, {_r("x", 4)} AS ratio, {_r("y", 3)} AS ratio_pct_change,
       CASE WHEN y IS NULL THEN NULL WHEN {_r("y", 3)} < 0 THEN 'STRONGER'
            WHEN {_r("y", 3)} > 0 THEN 'WEAKER' ELSE 'FLAT' END AS b_strength
FROM z
"""

SPIKE_COORDINATION_SQL = """
WITH x AS (
  SELECT metal, ingestion_timestamp,
         (price_usd - lag(price_usd) OVER w) / NULLIF(lag(price_usd) OVER w, 0) * 100 AS x
  FROM raw_prices
  WHERE metal IN ('XAU', 'XAG', 'XPT', 'XPD') AND ingestion_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id)),
b AS (
  SELECT to_timestamp(floor(epoch(ingestion_timestamp) / 300) * 300) AS bucket_start,
         count(DISTINCT metal) AS n_spiking, min(sign(x)) AS lo, max(sign(x)) AS hi
  FROM x WHERE abs(x) > 0.3 GROUP BY 1)
SELECT bucket_start, n_spiking,
       CASE WHEN n_spiking = 1 THEN 'ISOLATED' WHEN n_spiking = 4 THEN 'COORDINATED'
            ELSE 'PARTIAL' END AS scope,
       lo = hi AS same_direction
FROM b
"""
