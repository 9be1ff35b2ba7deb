"""Where polled prices get lost between the provider, the topic and the raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.sources.messages import conform_ticks, validate_ticks
from aurum.sources.quotes import DEFAULT_METALS, poll_quotes_to_ticks

STAGES = ("quoted", "sent", "stored")


def trace_polls(responses: DataFrame, messages: DataFrame, raw: DataFrame, metals=DEFAULT_METALS) -> DataFrame:
    """Ticks per polling run and metal at each stage, and the first stage that has none.

    ``quoted`` counts usable prices in landed responses, ``sent`` valid topic
    records, ``stored`` different rows of the raw table.  ``lost_at`` says
    which step a run's missing metal didn't reach: ``TOPIC`` or ``STORE``.
    Each stage is counted before the shuffle; null runs and metals are keys too.
    """
    quoted = poll_quotes_to_ticks(responses, metals)[0].where(F.abs("price_usd") < float("inf"))
    stages = dict(zip(STAGES, (quoted, conform_ticks(validate_ticks(messages)), raw.distinct())))
    key, never = ["airflow_run_id", "metal"], F.lit(None).cast("timestamp")
    rows = [frame.select(*key, *[F.lit(int(name == stage)).alias(name) for name in STAGES],
                         (F.col("processed_at") if stage == "stored" else never).alias("at"))
            for stage, frame in stages.items()]
    counts = reduce(DataFrame.unionByName, rows).groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in STAGES], F.min("at").alias("first_stored_at"))
    return counts.withColumn("lost_at", F.expr("CASE WHEN stored > 0 THEN NULL WHEN sent > 0 THEN 'STORE' ELSE 'TOPIC' END"))
