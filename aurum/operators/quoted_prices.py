"""Dollar prices quoted in answers, checked against the prices of their session.

Each answer has a time range of its own.  To find the nearest price in it
without pairing every quote with every tick, time is cut into blocks of a few
lengths: a tick is filed under its block of each length, and a range is
covered by few whole blocks, large ones inside and small ones at its ends.
Within a block, quotes and prices are sorted together, so that the nearest
prices stand right before and after each quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.text import fixed_2dp
from aurum.operators.prices import TS

# Block lengths in microseconds, each a quarter of the one before: 36 minutes to half a second.
BLOCKS_US = tuple(1 << bits for bits in range(31, 18, -2))
AMOUNT = r"\$([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"


def quoted_amounts(analysis: DataFrame) -> DataFrame:
    """Every different dollar amount in each answer, with the answer's time range in microseconds."""
    found = F.regexp_extract_all("answer", F.lit(AMOUNT), F.lit(1))
    amount = F.explode(F.transform(found, lambda text: F.replace(text, F.lit(","), F.lit("")).cast("double")))
    return analysis.select("run_id", "question", F.unix_micros("data_window_start").alias("start"),
                           F.unix_micros("data_window_end").alias("end"), amount.alias("amount")).distinct()


def _range(first: Column, end: Column) -> Column:
    """The whole numbers from ``first`` up to but not including ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _blocks(length: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda number: F.struct(F.lit(length).cast("long").alias("length"), number.alias("number")))


def covering_blocks(start: Column, end: Column) -> Column:
    """Whole blocks, as (length, number), that cover all of ``[start, end]`` but its outermost bits."""
    parts, outer = [], None
    for length in BLOCKS_US:
        first, last = F.ceil(start / F.lit(length)), F.floor((end + 1) / F.lit(length))
        numbers = _range(first, last)
        if outer is not None:  # four blocks fill one of the length before
            inner_first, inner_last = outer[0] * 4, outer[1] * 4
            numbers = F.when(outer[0] < outer[1], F.concat(_range(first, inner_first), _range(inner_last, last))).otherwise(numbers)
        parts.append(_blocks(length, numbers))
        outer = (first, last)
    return F.concat(*parts)


def _nearest_in_blocks(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """The prices right below and above each quote, in each block that covers its range."""
    filed = prices.select("price", F.explode(F.array(*[
        F.struct(F.lit(length).cast("long").alias("length"), F.floor(F.col("at") / F.lit(length)).alias("number"))
        for length in BLOCKS_US])).alias("block")).distinct()
    asked = quotes.select("*", F.explode(covering_blocks(F.col("start"), F.col("end"))).alias("block"))
    rows = asked.withColumn("price", F.lit(None).cast("double")).unionByName(filed, allowMissingColumns=True)
    value = F.coalesce("price", "amount")
    nearest = lambda order: F.last("price", ignorenulls=True).over(
        Window.partitionBy("block").orderBy(order, F.col("amount").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    return (rows.select("*", nearest(value.asc()).alias("below"), nearest(value.desc()).alias("above"))
            .where("amount is not null")
            .select(*quotes.columns, F.explode(F.array("below", "above")).alias("nearest")).where("nearest is not null"))


def quoted_price_check(analysis: DataFrame, raw: DataFrame) -> DataFrame:
    """Whether the session had each dollar price that its answers quote, and the nearest one it had.

    A price supports an amount if it reads the same with two decimals.  On a
    tie the lower price is the nearest; both are empty for a range without prices.
    """
    quotes = quoted_amounts(analysis)
    prices = raw.where(F.col(TS).isNotNull() & (F.abs("price_usd") < float("inf"))).select(
        F.unix_micros(TS).alias("at"), F.col("price_usd").alias("price"))
    # What whole blocks leave at either end lies within one of the shortest blocks.
    shortest = F.lit(BLOCKS_US[-1])
    ends = quotes.select("*", F.explode(F.array_distinct(F.array(
        F.floor(F.col("start") / shortest), F.floor(F.col("end") / shortest)))).alias("number"))
    at_ends = (ends.join(prices.withColumn("number", F.floor(F.col("at") / shortest)), "number")
               .where("at between start and end").select(*quotes.columns, F.col("price").alias("nearest")))
    found = _nearest_in_blocks(quotes, prices).unionByName(at_ends)
    same = fixed_2dp(F.col("nearest")).try_cast("double") == F.col("amount")
    best = found.groupBy("run_id", "question", "amount").agg(
        F.min(F.struct(F.abs(F.col("nearest") - F.col("amount")), "nearest")).alias("best"), F.max(same).alias("supported"))
    keys = ["run_id", "question", "amount"]
    return quotes.select(*keys).distinct().join(best, keys, "left").select(
        *keys, F.col("best.nearest").alias("nearest_price"), F.coalesce("supported", F.lit(False)).alias("supported"))


QUOTED_PRICE_CHECK_SQL = r"""
WITH q AS (
  SELECT DISTINCT run_id, question, data_window_start AS s, data_window_end AS e,
         unnest(list_transform(regexp_extract_all(answer, '\$([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)', 1),
                               lambda x: replace(x, ',', '')::DOUBLE)) AS amount
  FROM enriched_analysis),
p AS (
  SELECT q.*, price_usd AS price FROM q LEFT JOIN raw_prices
  ON ingestion_timestamp BETWEEN s AND e AND isfinite(price_usd))
SELECT run_id, question, amount, arg_min(price, (abs(price - amount), price)),
       coalesce(bool_or(printf('%.2f', price)::DOUBLE = amount), false)
FROM p GROUP BY ALL
"""
