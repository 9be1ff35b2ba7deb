"""The tick topic: decode, validate and conform messages; encode ticks as messages.

A message value is UTF-8 JSON ``{"metal", "price_usd", "api_timestamp",
"ingestion_timestamp", "airflow_run_id"}`` with naive ISO timestamps in UTC.
Decoding never stops on a bad record: undecodable values keep their raw text
and every rejected record carries a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.ids import tick_key_id
from aurum.functions.text import TS_ISO_MICROS, json_object
from aurum.schemas import TICK_MESSAGE

REASON_CORRUPT = "corrupt"
REASON_MISSING_PRICE = "missing_price"
REASON_BAD_PRICE = "bad_price"
MESSAGE_FIELDS = [f.name for f in TICK_MESSAGE.fields]


def _decode(value: Column) -> tuple[Column, Column]:
    """(top-level raw fields or NULL when not an object, typed message fields)."""
    typed = F.from_json(value, TICK_MESSAGE)
    # Of texts, only "NaN" and "Infinity" are decoded as numbers; they stay texts.
    price = typed["price_usd"]
    number = F.when(_is_finite(price) | ~value.rlike(r'"price_usd"\s*:\s*"'), price)
    return json_object(value), typed.withField("price_usd", number)


def _is_finite(number: Column) -> Column:
    return ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))


# Date and time in ISO layout; an offset may follow and is dropped.
_ISO_TIME = r"^\s*(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"


def _wall_time(text: Column | str) -> Column:
    """The written date and time read as UTC without any shift; NULL when it isn't ISO text."""
    return F.try_to_timestamp(F.nullif(F.regexp_extract(text, _ISO_TIME, 1), F.lit("")))


def read_tick_messages(messages: DataFrame) -> DataFrame:
    """Topic records decoded into the message fields; undecodable ones keep ``corrupt``.

    Timestamps stay text here.  ``price_usd`` is a double only for a JSON
    number; unknown keys are ignored.
    """
    raw, typed = _decode(F.col("value"))
    ok = raw.isNotNull()
    cols = [F.when(ok, typed[name]).alias(name) for name in MESSAGE_FIELDS]
    return messages.select("partition", "offset", F.col("timestamp").alias("broker_time"), *cols,
                           F.when(~ok, F.col("value")).alias("corrupt"))


def validate_ticks(messages: DataFrame) -> DataFrame:
    """Every record with ``valid`` and, for rejects, a reason.

    Valid means the value is a JSON object whose ``price_usd`` is a finite
    number; zero and negative prices, odd metals and absent timestamps pass.
    Carries the raw value and the decoded fields for the next steps.
    """
    raw, typed = _decode(F.col("value"))
    price = typed["price_usd"]
    present = F.coalesce(F.map_contains_key(raw, F.lit("price_usd")), F.lit(False)) \
        & F.try_element_at(raw, F.lit("price_usd")).isNotNull()
    finite = price.isNotNull() & _is_finite(price)
    reason = (F.when(raw.isNull(), F.lit(REASON_CORRUPT))
              .when(~present, F.lit(REASON_MISSING_PRICE))
              .when(~finite, F.lit(REASON_BAD_PRICE)))
    return messages.select("topic", "partition", "offset", "timestamp", "value",
                           reason.isNull().alias("valid"), reason.alias("reason"),
                           *[typed[name].alias(name) for name in MESSAGE_FIELDS])


def conform_ticks(validated: DataFrame) -> DataFrame:
    """Valid records in the stored schema: timestamps read as UTC, date added.

    Absent fields become NULL; metal and run id are kept as given.
    """
    ts = _wall_time(F.col("ingestion_timestamp"))
    return (validated.where(F.col("valid"))
            .select("topic", "partition", "offset", "metal", "price_usd",
                    _wall_time(F.col("api_timestamp")).alias("api_timestamp"),
                    ts.alias("ingestion_timestamp"), "airflow_run_id",
                    F.to_date(ts).alias("ingestion_date")))


def stamp_ticks(conformed: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add ``event_id`` from the natural key and ``processed_at`` (the write time).

    A redelivered message gets the same id as its first delivery, so the
    stored table can be deduplicated by id.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return conformed.withColumn(
        "event_id", tick_key_id(F.col("metal"), F.col("ingestion_timestamp"),
                                F.col("airflow_run_id"))).withColumn("processed_at", stamp)


def encode_tick_messages(ticks: DataFrame) -> DataFrame:
    """One JSON message per tick with all five fields, NULLs written as null.

    Timestamps are naive ISO text in UTC with six fraction digits, as on the
    topic; non-ASCII text is written as is.
    """
    payload = F.struct(*[F.col(c) for c in MESSAGE_FIELDS])
    value = F.to_json(payload, {"ignoreNullFields": "false", "timestampFormat": TS_ISO_MICROS})
    return ticks.select(value.alias("value"))


def decode_tick_values(values: DataFrame) -> DataFrame:
    """Message values back to typed ticks (timestamps read as UTC)."""
    typed = F.from_json(F.col("value"), TICK_MESSAGE)
    return values.select(
        "value", typed["metal"].alias("metal"), typed["price_usd"].alias("price_usd"),
        F.try_to_timestamp(typed["api_timestamp"]).alias("api_timestamp"),
        F.try_to_timestamp(typed["ingestion_timestamp"]).alias("ingestion_timestamp"),
        typed["airflow_run_id"].alias("airflow_run_id"))


def publish_tick_messages(ticks: DataFrame, path: str | None = None,
                          kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Write tick messages to the topic, or as text files offline; return the messages.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic`` ...) the
    messages go to Kafka with every replica acknowledging and bounded
    retries; otherwise they are written as text files at ``path``.
    """
    messages = encode_tick_messages(ticks)
    if kafka_options:
        options = {"kafka.acks": "all", "kafka.retries": "5",
                   "kafka.request.timeout.ms": "30000", **kafka_options}
        messages.write.format("kafka").options(**options).save()
    elif path:
        messages.write.mode("append").text(path)
    return messages


def tick_id(ticks: DataFrame) -> Column:
    """The natural-key identifier of a tick row (see ``stamp_ticks``)."""
    return tick_key_id(ticks["metal"], ticks["ingestion_timestamp"], ticks["airflow_run_id"])
