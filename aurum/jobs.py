"""Ready-made jobs: each takes a SparkSession and a folder of Parquet tables.

A folder holds one ``<table>.parquet`` per table (``raw_prices``,
``enriched_analysis``, ``questions`` ...).  Every job reads whole tables and
returns a lazy DataFrame; jobs that must write (sinks, stored completions,
stream checkpoints) write below the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Where a job needs a session end (``as_of``) and none is given, it uses the
half-hour that closes the newest tick: the moment a scheduled run right after
the latest poll would have used as "now".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum import streaming
from aurum.functions.time import FRESHNESS_US, SESSION_US, latest_close, to_micros
from aurum.operators import (
    answers, checks, dedup, history, models, prices, prompts, quoted_prices, reports, retrieval, signals,
    tracing,
)
from aurum.plans import consolidate, enrich, ingest
from aurum.session import fresh_path, use_utc, work_dir
from aurum.sources import exports, messages, quotes, read_table, tables
from aurum.streaming import ingest as stream_ingest
from aurum.streaming import live


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "raw_prices")


def _session_end(raw: DataFrame, as_of) -> int:
    if as_of is not None:
        return to_micros(as_of)
    close = latest_close(raw)
    return close if close is not None else 0


# -- price analytics ---------------------------------------------------------

def run_lookback_ticks(spark: SparkSession, folder: str, as_of=None,
                       duration_us: int = SESSION_US) -> DataFrame:
    """Raw rows of the trailing six hours before ``as_of``."""
    raw = _raw(spark, folder)
    return prices.lookback_ticks(raw, _session_end(raw, as_of), duration_us)


def run_session_change(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each session tick with its change from the metal's first session price."""
    raw = _raw(spark, folder)
    return prices.session_change(raw, _session_end(raw, as_of))


def run_market_snapshot(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Latest price, session change and trend icon of every metal."""
    raw = _raw(spark, folder)
    return prices.market_snapshot(raw, _session_end(raw, as_of))


def run_latest_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored tick of each metal."""
    return prices.latest_tick(_raw(spark, folder))


def run_freshness_gate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Whether ticks arrived in the 30 minutes before ``as_of``."""
    raw = _raw(spark, folder)
    return prices.freshness_gate(raw, _session_end(raw, as_of), FRESHNESS_US)


def run_window_bounds(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Earliest and latest tick time of the session."""
    raw = _raw(spark, folder)
    return prices.window_bounds(raw, _session_end(raw, as_of))


def run_tick_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every tick from the same metal's previous tick."""
    return prices.tick_change(_raw(spark, folder))


def run_volatility_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Moves beyond 0.3 % over all history, newest first."""
    return prices.volatility_spikes(_raw(spark, folder))


def run_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly open, high, low and close prices of each metal."""
    return prices.price_bars(_raw(spark, folder))


# -- whole-history sessions --------------------------------------------------

def run_sliding_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every row once per half-hourly six-hour session that covers it."""
    return history.sliding_sessions(_raw(spark, folder))


def run_session_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Session change of every tick in every half-hourly session."""
    return history.session_change_history(_raw(spark, folder))


def run_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """The market snapshot of every half-hourly session."""
    return history.snapshot_history(_raw(spark, folder))


def run_session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the four metals each half-hourly session has ticks for."""
    return history.session_coverage(_raw(spark, folder))


def run_freshness_gate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which scheduled runs had fresh ticks, over all history."""
    return history.freshness_gate_history(_raw(spark, folder))


def run_late_data_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis runs whose session gained ticks afterwards, and what those change."""
    return history.late_data_impact(_analysis(spark, folder), _raw(spark, folder))


def run_analysis_schedule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missed, incomplete and unexpected analysis runs by half hour."""
    return history.analysis_schedule_audit(_analysis(spark, folder), _raw(spark, folder))


# -- market questions --------------------------------------------------------

def run_trend_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """UP / DOWN / SIDEWAYS per metal in the session."""
    raw = _raw(spark, folder)
    return signals.trend_summary(raw, _session_end(raw, as_of))


def run_trend_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trend labels of every half-hourly session."""
    return signals.trend_summary_history(_raw(spark, folder))


def run_half_session_momentum(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """First against second half move of each metal in the session."""
    raw = _raw(spark, folder)
    return signals.half_session_momentum(raw, _session_end(raw, as_of))


def run_momentum_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum labels of every half-hourly session."""
    return signals.momentum_label_history(_raw(spark, folder))


def run_decoupling_sentiment(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Decoupled metals and the risk mood of the session."""
    raw = _raw(spark, folder)
    return signals.decoupling_sentiment(raw, _session_end(raw, as_of))


def run_sentiment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Risk mood and decoupled metals of every half-hourly session."""
    return signals.sentiment_history(_raw(spark, folder))


def run_ratio_trajectory(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Gold/silver ratio path of the session in 5-minute steps."""
    raw = _raw(spark, folder)
    return signals.ratio_trajectory(raw, _session_end(raw, as_of))


def run_ratio_trajectory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Gold/silver ratio paths of every half-hourly session."""
    return signals.ratio_trajectory_history(_raw(spark, folder))


def run_spike_coordination(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes per 5-minute bucket across the four metals."""
    return signals.spike_coordination(_raw(spark, folder))


# -- analysis-table reports --------------------------------------------------

def _analysis(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "enriched_analysis")


def run_latest_session_results(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows of the most recent analysis run."""
    return reports.latest_session_results(_analysis(spark, folder))


def run_momentum_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Stored answers to the gold momentum question, newest first."""
    return reports.momentum_tracker(_analysis(spark, folder))


def run_ratio_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored answers to the gold/silver ratio question, newest first."""
    return reports.ratio_history(_analysis(spark, folder))


def run_rag_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that stored fewer than five answer rows."""
    return reports.rag_quality_monitor(_analysis(spark, folder))


def run_rag_quality_monitor_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Runs without a real answer to every current question."""
    return reports.rag_quality_monitor_strict(_analysis(spark, folder),
                                              read_table(spark, folder, "questions"))


# -- answers -------------------------------------------------------------------

def run_split_answers_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Completions cut at every number marker, pieces numbered by position."""
    use_utc(spark)
    return answers.split_answers_positional(read_table(spark, folder, "completions"))


def run_split_answers_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Completions cut at line-start markers, filed under the written number."""
    use_utc(spark)
    return answers.split_answers_numbered(read_table(spark, folder, "completions"))


def run_align_answers(spark: SparkSession, folder: str, mode: str = "numbered") -> DataFrame:
    """One answer row per run and question, padded with N/A."""
    use_utc(spark)
    return answers.align_answers(read_table(spark, folder, "completions"),
                                 read_table(spark, folder, "questions"), mode)


def run_answer_alignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose positional answers land under the wrong question."""
    use_utc(spark)
    return answers.answer_alignment_audit(read_table(spark, folder, "completions"),
                                          read_table(spark, folder, "questions"))


# -- retrieval, prompts and models ------------------------------------------------

def _vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, folder, "chunk_vectors"), read_table(spark, folder, "query_vectors")


def run_retrieve_top_k(spark: SparkSession, folder: str, k: int = retrieval.DEFAULT_K) -> DataFrame:
    """Exact k nearest chunks of every session for every stored query."""
    chunks, queries = _vectors(spark, folder)
    return retrieval.retrieve_top_k(chunks, queries, k)


def run_approx_retrieve_top_k(spark: SparkSession, folder: str,
                              k: int = retrieval.DEFAULT_K) -> DataFrame:
    """Approximate k nearest chunks (sketch shortlist, exact re-rank)."""
    chunks, queries = _vectors(spark, folder)
    return retrieval.approx_retrieve_top_k(chunks, queries, k)


def run_assemble_context(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieved chunk texts of each session and query, in rank order."""
    chunks, queries = _vectors(spark, folder)
    return retrieval.assemble_context(retrieval.nearest_chunks(chunks, queries))


def run_question_block(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered question block."""
    use_utc(spark)
    return prompts.question_block(read_table(spark, folder, "questions"))


def _session_prompts(spark: SparkSession, folder: str) -> DataFrame:
    chunks, queries = _vectors(spark, folder)
    block = prompts.question_block(read_table(spark, folder, "questions")).first()["block"]
    block_query = queries.where(F.col("query_id") == prompts.BLOCK_QUERY_ID)
    contexts = retrieval.assemble_context(retrieval.nearest_chunks(chunks, block_query))
    return prompts.build_prompts(contexts, block or "")


def run_build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The analyst prompt of every session, from its retrieved context."""
    return _session_prompts(spark, folder)


def run_generate_completions(spark: SparkSession, folder: str, generator=None,
                             store: str | None = None) -> DataFrame:
    """One stored generation per session prompt (stand-in generator by default)."""
    generator = generator or models.ContextEchoGenerator()
    store = store or fresh_path(spark, "completions")
    pending = models.pending_prompts(spark, _session_prompts(spark, folder), store)
    return models.store_completions(spark, models.generate_completions(pending, generator), store)


def run_embed_chunks(spark: SparkSession, folder: str, embedder=None) -> DataFrame:
    """The embedder's vector of every chunk text (stand-in embedder by default)."""
    embedder = embedder or models.TokenHashEmbedder()
    chunks, _ = _vectors(spark, folder)
    return models.embed_texts(chunks.select("chunk_id", "text"), embedder).select(
        "chunk_id", "embedding")


def run_render_session_chunks(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Chunk text of every tick of the session."""
    raw = _raw(spark, folder)
    return prompts.render_session_chunks(raw, _session_end(raw, as_of))


def run_render_history_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk text of every tick in every half-hourly session."""
    return prompts.render_history_chunks(_raw(spark, folder))


# -- ingestion: landed responses and the tick topic ----------------------------

def _responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "quote_responses")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "tick_messages")


def run_read_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses decoded with a fixed schema."""
    return quotes.read_quote_responses(_responses(spark, folder)).drop("_rates_object", "body")


def run_check_quote_responses(spark: SparkSession, folder: str,
                              rejects_path: str | None = None) -> DataFrame:
    """Accepted and rejected responses; rejects are written apart with body and reason."""
    checked = quotes.check_quote_responses(_responses(spark, folder))
    rejects_path = rejects_path or fresh_path(spark, "quote-rejects")
    (checked.where(~F.col("accepted")).select("fetched_at", "run_id", "body", "reason")
     .write.mode("append").parquet(rejects_path))
    return checked.select("fetched_at", "run_id", "accepted", "has_rates", "reason")


def run_unpivot_quote_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of every USD-quoted symbol of the accepted responses."""
    checked = quotes.check_quote_responses(_responses(spark, folder))
    return quotes.unpivot_quote_rates(checked, metals=None)


def run_poll_quotes_to_ticks(spark: SparkSession, folder: str,
                             metals: str = quotes.DEFAULT_METALS,
                             out_path: str | None = None) -> DataFrame:
    """Tick messages of the configured metals, published as text and read back."""
    out_path = out_path or fresh_path(spark, "poll")
    ticks, rejects = quotes.poll_quotes_to_ticks(_responses(spark, folder), metals)
    rejects.write.mode("append").parquet(f"{out_path}/rejects")
    messages.publish_tick_messages(ticks, path=f"{out_path}/messages")
    published = spark.read.schema("value string").text(f"{out_path}/messages")
    return messages.decode_tick_values(published).drop("value")


def run_ingest_quotes_to_raw(spark: SparkSession, folder: str,
                             metals: str = quotes.DEFAULT_METALS,
                             table_path: str | None = None) -> DataFrame:
    """Landed responses straight into the raw table (no topic); rerun-safe."""
    table_path = table_path or fresh_path(spark, "raw-prices")
    return ingest.ingest_quotes_to_raw(spark, _responses(spark, folder), table_path, metals)


def run_read_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded into message fields, undecodable text kept."""
    return messages.read_tick_messages(_messages(spark, folder))


def run_validate_ticks(spark: SparkSession, folder: str,
                       rejects_path: str | None = None) -> DataFrame:
    """Valid flag and reject reason of every topic record; rejects written apart."""
    validated = messages.validate_ticks(_messages(spark, folder))
    rejects_path = rejects_path or fresh_path(spark, "tick-rejects")
    (validated.where(~F.col("valid")).select("topic", "partition", "offset", "value", "reason")
     .write.mode("append").parquet(rejects_path))
    return validated.select("partition", "offset", "valid", "reason")


def run_conform_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic records in the stored schema."""
    conformed = messages.conform_ticks(messages.validate_ticks(_messages(spark, folder)))
    return conformed.drop("topic")


def run_publish_tick_messages(spark: SparkSession, folder: str,
                              out_path: str | None = None) -> DataFrame:
    """Every stored tick as a topic message (written as text offline)."""
    out_path = out_path or fresh_path(spark, "tick-messages")
    messages.publish_tick_messages(_raw(spark, folder), path=out_path)
    published = spark.read.schema("value string").text(out_path)
    return messages.decode_tick_values(published).select("value", "metal", "ingestion_timestamp")


# -- stored tables -------------------------------------------------------------

def run_write_raw_prices(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The raw table written partitioned by day and clustered, read back."""
    path = path or fresh_path(spark, "raw-prices")
    tables.write_raw_prices(spark, _raw(spark, folder), path)
    return tables.read_raw_table(spark, path)


def run_write_analysis_once(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The analysis rows appended once to a run-date-partitioned table, read back."""
    path = path or fresh_path(spark, "enriched-analysis")
    tables.write_analysis_once(spark, _analysis(spark, folder), path)
    return tables.read_analysis_table(spark, path)


def run_create_tables(spark: SparkSession, folder: str, location: str | None = None,
                      raw_name: str = "raw_prices", analysis_name: str = "enriched_analysis") -> DataFrame:
    """Both catalogue tables created anew and loaded; rows per daily partition, read by name."""
    raw, analysis = _raw(spark, folder), _analysis(spark, folder)
    tables.create_tables(spark, location or work_dir(spark), raw_name, analysis_name)
    tables.write_raw_prices(spark, raw, raw_name)
    tables.write_analysis_once(spark, analysis, analysis_name)
    return tables.partition_sizes(spark, {"raw_prices": (raw_name, "ingestion_date"),
                                          "enriched_analysis": (analysis_name, "run_date")})


def run_stamp_tick_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Natural-key identifier and stamping time of every stored tick."""
    return dedup.stamp_tick_ids(_raw(spark, folder))


def run_dedup_raw_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll of a metal."""
    return dedup.dedup_raw_ticks(_raw(spark, folder))


def run_export_reports_json(spark: SparkSession, folder: str,
                            base_path: str | None = None) -> DataFrame:
    """The three analysis reports saved as JSON; what was written."""
    base_path = base_path or fresh_path(spark, "exports")
    return exports.export_reports_json(spark, _analysis(spark, folder), base_path)


def run_read_report_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of saved report files (multi-line JSON arrays)."""
    use_utc(spark)
    return exports.read_report_exports(read_table(spark, folder, "report_exports"))


# -- analysis runs -------------------------------------------------------------

def run_enrich_session(spark: SparkSession, folder: str, as_of=None,
                       config: enrich.EnrichConfig | None = None,
                       table_path: str | None = None) -> DataFrame:
    """One analysis run at ``as_of`` (stand-in models by default)."""
    raw = _raw(spark, folder)
    table_path = table_path or fresh_path(spark, "enriched-analysis")
    return enrich.enrich_session(spark, raw, read_table(spark, folder, "questions"),
                                 _session_end(raw, as_of), config, table_path=table_path)


def run_enrich_backfill(spark: SparkSession, folder: str,
                        config: enrich.EnrichConfig | None = None,
                        table_path: str | None = None) -> DataFrame:
    """Every half-hourly analysis run of the history in one job."""
    raw = _raw(spark, folder)
    table_path = table_path or fresh_path(spark, "enriched-analysis")
    return enrich.enrich_backfill(spark, raw, read_table(spark, folder, "questions"), config,
                                  table_path=table_path)


def run_rerun_incomplete_runs(spark: SparkSession, folder: str,
                              config: enrich.EnrichConfig | None = None,
                              table_path: str | None = None) -> DataFrame:
    """Complete replacement runs for stored runs with missing answer rows."""
    raw = _raw(spark, folder)
    table_path = table_path or fresh_path(spark, "enriched-analysis")
    return enrich.rerun_incomplete_runs(spark, _analysis(spark, folder), raw,
                                        read_table(spark, folder, "questions"), config,
                                        table_path=table_path)


# -- streams -------------------------------------------------------------------------

def _stream_raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return streaming.stream_table(spark, folder, "raw_prices")


def _run_stream(df: DataFrame, write_batch, base: str, output_mode: str = "update") -> None:
    """Process what has arrived since the last run with the same ``base`` folder."""
    streaming.drain(df.writeStream.outputMode(output_mode).foreachBatch(write_batch), f"{base}/_checkpoint")


def run_consume_ticks_to_raw(spark: SparkSession, folder: str,
                             table_path: str | None = None) -> DataFrame:
    """The tick topic consumed as a stream into the raw table; the table after draining."""
    use_utc(spark)
    base = table_path or fresh_path(spark, "consumed")
    query = stream_ingest.consume_ticks_to_raw(
        streaming.stream_table(spark, folder, "tick_messages"), f"{base}/raw_prices",
        f"{base}/rejects", f"{base}/_checkpoint")
    query.awaitTermination()
    return tables.read_raw_table(spark, f"{base}/raw_prices")


def run_load_raw_layer(spark: SparkSession, folder: str, table: str | None = None,
                       state_path: str | None = None) -> DataFrame:
    """Stored ticks, the tick topic and landed responses in one raw price table."""
    raw = _raw(spark, folder)
    return ingest.load_raw_layer(
        spark, raw, streaming.stream_table(spark, folder, "tick_messages"), _responses(spark, folder),
        table or fresh_path(spark, "raw-layer"), state_path or fresh_path(spark, "raw-layer-state"))


def run_dedup_tick_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Each poll of a metal passed on once from the tick stream.

    Like all stream jobs here, it keeps its result and its progress below
    ``base`` (default: a new folder); called again with the same folder, it
    goes on with what has arrived since.
    """
    use_utc(spark)
    base = base or fresh_path(spark, "dedup-stream")
    deduped = stream_ingest.dedup_tick_stream(streaming.stream_table(spark, folder, "tick_messages"))
    streaming.drain(deduped.writeStream.format("parquet").option("path", f"{base}/data")
                    .outputMode("append"), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/data")


def run_stream_latest_prices(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Newest tick of each metal, maintained from a stream of stored ticks."""
    base = base or fresh_path(spark, "latest-prices")
    _run_stream(live.latest_prices(_stream_raw(spark, folder)), live.write_latest_prices(f"{base}/view"), base)
    return live.read_latest_prices(spark, f"{base}/view")


def run_stream_window_counts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Rows per 30-minute window, maintained from a stream of stored ticks."""
    base = base or fresh_path(spark, "window-counts")
    _run_stream(live.window_counts(_stream_raw(spark, folder)), live.write_window_counts(f"{base}/view"), base)
    return live.read_window_counts(spark, f"{base}/view")


def run_stream_session_windows(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """First/last price and change of every six-hour session, from a stream."""
    base = base or fresh_path(spark, "session-windows")
    _run_stream(live.slot_state(_stream_raw(spark, folder)), live.write_session_windows(f"{base}/view"), base)
    return live.read_session_windows(spark, f"{base}/view")


def run_stream_volatility_spikes(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Spikes kept correct while ticks stream in, late ones included."""
    base = base or fresh_path(spark, "live-spikes")
    writer = live.write_spike_batch(spark, f"{base}/ticks", f"{base}/tails", f"{base}/spikes")
    _run_stream(_stream_raw(spark, folder), writer, base, "append")
    return live.read_spikes(spark, f"{base}/spikes")


def run_stream_enrichment(spark: SparkSession, folder: str, config: enrich.EnrichConfig | None = None,
                          base: str | None = None) -> DataFrame:
    """Analysis rows written as the stream closes each half-hour session."""
    base = base or fresh_path(spark, "live-enrichment")
    writer = live.write_enrichment_batch(spark, f"{base}/ticks", read_table(spark, folder, "questions"),
                                         config or enrich.EnrichConfig(), f"{base}/completions",
                                         f"{base}/enriched_analysis")
    _run_stream(_stream_raw(spark, folder), writer, base, "append")
    return tables.read_analysis_table(spark, f"{base}/enriched_analysis")


# -- answer checks ---------------------------------------------------------------------

def run_momentum_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored momentum answers against the computed momentum of gold."""
    return checks.momentum_answer_check(_analysis(spark, folder), _raw(spark, folder))


def run_ratio_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratio answers against silver's computed strength."""
    return checks.ratio_answer_check(_analysis(spark, folder), _raw(spark, folder))


def run_trend_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trend answers, metal by metal, against the computed trends."""
    return checks.trend_answer_check(_analysis(spark, folder), _raw(spark, folder))


def run_quoted_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every dollar price quoted in a stored answer against the prices of its session."""
    return quoted_prices.quoted_price_check(_analysis(spark, folder), _raw(spark, folder))


def run_sentiment_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored answers on decoupling against the computed mood and decoupled metals."""
    return checks.sentiment_answer_check(_analysis(spark, folder), _raw(spark, folder))


def run_trace_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks per polling run and metal in the responses, on the topic and in the raw table."""
    return tracing.trace_polls(_responses(spark, folder), _messages(spark, folder), _raw(spark, folder))


def run_spike_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored answers on volatility against the spikes of their sessions."""
    return checks.spike_answer_check(_analysis(spark, folder), _raw(spark, folder))


def run_context_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each metal the retrieved chunks of a session show the model."""
    return retrieval.context_coverage(*_vectors(spark, folder))


def run_consolidate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Clean five-minute prices per metal, written by date and read back."""
    base = fresh_path(spark, "consolidated")
    consolidate.consolidate_prices(_raw(spark, folder), f"{base}/prices", f"{base}/rejects")
    return spark.read.parquet(f"{base}/prices").select("metal", "slot_start", "price_usd", "polls")
