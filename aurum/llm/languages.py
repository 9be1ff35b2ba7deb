"""Language of web pages by fusing several kinds of evidence.

The text gives likelihoods under letter-triple models.  The markup's declared
language and the address suffix add how often each goes with a language.  The
prior is the host's own mix of languages, smoothed by its domain's, and that by
the whole collection's.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.hashing import GOLDEN
from aurum.llm.storage import stored
from aurum.session import ship_package

FEATURES = 1 << 14
WEIGHT = 40.0  # letter triples that a text counts for at most: they depend on each other
STRENGTH = 5.0  # pages that a parent's mix counts for in its children's

_OPENING = re.compile(r"<(?:(script|style|nav|footer)\b|!--)", re.I)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav", "footer")} | {"comment": re.compile("-->")}
_DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"


def page_text(html: str) -> str:
    """The text of a page without tags, comments, scripts, styles, menus and footers.

    What is opened but never closed counts as a plain tag.  Every closing tag
    that is missing is looked for only once, so broken pages take no longer.
    """
    parts, at, missing = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        opening, end = _OPENING.match(html, start), None
        if opening:
            kind = (opening[1] or "comment").lower()
            end = kind not in missing and _CLOSING[kind].search(html, opening.end())
            if not end:
                missing.add(kind)
        stop = end.end() if end else html.find(">", start) + 1
        if not stop:
            break
        parts.append(html[at:start])
        at = stop
    return " ".join([*parts, html[at:]])


def _triples(text: str | None) -> np.ndarray:
    """Hash buckets of all letter triples (as bytes)."""
    raw = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint64)
    if len(raw) < 3:
        return np.zeros(0, np.int64)
    names = (raw[:-2] << np.uint64(16)) | (raw[1:-1] << np.uint64(8)) | raw[2:]
    return ((names * GOLDEN) >> np.uint64(50)).astype(np.int64)


def _language_counts(batches):
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for name, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            totals.setdefault(name, np.zeros(FEATURES, np.int64))
            totals[name] += np.bincount(_triples(text), minlength=FEATURES)
        rows = [(name, int(f), int(total[f])) for name, total in totals.items() for f in np.flatnonzero(total)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
            names=["lang", "feature", "count"])


def language_models(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log probabilities of letter triples for each value of ``lang``, from all of its ``text``."""
    counts = (examples.where("lang is not null").select("lang", "text")
              .mapInArrow(_language_counts, "lang string, feature long, count long")
              .groupBy("lang", "feature").agg(F.sum("count").alias("count")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), FEATURES), 0.5)
    table[[names.index(x) for x in counts["lang"]], counts["feature"].astype(int)] += counts["count"]
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _likelihoods(shared):
    def run(batches):
        table = shared.value
        for batch in batches:
            out = []
            for html in batch.column("html").to_pylist():
                found = _triples(page_text(html or ""))
                scores = table[:, found].mean(axis=1) * min(len(found), WEIGHT) if len(found) else np.zeros(len(table))
                out.append((scores - scores.max()).tolist())
            yield batch.drop_columns(["html"]).append_column("text_evidence", pa.array(out, pa.list_(pa.float64())))
    return run


def page_languages(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """The likeliest language of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``, ``examples`` ``lang`` and
    ``text``; other columns are ignored.  Returns one row per page: ``page_id``,
    ``host``, ``declared`` (language in the markup), ``text_language`` (by text
    alone), ``language`` and ``probability``.  Missing evidence (null or empty
    markup, no declaration, no address) leaves the rest to decide; ties go to
    the first language by name.  Without examples there is no language.
    Repeated pages are judged alike.
    """
    spark = pages.sparkSession
    ship_package(spark)
    names, table = language_models(examples)
    if not names:
        return pages.select("page_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("host", "string"), ("declared", "string"), ("text_language", "string"), ("language", "string"),
            ("probability", "double"))])
    named = F.array(*map(F.lit, names))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    read = pages.select(
        "page_id", "html", host.alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1)).alias("declared"))
    read = stored(read.mapInArrow(
        _likelihoods(spark.sparkContext.broadcast(table)),
        "page_id long, host string, declared string, text_evidence array<double>")
        .withColumn("text_language", F.get(named, F.array_position("text_evidence", F.array_max("text_evidence")).cast("int") - 1))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("domain", F.substring_index("host", ".", -2)), "pages")

    def counted(*by: str) -> DataFrame:
        """Pages of each language, in the order of ``names``, for each value."""
        return read.groupBy(*by).agg(F.array(*[
            F.count(F.when(F.col("text_language") == name, 1)).cast("double") for name in names]).alias("own"))

    def smoothed(parent):
        """Own counts mixed with the parent's shares."""
        size = F.aggregate("own", F.lit(0.0), lambda total, n: total + n)
        return F.zip_with("own", parent, lambda n, share: (n + STRENGTH * share) / (size + STRENGTH))

    even = F.array_repeat(F.lit(1 / len(names)), len(names))
    whole = F.array(*map(F.lit, counted().select(smoothed(even)).first()[0]))
    # The domain's mix, then the host's within it.
    domains = counted("domain").select("domain", smoothed(whole).alias("shares"))
    hosts = (counted("host", "domain").join(domains, "domain")
             .select("host", smoothed(F.col("shares")).alias("prior")))
    # How much likelier a declaration or suffix is with a language than overall.
    evidence = lambda by, name: counted(by).select(
        by, F.zip_with(smoothed(whole), whole, lambda share, usual: F.log(share / usual)).alias(name))
    fused = (read.join(hosts, "host").join(evidence("declared", "declared_evidence"), "declared")
             .join(evidence("suffix", "suffix_evidence"), "suffix"))
    total = F.zip_with(
        F.zip_with("text_evidence", F.transform("prior", lambda share: F.log(share)), lambda a, b: a + b),
        F.zip_with("declared_evidence", "suffix_evidence", lambda a, b: a + b), lambda a, b: a + b)
    best = F.array_max("total")
    return (fused.withColumn("total", total).select(
        "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), "text_language",
        F.get(named, F.array_position("total", best).cast("int") - 1).alias("language"),
        (1 / F.aggregate("total", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - best))).alias("probability")))


def run_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with models from the documents' known languages."""
    return page_languages(spark.read.parquet(f"{folder}/pages.parquet"),
                          spark.read.parquet(f"{folder}/documents.parquet"))
