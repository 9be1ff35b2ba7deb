"""Quality rules: counts over whole texts and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed one- and two-word features:
one from documents that people marked as good, one from the whole corpus.
A second ratio, of words in documents marked as toxic against others, finds
the few words that give a toxic text away.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
FEATURES = 1 << 14
EXAMPLES = 50_000  # trusted documents used at most
SMOOTHING = 1000.0
THRESHOLD = -0.05
TOXIC_SHARE = 0.02  # part of the toxic examples that a telling word is in, at least
TOXIC_RATIO = 3.0  # log ratio of its shares in toxic and other examples, at least
TOXIC_EVIDENCE = 12.0  # that ratio times the toxic examples with the word: rules out chance
TOXIC_SCORE = 6.0  # summed ratios of different words from which a text is toxic
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "base_failed", "kept", "likelihood_ratio")


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def _neighbours(items: str) -> Column:
    """A hash of each item and the one after it."""
    count = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), count), F.slice(items, F.lit(2), count), lambda a, b: F.xxhash64(a, b))


def _bucket(name: Column, features: int) -> Column:
    return F.pmod(name, F.lit(features)).cast("int")


def count_rules(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``words``, ``pairs`` and the rule counts of the whole text.

    ``word_chars`` counts code points in words, ``n_symbols`` markup-like
    characters, ``n_dup_lines`` lines with a word that repeat an earlier line,
    ``n_repeat_words`` words inside three-word windows that occur twice or more.
    A null or empty text counts 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    plain = reduce(lambda rest, symbol: F.replace(rest, F.lit(symbol), F.lit("")), SYMBOLS, text)
    counted = docs.select(
        "*", words_of(F.col("text")).alias("words"),
        (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    counted = counted.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    counted = counted.withColumn("pairs", _neighbours("words")).withColumn("_windows", _neighbours("pairs"))
    # Windows as (hash, position) in order of hash: equal neighbours repeat.  Most
    # texts repeat none and need no sorting.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    after = lambda items: F.slice(items, F.lit(2), F.size(items))
    counted = counted.withColumn("_ranked", F.sort_array(F.transform(
        F.when(repeats, F.col("_windows")).otherwise(F.array().cast("array<bigint>")),
        lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    again = F.zip_with("_ranked", after("_ranked"), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    counted = counted.withColumn("_again", F.sort_array(F.array_distinct(F.flatten(F.array_compact(again)))))
    covered = F.aggregate(
        F.zip_with("_again", after("_again"), lambda at, then: F.least(
            F.coalesce(then - at, F.lit(3)), F.lit(3))), F.lit(0), lambda total, new: total + new)
    return counted.withColumn("n_repeat_words", covered.cast("long")).drop("_lines", "_windows", "_ranked", "_again")


def feature_weights(docs: DataFrame, trusted: DataFrame, features: int = FEATURES,
                    examples: int = EXAMPLES) -> list[float]:
    """Log-likelihood ratio of each hash bucket: trusted documents against all.

    ``trusted`` holds ids of good documents in ``doc_id``; repeats and nulls
    don't matter.  At most ``examples`` of them, chosen by hash, are used, which
    bounds the broadcast; the corpus counts cover every document.  The driver
    gets ``features`` sums whatever the size of the corpus.
    """
    good = (trusted.where("doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).withColumn("good", F.lit(1)))
    names = F.concat(F.transform("words", lambda word: _bucket(F.xxhash64(word), features)),
                     F.transform("pairs", lambda pair: _bucket(pair, features)))
    counts = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
              .join(F.broadcast(good), "doc_id", "left").withColumn("pairs", _neighbours("words"))
              .select("good", F.explode(names).alias("feature"))
              .groupBy("feature").agg(F.count("*").alias("raw"), F.count("good").alias("good")).collect())
    raw, aim = [0] * features, [0] * features
    for row in counts:
        raw[row["feature"]], aim[row["feature"]] = row["raw"], row["good"]
    if not sum(aim):
        return [0.0] * features
    # One unit of the corpus distribution smooths the trusted counts.
    size, total = sum(raw), sum(aim)
    prior = [(n + 1) / (size + features) for n in raw]
    return [math.log((n + SMOOTHING * p) / (total + SMOOTHING) / p) for n, p in zip(aim, prior)]


def _plain_names(words: str) -> Column:
    """Hashes of words in lower case, without punctuation after them."""
    return F.transform(words, lambda word: F.xxhash64(F.lower(F.rtrim(word, F.lit(".,;:!?")))))


def toxic_words(docs: DataFrame, marked: DataFrame, examples: int = EXAMPLES) -> dict[int, float]:
    """Words by hash that tell toxic documents from others, with their log ratios.

    ``marked`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``examples`` of
    either kind, chosen by hash, are used, which bounds the broadcast.  A word
    must be in ``TOXIC_SHARE`` of the toxic examples, so few are returned.
    """
    marks = marked.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for kind in (0, 1)]
    # The null in front counts the examples themselves.
    names = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(_plain_names("words")))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .select("toxic", words_of(F.col("text")).alias("words")).select("toxic", F.explode(names).alias("name"))
              .groupBy("name").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")))
    totals = counts.where("name is null").first()
    if not totals or not totals["toxic"]:
        return {}
    ratio = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1) * (totals["other"] + 1) / (F.col("other") + 0.5))
    telling = counts.where(F.col("name").isNotNull() & (F.col("toxic") >= TOXIC_SHARE * totals["toxic"])).select(
        "name", "toxic", ratio.alias("ratio")).where((F.col("ratio") >= TOXIC_RATIO) & (F.col("ratio") * F.col("toxic") >= TOXIC_EVIDENCE))
    return {row["name"]: row["ratio"] for row in telling.collect()}


def _toxicity(words: str, ratios: dict[int, float]) -> Column:
    """Summed ratios of the different telling words of a text."""
    if not ratios:
        return F.lit(0.0)
    listed = lambda values, kind: F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    names = listed(ratios, "bigint")
    table = F.map_from_arrays(names, listed(ratios.values(), "double"))
    return F.aggregate(F.array_intersect(_plain_names(words), names), F.lit(0.0),
                       lambda total, name: total + F.element_at(table, name))


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                  marked: DataFrame | None = None) -> DataFrame:
    """``docs`` with the rule counts, the mean log-likelihood ratio and the verdict.

    Needs ``doc_id`` and ``text``; every other column stays.  Adds ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated
    windows), ``likelihood_ratio`` (0 without words) and ``kept``: not
    ``base_failed``, a ratio of at least ``threshold`` and not toxic.  Null and
    empty texts fail.  Without trusted documents every ratio is 0; without
    ``marked`` (see ``toxic_words``) no text counts as toxic.  Equal texts get
    equal verdicts, and rows are judged each on its own.
    """
    weights = feature_weights(docs, trusted)
    telling = toxic_words(docs, marked) if marked is not None else {}
    # One constant: thousands of separate literals would slow down the planning.
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    weight = lambda name: F.get(table, _bucket(name, len(weights)))
    total = (F.aggregate("words", F.lit(0.0), lambda sum_, word: sum_ + weight(F.xxhash64(word)))
             + F.aggregate("pairs", F.lit(0.0), lambda sum_, pair: sum_ + weight(pair)))
    own = [c for c in docs.columns if c not in COUNTS]
    counted = count_rules(docs.select("doc_id", "text", F.struct(*own).alias("_row")))
    n_features = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return (counted.withColumn("likelihood_ratio", total / n_features)
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= threshold)
                        & (_toxicity("words", telling) < TOXIC_SCORE))
            .select("_row.*", *COUNTS))


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids that people marked as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and quality verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules(docs.select("doc_id", "text"), good_documents(labels), marked=labels).drop("text")
