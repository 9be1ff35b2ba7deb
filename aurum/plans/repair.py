"""Corrections of the stored analysis log, each as a complete new version.

A versioned log is a folder with one subfolder per version.  Readers take the
newest version that was written in full, so a correction that fails midway
changes nothing, and earlier versions stay to compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.operators.answers import NOT_ANSWERED, align_answers, question_list
from aurum.schemas import ANALYSIS_COLUMNS
from aurum.session import list_paths


def _versions(spark: SparkSession, log: str, marker: str = "") -> list[int]:
    found = list_paths(spark, f"{log.rstrip('/')}/version-*{marker}")
    return sorted(int(path.split("/version-")[-1].split("/")[0]) for path in found)


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """The newest complete version of a log."""
    number = _versions(spark, log, "/_SUCCESS")[-1]
    return spark.read.parquet(f"{log.rstrip('/')}/version-{number}")


def write_log(spark: SparkSession, rows: DataFrame, log: str) -> None:
    """Add a version; it counts once all of it is written.

    Nothing else may write to the log meanwhile.
    """
    number = max(_versions(spark, log), default=0) + 1
    (rows.withColumn("run_date", F.to_date("run_at")).hint("rebalance", "run_date")
     .sortWithinPartitions("run_date", "run_id")
     .write.partitionBy("run_date").parquet(f"{log.rstrip('/')}/version-{number}"))


def repaired_rows(log: DataFrame, completions: DataFrame, questions: DataFrame) -> DataFrame:
    """The log's rows with answers put under their own questions, and ``changed``.

    A run is repaired if its completion numbers at least one answer and all of
    its logged questions are current ones.  It then has one row per question,
    and keeps its time and the widest data window it was logged with.  Other
    runs keep their rows.
    """
    current = [question for _, question in question_list(questions)]
    answers = align_answers(completions, questions)
    answered = answers.where(F.col("answer") != NOT_ANSWERED).select("run_id").distinct()
    runs = (log.groupBy("run_id").agg(
        F.min("run_at").alias("run_at"), F.min("data_window_start").alias("data_window_start"),
        F.max("data_window_end").alias("data_window_end"), F.min(F.col("question").isin(current)).alias("is_current"))
        .where("is_current").join(answered, "run_id", "left_semi"))
    logged = log.select("run_id", "question", "answer").distinct().withColumn("as_logged", F.lit(True))
    repaired = (answers.join(runs, "run_id").join(logged, ["run_id", "question", "answer"], "left")
                .select(*ANALYSIS_COLUMNS, F.col("as_logged").isNull().alias("changed")))
    return repaired.unionByName(log.join(runs, "run_id", "left_anti").select(
        *ANALYSIS_COLUMNS, F.lit(False).alias("changed")))


def repair_analysis_log(spark: SparkSession, log: str, completions: DataFrame, questions: DataFrame) -> DataFrame:
    """Add a repaired version to a versioned log and return it; see ``repaired_rows``."""
    write_log(spark, repaired_rows(read_log(spark, log), completions, questions), log)
    return read_log(spark, log).select(*ANALYSIS_COLUMNS, "changed")
