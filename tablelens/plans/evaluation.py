"""Evaluation over a data-set folder: normalize, compare, score, summarize, log."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import compare, evaluate, sqltext
from tablelens.plans.sqllog import valid_questions
from tablelens.sources.tables import data_set_dir, job_dir, path_exists, read_table, write_once

PAIR = ["run_id", "question_id"]
LOG_COLUMNS = ["run_timestamp", "total_questions", "correct", "accuracy", "avg_attempts_per_question", "questions_needing_self_correction"]


def _attempts(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "sql_attempts")


def _normalized(spark, data_dir) -> DataFrame:
    return compare.normalize_result_cells(read_table(spark, data_dir, "result_rows"),
                                          valid_questions(spark, data_dir))


def normalize_result_cells(spark, data_dir):
    return _normalized(spark, data_dir)


def compare_results_exact(spark, data_dir):
    return compare.compare_exact(_normalized(spark, data_dir))


def compare_results_tolerance(spark, data_dir):
    return compare.compare_tolerance(_normalized(spark, data_dir), valid_questions(spark, data_dir))


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    The normalized result rows feed both comparisons and the notes; writing
    them once cuts the lineage, so the recorded rows are parsed a single time
    and a lost executor recomputes from the written copy.
    """
    path = job_dir(spark, "evaluations", "work", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scores(spark: SparkSession, data_dir: str, normalized: DataFrame | None = None) -> DataFrame:
    attempts = _attempts(spark, data_dir)
    normalized = normalized if normalized is not None else _written(_normalized(spark, data_dir), spark, "normalized")
    return evaluate.score_questions(valid_questions(spark, data_dir), sqltext.resolve_attempts(attempts),
                                    attempts, normalized)


def score_questions(spark, data_dir):
    return scores(spark, data_dir)


def mismatch_notes(spark, data_dir):
    normalized = _written(_normalized(spark, data_dir), spark, "normalized")
    failed = scores(spark, data_dir, normalized).where(F.col("verdict") == evaluate.MISMATCH)
    return compare.mismatch_notes(normalized, failed)


def eval_summary(spark, data_dir):
    return evaluate.eval_summary(scores(spark, data_dir), _attempts(spark, data_dir))


def eval_breakdown(spark, data_dir):
    normalized = _written(_normalized(spark, data_dir), spark, "normalized")
    s = scores(spark, data_dir, normalized)
    notes = compare.mismatch_notes(normalized, s.where(F.col("verdict") == evaluate.MISMATCH))
    return evaluate.eval_breakdown(s, evaluate.mismatch_detail(notes))


def _log(spark, data_dir, log: str | None = None) -> DataFrame:
    """The accuracy log at the path ``log``, or the one that the data set came with."""
    return spark.read.parquet(log) if log else read_table(spark, data_dir, "eval_run_log")


def run_history(spark, data_dir, log: str | None = None):
    return evaluate.run_history(_log(spark, data_dir, log))


def accuracy_trend(spark, data_dir, log: str | None = None):
    return evaluate.accuracy_trend(_log(spark, data_dir, log))


def working_log(spark: SparkSession, data_dir: str) -> str:
    """The path of the data set's own accuracy log, which starts as a copy of the one it came with."""
    path = data_set_dir(spark, data_dir, "evaluations", "run_log")
    if not path_exists(spark, path + "/_SUCCESS"):
        _log(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def eval_accuracy_by_suite(spark, data_dir):
    return evaluate.eval_accuracy_by_suite(scores(spark, data_dir), valid_questions(spark, data_dir))


def question_regressions(spark, data_dir):
    return evaluate.question_regressions(scores(spark, data_dir), _attempts(spark, data_dir))


def suite_regressions(spark, data_dir):
    scored = _written(scores(spark, data_dir), spark, "scores")
    return evaluate.suite_regressions(scored, _attempts(spark, data_dir), valid_questions(spark, data_dir))


def compare_runs(spark, data_dir):
    """Questions gained and lost between each two runs."""
    return evaluate.compare_runs(_written(scores(spark, data_dir), spark, "scores"), _attempts(spark, data_dir))


def logged_run(spark: SparkSession, data_dir: str, kind: str, run_time: dt.datetime | None,
               evaluate_into: Callable[[str], DataFrame]) -> tuple[str, DataFrame]:
    """Run an evaluation and append its summary to :func:`working_log` once; returns its folder and the summary.

    ``evaluate_into`` writes below the folder that it is given and returns the summary rows. The run time names the
    evaluation, and is written down before its work begins. An evaluation of this ``kind`` that was stopped before it
    reached the log is taken up again under its own time, so no summary is appended twice.
    """
    log, pending = working_log(spark, data_dir), data_set_dir(spark, data_dir, "evaluations", f"pending-{kind}")

    def logged(stamp: str) -> bool:
        return spark.read.parquet(log).where(F.col("run_timestamp") == stamp).limit(1).count() > 0

    stamp = (run_time or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%S.%f")
    if run_time is None and path_exists(spark, pending + "/_SUCCESS"):
        begun = spark.read.parquet(pending).first()["run_timestamp"]
        stamp = stamp if logged(begun) else begun
    spark.createDataFrame([(stamp,)], "run_timestamp string").write.mode("overwrite").parquet(pending)
    run_dir = data_set_dir(spark, data_dir, "evaluations", kind, stamp.replace(":", ""))
    summary = write_once(spark, run_dir + "/summary", lambda: evaluate_into(run_dir).withColumn("run_timestamp", F.lit(stamp)))
    if not logged(stamp):
        summary.select(*LOG_COLUMNS).write.mode("append").parquet(log)
    return run_dir, summary


def evaluate_runs(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Score every run, store the scores, append one summary per run to :func:`working_log`."""
    def score_into(run_dir: str) -> DataFrame:
        return evaluate.eval_summary(write_once(spark, run_dir + "/scores", lambda: scores(spark, data_dir)), _attempts(spark, data_dir))

    _, summary = logged_run(spark, data_dir, "runs", run_time, score_into)
    return summary.select("run_id", *LOG_COLUMNS)
