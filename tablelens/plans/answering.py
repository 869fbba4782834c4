"""The question-to-SQL job and the other model-backed steps, over a data-set folder.

Each function takes ``(spark, data_dir, model)``; ``model`` is the caller's
``(system, prompt) -> text`` function. Model replies are written once per
round below the session's shared work folder and read back, so later actions
and task retries never call the model again for the same round.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import assistant, checks, compare, drift, evaluate, profiling, sqltext
from tablelens.plans.sqllog import guarded_session, valid_questions
from tablelens.sources import baselines as bl
from tablelens.sources.tables import checkpointed, data_set_dir, job_dir, path_exists, read_table

SALES = "sales_transactions"


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def schema_text(spark: SparkSession, data_dir: str, table: str = SALES):
    """The table's description from its latest catalog snapshot, as a scalar column."""
    schemas = sqltext.describe_schemas(read_table(spark, data_dir, "catalog_columns"))
    return schemas.where(F.col("table_name") == table).select("description").scalar()


def sql_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = sqltext.describe_schemas(read_table(spark, data_dir, "catalog_columns"))
    return sqltext.build_sql_prompts(valid_questions(spark, data_dir), schemas, SALES)


def complete_prompts(spark, data_dir, model, run_dir: str | None = None,
                     concurrency: int = assistant.CALLS_AT_ONCE):
    """One reply (or the failure) per SQL request of the valid questions."""
    run_dir = run_dir or job_dir(spark, "answers", uuid.uuid4().hex)
    replies = assistant.complete_prompts(sql_prompts(spark, data_dir), model, assistant.SQL_SYSTEM, concurrency=concurrency)
    return _persist(replies.select("question_id", "reply", "error"), os.path.join(run_dir, "replies"))


def ask_distinct_prompts(spark: SparkSession, data_dir: str, model, model_name: str, store: str | None = None,
                         concurrency: int = assistant.CALLS_AT_ONCE, calls_per_write: int = 16 * assistant.CALLS_AT_ONCE) -> DataFrame:
    """Each distinct SQL request of the valid questions with the model's reply; no request is paid for twice.

    ``store`` is a table of finished replies by model name and prompt, by default the data set's own. Prompts that it
    lacks are sent, and their replies stored, ``calls_per_write`` at a time, so a stop costs the calls of one such
    portion at most. Failed calls are not stored: their reply is NULL now, and the next run sends them again.
    """
    store = store or data_set_dir(spark, data_dir, "model_replies")
    read = lambda: spark.read.schema("model string, prompt string, reply string").parquet(store).where(F.col("model") == model_name)
    if not path_exists(spark, store):
        spark.createDataFrame([], "model string, prompt string, reply string").write.mode("append").parquet(store)
    prompts = _persist(sql_prompts(spark, data_dir).groupBy("prompt").agg(F.count(F.lit(1)).alias("questions")),
                       job_dir(spark, "answers", uuid.uuid4().hex, "prompts"))
    new = prompts.select("prompt").join(read().select("prompt"), "prompt", "left_anti")
    portions = max(1, -(-new.count() // calls_per_write))
    new = checkpointed(new.withColumn("portion", F.pmod(F.xxhash64("prompt"), F.lit(portions))))
    for portion in range(portions):
        replies = assistant.complete_prompts(new.where(F.col("portion") == portion).select("prompt"), model, assistant.SQL_SYSTEM, concurrency=concurrency)
        replies.where(F.col("reply").isNotNull()).select(F.lit(model_name).alias("model"), "prompt", "reply").write.mode("append").parquet(store)
    return prompts.join(read().groupBy("prompt").agg(F.min("reply").alias("reply")), "prompt", "left")


def generate_sql(spark, data_dir, model, run_dir: str | None = None,
                     concurrency: int = assistant.CALLS_AT_ONCE):
    """Candidate SQL per valid question (fences and outer white space removed)."""
    run_dir = run_dir or job_dir(spark, "answers", uuid.uuid4().hex)
    out = assistant.generate_sql(sql_prompts(spark, data_dir), model, concurrency)
    return _persist(out, os.path.join(run_dir, "generated"))


def repair_failed_sql(spark, data_dir, model, run_dir: str | None = None,
                     concurrency: int = assistant.CALLS_AT_ONCE):
    """New SQL for each logged failed attempt that still has attempts left."""
    run_dir = run_dir or job_dir(spark, "answers", uuid.uuid4().hex)
    inputs = sqltext.repair_prompts(read_table(spark, data_dir, "sql_attempts"), valid_questions(spark, data_dir))
    out = assistant.repair_failed_sql(inputs, schema_text(spark, data_dir), model, concurrency)
    return _persist(out, os.path.join(run_dir, "repaired"))


def _check_and_run(spark: SparkSession, attempts: DataFrame, run_dir: str, max_rows: int, preview_rows: int) -> DataFrame:
    """Status of each attempt's SQL: run read-only and capped, errors kept."""
    runs, rows = assistant.run_guarded_queries(spark, attempts.where(F.col("sql").isNotNull()), run_dir, max_rows)
    return (attempts.join(assistant.run_summary(runs, rows, preview_rows), "sql", "left")
            .select("question_id", "attempt", "sql",
                    F.when(F.col("status") == "ok", "success").otherwise("error").alias("status"),
                    F.when(F.col("sql").isNull(), F.coalesce(F.col("model_error"), F.lit("no reply")))
                    .when(F.col("status") == "rejected",
                          F.concat(F.lit("not run: "), F.col("error")))
                    .otherwise(F.col("error")).alias("error"),
                    "row_count", "preview"))


def answer_questions(spark: SparkSession, data_dir: str, model, max_attempts: int = 3,
                     max_rows: int = 200, preview_rows: int = 20,
                     concurrency: int = assistant.CALLS_AT_ONCE) -> DataFrame:
    """Generate, check, run, repair (within ``max_attempts``) and explain, per valid question.

    The loop runs at most ``max_attempts`` rounds over the whole question table;
    each round's replies and statuses are written before the next round reads them.
    """
    session = guarded_session(spark, data_dir)
    run_dir = job_dir(spark, "answers", uuid.uuid4().hex)
    questions = valid_questions(spark, data_dir)
    text = schema_text(spark, data_dir)
    gen = assistant.generate_sql(sql_prompts(spark, data_dir), model, concurrency)
    current = _persist(gen.select("question_id", F.lit(1).alias("attempt"), "sql", "model_error"),
                       os.path.join(run_dir, "attempt=1", "sql"))
    rounds = [_persist(_check_and_run(session, current, os.path.join(run_dir, "attempt=1", "run"), max_rows, preview_rows),
                       os.path.join(run_dir, "attempt=1", "status"))]
    for attempt in range(2, max_attempts + 1):
        failed = rounds[-1].where(F.col("status") == "error")
        if failed.limit(1).count() == 0:
            break
        inputs = (failed.join(questions.select("question_id", "question"), "question_id")
                  .select(F.lit(0).cast("long").alias("run_id"), "question_id",
                          F.lit(attempt).alias("next_attempt"), "question",
                          F.col("sql").alias("prior_sql"),
                          sqltext.first_error_line(F.col("error")).alias("error_line")))
        repaired = assistant.repair_failed_sql(inputs, text, model, concurrency).select(
            "question_id", "attempt", "sql", "model_error")
        current = _persist(repaired, os.path.join(run_dir, f"attempt={attempt}", "sql"))
        rounds.append(_persist(_check_and_run(session, current, os.path.join(run_dir, f"attempt={attempt}", "run"), max_rows, preview_rows),
                               os.path.join(run_dir, f"attempt={attempt}", "status")))
    allr = rounds[0]
    for r in rounds[1:]:
        allr = allr.unionByName(r)
    ok = F.col("status") == "success"
    final = allr.groupBy("question_id").agg(
        F.min(F.when(ok, F.col("attempt"))).alias("first_ok"),
        F.max("attempt").alias("last"),
        F.min_by(F.when(ok, F.struct("sql", "row_count", "preview")), F.when(ok, F.col("attempt"))).alias("ok"),
        F.max_by("sql", "attempt").alias("last_sql"))
    outcomes = final.select(
        "question_id",
        F.coalesce(F.col("ok.sql"), F.col("last_sql")).alias("sql"),
        F.coalesce(F.col("first_ok"), F.col("last")).cast("int").alias("attempts"),
        F.col("first_ok").isNotNull().alias("success"),
        F.col("ok.row_count").alias("row_count"), F.col("ok.preview").alias("preview"))
    answers = outcomes.join(questions.select("question_id", "question"), "question_id")
    explained = assistant.explain_results(answers, model, concurrency)
    return _persist(explained.select("question_id", "question", "sql", "attempts", "success", "row_count",
                                     "preview", "explanation"), os.path.join(run_dir, "answers"))


def evaluate_answers(spark: SparkSession, data_dir: str, model, max_attempts: int = 3, max_rows: int = 200,
                     concurrency: int = assistant.CALLS_AT_ONCE) -> DataFrame:
    """Ask the model every valid question and score its results against those of the reference SQL.

    Answers, both sides' rows and the scores are written below one run folder; the scores are returned.
    """
    run_dir = job_dir(spark, "model_evaluations", uuid.uuid4().hex)
    answers = answer_questions(spark, data_dir, model, max_attempts, max_rows, concurrency=concurrency)
    questions = valid_questions(spark, data_dir)
    run = F.lit(0).cast("long").alias("run_id")
    sides = answers.where(F.col("success")).select("question_id", F.lit("agent").alias("side"), "sql").union(
        questions.select("question_id", F.lit("reference"), assistant.guarded_sql_text(F.col("reference_sql"))))
    _, rows = assistant.run_guarded_queries(guarded_session(spark, data_dir), sides.where(F.col("sql").isNotNull()), os.path.join(run_dir, "run"), max_rows)
    results = sides.join(rows, "sql").select(run, "question_id", "side", "row_index", "cells")
    normalized = _persist(compare.normalize_result_cells(results, questions), os.path.join(run_dir, "results"))
    outcomes = answers.select(run, "question_id", "sql", "attempts", "success")
    return _persist(evaluate.score_questions(questions, outcomes, spark.range(1).select(run), normalized), os.path.join(run_dir, "scores"))


def explain_results(spark, data_dir, model, concurrency: int = assistant.CALLS_AT_ONCE):
    """Explanations of the logged successful answers, from question, final SQL and recorded rows."""
    outcomes = sqltext.resolve_attempts(read_table(spark, data_dir, "sql_attempts")).where(F.col("success"))
    previews = compare.preview_result(read_table(spark, data_dir, "result_rows")).where(
        F.col("side") == "agent").select("run_id", "question_id", "preview")
    answers = (outcomes.join(valid_questions(spark, data_dir).select("question_id", "question"), "question_id")
               .join(previews, ["run_id", "question_id"], "left"))
    out = assistant.explain_results(answers, model, concurrency)
    return _persist(out.select("run_id", "question_id", "question", "sql", "preview", "explanation", "model_error"),
                    job_dir(spark, "answers", uuid.uuid4().hex, "explanations"))


def quality_reports(spark, data_dir, model, concurrency: int = assistant.CALLS_AT_ONCE):
    """A written report for the sales table from its profile, drift and findings."""
    profile = profiling.profile_table(read_table(spark, data_dir, SALES), SALES)
    base = bl.load_baselines(read_table(spark, data_dir, "profile_baselines"))
    d = drift.drift_all(profile, base)
    findings = checks.rank_findings(profile, d)
    out = assistant.quality_reports(profile, d, findings, model, concurrency)
    return _persist(out, job_dir(spark, "reports", uuid.uuid4().hex))
