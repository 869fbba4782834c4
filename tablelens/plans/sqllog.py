"""Questions, logged model replies and guarded runs over a data-set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.cells import plain_cell
from tablelens.operators import assistant, compare, sqltext
from tablelens.operators.numbering import number_rows
from tablelens.sources import questions as qs
from tablelens.sources.tables import data_set_dir, job_dir, new_run_token, read_table, register_views, write_and_reload

SALES = "sales_transactions"


def valid_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return qs.load_questions(read_table(spark, data_dir, "eval_questions"))


def _attempts(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "sql_attempts")


def load_questions(spark, data_dir):
    """Clean questions; the rows set aside are written with their reason."""
    clean, dropped = qs.split_questions(read_table(spark, data_dir, "eval_questions"))
    dropped.write.mode("overwrite").parquet(data_set_dir(spark, data_dir, "questions", "quarantine"))
    return clean


def clean_sql(spark, data_dir):
    return sqltext.clean_sql(_attempts(spark, data_dir))


def flag_unsafe_sql(spark, data_dir):
    return sqltext.flag_unsafe_sql(_attempts(spark, data_dir))


def ensure_limit(spark, data_dir):
    return sqltext.ensure_limit(_attempts(spark, data_dir))


def resolve_attempts(spark, data_dir):
    return sqltext.resolve_attempts(_attempts(spark, data_dir))


def repair_prompts(spark, data_dir):
    return sqltext.repair_prompts(_attempts(spark, data_dir), valid_questions(spark, data_dir))


def attempt_error_summary(spark, data_dir):
    return sqltext.attempt_error_summary(_attempts(spark, data_dir))


def unsafe_reply_audit(spark, data_dir):
    return sqltext.unsafe_reply_audit(_attempts(spark, data_dir))


def describe_schemas(spark, data_dir):
    return sqltext.describe_schemas(read_table(spark, data_dir, "catalog_columns"))


def build_sql_prompts(spark, data_dir):
    schemas = sqltext.describe_schemas(read_table(spark, data_dir, "catalog_columns"))
    return sqltext.build_sql_prompts(valid_questions(spark, data_dir), schemas, SALES)


def preview_result(spark, data_dir):
    return compare.preview_result(read_table(spark, data_dir, "result_rows"))


def guarded_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """A session for SQL texts from outside: it has a view of the sales table, takes no file as a table, and its times are UTC.

    Shuffle files are removed as soon as a query has ended, so that many texts need no more disk than those under way.
    Queries that are united in one job keep tasks of their own, so that no task holds the groups of several of them.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    register_views(session, data_dir, [SALES])
    return session


def guarded_query_rows(spark: SparkSession, data_dir: str, queries: DataFrame | None = None) -> DataFrame:
    """Every row that SQL texts return over the sales table, numbered in the order that each text asks for.

    ``queries`` has the texts in its column ``sql``; by default they are the reference SQL of the valid questions.
    Texts that are rejected or fail have no rows.
    """
    if queries is None:
        queries = valid_questions(spark, data_dir).select(F.col("reference_sql").alias("sql"))
    texts = queries.select(assistant.guarded_sql_text(F.col("sql")).alias("sql")).where(F.col("sql").isNotNull())
    run_dir = job_dir(spark, "guarded", new_run_token())
    runs, rows = assistant.run_guarded_queries(guarded_session(spark, data_dir), texts, run_dir, max_rows=None)
    kept = rows.join(runs.where(F.col("status") == "ok").select("sql"), "sql", "left_semi")
    return number_rows(kept, ["sql"], "row_index").select("sql", "row_index", F.transform("cells", plain_cell).alias("cells"))


def run_guarded_query(spark, data_dir, max_rows: int = 200):
    """Each valid question's reference SQL, checked read-only and run capped; distinct texts run once each."""
    run_dir = job_dir(spark, "guarded", new_run_token())
    q = write_and_reload(valid_questions(spark, data_dir).select(
        "question_id", assistant.guarded_sql_text(F.col("reference_sql")).alias("sql")), f"{run_dir}/questions")
    runs, rows = assistant.run_guarded_queries(guarded_session(spark, data_dir), q, run_dir, max_rows)
    return q.join(assistant.run_summary(runs, rows), "sql", "left").select("question_id", "status", "row_count")
