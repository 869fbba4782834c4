"""Operators over logged model replies and question sets: cleaning, safety
flags, row caps, attempt resolution, repair inputs, error summaries and the
schema text used in prompts.

All of it is built-in string and regex expressions (JVM-side, inside
whole-stage codegen); per-question resolution is a partial aggregate with
``min_by``/``max_by``, so a question's attempts are never gathered in a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import (
    clean_reply,
    first_error_line,
    unsafe_keyword,
    with_row_limit,
)

ATTEMPT_KEY = ["run_id", "question_id", "attempt"]
MAX_ATTEMPTS = 3
MAX_ROWS = 200


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Logged attempts with exact repeats removed."""
    return attempts.dropDuplicates()


def clean_sql(attempts: DataFrame) -> DataFrame:
    """The SQL text of each reply: outer white space and code fences removed."""
    return distinct_attempts(attempts).select(*ATTEMPT_KEY, clean_reply(F.col("reply_text")).alias("sql"))


def flag_unsafe_sql(attempts: DataFrame) -> DataFrame:
    """Whether each cleaned reply holds a write, DDL or privilege keyword, and the first one."""
    kw = unsafe_keyword(clean_reply(F.col("reply_text")))
    return distinct_attempts(attempts).select(
        *ATTEMPT_KEY, kw.isNotNull().alias("unsafe"), kw.alias("keyword"))


def ensure_limit(attempts: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Each cleaned reply ending in ``LIMIT n``, with ``LIMIT max_rows`` added where missing."""
    sql, added = with_row_limit(clean_reply(F.col("reply_text")), max_rows)
    return distinct_attempts(attempts).select(*ATTEMPT_KEY, sql.alias("sql"), added.alias("limit_added"))


def resolve_attempts(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, max_rows: int = MAX_ROWS) -> DataFrame:
    """Per run and question: final SQL, attempts used and success.

    The first successful attempt wins; without one, the last attempt stands.
    """
    a = distinct_attempts(attempts).where(F.col("attempt").between(1, max_attempts)).select(
        "run_id", "question_id", "attempt", "status", clean_reply(F.col("reply_text")).alias("sql"))
    ok = F.col("status") == "success"
    per = a.groupBy("run_id", "question_id").agg(
        F.min(F.when(ok, F.col("attempt"))).alias("first_ok"),
        F.max("attempt").alias("last"),
        F.min_by(F.when(ok, F.col("sql")), F.when(ok, F.col("attempt"))).alias("ok_sql"),
        F.max_by("sql", "attempt").alias("last_sql"),
    )
    limited, _ = with_row_limit(F.col("ok_sql"), max_rows)
    success = F.col("first_ok").isNotNull()
    return per.select(
        "run_id", "question_id",
        F.when(success, limited).otherwise(F.col("last_sql")).alias("sql"),
        F.coalesce(F.col("first_ok"), F.col("last")).cast("int").alias("attempts"),
        success.alias("success"))


def repair_prompts(attempts: DataFrame, questions: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Inputs of the repair request for each failed attempt with attempts left.

    ``questions`` are valid questions (``question_id, question``).
    """
    failed = distinct_attempts(attempts).where(
        (F.col("status") == "error") & (F.col("attempt") < max_attempts))
    return (failed.join(questions.select("question_id", "question"), "question_id")
            .select("run_id", "question_id", (F.col("attempt") + 1).cast("int").alias("next_attempt"),
                    "question", clean_reply(F.col("reply_text")).alias("prior_sql"),
                    first_error_line(F.col("error")).alias("error_line")))


def attempt_error_summary(attempts: DataFrame) -> DataFrame:
    """Per run: failed attempts and questions per first error line."""
    line = F.coalesce(first_error_line(F.col("error")), F.lit("no reply"))
    return (distinct_attempts(attempts).where(F.col("status") == "error")
            .groupBy("run_id", line.alias("error_line"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("question_id").alias("questions")))


def unsafe_reply_audit(attempts: DataFrame) -> DataFrame:
    """Per run and keyword: unsafe replies and the questions they came from."""
    return (flag_unsafe_sql(attempts).where(F.col("unsafe"))
            .groupBy("run_id", "keyword")
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count_distinct("question_id").alias("questions")))


def describe_schemas(catalog: DataFrame) -> DataFrame:
    """One prompt-ready description per table from its latest catalog snapshot.

    A table's column lines are gathered with ``collect_list`` of (ordinal, line)
    and sorted; that list is bounded by the table's width, not by the data.
    """
    rows = catalog.dropDuplicates()
    latest = rows.groupBy("table_name").agg(F.max("snapshot_date").alias("snapshot_date"))
    cols = rows.join(latest, ["table_name", "snapshot_date"], "left_semi")
    line = F.concat(F.col("column_name"), F.lit(" ("), F.col("data_type"), F.lit(")"))
    per = cols.groupBy("table_name", "snapshot_date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("ordinal"), line.alias("line")))).alias("lines"))
    header = F.concat(F.lit("Table `"), F.col("table_name"), F.lit("` columns:"))
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    return per.select("table_name", "snapshot_date",
                      F.concat(header, F.lit("\n"), body).alias("description"))


def sql_prompt(schema_text, question):
    """The request for SQL: schema text, the question, then the answer cue."""
    return F.concat(schema_text, F.lit("\n\nQuestion: "), question, F.lit("\n\nSQL query:"))


def build_sql_prompts(questions: DataFrame, schemas: DataFrame, table_name: str) -> DataFrame:
    """One SQL request per valid question over one table's schema description.

    The description is one row; it is joined as a scalar subquery, not collected.
    """
    text = schemas.where(F.col("table_name") == table_name).select("description").scalar()
    return questions.select("question_id", sql_prompt(text, F.col("question")).alias("prompt"))
