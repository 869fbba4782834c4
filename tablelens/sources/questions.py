"""Question sets: loading, defaults and the entries set aside.

A question set row is ``question_id, suite, question, reference_sql,
compare_columns, numeric_tolerance``. Exact repeats count once; a question id
carried by rows of different content is ambiguous and dropped whole, as are
rows without comparison columns or with a negative tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUESTION_SCHEMA = ("question_id string, suite string, question string, reference_sql string, "
                   "compare_columns array<string>, numeric_tolerance double")


def split_questions(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean questions, set-aside rows with a reason).

    Ambiguous ids are found with a per-id count of distinct rows (a partial
    aggregate joined back), not a window.
    """
    rows = questions.dropDuplicates()
    versions = rows.groupBy("question_id").agg(F.count(F.lit(1)).alias("versions"))
    tagged = rows.join(versions, "question_id").withColumn(
        "reason",
        F.when(F.col("versions") > 1, F.lit("conflicting_content"))
        .when(F.size("compare_columns") < 1, F.lit("empty_compare_columns"))
        .when(F.col("numeric_tolerance") < 0, F.lit("negative_tolerance")))
    clean = tagged.where(F.col("reason").isNull()).select(
        "question_id", "suite", "question", "reference_sql",
        F.size("compare_columns").cast("int").alias("n_compare"),
        F.coalesce(F.col("numeric_tolerance"), F.lit(0.0)).alias("tolerance"))
    dropped = tagged.where(F.col("reason").isNotNull()).drop("versions")
    return clean, dropped


def load_questions(questions: DataFrame) -> DataFrame:
    return split_questions(questions)[0]


def read_question_file(spark: SparkSession, path: str) -> DataFrame:
    """A question set stored as a JSON array (one file may hold many objects)."""
    return spark.read.schema(QUESTION_SCHEMA).option("multiLine", True).json(path)
