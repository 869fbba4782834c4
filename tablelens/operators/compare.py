"""Comparing recorded query results without collecting either side.

A result is the rows of one ``(run_id, question_id, side)``; a row's values are
its first ``n`` normalized cells. Exact comparison is multiset equality: each
side's rows are counted +1 / -1 by value and summed per distinct value, a
partial aggregate that spreads a large result across tasks by its row values.
Tolerance comparison pairs rows by rank after one sort of all results, which
spreads a large result over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.cells import cell_sort_key, is_number_text, normalize_cell
from tablelens.operators.numbering import number_rows
from tablelens.sources.tables import checkpointed

PAIR = ["run_id", "question_id"]


def normalize_result_cells(results: DataFrame, questions: DataFrame) -> DataFrame:
    """Rows of each recorded result cut to the question's ``n`` cells and normalized.

    ``questions`` are valid questions with ``question_id, n_compare``.
    """
    rows = results.dropDuplicates(["run_id", "question_id", "side", "row_index"])
    j = rows.join(questions.select("question_id", "n_compare"), "question_id")
    values = F.transform(F.slice("cells", 1, F.col("n_compare")), normalize_cell)
    return j.select("run_id", "question_id", "side", "row_index", values.alias("values"))


def result_pairs(normalized: DataFrame) -> DataFrame:
    """Per (run, question): row counts of each side."""
    return normalized.groupBy(*PAIR).agg(
        F.count_distinct(F.when(F.col("side") == "reference", F.col("row_index"))).alias("n_reference_rows"),
        F.count_distinct(F.when(F.col("side") == "agent", F.col("row_index"))).alias("n_agent_rows"))


def compare_exact(normalized: DataFrame) -> DataFrame:
    """Order-independent multiset equality of the two sides per (run, question)."""
    sign = F.when(F.col("side") == "reference", 1).otherwise(-1)
    unbalanced = (normalized.groupBy(*PAIR, "values").agg(F.sum(sign).alias("balance"))
                  .where(F.col("balance") != 0).select(*PAIR).distinct()
                  .withColumn("unbalanced", F.lit(True)))
    return (result_pairs(normalized).join(unbalanced, PAIR, "left")
            .select(*PAIR, "n_reference_rows", "n_agent_rows",
                    F.col("unbalanced").isNull().alias("match")))


def sorted_ranks(normalized: DataFrame) -> DataFrame:
    """Each result's rows ranked 1.. by value order (NULL, numbers, strings; prefix first)."""
    result = [*PAIR, "side"]
    in_order = normalized.orderBy(*result, F.transform("values", cell_sort_key), "row_index")
    return number_rows(checkpointed(in_order.withColumn("rank", F.monotonically_increasing_id())), result, "rank", first=1)


def numeric_reference_pairs(normalized: DataFrame, questions: DataFrame) -> DataFrame:
    """(run, question) pairs whose question has a tolerance above 0 and whose
    reference values are all numbers; an empty reference qualifies."""
    tol = questions.where(F.col("tolerance") > 0).select("question_id", "tolerance")
    ref_ok = (normalized.where(F.col("side") == "reference")
              .groupBy(*PAIR).agg(F.bool_and(F.forall("values", is_number_text)).alias("all_numbers")))
    pairs = normalized.select(*PAIR).distinct()
    return (pairs.join(tol, "question_id").join(ref_ok, PAIR, "left")
            .where(F.coalesce(F.col("all_numbers"), F.lit(True)))
            .select(*PAIR, "tolerance"))


def compare_tolerance(normalized: DataFrame, questions: DataFrame) -> DataFrame:
    """Whether rank-paired rows agree cell by cell within the question's tolerance.

    Differences are taken on exact 2-place decimals.
    """
    pairs = numeric_reference_pairs(normalized, questions)
    ranked = sorted_ranks(normalized.join(pairs.select(*PAIR), PAIR, "left_semi"))
    ref = ranked.where(F.col("side") == "reference").select(*PAIR, "rank", F.col("values").alias("e"))
    agt = ranked.where(F.col("side") == "agent").select(*PAIR, "rank", F.col("values").alias("a"))
    j = ref.join(agt, PAIR + ["rank"], "full_outer").join(pairs, PAIR)

    def close(x, y):
        return (is_number_text(x) & is_number_text(y)
                & F.coalesce(F.abs(x.try_cast("decimal(38,2)") - y.try_cast("decimal(38,2)"))
                             <= F.col("tolerance").cast("decimal(38,12)"), F.lit(False)))

    row_ok = (F.col("e").isNotNull() & F.col("a").isNotNull() & (F.size("e") == F.size("a"))
              & F.forall(F.arrays_zip(F.col("e").alias("x"), F.col("a").alias("y")),
                         lambda z: close(z["x"], z["y"])))
    per = j.groupBy(*PAIR).agg(F.bool_and(F.coalesce(row_ok, F.lit(False))).alias("ok"))
    return (pairs.join(per, PAIR, "left")
            .select(*PAIR, F.coalesce(F.col("ok"), F.lit(True)).alias("within_tolerance")))


def mismatch_notes(normalized: DataFrame, failed_pairs: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` sorted rows of each side of every failed comparison."""
    ranked = sorted_ranks(normalized.join(failed_pairs.select(*PAIR), PAIR, "left_semi"))
    return ranked.where(F.col("rank") <= k).select(
        *PAIR, "side", F.col("rank").cast("int").alias("rank"), "values")


def preview_result(results: DataFrame, n: int = 20) -> DataFrame:
    """Row count and the first ``n`` rows (by position) of each result as a JSON array.

    Only the first ``n`` rows of a result are gathered into one value, so the
    preview stays small whatever the result size.
    """
    rows = results.dropDuplicates()
    counts = rows.groupBy("run_id", "question_id", "side").agg(
        F.count_distinct("row_index").alias("row_count"))
    w = Window.partitionBy("run_id", "question_id", "side").orderBy("row_index")
    head = (rows.dropDuplicates(["run_id", "question_id", "side", "row_index"])
            .withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n))
    row_json = F.concat(F.lit("["), F.array_join(
        F.transform("cells", lambda c: F.coalesce(c, F.lit("null"))), ","), F.lit("]"))
    per = head.groupBy("run_id", "question_id", "side").agg(
        F.array_sort(F.collect_list(F.struct("row_index", row_json.alias("j")))).alias("rows"))
    preview = F.concat(F.lit("["), F.array_join(F.transform("rows", lambda r: r["j"]), ","), F.lit("]"))
    return counts.join(per.select("run_id", "question_id", "side", preview.alias("preview")),
                       ["run_id", "question_id", "side"])
