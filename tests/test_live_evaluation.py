"""Guarded rows without a cap, the live evaluation and its log, and the comparison of runs."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from brute import valid_questions
from tablelens.functions.cells import plain_number
from tablelens.plans import evaluation, sqllog


def rows_of_texts(spark, data_dir, texts):
    rows = sqllog.guarded_query_rows(spark, data_dir, spark.createDataFrame([(t,) for t in texts], "sql string")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.row_index):
        found.setdefault(r.sql, []).append((r.row_index, r.cells))
    return found


def test_large_sorted_result_is_numbered_in_order(spark, small_dir):
    sql = "SELECT id FROM range(0, 200000, 1, 9) ORDER BY id DESC"
    rows = rows_of_texts(spark, small_dir, [sql + " ;\n"])[sql]
    assert [(i, c[0]) for i, c in rows] == [(i, str(199999 - i)) for i in range(200000)]


def test_texts_that_differ_in_white_space_get_the_rows_of_one_run(spark, small_dir):
    texts = ["SELECT id, uuid() AS u FROM range(0, 60, 1, 3) ORDER BY id DESC", "SELECT id,  uuid() AS u\nFROM range(0, 60, 1, 3) ORDER BY id DESC"]
    found = rows_of_texts(spark, small_dir, texts)
    assert found[texts[0]] == found[texts[1]]  # each run makes new uuids
    assert [(i, cells[0]) for i, cells in found[texts[1]]] == [(i, str(59 - i)) for i in range(60)]


def test_cells_keep_values_as_json(spark, small_dir):
    sql = ("SELECT 5.0D, 1e22D, -1.25e-9D, CAST('NaN' AS DOUBLE), -0.0D, 2.50BD, 'a\"b', DATE'2026-01-31', TIMESTAMP'2026-01-31 00:00:00 UTC', NULL, true, 12345678.9D")
    (_, cells), = rows_of_texts(spark, small_dir, [sql])[sql]
    assert cells == ["5", "1" + "0" * 22, "-0.00000000125", '"NaN"', "0", "2.5", '"a\\"b"', '"2026-01-31"', '"2026-01-31 00:00:00"', "null", "true", "12345678.9"]
    assert [json.loads(c) for c in cells][0] == 5


def test_plain_numbers(spark):
    cases = {"1.0E10": "10000000000", "1.5E-3": "0.0015", "100": "100", "0.10": "0.1", "-7.0": "-7", "1.2345E2": "123.45", "0E-18": "0"}
    got = spark.createDataFrame([(c,) for c in cases], "x string").select("x", plain_number(F.col("x")).alias("y")).collect()
    assert {r.x: r.y for r in got} == cases


def test_united_queries_keep_their_own_tasks(spark, small_dir):
    session = sqllog.guarded_session(spark, small_dir)
    counts = [session.sql(f"SELECT COUNT(*) FROM range({n})") for n in (3, 4)]
    assert counts[0].union(counts[1]).rdd.getNumPartitions() == 2


def logged(spark, data_dir, day):
    return spark.read.parquet(evaluation.working_log(spark, data_dir)).where(F.col("run_timestamp").startswith(day)).collect()
