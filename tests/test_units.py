"""Operators on small rows built here, including odd ones (NULLs, NaN, blanks, nested types)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tablelens.functions.cells import normalize_cell
from tablelens.functions.text import canonical_key, clean_reply, first_error_line, unsafe_keyword, with_row_limit
from tablelens.operators import checks, profiling


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_clean_reply_cases(spark):
    cases = {
        "```sql\nSELECT 1\n```": "SELECT 1",
        "```SQL\nSELECT 1\n```": "SELECT 1",
        "```\nSELECT 1\n```": "SELECT 1",
        "\n  SELECT 1  \n": "SELECT 1",
        "SELECT '```' AS x": "SELECT '```' AS x",
        None: None,
    }
    got = one_col(spark, list(cases)).select(clean_reply(F.col("x"))).collect()
    assert [r[0] for r in got] == list(cases.values())


def test_unsafe_keyword_whole_words(spark):
    cases = {
        "SELECT created_at FROM t": None,
        "select * from t where x like '%drop%'": "DROP",
        "DELETE FROM t; DROP TABLE t": "DELETE",
        "SELECT updated FROM t": None,
        "insert into t values (1)": "INSERT",
        None: None,
    }
    got = one_col(spark, list(cases)).select(unsafe_keyword(F.col("x"))).collect()
    assert [r[0] for r in got] == list(cases.values())


def test_row_limit(spark):
    cases = {
        "SELECT 1 LIMIT 900": ("SELECT 1 LIMIT 900", False),
        "SELECT 1;  ": ("SELECT 1\nLIMIT 200", True),
        "SELECT credit_limit FROM t": ("SELECT credit_limit FROM t\nLIMIT 200", True),
        "SELECT 1 -- LIMIT 5 later": ("SELECT 1 -- LIMIT 5 later\nLIMIT 200", True),
        "SELECT * FROM (SELECT 1 LIMIT 3) t": ("SELECT * FROM (SELECT 1 LIMIT 3) t\nLIMIT 200", True),
        "select 1 limit 10 ;": ("select 1 limit 10", False),
    }
    sql, added = with_row_limit(F.col("x"))
    got = one_col(spark, list(cases)).select(sql, added).collect()
    assert [tuple(r) for r in got] == list(cases.values())


def test_first_error_line(spark):
    cases = {"\n[PARSE_SYNTAX_ERROR] bad\nmore": "[PARSE_SYNTAX_ERROR] bad", "  \n \n": None,
             None: None, "x" * 900: "x" * 500}
    got = one_col(spark, list(cases)).select(first_error_line(F.col("x"))).collect()
    assert [r[0] for r in got] == list(cases.values())


def test_canonical_key_laws(spark):
    decomposed = "N\u0303andu\u0301 Lamp"
    rows = one_col(spark, ["  Ñandú  Lamp ", decomposed, "ÑANDÚ LAMP", "   ", None]).select(
        canonical_key(F.col("x")).alias("k")).collect()
    keys = [r.k for r in rows]
    assert keys[0] == keys[1] == keys[2] == "ñandú lamp"
    assert keys[3] is None and keys[4] is None


def test_normalize_cell(spark):
    cases = {"5": "5", "5.0": "5", "12.3456": "12.35", "-0.001": "0", '"West"': '"West"',
             "null": None, "1e3": "1000", "0.125": "0.13", "-2.675": "-2.68", "007": "7"}
    got = one_col(spark, list(cases)).select(normalize_cell(F.col("x"))).collect()
    assert [r[0] for r in got] == list(cases.values())


def test_profile_odd_columns(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), {"k": 1}, [1, 2], "a"), (1, None, None, None, None), (None, 2.0, {"k": 1}, [1, 2], "a")],
        "`a.b` int, `c d` double, m map<string,int>, arr array<int>, s string")
    rows = {r.column_name: r for r in profiling.profile_table(df, "t").collect()}
    assert rows["a.b"].distinct_count == 2 and rows["a.b"].null_count == 1
    assert rows["c d"].distinct_count == 3 and math.isnan(rows["c d"].max_value)
    assert rows["m"].distinct_count == 2 and rows["arr"].distinct_count == 2
    assert rows["a.b"].stddev_value == 0.0 and rows["s"].min_value is None
    empty = profiling.profile_table(df.limit(0), "t").collect()
    assert len(empty) == len(profiling.profile_distinct(df.limit(0)).collect()) == 5
    assert all(r.row_count == 0 and r.null_rate == 0.0 and r.distinct_count == 0 for r in empty)


def test_quality_gate_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (0.0,), (-5.0,)], "revenue double")
    got = {r.rule: (r.violations, r.passed, r.gate_passed) for r in checks.quality_gate(df).collect()}
    assert got == {"not_null": (1, False, False), "positive": (3, False, False)}


def test_date_coverage_flags_gaps(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 1, 3),), (None,)], "d date")
    got = [(r.day, r.rows, r.is_empty) for r in checks.date_coverage(df, "d").orderBy("day").collect()]
    assert got == [(dt.date(2026, 1, 1), 1, False), (dt.date(2026, 1, 2), 0, True), (dt.date(2026, 1, 3), 1, False)]


def test_key_integrity_extremes(spark):
    big = 2 ** 62
    df = spark.createDataFrame([(-big,), (big,), (None,), (big,)], "k bigint")
    r = checks.key_integrity(df, "k", "t").first()
    assert (r.null_keys, r.distinct_keys, r.duplicate_rows, r.is_unique, r.is_clean) == (1, 2, 1, False, False)
    assert r.gaps == 2 * big + 1 - 2
