"""Baselines, profiles and drift against plain-Python recomputation."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import duck
from tablelens.plans import quality as q
from tablelens.sources.baselines import CLASS_FORM_TYPES


def latest_valid_saves(data_dir):
    rows = duck(data_dir).execute(
        "SELECT DISTINCT baseline_id, table_name, saved_at, profile_json FROM profile_baselines").fetchall()
    best = {}
    for bid, table, saved_at, text in rows:
        try:
            doc = json.loads(text) if text is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("columns"), dict):
            continue
        key = (saved_at, bid)
        if table not in best or key > best[table][0]:
            best[table] = (key, bid, doc)
    return best


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_load_baselines(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = set()
    for table, (_, bid, doc) in latest_valid_saves(data_dir).items():
        for name, c in doc["columns"].items():
            dtype = c.get("dtype")
            want.add((table, bid, name, CLASS_FORM_TYPES.get(dtype, dtype), c.get("null_count"),
                      c.get("null_rate"), c.get("distinct_count")))
    got = {(r.table_name, r.baseline_id, r.column_name, r.dtype, r.null_count, r.null_rate, r.distinct_count)
           for r in q.load_baselines(spark, data_dir).collect()}
    assert got == want


def brute_drift(current, baseline_cols):
    out = set()
    for name, (dtype, rate) in current.items():
        if name not in baseline_cols:
            out.add((name, "new_column"))
    for name, c in baseline_cols.items():
        if name not in current:
            out.add((name, "removed_column"))
            continue
        dtype = CLASS_FORM_TYPES.get(c.get("dtype"), c.get("dtype"))
        if dtype != current[name][0]:
            out.add((name, "dtype_change"))
        old = c.get("null_rate")
        if old is not None and current[name][1] is not None:
            diff = abs(Decimal(str(round(current[name][1], 4))) - Decimal(str(round(old, 4))))
            if diff > Decimal("0.05"):
                out.add((name, "null_rate_shift"))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_drift_all(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    current = {r.column_name: (r.dtype, r.null_rate) for r in q.profile_table(spark, data_dir).collect()}
    saves = latest_valid_saves(data_dir)
    want = brute_drift(current, saves["sales_transactions"][2]["columns"]) if "sales_transactions" in saves else set()
    got = {(r.column_name, r.change) for r in q.drift_all(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_table(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    con = duck(data_dir)
    rows = {r.column_name: r for r in q.profile_table(spark, data_dir).collect()}
    n = con.execute("SELECT COUNT(*) FROM sales_transactions").fetchone()[0]
    for name, r in rows.items():
        nulls, distinct = con.execute(
            f"SELECT COUNT(*) - COUNT({name}), COUNT(DISTINCT {name}) + (COUNT(*) > COUNT({name}))::INT "
            f"FROM sales_transactions").fetchone()
        assert (r.row_count, r.null_count, r.distinct_count) == (n, nulls, distinct), name
        want_rate = float((Decimal(nulls) / Decimal(n)).quantize(Decimal('0.0001'), ROUND_HALF_UP)) if n else 0.0
        assert r.null_rate == pytest.approx(want_rate)
        if name in ("transaction_id", "revenue", "quantity"):
            mn, mx, avg, sd = con.execute(
                f"SELECT MIN({name}), MAX({name}), AVG({name}), STDDEV_SAMP({name}) FROM sales_transactions").fetchone()
            assert r.min_value == pytest.approx(mn) and r.max_value == pytest.approx(mx)
            assert r.avg_value == pytest.approx(avg, abs=0.006)
            assert (sd is None and r.stddev_value is None) or r.stddev_value == pytest.approx(sd, abs=0.006)
        else:
            assert r.min_value is None and r.avg_value is None
    assert not any(isinstance(v, float) and math.isnan(v) for r in rows.values() for v in r)


def test_saved_baselines_are_loaded_and_end_the_drift(spark, data_root):
    from tablelens.plans import quality
    data_dir = f"{data_root}/sf0.001"
    before = {r.table_name for r in quality.load_baselines(spark, data_dir).collect()}
    saved = quality.save_baselines(spark, data_dir).collect()
    assert {r.table_name for r in saved} == {"sales_transactions", "sales_feed"}
    store = quality.working_store(spark, data_dir)
    columns = ["column_name", "dtype", "row_count", "null_count", "null_rate", "distinct_count", "min_value", "max_value", "avg_value", "stddev_value"]
    loaded = quality.load_baselines(spark, data_dir, store)
    want = {tuple(r) for r in quality.profile_table(spark, data_dir).select(columns).collect()}
    assert {tuple(r) for r in loaded.where("table_name = 'sales_transactions'").select(columns).collect()} == want
    assert {r.table_name for r in loaded.collect()} >= before
    assert quality.drift_all(spark, data_dir, store).count() == 0
    assert "ingested_at" not in {r.column_name for r in quality.drift_all(spark, data_dir).where("change = 'dtype_change'").collect()}


def test_approximate_distinct_values_are_exact_for_small_columns(spark, data_root):
    from tablelens.plans import quality
    data_dir = f"{data_root}/sf0.001"
    exact = {r.column_name: r.distinct_count for r in quality.profile_distinct(spark, data_dir).collect()}
    for row in quality.profile_distinct_approx(spark, data_dir).collect():
        assert row.approx_distinct == exact[row.column_name] or exact[row.column_name] > 10_000


def test_a_stopped_evaluation_is_logged_once(spark, data_root):
    from tablelens.plans import evaluation
    data_dir = f"{data_root}/sf0.001"
    done = evaluation.evaluate_runs(spark, data_dir).collect()
    log = evaluation.working_log(spark, data_dir)
    n = spark.read.parquet(log).count()
    evaluation._log(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(log)  # as if stopped before the append
    again = evaluation.evaluate_runs(spark, data_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, done))
    assert spark.read.parquet(log).count() == n
