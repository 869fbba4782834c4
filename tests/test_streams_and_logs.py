"""Streaming views, catalog and baseline history drift, and the accuracy log."""

import datetime as dt
import json

import pytest

from helpers import duck
from tablelens.plans import evaluation, quality, sales_queries, sqllog
from tablelens.sources.baselines import CLASS_FORM_TYPES
from tablelens.streaming import sales_stream


def test_stream_null_rates_sum_to_profile(spark, small_dir):
    got = sales_stream.stream_null_rates(spark, small_dir).collect()
    totals = {}
    for r in got:
        totals[r.column_name] = totals.get(r.column_name, 0) + r.null_count
    prof = {r.column_name: r.null_count for r in quality.profile_nulls(spark, small_dir).collect()}
    prof.pop("ingested_at")
    assert totals == prof
    # Running again resumes from the checkpoint and counts nothing twice.
    again = sorted(tuple(r) for r in sales_stream.stream_null_rates(spark, small_dir).collect())
    assert again == sorted(tuple(r) for r in got)


def test_stream_daily_revenue_equals_grouped_current_sales(spark, small_dir):
    current = sales_queries.current_sales(spark, small_dir).collect()
    want = {}
    for r in current:
        s = want.setdefault(r.order_date, [0, None, None])
        s[0] += 1
        if r.revenue is not None:
            s[1] = (s[1] or 0) + r.revenue
        if r.quantity is not None:
            s[2] = (s[2] or 0) + r.quantity
    got = {r.order_date: (r.sales, r.total_revenue, r.total_quantity)
           for r in sales_stream.stream_daily_revenue(spark, small_dir).collect()}
    assert set(got) == set(want)
    for day, (n, rev, qty) in want.items():
        assert got[day][0] == n and got[day][2] == qty
        assert (rev is None and got[day][1] is None) or abs(got[day][1] - round(rev, 2)) < 0.011


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_schema_drift(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = set(duck(data_dir).execute(
        "SELECT table_name, snapshot_date, column_name, data_type FROM catalog_columns").fetchall())
    snaps = {}
    for t, d, c, ty in rows:
        snaps.setdefault(t, {}).setdefault(d, {})[c] = ty
    want = set()
    for t, by_date in snaps.items():
        dates = sorted(by_date)
        for prev, cur in zip(dates, dates[1:]):
            a, b = by_date[prev], by_date[cur]
            for c in b.keys() - a.keys():
                want.add((t, cur, prev, c, "new_column"))
            for c in a.keys() - b.keys():
                want.add((t, cur, prev, c, "removed_column"))
            for c in a.keys() & b.keys():
                if a[c] != b[c]:
                    want.add((t, cur, prev, c, "dtype_change"))
    got = {(r.table_name, r.snapshot_date, r.previous_snapshot_date, r.column_name, r.change)
           for r in quality.catalog_schema_drift(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_baseline_history_drift_kinds(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = set(duck(data_dir).execute("SELECT * FROM profile_baselines").fetchall())
    saves = {}
    for bid, t, at, text in rows:
        try:
            doc = json.loads(text) if text else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("columns"), dict):
            saves.setdefault(t, []).append(((at, bid), bid, doc["columns"]))
    want = set()
    for t, ss in saves.items():
        ss.sort()
        for (_, _, a), (_, bid, b) in zip(ss, ss[1:]):
            for c in b.keys() - a.keys():
                want.add((bid, c, "new_column"))
            for c in a.keys() - b.keys():
                want.add((bid, c, "removed_column"))
            for c in a.keys() & b.keys():
                da = CLASS_FORM_TYPES.get(a[c].get("dtype"), a[c].get("dtype"))
                db = CLASS_FORM_TYPES.get(b[c].get("dtype"), b[c].get("dtype"))
                if da != db:
                    want.add((bid, c, "dtype_change"))
    got = {(r.baseline_id, r.column_name, r.change)
           for r in quality.baseline_history_drift(spark, data_dir).collect() if r.change != "null_rate_shift"}
    assert got == want


def parse(text):
    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_history_and_trend(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = set(duck(data_dir).execute("SELECT * FROM eval_run_log").fetchall())
    got = evaluation.run_history(spark, data_dir).collect()
    assert len(got) == len(rows)
    assert {r.run_at for r in got} == {parse(r[0]) for r in rows}
    times = [r.run_at for r in got if r.run_at is not None]
    assert times == sorted(times, reverse=True)
    best = {}
    for r in rows:
        t = parse(r[0])
        if t is not None:
            best[t] = max(best.get(t, r[3]), r[3])
    order = sorted(best)
    prev = {t: (best[order[i - 1]] if i else None) for i, t in enumerate(order)}
    for r in evaluation.accuracy_trend(spark, data_dir).collect():
        assert r.previous_accuracy == prev[r.run_at]
        if prev[r.run_at] is None:
            assert r.regression is None
        else:
            assert r.regression == (round(r.accuracy - prev[r.run_at], 3) < 0)


def test_describe_schemas_and_prompts(spark, small_dir):
    rows = set(duck(small_dir).execute(
        "SELECT table_name, snapshot_date, column_name, ordinal, data_type FROM catalog_columns").fetchall())
    latest = {}
    for t, d, *_ in rows:
        latest[t] = max(latest.get(t, d), d)
    want = {}
    for t in latest:
        cols = sorted((o, c, ty) for tt, d, c, o, ty in rows if tt == t and d == latest[t])
        want[t] = f"Table `{t}` columns:" + "".join(f"\n{c} ({ty})" for _, c, ty in cols)
    got = {r.table_name: r.description for r in sqllog.describe_schemas(spark, small_dir).collect()}
    assert got == want
    prompts = {r.question_id: r.prompt for r in sqllog.build_sql_prompts(spark, small_dir).collect()}
    questions = {r.question_id: r.question for r in sqllog.load_questions(spark, small_dir).collect()}
    assert set(prompts) == set(questions)
    for qid, p in prompts.items():
        assert p == want["sales_transactions"] + "\n\nQuestion: " + questions[qid] + "\n\nSQL query:"


def test_run_guarded_query_statuses(spark, small_dir):
    got = {r.question_id: (r.status, r.row_count) for r in sqllog.run_guarded_query(spark, small_dir).collect()}
    assert set(got) == {r.question_id for r in sqllog.load_questions(spark, small_dir).collect()}
    for status, n in got.values():
        assert status in ("ok", "failed", "rejected")
        assert (status == "ok") == (n is not None)
        assert n is None or 0 <= n <= 200
