"""Queries of the sales, quality and evaluation jobs, each against an answer worked out another way."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from helpers import duck
from tablelens.functions.text import canonical_key
from tablelens.operators import sales
from tablelens.plans import answering, evaluation, quality, sales_queries, sqllog
from tablelens.sources.tables import PROJECT_TABLES, read_table

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def drift_by_hand(table, old, new, rates=True):
    """Rows of schema and NULL-rate drift; both sides map a column to its type and rate."""
    rows = {(table, c, "removed_column", *old[c], None, None) for c in old.keys() - new.keys()}
    rows |= {(table, c, "new_column", None, None, *new[c]) for c in new.keys() - old.keys()}
    for c in old.keys() & new.keys():
        if old[c][0] != new[c][0]:
            rows.add((table, c, "dtype_change", *old[c], *new[c]))
        if rates and abs(Decimal(str(old[c][1])) - Decimal(str(new[c][1]))) > Decimal("0.05"):
            rows.add((table, c, "null_rate_shift", *old[c], *new[c]))
    return {(t, c, change, a, b) for t, c, change, a, _, b, _ in rows}


def typed(frame):
    return {r.column_name: (r.dtype, r.null_rate) for r in frame.collect()}


def test_profile_parts_equal_the_whole_profile(spark, data_dir):
    whole = {r.column_name: r for r in quality.profile_table(spark, data_dir).collect()}
    count = duck(data_dir).execute("SELECT COUNT(*) FROM sales_transactions").fetchone()[0]
    assert quality.profile_row_count(spark, data_dir).first()["row_count"] == count
    numeric = {r.column_name: r for r in quality.profile_numeric(spark, data_dir).collect()}
    assert set(numeric) == {"transaction_id", "revenue", "quantity"}
    for name, r in numeric.items():
        low, high = duck(data_dir).execute(f"SELECT MIN({name}), MAX({name}) FROM sales_transactions WHERE NOT isnan({name}::DOUBLE)").fetchone()
        assert (r.min_value, r.avg_value, r.stddev_value) == (whole[name].min_value, whole[name].avg_value, whole[name].stddev_value) and r.min_value == low
    tables = defaultdict(list)
    for r in quality.profile_all_tables(spark, data_dir).collect():
        tables[r.table_name].append(r)
    assert set(tables) == set(PROJECT_TABLES)
    for name, rows in tables.items():
        assert {r.row_count for r in rows} == {duck(data_dir).execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]}


def test_drift_queries_are_the_parts_of_all_drift(spark, data_dir):
    latest = {r.column_name: (r.dtype, r.null_rate) for r in quality.load_baselines(spark, data_dir).where("table_name = 'sales_transactions'").collect()}
    want = drift_by_hand("sales_transactions", latest, typed(quality.profile_table(spark, data_dir))) if latest else set()
    parts = {"new_column": quality.drift_new_columns, "removed_column": quality.drift_removed_columns, "dtype_change": quality.drift_dtype_changes}
    for change, query in parts.items():
        assert {r.column_name for r in query(spark, data_dir).collect()} == {row[1] for row in want if row[2] == change}
    feed = typed(quality.profiling.profile_table(read_table(spark, data_dir, "sales_feed"), "sales_feed"))
    got = {(r.table_name, r.column_name, r.change, r.old_dtype, r.new_dtype) for r in quality.feed_drift_vs_sales(spark, data_dir).collect()}
    assert got == drift_by_hand("sales_feed", typed(quality.profile_table(spark, data_dir)), feed)


def test_drift_of_all_tables(spark, data_dir):
    saved, current, newest = defaultdict(dict), defaultdict(dict), {}
    for r in quality.load_baselines(spark, data_dir).collect():
        saved[r.table_name][r.column_name] = (r.dtype, None)
    catalog = read_table(spark, data_dir, "catalog_columns").collect()
    for r in catalog:
        newest[r.table_name] = max(r.snapshot_date, newest.get(r.table_name, r.snapshot_date))
    for r in catalog:
        if r.snapshot_date == newest[r.table_name]:
            current[r.table_name][r.column_name] = (r.data_type, None)
    want = set().union(*(drift_by_hand(t, saved[t], current[t], rates=False) for t in saved.keys() & current.keys()))
    assert {(r.table_name, r.column_name, r.change, r.old_dtype, r.new_dtype) for r in quality.drift_all_tables(spark, data_dir).collect()} == want


def test_checks_against_the_baseline(spark, data_dir):
    baseline = {r.column_name: r for r in quality.load_baselines(spark, data_dir).where("table_name = 'sales_transactions'").collect()}
    rows = read_table(spark, data_dir, "sales_transactions").collect()
    for r in quality.outliers_vs_baseline(spark, data_dir).collect():
        b = baseline[r.column_name]
        values = [row[r.column_name] for row in rows if row[r.column_name] is not None and row[r.column_name] == row[r.column_name]]
        assert (r.baseline_avg, r.baseline_stddev) == (b.avg_value, b.stddev_value)
        assert r.outlier_count == sum(abs(v - b.avg_value) > 3 * b.stddev_value for v in values)
    current = {r.column_name: r.distinct_count for r in quality.profile_table(spark, data_dir).collect()}
    found = {r.column_name: r for r in quality.cardinality_drift(spark, data_dir).collect()}
    assert set(found) == {c for c in baseline.keys() & current.keys()}
    for name, r in found.items():
        old = baseline[name].distinct_count
        assert (r.baseline_distinct, r.current_distinct) == (old, current[name])
        if old:
            assert r.relative_change == pytest.approx((current[name] - old) / old, abs=1e-4) and r.flagged == (abs(current[name] - old) > 0.2 * old)


def test_findings_are_ranked_by_severity(spark, data_dir):
    kinds = ["removed_column", "dtype_change", "high_null_rate", "null_rate_up", "null_rate", "new_column", "null_rate_down"]
    severity = dict(zip(kinds, ["High"] * 3 + ["Medium"] * 2 + ["Low"] * 2))
    found = []
    for r in quality.profile_table(spark, data_dir).collect():
        rate = Decimal(str(r.null_rate))
        found += [(r.column_name, "high_null_rate")] * (rate > Decimal("0.2")) + [(r.column_name, "null_rate")] * (Decimal("0.01") < rate <= Decimal("0.2"))
    for r in quality.drift_all(spark, data_dir).collect():
        found.append((r.column_name, r.change if r.change != "null_rate_shift" else "null_rate_up" if r.new_null_rate > r.old_null_rate else "null_rate_down"))
    found.sort(key=lambda f: (["High", "Medium", "Low"].index(severity[f[1]]), kinds.index(f[1]), f[0]))
    got = sorted(tuple(r[c] for c in ("rank", "column_name", "finding", "severity", "table_severity")) for r in quality.rank_findings(spark, data_dir).collect())
    assert got == [(i, c, kind, severity[kind], severity[found[0][1]]) for i, (c, kind) in enumerate(found[:4], 1)]


def test_text_keys_and_clean_revenue(spark, data_dir):
    table = read_table(spark, data_dir, "sales_transactions")
    key = {None: None}
    for column in ("product", "region", "customer_email"):
        key |= {r[0]: r[1] for r in table.select(column, canonical_key(F.col(column))).distinct().collect()}
    want = {(r.transaction_id, r.ingested_at): (key[r.product], key[r.region], key[r.customer_email]) for r in table.collect()}
    got = sales_queries.normalize_sales_text(spark, data_dir).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in got} == want
    groups = defaultdict(list)
    for r in sales.current_sales(table).collect():
        groups[key[r.product]].append(r)
    for r in sales_queries.clean_product_revenue(spark, data_dir).collect():
        rows = groups.pop(r.product_key)
        money = [Decimal(str(x.revenue)) for x in rows if x.revenue is not None]
        assert r.sales == len(rows) and r.total_quantity == sum(x.quantity or 0 for x in rows)
        assert r.total_revenue == (pytest.approx(float(sum(money)), abs=0.006) if money else None)
    assert not groups


def test_approximate_quantiles_lie_near_their_rank(spark, data_dir):
    regions = defaultdict(list)
    for r in read_table(spark, data_dir, "sales_transactions").collect():
        if r.revenue is not None:
            regions[r.region].append(r.revenue)
    for r in sales_queries.revenue_quantiles_approx(spark, data_dir).collect():
        below = sum(v < r.value for v in regions[r.region]) / len(regions[r.region])
        upto = sum(v <= r.value for v in regions[r.region]) / len(regions[r.region])
        assert below - 0.01 <= r.q <= upto + 0.01


def test_unsafe_replies_and_previews(spark, data_dir):
    attempts = set(read_table(spark, data_dir, "sql_attempts").collect())
    found = defaultdict(list)
    for a in attempts:
        if word := brute.unsafe_keyword(brute.clean(a.reply_text)):
            found[a.run_id, word].append(a.question_id)
    assert {tuple(r) for r in sqllog.unsafe_reply_audit(spark, data_dir).collect()} == {(*k, len(q), len(set(q))) for k, q in found.items()}
    results = defaultdict(dict)
    for r in read_table(spark, data_dir, "result_rows").collect():
        results[r.run_id, r.question_id, r.side][r.row_index] = [json.loads(c or "null") for c in r.cells]
    got = {(r.run_id, r.question_id, r.side): (r.row_count, json.loads(r.preview)) for r in sqllog.preview_result(spark, data_dir).collect()}
    assert got == {k: (len(rows), [rows[i] for i in sorted(rows)[:20]]) for k, rows in results.items()}


def test_notes_breakdown_and_regressions_follow_the_scores(spark, data_dir):
    scores = {(r.run_id, r.question_id): r for r in evaluation.score_questions(spark, data_dir).collect()}
    sides = defaultdict(list)
    for r in evaluation.normalize_result_cells(spark, data_dir).collect():
        sides[r.run_id, r.question_id, r.side].append(r["values"])
    want = {}
    for k, s in scores.items():
        for side in ("reference", "agent") if s.verdict == "mismatch" else ():
            text = lambda v: v if v is None or brute.is_num(v) else json.loads(v)
            ranked = sorted(sides[*k, side], key=lambda row: brute.sort_key([v if v is None or brute.is_num(v) else '"' + text(v) for v in row]))
            want |= {(*k, side, i): row for i, row in enumerate(ranked[:5], 1)}
    assert {(r.run_id, r.question_id, r.side, r.rank): r["values"] for r in evaluation.mismatch_notes(spark, data_dir).collect()} == want
    for r in evaluation.eval_breakdown(spark, data_dir).collect():
        s = scores.pop((r.run_id, r.question_id))
        assert (r.status, r.attempts, r.question) == ("PASS" if s.correct else "FAIL", s.attempts, s.question) and bool(r.notes) != s.correct
        scores[r.run_id, r.question_id] = s
    suites = {r.question_id: r.suite for r in sqllog.valid_questions(spark, data_dir).collect()}
    total, right = (Counter((run, suites[q]) for (run, q), s in scores.items() if s.correct >= least) for least in (False, True))
    got = {(r.run_id, r.suite): (r.total_questions, r.correct, r.accuracy) for r in evaluation.eval_accuracy_by_suite(spark, data_dir).collect()}
    assert got == {k: (n, right[k], pytest.approx(right[k] / n, abs=0.00051)) for k, n in total.items()}
    runs = [r for r, in duck(data_dir).execute("SELECT run_id FROM sql_attempts GROUP BY run_id ORDER BY MIN(attempted_at), run_id").fetchall()]
    lost = {(run, before, q, scores[run, q].verdict) for before, run in zip(runs, runs[1:]) for q in suites if scores[before, q].correct and not scores[run, q].correct}
    assert {tuple(r) for r in evaluation.question_regressions(spark, data_dir).collect()} == lost


@pytest.fixture
def made_up_model():
    """Replies made up for the test: the first SQL is broken, its repair works."""
    def reply(system, prompt):
        if "Corrected SQL query:" in prompt:
            return "```sql\nSELECT COUNT(*) AS n FROM sales_transactions\n```"
        return "```\nSELECT nothing FROM sales_transactions\n```" if "SQL query:" in prompt else f"text for {len(prompt)}"
    return reply


def test_model_steps_send_and_clean_every_reply(spark, small_dir, made_up_model):
    valid = {r.question_id for r in sqllog.valid_questions(spark, small_dir).collect()}
    made = answering.generate_sql(spark, small_dir, made_up_model).collect()
    assert {r.question_id for r in made} == valid and {r.sql for r in made} == {"SELECT nothing FROM sales_transactions"}
    repaired = {(r.run_id, r.question_id, r.attempt): r.sql for r in answering.repair_failed_sql(spark, small_dir, made_up_model).collect()}
    failed = {(a.run_id, a.question_id, a.attempt + 1) for a in read_table(spark, small_dir, "sql_attempts").collect() if a.status == "error" and a.attempt < 3 and a.question_id in valid}
    assert repaired == dict.fromkeys(failed, "SELECT COUNT(*) AS n FROM sales_transactions")
    explained = answering.explain_results(spark, small_dir, made_up_model).collect()
    assert len(explained) == sum(s.agent_executed for s in evaluation.score_questions(spark, small_dir).collect())
    assert all(re.fullmatch(r"text for \d+", r.explanation) for r in explained)
    (report,) = answering.quality_reports(spark, small_dir, made_up_model).collect()
    assert report.table_name == "sales_transactions" and report.severity == quality.rank_findings(spark, small_dir).first()["table_severity"]
    answers = answering.answer_questions(spark, small_dir, made_up_model).collect()
    rows = read_table(spark, small_dir, "sales_transactions").count()
    assert {(r.attempts, r.success, r.row_count, r.preview) for r in answers} == {(2, True, 1, f'[{{"n":{rows}}}]')} and len(answers) == len(valid)
    scored = answering.evaluate_answers(spark, small_dir, made_up_model).collect()
    assert {r.question_id for r in scored} == valid and {r.attempts for r in scored} == {2}
