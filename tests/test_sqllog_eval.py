"""SQL-log operators and result comparison against plain-Python restatements."""

import pytest

import brute
from helpers import duck
from tablelens.plans import evaluation, sqllog

SCALES = ["sf0.001", "sf0.01", "odd"]


def attempts(data_dir):
    return duck(data_dir).execute(
        "SELECT DISTINCT run_id, question_id, attempt, reply_text, status, error FROM sql_attempts").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_clean_flag_limit(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = attempts(data_dir)
    want_clean = {(r[0], r[1], r[2]): brute.clean(r[3]) for r in rows}
    got_clean = {(r.run_id, r.question_id, r.attempt): r.sql for r in sqllog.clean_sql(spark, data_dir).collect()}
    assert got_clean == want_clean
    got_flag = {(r.run_id, r.question_id, r.attempt): (r.unsafe, r.keyword)
                for r in sqllog.flag_unsafe_sql(spark, data_dir).collect()}
    want_flag = {k: (brute.unsafe_keyword(v) is not None, brute.unsafe_keyword(v)) for k, v in want_clean.items()}
    assert got_flag == want_flag
    got_lim = {(r.run_id, r.question_id, r.attempt): (r.sql, r.limit_added)
               for r in sqllog.ensure_limit(spark, data_dir).collect()}
    assert got_lim == {k: brute.with_limit(v) for k, v in want_clean.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_attempts(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    per = {}
    for r in attempts(data_dir):
        if 1 <= r[2] <= 3:
            per.setdefault((r[0], r[1]), []).append(r)
    want = {}
    for k, rs in per.items():
        ok = sorted(x[2] for x in rs if x[4] == "success")
        if ok:
            sql = brute.with_limit(brute.clean(next(x[3] for x in rs if x[2] == ok[0])))[0]
            want[k] = (sql, ok[0], True)
        else:
            last = max(rs, key=lambda x: x[2])
            want[k] = (brute.clean(last[3]), last[2], False)
    got = {(r.run_id, r.question_id): (r.sql, r.attempts, r.success)
           for r in sqllog.resolve_attempts(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_repair_prompts_and_errors(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    qs = brute.valid_questions(duck(data_dir).execute("SELECT * FROM eval_questions").fetchall())
    want = {(r[0], r[1], r[2] + 1): (qs[r[1]]["question"], brute.clean(r[3]), brute.first_error_line(r[5]))
            for r in attempts(data_dir) if r[4] == "error" and r[2] < 3 and r[1] in qs}
    got = {(r.run_id, r.question_id, r.next_attempt): (r.question, r.prior_sql, r.error_line)
           for r in sqllog.repair_prompts(spark, data_dir).collect()}
    assert got == want
    summary = {}
    for r in attempts(data_dir):
        if r[4] == "error":
            key = (r[0], brute.first_error_line(r[5]) or "no reply")
            summary.setdefault(key, []).append(r[1])
    want_s = {k: (len(v), len(set(v))) for k, v in summary.items()}
    got_s = {(r.run_id, r.error_line): (r.attempts, r.questions)
             for r in sqllog.attempt_error_summary(spark, data_dir).collect()}
    assert got_s == want_s


@pytest.mark.parametrize("scale", SCALES)
def test_load_questions(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = brute.valid_questions(duck(data_dir).execute("SELECT * FROM eval_questions").fetchall())
    got = {r.question_id: {"suite": r.suite, "question": r.question, "n": r.n_compare, "tol": r.tolerance}
           for r in sqllog.load_questions(spark, data_dir).collect()}
    assert got == want


def results_by_side(data_dir, qs):
    rows = duck(data_dir).execute(
        "SELECT DISTINCT run_id, question_id, side, row_index, cells FROM result_rows").fetchall()
    sides = {}
    for run, qid, side, idx, cells in rows:
        if qid not in qs:
            continue
        vals = tuple(brute.norm_cell(c) for c in cells[:qs[qid]["n"]])
        sides.setdefault((run, qid), {"reference": {}, "agent": {}})[side][idx] = vals
    return sides


@pytest.mark.parametrize("scale", SCALES)
def test_compare_results(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    qs = brute.valid_questions(duck(data_dir).execute("SELECT * FROM eval_questions").fetchall())
    sides = results_by_side(data_dir, qs)
    want_exact = {k: brute.compare_exact(list(v["reference"].values()), list(v["agent"].values()))
                  for k, v in sides.items()}
    got_exact = {(r.run_id, r.question_id): r.match for r in evaluation.compare_results_exact(spark, data_dir).collect()}
    assert got_exact == want_exact
    want_tol = {}
    for k, v in sides.items():
        ref = list(v["reference"].values())
        tol = qs[k[1]]["tol"]
        if tol > 0 and all(brute.is_num(x) for row in ref for x in row):
            want_tol[k] = brute.compare_tol(ref, list(v["agent"].values()), tol)
    got_tol = {(r.run_id, r.question_id): r.within_tolerance
               for r in evaluation.compare_results_tolerance(spark, data_dir).collect()}
    assert got_tol == want_tol


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_cells(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    qs = brute.valid_questions(duck(data_dir).execute("SELECT * FROM eval_questions").fetchall())
    want = {}
    for (run, qid), v in results_by_side(data_dir, qs).items():
        for side, rows in v.items():
            for idx, vals in rows.items():
                want[(run, qid, side, idx)] = vals
    got = {(r.run_id, r.question_id, r.side, r.row_index): tuple(r["values"])
           for r in evaluation.normalize_result_cells(spark, data_dir).collect()}
    assert got == want


def brute_scores(data_dir):
    con = duck(data_dir)
    qs = brute.valid_questions(con.execute("SELECT * FROM eval_questions").fetchall())
    sides = results_by_side(data_dir, qs)
    per = {}
    for r in attempts(data_dir):
        if 1 <= r[2] <= 3:
            per.setdefault((r[0], r[1]), []).append(r)
    runs = {r[0] for r in con.execute("SELECT DISTINCT run_id FROM sql_attempts").fetchall()}
    out = {}
    for run in runs:
        for qid, q in qs.items():
            rs = per.get((run, qid))
            if not rs:
                out[(run, qid)] = ("not_attempted", 0)
                continue
            ok = sorted(x[2] for x in rs if x[4] == "success")
            if not ok:
                out[(run, qid)] = ("not_executed", max(x[2] for x in rs))
                continue
            v = sides.get((run, qid), {"reference": {}, "agent": {}})
            ref, agt = list(v["reference"].values()), list(v["agent"].values())
            if q["tol"] > 0 and all(brute.is_num(x) for row in ref for x in row):
                same = brute.compare_tol(ref, agt, q["tol"])
            else:
                same = brute.compare_exact(ref, agt)
            out[(run, qid)] = ("correct" if same else "mismatch", ok[0])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_score_and_summary(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    want = brute_scores(data_dir)
    got = {(r.run_id, r.question_id): (r.verdict, r.attempts)
           for r in evaluation.score_questions(spark, data_dir).collect()}
    assert got == want
    summary = {}
    for (run, _), (verdict, att) in want.items():
        s = summary.setdefault(run, [0, 0, 0, 0])
        s[0] += 1
        s[1] += verdict == "correct"
        s[2] += att
        s[3] += verdict == "correct" and att > 1
    got_s = {r.run_id: (r.total_questions, r.correct, r.questions_needing_self_correction)
             for r in evaluation.eval_summary(spark, data_dir).collect()}
    assert got_s == {k: (v[0], v[1], v[3]) for k, v in summary.items()}
