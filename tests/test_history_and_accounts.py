"""Customer accounts, feed freshness, profile history, suite regressions and runs over all tables, against plain Python."""

import datetime as dt
import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import duck, plan_text
from tablelens.plans import evaluation, feed, quality, sales_queries
from tablelens.sources.tables import PROJECT_TABLES

SCALES = ["sf0.001", "odd"]


def email_key(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text or "")).strip(" ").lower() or None


@pytest.mark.parametrize("scale", SCALES)
def test_customer_accounts(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    accounts = {}
    for row in sales_queries.current_sales(spark, data_dir).collect():
        if key := email_key(row.customer_email):
            accounts.setdefault(key, []).append(row)
    got = {r.email_key: tuple(r)[1:] for r in sales_queries.customer_accounts(spark, data_dir).collect()}
    assert got.keys() == accounts.keys()
    for key, rows in accounts.items():
        days = {r.order_date for r in rows}
        amounts = [Decimal(str(r.revenue)) for r in rows if r.revenue is not None]
        total = float(round(sum(amounts), 2)) if amounts else None
        assert got[key] == (len({r.customer_email for r in rows}), len(rows), len(days), min(days), max(days), total)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_batch_freshness(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    valid, bad = feed.ingest_sales_feed(spark, data_dir).collect(), feed.quarantine_sales_feed(spark, data_dir).collect()
    files = set(duck(data_dir).execute(f"SELECT * FROM read_parquet('{data_dir}/feed_deliveries.parquet')").fetchall())
    latest = {}
    for r in valid:
        latest.setdefault(r.transaction_id, []).append(r.batch_date)
    merged = [max(days) for days in latest.values() if days.count(max(days)) == 1]
    seen = [r.batch_date for r in valid + bad] + [f[1] for f in files]
    want = []
    for n in range((max(seen) - min(seen)).days + 1):
        day = min(seen) + dt.timedelta(n)
        received = [f[3] for f in files if f[1] == day]
        deadline = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=48)
        want.append((
            day, sum(r.batch_date == day for r in valid), sum(r.batch_date == day for r in bad), merged.count(day),
            len(received), sum(at > deadline for at in received), min(received, default=None), max(received, default=None)))
    got = feed.feed_batch_freshness(spark, data_dir)
    text = lambda rows: sorted(tuple(map(str, row)) for row in rows)
    columns = [f"string({c})" if c.endswith("received_at") else c for c in got.columns]
    short = lambda rows: [tuple(v.rstrip("0").rstrip(".") if ":" in v and "." in v else v for v in row) for row in rows]
    assert short(text(got.selectExpr(*columns).collect())) == short(text(want))


@pytest.mark.parametrize("scale", SCALES)
def test_profile_history(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    con = duck(data_dir)
    got = {(r.month, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in quality.profile_history(spark, data_dir).collect()}
    columns = [c[0] for c in con.execute("DESCRIBE sales_transactions").fetchall()]
    months = [m for m, in con.execute("SELECT DISTINCT date_trunc('month', ingested_at)::DATE FROM sales_transactions").fetchall()]
    want = {}
    for month in months:
        for c in columns:
            want[month, c] = con.execute(
                f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}) + (COUNT(*) > COUNT({c}))::INT "
                f"FROM sales_transactions WHERE date_trunc('month', ingested_at) <= ?", [month]).fetchone()
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_suite_regressions(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    scores = evaluation.score_questions(spark, data_dir).collect()
    suites = {r.question_id: r.suite for r in evaluation.valid_questions(spark, data_dir).collect()}
    runs = [r for r, in duck(data_dir).execute(
        "SELECT run_id FROM sql_attempts GROUP BY run_id ORDER BY MIN(attempted_at), run_id").fetchall()]
    right = {(r.run_id, r.question_id) for r in scores if r.correct}
    want = set()
    for before, run in zip(runs, runs[1:]):
        for suite in set(suites.values()):
            asked = [q for q, s in suites.items() if s == suite]
            held = [q for q in asked if (before, q) in right]
            want.add((run, before, suite, len(asked), len(held), sum((run, q) not in right for q in held)))
    assert {tuple(r) for r in evaluation.suite_regressions(spark, data_dir).collect()} == want


def test_quality_run_of_all_tables_saves_each_profile_once(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/sf0.001", str(tmp_path / "store")
    alone = quality.data_quality_run(spark, data_dir, store=str(tmp_path / "other")).collect()
    first = quality.quality_run_all_tables(spark, data_dir, run_id="one", store=store).collect()
    saves = spark.read.parquet(store).count()
    assert {r.table_name for r in first} == set(PROJECT_TABLES) and alone[0] in first
    assert sorted(quality.quality_run_all_tables(spark, data_dir, run_id="one", store=store).collect()) == sorted(first)
    assert spark.read.parquet(store).count() == saves
    assert quality.drift_all(spark, data_dir, store).count() == 0


def test_money_is_summed_without_drift(spark):
    from tablelens.operators import sales
    cents = spark.range(100_000).selectExpr("0.01D AS revenue")
    assert sales.total_revenue(cents).first()[0] == 1000.0
    # Amounts that decimals cannot hold are still summed.
    assert sales.total_revenue(spark.createDataFrame([(1e20,), (1.0,)], "revenue double")).first()[0] == 1e20


def test_account_counts_days_and_spellings_without_copying_rows(spark):
    from tablelens.operators import sales
    # Addresses are made up for the test.
    rows = [("a@x.example", "2026-01-01", 1.0), ("A@x.example", "2026-01-01", 2.0), ("A@x.example", "2026-01-03", None),
            ("b@x.example", None, None), (None, "2026-01-01", 5.0)]
    current = spark.createDataFrame(rows, "customer_email string, order_date string, revenue double").withColumn("order_date", F.col("order_date").cast("date"))
    accounts = sales.customer_accounts(current)
    first, last = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    assert sorted(tuple(r) for r in accounts.collect()) == [("a@x.example", 2, 3, 2, first, last, 3.0), ("b@x.example", 1, 1, 0, None, None, None)]
    assert "Expand" not in plan_text(accounts)


def test_distinct_values_are_counted_one_column_at_a_time(spark, small_dir):
    assert "ReadSchema: struct<customer_email:string>" in plan_text(quality.profile_table(spark, small_dir))
    assert "ReadSchema: struct<customer_email:string,ingested_at:timestamp>" in plan_text(quality.profile_history(spark, small_dir))
