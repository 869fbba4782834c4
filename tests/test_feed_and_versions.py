"""Feed validation and merge, current versions and corrections, against plain Python."""

import math

import pytest

from helpers import duck
from tablelens.plans import feed, sales_queries

SCALES = ["sf0.001", "odd"]


def feed_rows(data_dir):
    return duck(data_dir).execute("SELECT * FROM sales_feed").fetchall()


def reason(r):
    tid, _, od, _, _, _, q, _ = r
    if tid is None:
        return "null_transaction_id"
    if od is None:
        return "null_order_date"
    if q is not None and (math.isnan(q) or q != math.floor(q)):
        return "fractional_quantity"
    if q is not None and q < 0:
        return "negative_quantity"
    return None


def key(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_and_quarantine_split_the_feed(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = feed_rows(data_dir)
    copies = {}
    for r in rows:
        copies[key(r)] = copies.get(key(r), 0) + 1
    want_valid = {k[:6] + (None if k[6] is None else int(k[6]), k[7]) for k in copies if reason(k) is None}
    want_bad = {k + (reason(k), n) for k, n in copies.items() if reason(k) is not None}
    got_valid = [key(tuple(r)) for r in feed.ingest_sales_feed(spark, data_dir).collect()]
    got_bad = {key(tuple(r)) for r in feed.quarantine_sales_feed(spark, data_dir).collect()}
    assert len(got_valid) == len(set(got_valid))
    assert set(got_valid) == want_valid
    assert got_bad == want_bad
    # A rerun of the same feed adds nothing.
    assert feed.ingest_sales_feed(spark, data_dir).count() == len(want_valid)


@pytest.mark.parametrize("scale", SCALES)
def test_current_sales_is_latest_version(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = duck(data_dir).execute("SELECT * FROM sales_transactions").fetchall()
    latest = {}
    for r in rows:
        if r[0] not in latest or r[7] > latest[r[0]][7]:
            latest[r[0]] = r
    got = {r.transaction_id: key(tuple(r)) for r in sales_queries.current_sales(spark, data_dir).collect()}
    assert got == {k: key(v) for k, v in latest.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_merge_feed(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = duck(data_dir).execute("SELECT * FROM sales_transactions").fetchall()
    current = {}
    for r in rows:
        if r[0] not in current or r[7] > current[r[0]][7]:
            current[r[0]] = r
    valid = {key(r) for r in feed_rows(data_dir) if reason(key(r)) is None}
    by_id = {}
    for r in valid:
        by_id.setdefault(r[0], []).append(r)
    want = {}
    for tid, c in current.items():
        want[tid] = (c[1], c[2], c[3], c[4], c[5], c[6], None, "sales")
    for tid, rs in by_id.items():
        last = max(r[1] for r in rs)
        win = [r for r in rs if r[1] == last]
        if len(win) == 1:
            w = win[0]
            email = current[tid][6] if tid in current else None
            want[tid] = (w[2], w[3], w[4], w[5], None if w[6] is None else int(w[6]), email, w[7], "feed")
    got = {r.transaction_id: key(tuple(r)[1:]) for r in feed.merge_sales_feed(spark, data_dir).collect()}
    assert got == {k: key(v) for k, v in want.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_sales_corrections(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = set(duck(data_dir).execute("SELECT * FROM sales_transactions").fetchall())
    per = {}
    for r in rows:
        per.setdefault(r[0], []).append(r)
    want = {}
    for tid, vs in per.items():
        if len(vs) < 2:
            continue
        vs.sort(key=lambda r: r[7])
        first, last = vs[0], vs[-1]
        want[tid] = (len(vs), first[4], last[4], first[5], last[5])
    got = {r.transaction_id: (r.versions, r.first_revenue, r.current_revenue, r.first_quantity, r.current_quantity)
           for r in sales_queries.sales_corrections(spark, data_dir).collect()}
    assert got == want


def test_staging_keeps_other_batches_and_replaces_corrected_ones(spark, tmp_path):
    import datetime as dt
    from tablelens.operators import feed as feed_ops
    schema = "transaction_id long, batch_date date, order_date date, product string, region string, revenue double, quantity double, channel string"
    day = lambda d: dt.date(2024, 3, d)
    # Made-up feed rows; the second of 1 March has a fractional quantity.
    first = [(1, day(1), day(1), "p", "r", 1.0, 1.0, "web"), (2, day(1), day(1), "p", "r", 1.0, 1.5, "web")]
    second = [(3, day(2), day(2), "p", "r", 1.0, 1.0, "web")]
    path = str(tmp_path / "staged")
    for rows in (first, second, second):
        staged = feed.stage_batches(spark.createDataFrame(rows, schema), path)
    assert sorted(r.transaction_id for r in feed_ops.accepted(staged).collect()) == [1, 3]
    assert [r.transaction_id for r in feed_ops.rejected(staged).collect()] == [2]
    corrected = [first[0], (*first[1][:6], 2.0, "web")]
    staged = feed.stage_batches(spark.createDataFrame(corrected, schema), path)
    assert sorted(r.transaction_id for r in feed_ops.accepted(staged).collect()) == [1, 2, 3]
    assert feed_ops.rejected(staged).count() == 0
    # Only loads with something new were written, and one that was stopped before its end is not read.
    loads = sorted((tmp_path / "staged").iterdir())
    assert len(loads) == 3
    (loads[-1] / "_SUCCESS").rename(tmp_path / "mark")
    staged = feed.stage_batches(spark.createDataFrame(second, schema), path)
    assert [r.transaction_id for r in feed_ops.rejected(staged).collect()] == [2]
    # One more copy of a row is a change, another order of the rows is none.
    for rows, copies in ((second * 2, 2), ([first[1], first[0]], 2)):
        staged = feed.stage_batches(spark.createDataFrame(rows, schema), path)
        assert staged.where("transaction_id = 3").first().copies == copies
    assert len(list((tmp_path / "staged").iterdir())) == 4


def test_gate_stops_the_merge_before_it_writes(spark, data_root):
    from tablelens.operators.checks import QualityGateFailed
    with pytest.raises(QualityGateFailed):
        feed.merge_sales_feed(spark, f"{data_root}/odd", gate_column="revenue")
