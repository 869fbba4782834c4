"""Table versions, pruned baselines, kept replies, the growing profile and the discovery queries, against plain Python."""

import datetime as dt
import itertools
import json
import math
import os
import re
import shutil
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from tablelens.functions.text import canonical_key
from tablelens.operators import discovery, sales
from tablelens.plans import answering, feed, quality
from tablelens.sources import baselines as bl
from tablelens.sources import versions
from tablelens.sources.tables import read_table
from tablelens.streaming import profile_stream


def keys(spark, values):
    """The canonical key of each distinct text."""
    frame = spark.createDataFrame([(v,) for v in set(values) if v is not None], "v string")
    return {None: None} | {r.v: r.k for r in frame.select("v", canonical_key(F.col("v")).alias("k")).collect()}


def test_readers_see_whole_versions_only(spark, tmp_path):
    path = str(tmp_path / "table")
    versions.replace_table(spark.range(3), path)
    assert versions.replace_table(versions.read_current(spark, path).union(spark.range(4)), path).count() == 7
    newest = versions.current_version(spark, path)
    stopped = path + "/version=0000000009-stopped"
    shutil.copytree(newest, stopped)
    os.remove(stopped + "/_SUCCESS")
    assert versions.current_version(spark, path) == newest and versions.read_current(spark, path).count() == 7
    assert versions.replace_table(spark.range(1), path).count() == 1 == versions.read_current(spark, path).count()
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize("keep", [1, 2])
def test_retention_keeps_the_newest_valid_saves(spark, data_root, tmp_path, keep):
    data_dir, store = f"{data_root}/odd", str(tmp_path / "store")
    tables = defaultdict(list)
    for save in set(read_table(spark, data_dir, "profile_baselines").collect()):
        try:
            valid = isinstance(json.loads(save.profile_json)["columns"], dict)
        except (TypeError, ValueError, KeyError):
            valid = False
        tables[save.table_name].append((save.saved_at, save.baseline_id, valid))
    want = set()
    for name, saves in tables.items():
        for at, number, _ in saves:
            newer = sum(v for a, n, v in saves if (a, n) > (at, number))
            if newer >= keep:
                want.add((name, number, at, newer))
    got = {tuple(r) for r in quality.baseline_retention(spark, data_dir, keep, store).collect()}
    assert got == want and want
    loaded = lambda frame: sorted(map(str, bl.load_baselines(frame).collect()))
    assert loaded(bl.read_store(spark, store)) == loaded(read_table(spark, data_dir, "profile_baselines"))
    assert quality.baseline_retention(spark, data_dir, keep, store).count() == 0
    spark.read.parquet(store).limit(1).write.mode("append").parquet(store)
    assert loaded(bl.read_store(spark, store)) == loaded(read_table(spark, data_dir, "profile_baselines"))


def test_no_finished_reply_is_asked_for_again(spark, small_dir, tmp_path):
    calls, store = str(tmp_path / "calls"), str(tmp_path / "replies")

    def model(system, prompt):
        with open(calls, "a") as log:
            log.write("call\n")
        if len(prompt) % 5 == 0:
            raise TimeoutError("made up for the test")
        return f"  reply to {len(prompt)}"

    ask = lambda: {r.prompt: (r.questions, r.reply) for r in answering.ask_distinct_prompts(spark, small_dir, model, "m", store, calls_per_write=7).collect()}
    first = ask()
    prompts = Counter(r.prompt for r in answering.sql_prompts(spark, small_dir).collect())
    failed = sum(len(p) % 5 == 0 for p in prompts)
    assert first == {p: (n, None if len(p) % 5 == 0 else f"  reply to {len(p)}") for p, n in prompts.items()}
    assert len(open(calls).readlines()) == len(prompts)
    assert ask() == first and len(open(calls).readlines()) == len(prompts) + failed


def test_profile_grows_load_by_load(spark, data_root, tmp_path):
    table = read_table(spark, f"{data_root}/odd", "sales_transactions")
    folder = tmp_path / "data" / "sales_transactions.parquet"
    parts = table.randomSplit([0.5, 0.2, 0.3], seed=3)
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(str(folder))
    profile_stream.refresh_profile(spark, str(tmp_path / "data"), files_per_load=1)
    parts[2].coalesce(1).write.mode("append").parquet(str(folder))
    for _ in range(2):
        got = {r.column_name: r for r in profile_stream.refresh_profile(spark, str(tmp_path / "data"), files_per_load=1).collect()}
    rows = table.collect()
    assert set(got) == set(table.columns)
    for name, r in got.items():
        values = [row[name] for row in rows]
        distinct = len(set(values))
        assert (r.row_count, r.null_count) == (len(rows), values.count(None))
        assert abs(r.approx_distinct - distinct) <= (0 if distinct < 100 else 0.1 * distinct)
        numbers = sorted(v for v in values if isinstance(v, (int, float)) and not math.isnan(v))
        if not numbers:
            assert r.min_value is r.max_value is r.avg_value is r.stddev_value is r.approx_median is None
            continue
        assert (r.min_value, r.max_value) == (numbers[0], numbers[-1])
        assert r.avg_value == pytest.approx(statistics.fmean(numbers)) and r.stddev_value == pytest.approx(statistics.stdev(numbers))
        ranks = [i + 1 for i, v in enumerate(numbers) if v == r.approx_median]
        assert min(abs(rank - len(numbers) / 2) for rank in ranks) <= 0.01 * len(numbers) + 1


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_merge_preview_and_published_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    old = {r.transaction_id: r for r in sales.current_sales(read_table(spark, data_dir, "sales_transactions")).collect()}
    new = {r.transaction_id: r for r in feed.merge_sales_feed(spark, data_dir).collect()}
    texts = [r[c] for r in (*old.values(), *new.values()) for c in ("product", "region", "customer_email")] + [r.channel for r in new.values()]
    key = keys(spark, texts)
    want = {}
    for i, r in new.items():
        if i not in old:
            want[i] = ("new", [], None, r.revenue)
            continue
        value = lambda row, c: key[row[c]] if c in ("product", "region") else row[c]
        changed = [c for c in ("order_date", "product", "region", "revenue", "quantity") if not same(value(old[i], c), value(r, c))]
        if changed:
            want[i] = ("changed", changed, old[i].revenue, r.revenue)
    got = {r.transaction_id: tuple(r)[1:] for r in feed.preview_feed_merge(spark, data_dir).collect()}
    assert got.keys() == want.keys() and all(all(map(same, got[i], want[i])) for i in want)

    published = {r.transaction_id: r for r in feed.publish_sales(spark, data_dir).collect()}
    assert published.keys() == new.keys()
    tidy = lambda v: re.sub(r"\s+", " ", unicodedata.normalize("NFC", v)).strip(" ")
    for column in ("product", "region", "channel"):
        counts = defaultdict(Counter)
        for r in new.values():
            if key[r[column]] is not None:
                counts[key[r[column]]][tidy(r[column])] += 1
        best = {k: min(c, key=lambda v: (-c[v], v)) for k, c in counts.items()}
        assert all(published[i][column] == best.get(key[r[column]]) for i, r in new.items())
    for i, r in new.items():
        assert published[i].customer_email == key[r.customer_email]
        assert published[i].revenue_ok == (r.revenue is not None and r.revenue > 0)


def slices_by_brute_force(rows, min_rows, lift):
    overall = sum(r[3] for r in rows) / len(rows)
    groups = defaultdict(lambda: [0, 0])
    for *values, missing in rows:
        for size in (1, 2, 3):
            for at in itertools.combinations(range(3), size):
                group = groups[at, tuple(values[i] for i in at)]
                group[0] += 1
                group[1] += missing
    hits = {k for k, (n, m) in groups.items() if n >= min_rows and m and m / n >= lift * overall}
    broader = lambda at, values: ((tuple(at[i] for i in some), tuple(values[i] for i in some)) for size in range(1, len(at)) for some in itertools.combinations(range(len(at)), size))
    return {(k, *groups[k]) for k in hits if not any(b in hits for b in broader(*k))}


@pytest.mark.parametrize("scale,min_rows,lift", [("odd", 5, 1.5), ("sf0.01", 100, 2.0), ("sf0.01", 20, 1.2)])
def test_null_slices_match_counting_all(spark, data_root, scale, min_rows, lift):
    current = sales.current_sales(read_table(spark, f"{data_root}/{scale}", "sales_transactions"))
    found = current.collect()
    key = keys(spark, [r[c] for r in found for c in ("product", "region")])
    rows = [(key[r.product], key[r.region], r.order_date.replace(day=1), r.revenue is None) for r in found]
    names = discovery.DIMENSIONS
    got = {((tuple(map(names.index, r.dimensions.split(","))), tuple(r[n] for n in r.dimensions.split(","))), r.row_count, r.null_count)
           for r in discovery.null_slices(current, min_rows, lift).collect()}
    assert got == slices_by_brute_force(rows, min_rows, lift)


def test_planted_slice_is_found_alone(spark):
    day = dt.date(2026, 1, 5)
    rows = [(p, r, day, None if (p, r) == ("Saw", " west") and i % 2 else 1.0) for p in ("Saw", "Nail", None) for r in (" west", "East", None, "South") for i in range(200)]
    current = spark.createDataFrame(rows, "product string, region string, order_date date, revenue double")
    (r,) = discovery.null_slices(current, 100, 7.0).collect()
    assert tuple(r) == ("product_key,region_key", "saw", "west", None, 200, 100, 0.5)
    assert discovery.null_slices(current.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distribution_distance_is_close_to_exact(spark, data_root, scale):
    values = defaultdict(list)
    for r in read_table(spark, f"{data_root}/{scale}", "sales_transactions").withColumn("day", F.to_date("ingested_at")).collect():
        for name in ("revenue", "quantity"):
            if r[name] is not None and not math.isnan(r[name]):
                values[name, r.day.replace(day=1)].append(r[name])
    got = {(r.column_name, r.month): r for r in quality.distribution_drift(spark, f"{data_root}/{scale}").collect()}
    assert len(got) == len(values) - 2
    for (name, month), r in got.items():
        new, old = values[name, month], values[name, r.previous_month]
        assert r.previous_month == max(m for n, m in values if n == name and m < month) and (r.value_count, r.previous_value_count) == (len(new), len(old))
        steps = Counter()
        for sample, sign in ((new, 1), (old, -1)):
            for v in sample:
                steps[v] += sign / len(sample)
        exact = max(abs(x) for x in itertools.accumulate(steps[v] for v in sorted(steps)))
        assert abs(r.distance - exact) <= 0.01


def test_related_columns_match_sets_of_values(spark, data_root):
    names = ["sales_transactions", "sales_feed", "feed_deliveries", "eval_questions"]
    columns = {}
    for name in names:
        table = read_table(spark, f"{data_root}/odd", name)
        rows = table.collect()
        for column, kind in table.dtypes:
            if kind.startswith("array") or kind == "boolean":
                continue
            group = "number" if kind in ("bigint", "int", "double") else kind
            columns[name, column] = {(group, r[column]) for r in rows if r[column] is not None and r[column] == r[column]}
    want = {}
    for a, b in itertools.combinations(sorted(columns), 2):
        if a[0] != b[0] and columns[a] & columns[b]:
            left, right, shared = len(columns[a]), len(columns[b]), len(columns[a] & columns[b])
            want[(*a, *b)] = (left, right, shared, shared / (left + right - shared))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in quality.related_columns(spark, f"{data_root}/odd", names).collect()} == want


def test_related_columns_hold_whole_numbers_for_each_value(spark, monkeypatch):
    """No set of names is gathered for a value, which Spark would sort, and each column is read by itself."""
    plans = []
    monkeypatch.setattr(discovery, "checkpointed", lambda df: plans.append(plan_text(df)) or df)
    tables = {name: spark.range(9).selectExpr("id", "string(id) AS text") for name in ("a", "b")}
    assert len(discovery.related_columns(tables).collect()) == 2
    assert "ObjectHashAggregate" not in plans[0] and "Generate" not in plans[0]


def test_related_columns_of_wide_tables(spark):
    """More columns than one whole number has flags for, with NULLs, NaN, repeated and empty rows."""
    numbers = range(0, 130, 2)
    wide = spark.createDataFrame([tuple(n + i for n in numbers) for i in (0, 1, 0)] + [(None,) * 65], ",".join(f"c{i:02} int" for i in range(65))).coalesce(1)
    other = spark.createDataFrame([(3.0, "3"), (128.0, ""), (128.0, None), (float("nan"), None), (None, "")], "x double, t string")
    tables = {"wide": wide, "other": other, "empty": other.limit(0)}
    got = {tuple(r) for r in discovery.related_columns(tables).collect()}
    assert got == {("other", "x", "wide", "c01", 2, 2, 1, 1 / 3), ("other", "x", "wide", "c64", 2, 2, 1, 1 / 3)}


def test_late_loads_count_from_the_day_in_utc(spark, small_dir):
    want = sorted(map(str, quality.late_arrivals(spark, small_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(str, quality.late_arrivals(spark, small_dir).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
