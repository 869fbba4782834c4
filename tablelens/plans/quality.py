"""Profiles, baselines, drift and quality checks over a data-set folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
that write (baselines, the quality run) write below the session's shared work
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import checks, discovery, drift, profiling, sales
from tablelens.sources import baselines as bl
from tablelens.sources.tables import PROJECT_TABLES, data_set_dir, path_exists, read_table

SALES = "sales_transactions"
FEED = "sales_feed"


def _sales(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, SALES)


def _store(spark, data_dir, store: str | None = None) -> DataFrame:
    """The baseline store at the path ``store``, or the saves that the data set came with."""
    return bl.read_store(spark, store) if store else read_table(spark, data_dir, "profile_baselines")


def sales_profile(spark, data_dir) -> DataFrame:
    return profiling.profile_table(_sales(spark, data_dir), SALES)


def _baseline(spark, data_dir, store: str | None = None) -> DataFrame:
    return bl.load_baselines(_store(spark, data_dir, store))


def _drift_side(spark, data_dir) -> DataFrame:
    return profiling.profile_types_and_nulls(_sales(spark, data_dir), SALES)


def profile_row_count(spark, data_dir):
    return profiling.profile_row_count(_sales(spark, data_dir), SALES)


def profile_nulls(spark, data_dir):
    return profiling.profile_nulls(_sales(spark, data_dir))


def profile_distinct(spark, data_dir):
    return profiling.profile_distinct(_sales(spark, data_dir))


def profile_distinct_approx(spark, data_dir):
    return profiling.profile_distinct_approx(_sales(spark, data_dir))


def profile_numeric(spark, data_dir):
    return profiling.profile_numeric(_sales(spark, data_dir))


def profile_table(spark, data_dir):
    return sales_profile(spark, data_dir)


def profile_history(spark, data_dir):
    return profiling.profile_history(_sales(spark, data_dir), "ingested_at")


def profile_all_tables(spark, data_dir):
    return profiling.profile_tables({t: read_table(spark, data_dir, t) for t in PROJECT_TABLES})


def load_baselines(spark, data_dir, store: str | None = None):
    """Latest valid baseline per table; bad saves are written aside with a reason."""
    saves = _store(spark, data_dir, store)
    bl.quarantined_saves(saves).write.mode("overwrite").parquet(data_set_dir(spark, data_dir, "baselines", "quarantine"))
    return bl.load_baselines(saves)


def working_store(spark: SparkSession, data_dir: str) -> str:
    """The path of the data set's own baseline store, which starts with the saves that the data set came with.

    The data set itself is only read. Pass the path as ``store`` to load baselines, or compare with them, as saved here.
    """
    path = data_set_dir(spark, data_dir, "baselines", "store")
    if not path_exists(spark, path + "/_SUCCESS"):
        _store(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def _seed_store(spark: SparkSession, data_dir: str, store: str | None) -> str:
    """The path ``store``, filled with the saves that the data set came with if nothing is there; by default the working store."""
    if store is None:
        return working_store(spark, data_dir)
    if not path_exists(spark, store + "/_SUCCESS"):
        _store(spark, data_dir).write.mode("overwrite").parquet(store)
    return store


def baseline_retention(spark: SparkSession, data_dir: str, keep: int = 1, store: str | None = None) -> DataFrame:
    """Remove each table's saves beyond its newest ``keep`` valid ones from the baseline store; returns the removed saves."""
    return bl.prune_store(spark, _seed_store(spark, data_dir, store), keep)


def save_baselines(spark, data_dir, saved_at: dt.datetime | None = None):
    """Append the current profiles of the two sales tables to the data set's baseline store."""
    saved_at = saved_at or dt.datetime.now(dt.timezone.utc)
    profile = profiling.profile_tables({SALES: _sales(spark, data_dir), FEED: read_table(spark, data_dir, FEED)})
    return bl.save_baselines(profile, working_store(spark, data_dir), saved_at)


def drift_all(spark, data_dir, store: str | None = None):
    return drift.drift_all(_drift_side(spark, data_dir), _baseline(spark, data_dir, store))


def drift_new_columns(spark, data_dir, store: str | None = None):
    return drift.drift_new_columns(_drift_side(spark, data_dir), _baseline(spark, data_dir, store))


def drift_removed_columns(spark, data_dir, store: str | None = None):
    return drift.drift_removed_columns(_drift_side(spark, data_dir), _baseline(spark, data_dir, store))


def drift_dtype_changes(spark, data_dir, store: str | None = None):
    return drift.drift_dtype_changes(_drift_side(spark, data_dir), _baseline(spark, data_dir, store))


def drift_null_rate_shifts(spark, data_dir, store: str | None = None):
    return drift.drift_null_rate_shifts(_drift_side(spark, data_dir), _baseline(spark, data_dir, store))


def drift_all_tables(spark, data_dir):
    current = drift.latest_catalog_schema(read_table(spark, data_dir, "catalog_columns")).select(
        "table_name", "column_name", F.col("data_type").alias("dtype"))
    return drift.drift_between(current, _baseline(spark, data_dir), with_rate=False)


def catalog_schema_drift(spark, data_dir):
    return drift.catalog_schema_drift(read_table(spark, data_dir, "catalog_columns"))


def baseline_history_drift(spark, data_dir):
    valid, _ = bl.parse_saves(_store(spark, data_dir))
    return drift.baseline_history_drift(bl.save_columns(valid))


def feed_drift_vs_sales(spark, data_dir):
    base = profiling.profile_types_and_nulls(_sales(spark, data_dir), FEED)
    cur = profiling.profile_types_and_nulls(read_table(spark, data_dir, FEED), FEED)
    return drift.drift_all(cur, base)


def outliers_vs_baseline(spark, data_dir):
    return checks.outliers_vs_baseline(_sales(spark, data_dir), _baseline(spark, data_dir), SALES)


def cardinality_drift(spark, data_dir):
    return checks.cardinality_drift(sales_profile(spark, data_dir), _baseline(spark, data_dir))


def null_concentration(spark, data_dir):
    return checks.null_concentration(_sales(spark, data_dir), "revenue", ["product", "region", "order_date"])


def null_slices(spark, data_dir):
    return discovery.null_slices(sales.current_sales(_sales(spark, data_dir)))


def distribution_drift(spark, data_dir):
    return discovery.distribution_drift(_sales(spark, data_dir))


def related_columns(spark, data_dir, tables: Sequence[str] = (*PROJECT_TABLES, "feed_deliveries")):
    return discovery.related_columns({name: read_table(spark, data_dir, name) for name in tables})


def date_coverage(spark, data_dir):
    return checks.date_coverage(_sales(spark, data_dir), "order_date")


def key_integrity(spark, data_dir):
    return checks.key_integrity(_sales(spark, data_dir), "transaction_id", SALES).unionByName(
        checks.key_integrity(read_table(spark, data_dir, FEED), "transaction_id", FEED))


def rows_per_entity(spark, data_dir):
    return checks.rows_per_entity(_sales(spark, data_dir), "customer_email")


def quality_gate(spark, data_dir):
    return checks.quality_gate(_sales(spark, data_dir), "revenue")


def rank_findings(spark, data_dir):
    profile = sales_profile(spark, data_dir)
    return checks.rank_findings(profile, drift.drift_all(profile, _baseline(spark, data_dir)))


def late_arrivals(spark, data_dir):
    return checks.late_arrivals(_sales(spark, data_dir))


def duplicate_rows(spark, data_dir):
    out = None
    for t in PROJECT_TABLES:
        d = checks.duplicate_rows(read_table(spark, data_dir, t), t)
        out = d if out is None else out.unionByName(d)
    return out


def data_quality_run(spark: SparkSession, data_dir: str, model=None, run_id: str | None = None,
                     saved_at: dt.datetime | None = None, table: str = SALES, store: str | None = None) -> DataFrame:
    """Profile a table, diff it against its baseline, report, then save.

    ``store`` is the path of the baseline store that the run compares with and appends to, by default
    :func:`working_store`. A new path starts with the saves that the data set came with.

    The profile and the drift summary are written to the run's folder before
    the new baseline is appended, so the comparison always uses the old
    baseline. A run id names the run: a rerun with the same id after a stop
    finds its summary and its save already written and adds nothing.
    """
    saved_at = saved_at or dt.datetime.now(dt.timezone.utc)
    run_id = run_id or saved_at.strftime("%Y%m%dT%H%M%S%f")
    run_dir = data_set_dir(spark, data_dir, "quality_runs", table, run_id)
    store_path = _seed_store(spark, data_dir, store)
    meta_path = run_dir + "/meta"
    if path_exists(spark, meta_path + "/_SUCCESS"):
        saved_at = spark.read.parquet(meta_path).first()["saved_at"]
    else:
        spark.createDataFrame([(saved_at,)], "saved_at timestamp").write.mode("overwrite").parquet(meta_path)
    summary_path = run_dir + "/summary"
    if not path_exists(spark, summary_path + "/_SUCCESS"):
        store = bl.read_store(spark, store_path)
        profile = profiling.profile_table(read_table(spark, data_dir, table), table)
        profile.write.mode("overwrite").parquet(run_dir + "/profile")
        profile = spark.read.parquet(run_dir + "/profile")
        baseline = bl.load_baselines(store).where(F.col("table_name") == table)
        d = drift.drift_all(profile, baseline)
        d.write.mode("overwrite").parquet(run_dir + "/drift")
        d = spark.read.parquet(run_dir + "/drift")
        severity = checks.table_severity(profile, d)
        counts = d.groupBy("table_name").agg(*[
            F.count_if(F.col("change") == c).alias(n) for c, n in
            [(drift.NEW, "new_columns"), (drift.REMOVED, "removed_columns"),
             (drift.DTYPE, "dtype_changes"), (drift.RATE, "null_rate_shifts")]])
        had = baseline.select("table_name").distinct().withColumn("had_baseline", F.lit(True))
        summary = (profile.groupBy("table_name").agg(F.max("row_count").alias("row_count"),
                                                     F.count(F.lit(1)).cast("int").alias("column_count"))
                   .join(had, "table_name", "left").join(counts, "table_name", "left")
                   .join(severity, "table_name", "left")
                   .select("table_name", "row_count", "column_count",
                           F.coalesce("had_baseline", F.lit(False)).alias("had_baseline"),
                           *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                             ["new_columns", "removed_columns", "dtype_changes", "null_rate_shifts"]],
                           "severity"))
        if model is not None:
            from tablelens.operators import assistant
            findings = checks.rank_findings(profile, d)
            assistant.quality_reports(profile, d, findings, model).write.mode("overwrite").parquet(
                run_dir + "/report")
        summary.write.mode("overwrite").parquet(summary_path)
    already_saved = (spark.read.parquet(store_path)
                     .where((F.col("table_name") == table)
                            & (F.col("saved_at") == F.lit(saved_at).cast("timestamp"))).limit(1).count() > 0)
    marker = run_dir + "/saved"
    if not path_exists(spark, marker + "/_SUCCESS") and not already_saved:
        bl.save_baselines(spark.read.parquet(run_dir + "/profile"), store_path, saved_at).write.mode(
            "overwrite").parquet(marker)
    return spark.read.parquet(summary_path)


def quality_run_all_tables(spark: SparkSession, data_dir: str, model=None, tables: Sequence[str] = PROJECT_TABLES,
                           run_id: str | None = None, store: str | None = None) -> DataFrame:
    """:func:`data_quality_run` for each of ``tables``, with one baseline store for all of them.

    Without ``store`` that is :func:`working_store`. A rerun with the same ``run_id`` after a stop goes on with the tables that are left, and saves no baseline twice.
    """
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    runs = [data_quality_run(spark, data_dir, model, run_id, table=table, store=store) for table in dict.fromkeys(tables)]
    return reduce(DataFrame.unionByName, runs)


# Plain-SQL statements of some of the checks above, over views named after the tables.
PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE ROUND(COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*), 4) END AS null_rate "
    f"FROM sales_transactions"
    for c in ["transaction_id", "order_date", "product", "region", "revenue", "quantity",
              "customer_email", "ingested_at"])

KEY_INTEGRITY_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT(transaction_id) AS null_keys,
       COUNT(DISTINCT transaction_id) AS distinct_keys,
       COUNT(transaction_id) - COUNT(DISTINCT transaction_id) AS duplicate_rows,
       MIN(transaction_id) AS min_key, MAX(transaction_id) AS max_key,
       COALESCE(MAX(transaction_id) - MIN(transaction_id) + 1 - COUNT(DISTINCT transaction_id), 0) AS gaps,
       COUNT(transaction_id) = COUNT(DISTINCT transaction_id) AS is_unique,
       COALESCE(MAX(transaction_id) - MIN(transaction_id) + 1 - COUNT(DISTINCT transaction_id), 0) = 0 AS is_gap_free,
       COUNT(*) = COUNT(DISTINCT transaction_id)
         AND COALESCE(MAX(transaction_id) - MIN(transaction_id) + 1 - COUNT(DISTINCT transaction_id), 0) = 0
         AS is_clean
FROM {t}""" for t in ["sales_transactions", "sales_feed"])

ROWS_PER_ENTITY_SQL = """
WITH per AS (SELECT customer_email AS e, COUNT(*) AS n FROM sales_transactions GROUP BY 1)
SELECT COUNT(e) AS entities, COALESCE(SUM(n) FILTER (WHERE e IS NULL), 0) AS null_rows,
       ROUND(SUM(n) FILTER (WHERE e IS NOT NULL) / NULLIF(COUNT(e), 0), 2) AS mean_rows,
       MAX(n) FILTER (WHERE e IS NOT NULL) AS max_rows,
       (SELECT e FROM per WHERE e IS NOT NULL ORDER BY n DESC, e LIMIT 1) AS top_entity
FROM per"""

QUALITY_GATE_SQL = """
WITH c AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE revenue IS NULL) AS v_null,
                  COUNT(*) FILTER (WHERE revenue IS NOT NULL AND (isnan(revenue) OR revenue <= 0)) AS v_pos
           FROM sales_transactions)
SELECT 'revenue' AS column_name, 'not_null' AS rule, rows, v_null AS violations, v_null = 0 AS passed,
       v_null = 0 AND v_pos = 0 AS gate_passed FROM c
UNION ALL
SELECT 'revenue', 'positive', rows, v_pos, v_pos = 0, v_null = 0 AND v_pos = 0 FROM c"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT order_date, (epoch_us(ingested_at) - epoch_us(order_date::TIMESTAMP)) / 1e6 AS s
           FROM sales_transactions)
SELECT order_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE s > 48 * 3600) AS late_rows,
       ROUND(COUNT(*) FILTER (WHERE s > 48 * 3600) / COUNT(*), 4) AS late_rate,
       ROUND(MAX(s) / 3600, 2) AS max_delay_hours
FROM d GROUP BY order_date"""

DATE_COVERAGE_SQL = """
WITH days AS (SELECT UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS day
              FROM sales_transactions HAVING MIN(order_date) IS NOT NULL),
     c AS (SELECT order_date AS day, COUNT(*) AS rows FROM sales_transactions GROUP BY 1)
SELECT day, COALESCE(rows, 0) AS rows, COALESCE(rows, 0) = 0 AS is_empty FROM days LEFT JOIN c USING (day)"""

NULL_CONCENTRATION_SQL = """
WITH o AS (SELECT ROUND(COUNT(*) FILTER (WHERE revenue IS NULL) / COUNT(*), 4) AS r FROM sales_transactions),
g AS (
  SELECT 'product' AS dimension, product AS dim_value, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE revenue IS NULL) AS null_count FROM sales_transactions GROUP BY 2
  UNION ALL
  SELECT 'region', region, COUNT(*), COUNT(*) FILTER (WHERE revenue IS NULL) FROM sales_transactions GROUP BY 2
  UNION ALL
  SELECT 'order_date', strftime(order_date, '%Y-%m-%d'), COUNT(*), COUNT(*) FILTER (WHERE revenue IS NULL)
  FROM sales_transactions GROUP BY 2)
SELECT dimension, dim_value, rows, null_count, ROUND(null_count / rows, 4) AS null_rate,
       o.r AS overall_null_rate,
       CASE WHEN o.r = 0 THEN NULL ELSE ROUND(ROUND(null_count / rows, 4) / o.r, 4) END AS lift
FROM g, o"""

DUPLICATE_ROWS_SALES_SQL = """
WITH per AS (SELECT COUNT(*) AS copies FROM sales_transactions
             GROUP BY transaction_id, order_date, product, region, revenue, quantity, customer_email, ingested_at)
SELECT 'sales_transactions' AS table_name, SUM(copies) AS rows, COUNT(*) AS distinct_rows,
       SUM(copies) - COUNT(*) AS repeat_rows, MAX(copies) AS max_copies FROM per"""
