"""Data-quality checks: outliers, cardinality, NULL concentration, coverage,
key integrity, entity skew, blocking gates, late loads, repeats, quantiles and
rule-based ranking of findings.

Each check is one or two aggregations over a single scan. Per-column checks
compute every column in the same ``agg`` and turn the wide row into one row per
column with ``inline``; grouped checks use ``groupingSets``-style unions of
partial aggregates, so a hot value (one customer with a tenth of all rows) is
combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.numeric import round_half_up, safe_rate
from tablelens.functions.times import micros_since
from tablelens.operators.profiling import is_numeric, quoted


def outliers_vs_baseline(df: DataFrame, baseline: DataFrame, table_name: str, k: float = 3.0) -> DataFrame:
    """Values more than ``k`` baseline deviations from the baseline mean, per numeric column.

    The baseline's mean and deviation per column are tiny (one row per column)
    but come from a table; they are read into literals once, which bounds what
    is shipped to the tasks by the table's width, then one scan counts all columns.
    """
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    stats = (baseline.where(F.col("table_name") == table_name)
             .where(F.col("avg_value").isNotNull() & F.col("stddev_value").isNotNull())
             .where(F.col("column_name").isin(numeric) if numeric else F.lit(False))
             .select("column_name", "avg_value", "stddev_value").collect())
    if not stats:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, baseline_avg double, baseline_stddev double, "
                "value_count bigint, outlier_count bigint")
    aggs = []
    for i, r in enumerate(stats):
        x = quoted(r["column_name"]).cast("double")
        far = (~F.isnan(x)) & (F.abs(x - F.lit(r["avg_value"])) > F.lit(k) * F.lit(r["stddev_value"]))
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(far).alias(f"o{i}")]
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(r["column_name"]).alias("column_name"),
                        F.lit(r["avg_value"]).cast("double").alias("baseline_avg"),
                        F.lit(r["stddev_value"]).cast("double").alias("baseline_stddev"),
                        F.col(f"n{i}").cast("long").alias("value_count"),
                        F.col(f"o{i}").cast("long").alias("outlier_count"))
               for i, r in enumerate(stats)]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def cardinality_drift(current: DataFrame, baseline: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Relative change of distinct counts per column present in both profiles."""
    cur = current.select("table_name", "column_name", F.col("distinct_count").alias("current_distinct"))
    base = baseline.where(F.col("distinct_count").isNotNull()).select(
        "table_name", "column_name", F.col("distinct_count").cast("long").alias("baseline_distinct"))
    j = cur.join(base, ["table_name", "column_name"])
    change = F.when(F.col("baseline_distinct") == 0, F.lit(None).cast("double")).otherwise(
        round_half_up((F.col("current_distinct") - F.col("baseline_distinct")) / F.col("baseline_distinct"), 4))
    flagged = F.when(F.col("baseline_distinct") == 0, F.col("current_distinct") > 0).otherwise(
        F.abs(F.col("relative_change")) > threshold)
    return (j.withColumn("relative_change", change)
            .withColumn("flagged", F.coalesce(flagged, F.lit(False)))
            .select("table_name", "column_name", "baseline_distinct", "current_distinct",
                    "relative_change", "flagged"))


def null_concentration(df: DataFrame, column: str, dimensions: Sequence[str]) -> DataFrame:
    """NULL rate of ``column`` per value of each dimension, against the overall rate.

    All dimensions are counted in one pass: each row is expanded once per
    dimension (``inline``), then one partial/final aggregate per (dimension,
    value). The overall rate is the sum over one dimension, so no second scan.
    """
    is_null = F.col(column).isNull().cast("int")
    def as_text(d: str) -> Column:
        dtype = df.schema[d].dataType
        c = quoted(d)
        return F.date_format(c, "yyyy-MM-dd") if isinstance(dtype, T.DateType) else c.cast("string")
    expanded = df.select(is_null.alias("n"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), as_text(d).alias("dim_value")) for d in dimensions])))
    groups = expanded.groupBy("dimension", "dim_value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("long").alias("null_count"))
    overall = groups.where(F.col("dimension") == dimensions[0]).agg(
        safe_rate(F.sum("null_count"), F.sum("rows"), 4)).scalar()
    out = groups.withColumn("overall_null_rate", overall)
    rate = safe_rate(F.col("null_count"), F.col("rows"), 4)
    lift = F.when(F.col("overall_null_rate") == 0, F.lit(None).cast("double")).otherwise(
        round_half_up(F.col("null_rate") / F.col("overall_null_rate"), 4))
    return (out.withColumn("null_rate", rate).withColumn("lift", lift)
            .select("dimension", "dim_value", "rows", "null_count", "null_rate", "overall_null_rate", "lift"))


def date_coverage(df: DataFrame, date_column: str) -> DataFrame:
    """Row count of every day from the first to the last date, empty days flagged.

    The calendar is generated on the executors from the min and max (one tiny
    aggregate, ``explode(sequence(...))``), then left-joined to the daily counts.
    """
    d = quoted(date_column)
    daily = df.where(d.isNotNull()).groupBy(d.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    calendar = df.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (calendar.join(daily, "day", "left")
            .select("day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
            .withColumn("is_empty", F.col("rows") == 0))


def key_integrity(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Whether an integer key is non-NULL, unique and gap-free (one aggregate)."""
    k = quoted(key)
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k.isNull()).cast("long").alias("null_keys"),
        F.count_distinct(k).cast("long").alias("distinct_keys"),
        F.min(k).cast("long").alias("min_key"),
        F.max(k).cast("long").alias("max_key"),
    )
    span = (F.col("max_key").cast("decimal(20,0)") - F.col("min_key").cast("decimal(20,0)") + 1
            - F.col("distinct_keys"))
    return (row.select(
        F.lit(table_name).alias("table_name"), "rows", "null_keys", "distinct_keys",
        (F.col("rows") - F.col("null_keys") - F.col("distinct_keys")).alias("duplicate_rows"),
        "min_key", "max_key",
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
        .withColumn("is_unique", F.col("duplicate_rows") == 0)
        .withColumn("is_gap_free", F.col("gaps") == 0)
        .withColumn("is_clean", F.col("is_unique") & F.col("is_gap_free") & (F.col("null_keys") == 0)))


def rows_per_entity(df: DataFrame, entity: str) -> DataFrame:
    """Mean and maximum rows per non-NULL entity, and the entity with the most.

    The per-entity counts are a partial aggregate, so one entity holding a large
    share of the rows is combined map-side; the top entity is a ``max_by`` on
    (count, -code point order) in the final one-row aggregate.
    """
    e = quoted(entity)
    per = df.groupBy(e.alias("entity")).agg(F.count(F.lit(1)).alias("n"))
    named = per.where(F.col("entity").isNotNull())
    stats = per.agg(
        F.count(F.col("entity")).cast("long").alias("entities"),
        F.coalesce(F.sum(F.when(F.col("entity").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.sum(F.when(F.col("entity").isNotNull(), F.col("n"))).alias("named_rows"),
        F.max(F.when(F.col("entity").isNotNull(), F.col("n"))).cast("long").alias("max_rows"),
    )
    best = named.agg(F.min_by("entity", F.struct(-F.col("n"), F.col("entity")))).scalar()
    return (stats.withColumn("top_entity", best)
            .select("entities", "null_rows",
                    F.when(F.col("entities") == 0, F.lit(None).cast("double")).otherwise(
                        round_half_up(F.col("named_rows") / F.col("entities"), 2)).alias("mean_rows"),
                    "max_rows", "top_entity"))


def quality_gate(df: DataFrame, column: str = "revenue") -> DataFrame:
    """Blocking rules on one column: 'not_null' and 'positive' (NaN is not positive)."""
    c = quoted(column)
    row = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(c.isNull()).cast("long").alias("v_null"),
                 F.count_if(c.isNotNull() & (F.isnan(c.cast("double")) | (c <= 0))).cast("long").alias("v_pos"))
    rules = F.array(
        F.struct(F.lit("not_null").alias("rule"), F.col("v_null").alias("violations")),
        F.struct(F.lit("positive").alias("rule"), F.col("v_pos").alias("violations")))
    gate = (F.col("v_null") == 0) & (F.col("v_pos") == 0)
    return (row.select("rows", gate.alias("gate_passed"), F.inline(rules))
            .select(F.lit(column).alias("column_name"), "rule", "rows", "violations",
                    (F.col("violations") == 0).alias("passed"), "gate_passed"))


class QualityGateFailed(RuntimeError):
    """Raised when a blocking rule has violations, before anything downstream is written."""


def enforce_gate(gate: DataFrame) -> None:
    """Stop the job when any rule failed (reads the one-row-per-rule result)."""
    failed = [r["rule"] for r in gate.where(~F.col("passed")).select("rule").collect()]
    if failed:
        raise QualityGateFailed("quality gate failed: " + ", ".join(failed))


def late_arrivals(df: DataFrame, date_column: str = "order_date", loaded_column: str = "ingested_at",
                  late_hours: float = 48.0) -> DataFrame:
    """Per order day: rows, rows loaded more than ``late_hours`` after the day began (UTC), largest delay."""
    delay_s = micros_since(quoted(date_column), quoted(loaded_column).cast("timestamp")) / 1e6
    return (df.select(quoted(date_column).alias(date_column), delay_s.alias("d"))
            .groupBy(date_column)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("d") > late_hours * 3600).cast("long").alias("late_rows"),
                 F.max("d").alias("max_d"))
            .select(date_column, "rows", "late_rows",
                    safe_rate(F.col("late_rows"), F.col("rows"), 4).alias("late_rate"),
                    round_half_up(F.col("max_d") / 3600, 2).alias("max_delay_hours")))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeats and the most copies of one row.

    Grouping by every column hashes whole rows, so only true copies meet in one
    task; the per-row counts are then reduced to one row.
    """
    per = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return per.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.max("copies"), F.lit(0)).cast("long").alias("max_copies"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"), "max_copies")


def revenue_quantiles(df: DataFrame, value: str = "revenue", group: str = "region",
                      qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with ``percentile_approx`` (rank error 1/accuracy).

    The sketch is a mergeable partial aggregate, so a huge group is summarized
    per partition and merged, never sorted in one task.
    """
    v = quoted(value)
    kept = df.where(v.isNotNull() & ~F.isnan(v))
    per = kept.groupBy(quoted(group).alias(group)).agg(
        F.percentile_approx(v, list(qs), accuracy).alias("vals"))
    return per.select(group, F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("value"))))


SEVERITY_RANK = {"High": 3, "Medium": 2, "Low": 1}

# Finding kinds in ranking order, with their severity.
FINDING_KINDS = [
    ("removed_column", "High"),
    ("dtype_change", "High"),
    ("high_null_rate", "High"),
    ("null_rate_up", "Medium"),
    ("null_rate", "Medium"),
    ("new_column", "Low"),
    ("null_rate_down", "Low"),
]


def findings(profile: DataFrame, drift: DataFrame) -> DataFrame:
    """Every finding of each table: ``table_name, column_name, finding, severity``."""
    rate = F.round(F.col("null_rate"), 4).cast("decimal(12,4)")
    from_profile = profile.select(
        "table_name", "column_name",
        F.when(rate > F.lit(0.2).cast("decimal(12,4)"), F.lit("high_null_rate"))
        .when(rate > F.lit(0.01).cast("decimal(12,4)"), F.lit("null_rate")).alias("finding"))
    up = (F.round("new_null_rate", 4).cast("decimal(12,4)") > F.round("old_null_rate", 4).cast("decimal(12,4)"))
    from_drift = drift.select(
        "table_name", "column_name",
        F.when(F.col("change") == "null_rate_shift", F.when(up, F.lit("null_rate_up")).otherwise(F.lit("null_rate_down")))
        .otherwise(F.col("change")).alias("finding"))
    sev = F.create_map(*[F.lit(x) for kv in FINDING_KINDS for x in kv])
    order = F.create_map(*[F.lit(x) for i, (k, _) in enumerate(FINDING_KINDS) for x in (k, i)])
    return (from_profile.unionByName(from_drift).where(F.col("finding").isNotNull())
            .withColumn("severity", F.element_at(sev, F.col("finding")))
            .withColumn("kind_order", F.element_at(order, F.col("finding"))))


def rank_findings(profile: DataFrame, drift: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` most severe findings per table and the table's overall severity.

    Findings are at most a few per column, so the per-table window holds a
    table's findings, never its data rows.
    """
    f = findings(profile, drift)
    sev_rank = (F.when(F.col("severity") == "High", 3).when(F.col("severity") == "Medium", 2).otherwise(1))
    w_rank = Window.partitionBy("table_name").orderBy(sev_rank.desc(), F.col("kind_order"), F.col("column_name"))
    w_all = Window.partitionBy("table_name")
    top = F.max(sev_rank).over(w_all)
    return (f.withColumn("rank", F.row_number().over(w_rank))
            .withColumn("top", top)
            .where(F.col("rank") <= k)
            .select("table_name", F.col("rank").cast("int").alias("rank"), "column_name",
                    "finding", "severity",
                    F.when(F.col("top") == 3, "High").when(F.col("top") == 2, "Medium").otherwise("Low")
                    .alias("table_severity")))


def table_severity(profile: DataFrame, drift: DataFrame) -> DataFrame:
    """One row per profiled table: its highest finding severity, 'Low' when none."""
    f = findings(profile, drift)
    sev_rank = (F.when(F.col("severity") == "High", 3).when(F.col("severity") == "Medium", 2).otherwise(1))
    top = f.groupBy("table_name").agg(F.max(sev_rank).alias("top"))
    return (profile.select("table_name").distinct().join(top, "table_name", "left")
            .select("table_name", F.when(F.col("top") == 3, "High").when(F.col("top") == 2, "Medium")
                    .otherwise("Low").alias("severity")))
