"""Column profiles: row count, NULLs, distinct values and numeric statistics.

Counts, NULLs and numeric statistics of every column are aggregate
expressions of one ``agg`` over one scan; the one wide result row is turned
into one row per column with ``inline`` on the Spark side. Exact distinct
counts read one column at a time, remove repeats map-side (so a hot value is
combined per partition) and count the distinct values after one shuffle, the
NULL group included. A task then holds bare values of a single column. Several
``count(DISTINCT ...)`` in one aggregate would copy every row once per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.numeric import round_half_up, safe_rate

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DecimalType,
)

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("null_rate", T.DoubleType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("stddev_value", T.DoubleType()),
])


def quoted(name: str) -> Column:
    """A column by its exact name, dots, blanks and back-ticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def _distinct_input(name: str, dtype: T.DataType) -> Column:
    c = quoted(name)
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return F.to_json(c)
    return c


def _distinct_agg(name: str, dtype: T.DataType, approx: bool) -> Column:
    c = _distinct_input(name, dtype)
    if approx:
        # rsd 0.005 gives 2^16 registers: small counts come out exact in practice.
        return F.approx_count_distinct(c, 0.005)
    return F.count_distinct(c)


def _with_null_value(distinct_non_null: Column, null_count: Column) -> Column:
    """Distinct count where a present NULL counts as one more value."""
    return (distinct_non_null + F.when(null_count > 0, 1).otherwise(0)).cast("long")


def _numeric_aggs(i: int, name: str) -> list[Column]:
    c = quoted(name)
    d = c.cast("double")
    return [
        F.min(c).cast("double").alias(f"mn{i}"),
        F.max(c).cast("double").alias(f"mx{i}"),
        round_half_up(F.avg(d), 2).alias(f"av{i}"),
        round_half_up(F.stddev_samp(d), 2).alias(f"sd{i}"),
    ]


def _wide_profile(df: DataFrame, fields: Sequence[T.StructField], approx: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(quoted(f.name).isNull()).alias(f"nc{i}"))
        if approx:
            aggs.append(_distinct_agg(f.name, f.dataType, True).alias(f"dc{i}"))
        if is_numeric(f.dataType):
            aggs.extend(_numeric_aggs(i, f.name))
    return df.agg(*aggs)


def distinct_value(name: str, dtype: T.DataType) -> Column:
    """A value that can be grouped: equal for two values of the column exactly when these are equal.

    Nested values become JSON with NULL fields kept. Grouping treats -0.0 and 0.0, and all NaNs, as one value.
    """
    c = quoted(name)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(c)), {"ignoreNullFields": "false"})
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    if isinstance(dtype, (*NUMERIC_TYPES, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType)):
        return c
    return c.cast("string")


def distinct_counts(df: DataFrame, fields: Sequence[T.StructField] | None = None) -> DataFrame:
    """``ordinal, distinct_count`` per column: distinct values, a present NULL counting as one.

    Each column is read and counted by itself, so that a task holds the values of one column only. Repeats are
    removed map-side, which combines a hot value before the shuffle.
    """
    fields = list(df.schema.fields if fields is None else fields)
    return reduce(DataFrame.union, [
        df.select(distinct_value(f.name, f.dataType).alias("v")).distinct()
        .agg(F.lit(i + 1).cast("int").alias("ordinal"), F.count(F.lit(1)).cast("long").alias("distinct_count"))
        for i, f in enumerate(fields)])


def _profile_structs(table_name: str, fields: Sequence[T.StructField], approx: bool) -> list[Column]:
    null_double = F.lit(None).cast("double")
    out = []
    for i, f in enumerate(fields):
        numeric = is_numeric(f.dataType)
        nc = F.col(f"nc{i}")
        distinct = (_with_null_value(F.col(f"dc{i}"), nc) if approx else F.lit(None).cast("long"))
        out.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col("rows").cast("long").alias("row_count"),
            nc.cast("long").alias("null_count"),
            safe_rate(nc, F.col("rows"), 4).alias("null_rate"),
            distinct.alias("distinct_count"),
            (F.col(f"mn{i}") if numeric else null_double).alias("min_value"),
            (F.col(f"mx{i}") if numeric else null_double).alias("max_value"),
            (F.col(f"av{i}") if numeric else null_double).alias("avg_value"),
            (F.col(f"sd{i}") if numeric else null_double).alias("stddev_value"),
        ))
    return out


def profile_table(df: DataFrame, table_name: str, approx: bool = False) -> DataFrame:
    """One row per column, in schema order, with the columns of ``PROFILE_SCHEMA``.

    ``approx`` replaces the exact distinct counts by HyperLogLog++ estimates
    computed in the same single aggregation.
    """
    fields = list(df.schema.fields)
    if not fields:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    stats = _wide_profile(df, fields, approx).select(F.inline(F.array(*_profile_structs(table_name, fields, approx))))
    if approx:
        return stats
    exact = distinct_counts(df, fields)
    # An empty table has no values to count, but still a row for each column.
    return (stats.drop("distinct_count").join(exact, "ordinal", "left")
            .withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("long"))
            .select(*[f.name for f in PROFILE_SCHEMA.fields]))


def profile_types_and_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Type and NULL rate of every column: all of a profile that drift compares, from one aggregation."""
    types = F.create_map(*[F.lit(text) for f in df.schema for text in (f.name, f.dataType.simpleString())])
    return profile_nulls(df).select(
        F.lit(table_name).alias("table_name"), "column_name", F.element_at(types, F.col("column_name")).alias("dtype"), "null_rate")


def profile_row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """NULL count and 4-place NULL rate of every column, in one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(quoted(f.name).isNull()).alias(f"nc{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"nc{i}").cast("long").alias("null_count"),
                 safe_rate(F.col(f"nc{i}"), F.col("rows"), 4).alias("null_rate"))
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


def profile_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, a present NULL counting as one value."""
    names = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name")) for i, f in enumerate(df.schema.fields)]
    columns = df.sparkSession.range(1).select(F.inline(F.array(*names)))
    return columns.join(distinct_counts(df), "ordinal", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def profile_distinct_approx(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct values per column, a present NULL counting as one value.

    One scan fills a theta sketch for each column. A sketch is exact up to about ``2 ** log_entries`` values; beyond
    that its relative error is about ``2 ** (-log_entries / 2)``, under one per cent by default.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        value = F.when(quoted(f.name).isNotNull(), F.xxhash64(_distinct_input(f.name, f.dataType)))
        aggs += [F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries)).alias(f"n{i}"), F.count_if(quoted(f.name).isNull()).alias(f"z{i}")]
    rows = [F.struct(F.lit(f.name).alias("column_name"), _with_null_value(F.coalesce(f"n{i}", F.lit(0)), F.col(f"z{i}")).alias("approx_distinct"))
            for i, f in enumerate(fields)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def profile_numeric(df: DataFrame) -> DataFrame:
    """min, max, 2-place mean and sample deviation of every numeric column."""
    fields = [f for f in df.schema.fields if is_numeric(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, min_value double, max_value double, avg_value double, stddev_value double")
    aggs = [a for i, f in enumerate(fields) for a in _numeric_aggs(i, f.name)]
    structs = [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"),
                 F.col(f"av{i}").alias("avg_value"), F.col(f"sd{i}").alias("stddev_value"))
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def profile_tables(tables: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    """Profiles of several tables, unioned (one scan per table, one job)."""
    out = None
    for name, df in tables.items():
        p = profile_table(df, name, approx=approx)
        out = p if out is None else out.unionByName(p)
    return out


def profile_history(df: DataFrame, loaded_column: str) -> DataFrame:
    """Row, NULL and distinct counts of every column as the table stood at the end of each month of loading.

    A value counts from the first month in which it was loaded, so each distinct value is counted once and the
    months are then added up; no month reads the rows of the months before it again. Months are in UTC.
    """
    fields = df.schema.fields
    day = F.date_from_unix_date(F.floor(F.unix_micros(quoted(loaded_column)) / F.lit(86_400_000_000)).cast("int"))
    month = F.trunc(day, "month").alias("month")
    counted = df.groupBy(month).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(quoted(f.name).isNull()).alias(f"nc{i}") for i, f in enumerate(fields)])
    loads = counted.select("month", "rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"), F.col(f"nc{i}").alias("nulls")) for i, f in enumerate(fields)])))
    new = reduce(DataFrame.union, [
        df.select(month, distinct_value(f.name, f.dataType).alias("v")).groupBy("v").agg(F.min("month").alias("month"))
        .groupBy("month").agg(F.lit(i).alias("ordinal"), F.count(F.lit(1)).alias("new_values")) for i, f in enumerate(fields)])
    so_far = Window.partitionBy("ordinal").orderBy("month")
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long")
    return (loads.join(new, ["ordinal", "month"], "left")
            .select("month", "column_name", total("rows").alias("row_count"), total("nulls").alias("null_count"),
                    total("new_values").alias("distinct_count"))
            .select("month", "column_name", "row_count", "null_count",
                    safe_rate(F.col("null_count"), F.col("row_count"), 4).alias("null_rate"), "distinct_count"))
