"""Finding what nobody asked about: where NULLs gather, which columns are related, which distributions moved."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.numeric import round_half_up
from tablelens.functions.text import canonical_key
from tablelens.functions.times import utc_month
from tablelens.operators.profiling import is_numeric, quoted
from tablelens.sources.tables import checkpointed

DIMENSIONS = ("product_key", "region_key", "order_month")
#: Flags in one whole number of 64 bits, its sign left out.
FLAGS = 63


def _matching(left: DataFrame, right: DataFrame, names: tuple[str, ...], how: str) -> DataFrame:
    """A semi or anti join on ``names``, in which NULL equals NULL."""
    other = right.select(*[F.col(name).alias(f"other_{name}") for name in names])
    same = F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"other_{name}"))
    return left.join(other, same, how)


def null_slices(current: DataFrame, min_rows: int = 100, lift: float = 2.0) -> DataFrame:
    """The broadest slices of current sales with at least ``lift`` times the overall share of NULL revenue.

    Slices fix one, two or three of product, region and month. They are searched from the broadest on, and only within
    slices that are large enough and not reported themselves, so combinations of small groups are never counted.
    """
    sums = [F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count")]
    raw = current.groupBy("product", "region", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("revenue").isNull()).alias("null_count"))
    keyed = raw.select(canonical_key(F.col("product")).alias("product_key"), canonical_key(F.col("region")).alias("region_key"), "order_month", "row_count", "null_count")
    cells = checkpointed(keyed.groupBy(*DIMENSIONS).agg(*sums))
    rows, nulls = cells.agg(*sums).first()
    hit = (F.col("null_count") > 0) & (F.col("null_count").cast("double") * (rows or 0) >= F.lit(float(lift)) * (nulls or 0) * F.col("row_count"))

    found, open_slices = [], {}
    for size in range(1, len(DIMENSIONS) + 1):
        for names in combinations(DIMENSIONS, size):
            within = cells
            for broader in combinations(names, size - 1) if size > 1 else ():
                within = _matching(within, open_slices[broader], broader, "left_semi")
            slices = checkpointed(within.groupBy(*names).agg(*sums).where(F.col("row_count") >= min_rows).withColumn("hit", hit))
            open_slices[names] = slices.where(~F.col("hit"))
            found.append(slices.where("hit").select(
                F.lit(",".join(names)).alias("dimensions"),
                *[F.col(name) if name in names else F.lit(None).cast(cells.schema[name].dataType).alias(name) for name in DIMENSIONS],
                "row_count", "null_count", round_half_up(F.col("null_count") / F.col("row_count"), 4).alias("null_rate")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _comparable(column: Column, dtype: T.DataType) -> Column | None:
    """A value as text that is equal for equal values of its kind, whatever their type; None for types that don't take part."""
    if is_numeric(dtype):
        number = column.cast("double")
        whole = number.try_cast("decimal(38,0)")
        text = F.when(whole.cast("double") == number, whole.cast("string")).otherwise(number.cast("string"))
        exact = column.cast("string") if isinstance(dtype, T.IntegralType) else text
        return F.when(~F.isnan(number), F.concat(F.lit("n"), exact))
    if isinstance(dtype, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        kind = "s" if isinstance(dtype, T.StringType) else "d" if isinstance(dtype, T.DateType) else "t"
        # Long texts are compared by their digest, so that they need not be shuffled.
        text = column.cast("string")
        return F.concat(F.lit(kind), F.when(F.length(text) > 64, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(F.concat(F.lit("="), text)))
    return None


def related_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of columns of different tables that share values, with their similarity (shared over all distinct values).

    Each column is read by itself, so that a task holds the values of one column only, and repeats are removed before
    anything is shuffled. Every column has a flag, and one aggregate joins the flags of the columns that hold a value:
    a set of names for each value would have to be sorted. So a frequent value costs no more than a rare one.
    """
    fields = [(name, field) for name in sorted(tables) for field in sorted(tables[name].schema.fields, key=lambda field: field.name)]
    columns = [(name, field.name, value) for name, field in fields if (value := _comparable(quoted(field.name), field.dataType)) is not None]
    words = [f"held_{first}" for first in range(0, len(columns), FLAGS)]
    flag = lambda at, k: F.lit(1 << at % FLAGS if at // FLAGS == k else 0).cast("long")
    found = reduce(DataFrame.union, [
        tables[name].select(value.alias("value"), *[flag(at, k).alias(word) for k, word in enumerate(words)])
        for at, (name, _, value) in enumerate(columns)])
    sets = (found.where(F.col("value").isNotNull()).groupBy("value").agg(*[F.bit_or(word).alias(word) for word in words])
            .groupBy(*words).agg(F.count(F.lit(1)).alias("n")))
    holds = lambda at: F.col(words[at // FLAGS]).bitwiseAND(flag(at, at // FLAGS)) != 0
    holders = checkpointed(sets.select(F.array_compact(F.array(*[
        F.when(holds(at), F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name")))
        for at, (name, column, _) in enumerate(columns)])).alias("columns"), "n"))
    sizes = holders.select(F.explode("columns").alias("c"), "n").groupBy("c").agg(F.sum("n").alias("size"))
    left = holders.select(F.posexplode("columns").alias("at", "left"), "columns", "n")
    pairs = left.select("left", F.explode(F.slice("columns", F.col("at") + 2, F.size("columns"))).alias("right"), "n").where("left.table_name <> right.table_name")
    shared = pairs.groupBy("left", "right").agg(F.sum("n").alias("shared_values"))
    joined = shared.join(sizes.select(F.col("c").alias("left"), F.col("size").alias("left_values")), "left").join(
        sizes.select(F.col("c").alias("right"), F.col("size").alias("right_values")), "right")
    return joined.select(
        F.col("left.table_name").alias("left_table"), F.col("left.column_name").alias("left_column"),
        F.col("right.table_name").alias("right_table"), F.col("right.column_name").alias("right_column"), "left_values", "right_values", "shared_values",
        (F.col("shared_values") / (F.col("left_values") + F.col("right_values") - F.col("shared_values"))).alias("similarity"))


def distribution_drift(sales: DataFrame, columns: tuple[str, ...] = ("revenue", "quantity"), accuracy: int = 4000, grid: int = 1000) -> DataFrame:
    """Per column and month of loading, the largest difference between its distribution and that of the month before.

    The distance is that of Kolmogorov and Smirnov. One scan fills a quantile sketch for each month, so no values are
    sorted or shuffled; two sketches are compared at ``grid`` quantiles of both, within about 0.003 of the exact distance.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")) for name in columns])
    values = sales.select(utc_month(F.col("ingested_at")).alias("month"), F.inline(cells)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    months = values.groupBy("column_name", "month").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("value", accuracy).alias("sketch"))
    before = Window.partitionBy("column_name").orderBy("month")
    pairs = months.select("*", *[F.lag(name).over(before).alias(f"previous_{name}") for name in ("month", "value_count", "sketch")])
    pairs = pairs.where(F.col("previous_month").isNotNull())
    # A distribution is stood for by equally likely values; the share of them up to x is its share of all values up to x.
    ranks = F.array(*[F.lit((i + 0.5) / grid) for i in range(grid)])
    steps = lambda sketch, weight: F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("x"), F.lit(weight).alias("step")))
    keys = ["column_name", "month", "previous_month", "value_count", "previous_value_count"]
    points = pairs.select(*keys, F.inline(F.concat(steps("sketch", 1), steps("previous_sketch", -1)))).groupBy(*keys, "x").agg(F.sum("step").alias("step"))
    ahead = F.abs(F.sum("step").over(Window.partitionBy("column_name", "month").orderBy("x")))
    return points.withColumn("ahead", ahead).groupBy(*keys).agg((F.max("ahead") / grid).alias("distance"))
