"""A profile of a growing table that is kept up to date load by load.

The table is read as a stream. Each load is profiled alone, into counts, moments
and mergeable sketches, and merged with the profile so far: one small row for
each column. Earlier loads are never read again. The profile after load ``n`` is
written to a folder named ``n`` and made from the one before it, so a load that
is replayed after a stop gives the same profile and counts no row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.numeric import safe_rate
from tablelens.operators.profiling import is_numeric, quoted
from tablelens.sources.tables import data_set_dir, folder_names, path_exists
from tablelens.streaming.sales_stream import read_stream

#: Entries of a distinct-value sketch, as a power of two; up to about as many values are counted exactly.
DISTINCT_LOG = 13
#: Accuracy of the quantile sketch: ranks are off by about 0.3 per cent of the rows.
QUANTILE_K = 1000


def profile_load(load: DataFrame) -> DataFrame:
    """One row per column of a load, from one scan: what is needed to merge it with other loads."""
    aggs, rows = [F.count(F.lit(1)).alias("row_count")], []
    for i, field in enumerate(load.schema.fields):
        value = quoted(field.name)
        text = F.when(value.isNotNull(), F.xxhash64(value))
        number = value.cast("double") if is_numeric(field.dataType) else F.lit(None).cast("double")
        number = F.when(~F.isnan(number), number)
        parts = {
            "null_count": F.count_if(value.isNull()), "distinct": F.theta_sketch_agg(text, DISTINCT_LOG), "n": F.count(number),
            "min_value": F.min(number), "max_value": F.max(number), "mean": F.avg(number), "squares": F.var_pop(number) * F.count(number),
            "quantiles": F.kll_sketch_agg_double(number, QUANTILE_K),
        }
        aggs += [part.alias(f"{name}_{i}") for name, part in parts.items()]
        rows.append(F.struct(F.lit(field.name).alias("column_name"), F.col("row_count"), *[F.col(f"{name}_{i}").alias(name) for name in parts]))
    return load.agg(*aggs).select(F.inline(F.array(*rows)))


def merge_profiles(a: DataFrame, b: DataFrame) -> DataFrame:
    """The profile of two loads together, from the profiles of each. A column that one load lacks comes from the other."""
    names = [name for name in a.columns if name != "column_name"]
    both = a.join(b.select("column_name", *[F.col(name).alias(f"{name}_b") for name in names]), "column_name", "full_outer")
    pair = lambda name: (F.col(name), F.col(f"{name}_b"))
    either = lambda name, merge: F.when(pair(name)[0].isNull(), pair(name)[1]).when(pair(name)[1].isNull(), pair(name)[0]).otherwise(merge(*pair(name)))
    zero = lambda column: F.coalesce(column, F.lit(0))
    n_a, n_b = map(zero, pair("n"))
    apart = F.col("mean_b") - F.col("mean")
    # The squares are sums of squared distances from the mean, which moves when loads are merged.
    shift = zero(F.try_divide(apart * apart * n_a * n_b, n_a + n_b))
    merged: dict[str, Column] = {
        "row_count": either("row_count", lambda x, y: x + y), "null_count": either("null_count", lambda x, y: x + y),
        "distinct": either("distinct", lambda x, y: F.theta_union(x, y, DISTINCT_LOG)), "n": n_a + n_b,
        "min_value": F.least(*pair("min_value")), "max_value": F.greatest(*pair("max_value")),
        "mean": either("mean", lambda x, y: x + (y - x) * n_b / (n_a + n_b)), "squares": either("squares", lambda x, y: x + y + shift),
        "quantiles": either("quantiles", F.kll_sketch_merge_double),
    }
    return both.select("column_name", *[column.alias(name) for name, column in merged.items()])


def finished_profile(state: DataFrame) -> DataFrame:
    """The merged profile as figures."""
    some = F.col("n") > 0
    return state.select(
        "column_name", "row_count", "null_count", safe_rate(F.col("null_count"), F.col("row_count"), 4).alias("null_rate"),
        (F.coalesce(F.theta_sketch_estimate("distinct"), F.lit(0)) + (F.col("null_count") > 0).cast("long")).alias("approx_distinct"),
        "min_value", "max_value", F.col("mean").alias("avg_value"),
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("stddev_value"),
        F.when(some, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("approx_median"))


def refresh_profile(spark: SparkSession, data_dir: str, table: str = "sales_transactions", files_per_load: int = 1000) -> DataFrame:
    """Add the table's new files to its profile, at most ``files_per_load`` at a time, and return the profile."""
    base = data_set_dir(spark, data_dir, "profiles", table)

    def state_before(number: int) -> DataFrame | None:
        done = [int(name) for name in folder_names(spark, base + "/state") if int(name) < number and path_exists(spark, f"{base}/state/{name}/_SUCCESS")]
        return spark.read.parquet(f"{base}/state/{max(done)}") if done else None

    def add(load: DataFrame, number: int) -> None:
        earlier, profile = state_before(number), profile_load(load)
        merged = profile if earlier is None else merge_profiles(earlier, profile)
        merged.coalesce(1).write.mode("overwrite").parquet(f"{base}/state/{number}")

    stream = read_stream(spark, data_dir, table, {"maxFilesPerTrigger": files_per_load})
    query = stream.writeStream.option("checkpointLocation", base + "/checkpoint").foreachBatch(add).trigger(availableNow=True).start()
    query.awaitTermination()
    return finished_profile(state_before(1 << 62) or profile_load(spark.createDataFrame([], stream.schema)))
