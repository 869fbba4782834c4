"""Seeded synthetic sales rows for demos and tests.

Every draw is a hash of ``(seed, column, row id)``, so a row's values do not
depend on how the id range is partitioned, and the same parameters always give
the same table. The rows are generated on the executors from ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The five demo products and four regions of the synthetic table.
PRODUCTS = ["Widget A", "Widget B", "Gadget X", "Gadget Y", "Doohickey Z"]
REGIONS = ["West", "East", "Central", "South"]
FIRST_DAY = dt.date(2026, 1, 1)
DAYS = 211  # 2026-01-01 through 2026-07-30
CUSTOMERS = 800
NULL_REVENUE_SHARE = 0.03

_SPAN = float(2 ** 32)


def _draw(seed: int, name: str) -> Column:
    """A uniform integer in [0, 2^32) from the seed, a column name and the row id."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(name), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def _pick(values: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw % len(values) + 1).cast("int"))


def generate_sales(spark: SparkSession, n: int = 5000, seed: int = 42) -> DataFrame:
    """``n`` sales rows with ids 0..n-1 and about 3% NULL revenue."""
    null_revenue = _draw(seed, "revenue_null") / _SPAN < NULL_REVENUE_SHARE
    revenue = F.round(F.lit(20.0) + _draw(seed, "revenue") / _SPAN * 880.0, 2)
    return spark.range(n).select(
        F.col("id").alias("transaction_id"),
        F.date_add(F.lit(FIRST_DAY), (_draw(seed, "order_date") % DAYS).cast("int")).alias("order_date"),
        _pick(PRODUCTS, _draw(seed, "product")).alias("product"),
        _pick(REGIONS, _draw(seed, "region")).alias("region"),
        F.when(null_revenue, F.lit(None).cast("double")).otherwise(revenue).alias("revenue"),
        (_draw(seed, "quantity") % 10 + 1).cast("long").alias("quantity"),
        F.format_string("cust%d@example.com", (_draw(seed, "customer") % CUSTOMERS + 1).cast("int"))
        .alias("customer_email"),
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
