"""Sales analytics over the sales fact table.

Every aggregate runs as a partial (map-side) aggregation followed by a small
final one, so a hot product, region or customer never lands whole in one task.
Ranked answers use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k (``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.numeric import money_sum, round_half_up
from tablelens.functions.text import canonical_key


def _rounded_sum(col: str) -> Column:
    return round_half_up(money_sum(col), 2)


def total_revenue(sales: DataFrame) -> DataFrame:
    """Sum of non-NULL revenue over every stored row, rounded to cents."""
    return sales.agg(_rounded_sum("revenue").alias("total_revenue"))


def top_products_by_revenue(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest rounded revenue; ties by product text."""
    return (
        sales.groupBy("product")
        .agg(_rounded_sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product").asc_nulls_first())
        .limit(k)
    )


def region_transaction_count(sales: DataFrame, region: str = "West") -> DataFrame:
    """Rows whose region equals ``region`` exactly."""
    return sales.where(F.col("region") == region).agg(F.count(F.lit(1)).alias("txn_count"))


def avg_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Rounded mean revenue per stored region value."""
    return (
        sales.groupBy("region")
        .agg(round_half_up(F.avg("revenue"), 2).alias("avg_revenue"))
        .orderBy(F.col("region").asc_nulls_first())
    )


def best_avg_revenue_product(sales: DataFrame) -> DataFrame:
    """The product with the highest rounded mean revenue."""
    return (
        sales.groupBy("product")
        .agg(round_half_up(F.avg("revenue"), 2).alias("avg_revenue"))
        .where(F.col("avg_revenue").isNotNull())
        .orderBy(F.col("avg_revenue").desc(), F.col("product").asc_nulls_first())
        .limit(1)
    )


def distinct_customers(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL customer emails, compared exactly."""
    return sales.agg(F.count_distinct("customer_email").alias("distinct_customers"))


def quantity_by_product(sales: DataFrame) -> DataFrame:
    """Units per product, largest first."""
    return (
        sales.groupBy("product")
        .agg(F.sum("quantity").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product").asc_nulls_first())
    )


def null_revenue_count(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count_if(F.col("revenue").isNull()).alias("null_revenue_count"))


def lowest_revenue_region(sales: DataFrame) -> DataFrame:
    """The region value with the smallest rounded revenue."""
    return (
        sales.groupBy("region")
        .agg(_rounded_sum("revenue").alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
        .orderBy(F.col("total_revenue").asc(), F.col("region").asc_nulls_first())
        .limit(1)
    )


def max_revenue(sales: DataFrame) -> DataFrame:
    return sales.agg(F.max("revenue").alias("max_revenue"))


def large_order_count(sales: DataFrame, min_units: int = 5) -> DataFrame:
    """Rows with more than ``min_units`` units."""
    return sales.agg(F.count_if(F.col("quantity") > min_units).alias("large_orders"))


def top_product_regions(sales: DataFrame, k: int = 5) -> DataFrame:
    return (
        sales.groupBy("product", "region")
        .agg(_rounded_sum("revenue").alias("total_revenue"))
        .orderBy(
            F.col("total_revenue").desc_nulls_last(),
            F.col("product").asc_nulls_first(),
            F.col("region").asc_nulls_first(),
        )
        .limit(k)
    )


def transaction_count(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("total_transactions"))


def avg_quantity(sales: DataFrame) -> DataFrame:
    return sales.agg(round_half_up(F.avg("quantity"), 2).alias("avg_quantity"))


def least_ordered_products(sales: DataFrame, k: int = 3) -> DataFrame:
    return (
        sales.groupBy("product")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").asc(), F.col("product").asc_nulls_first())
        .limit(k)
    )


def previous_month(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows of the calendar month before ``as_of``'s month (a pushed-down range filter)."""
    month_start = as_of.replace(day=1)
    prev_start = (month_start - dt.timedelta(days=1)).replace(day=1)
    return sales.where(
        (F.col("order_date") >= F.lit(prev_start)) & (F.col("order_date") < F.lit(month_start))
    )


def top_products_last_month(sales: DataFrame, as_of: dt.date = dt.date(2026, 3, 15), k: int = 5) -> DataFrame:
    return top_products_by_revenue(previous_month(sales, as_of), k)


def region_totals_last_month(sales: DataFrame, as_of: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    return (
        previous_month(sales, as_of)
        .groupBy("region")
        .agg(
            _rounded_sum("revenue").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


# ---------------------------------------------------------------- versions


def current_sales(sales: DataFrame) -> DataFrame:
    """The latest version (by ``ingested_at``) of every transaction id.

    Replayed loads and many versions of a hot id are combined before the shuffle.
    Rows with text are aggregated in sorted order; finding the latest times by hash
    and joining back costs as much. Select the needed columns first, as the others
    are carried along.
    """
    cols = [c for c in sales.columns if c != "transaction_id"]
    latest = F.max_by(F.struct(*cols), F.col("ingested_at")).alias("v")
    return (
        sales.groupBy("transaction_id")
        .agg(latest)
        .select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def sales_corrections(sales: DataFrame) -> DataFrame:
    """Ids with two or more distinct versions: first and current values."""
    versions = sales.dropDuplicates()
    first = F.min_by(F.struct("revenue", "quantity"), F.col("ingested_at"))
    last = F.max_by(F.struct("revenue", "quantity"), F.col("ingested_at"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            first.alias("f"),
            last.alias("l"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "transaction_id", "versions", "first_ingested_at", "last_ingested_at",
            F.col("f.revenue").alias("first_revenue"),
            F.col("l.revenue").alias("current_revenue"),
            F.col("f.quantity").alias("first_quantity"),
            F.col("l.quantity").alias("current_quantity"),
            round_half_up(F.col("l.revenue") - F.col("f.revenue"), 2).alias("revenue_change"),
        )
    )


def normalize_sales_text(sales: DataFrame) -> DataFrame:
    """Canonical product, region and email keys per stored version, in one pass over the distinct rows."""
    rows = sales.select("transaction_id", "ingested_at", "product", "region", "customer_email").distinct()
    return rows.select(
        "transaction_id", "ingested_at", canonical_key(F.col("product")).alias("product_key"),
        canonical_key(F.col("region")).alias("region_key"), canonical_key(F.col("customer_email")).alias("email_key"))


def clean_product_revenue(current: DataFrame) -> DataFrame:
    """Revenue, units and sales per canonical product over current versions.

    Rows are first aggregated per stored product text (a partial aggregate,
    no Python), then the few distinct texts get their canonical key and are
    re-aggregated per key. The share divides by the grand total over these few rows.
    """
    per_raw = current.groupBy(F.col("product").alias("raw")).agg(
        F.count(F.lit(1)).alias("sales"),
        money_sum("revenue").alias("revenue"),
        F.count("revenue").alias("revenue_rows"),
        F.sum("quantity").alias("quantity"))
    keyed = per_raw.select(canonical_key(F.col("raw")).alias("product_key"), "sales", "revenue",
                           "revenue_rows", "quantity")
    per_key = keyed.groupBy("product_key").agg(
        F.sum("sales").cast("long").alias("sales"),
        F.when(F.sum("revenue_rows") > 0, _rounded_sum("revenue")).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_quantity"))
    grand = F.sum("total_revenue").over(Window.partitionBy())
    share = round_half_up(F.try_divide(F.col("total_revenue"), F.col("grand")), 4)
    return (per_key.withColumn("grand", grand)
            .select("product_key", "sales", "total_revenue", "total_quantity", share.alias("share")))


def customer_accounts(current: DataFrame) -> DataFrame:
    """Purchases, revenue and email spellings of every customer account.

    An account is the canonical key of ``customer_email``; rows without one are
    left out. Rows are first combined per stored email, with the set of its order
    days, so that an account with very many sales is combined before any shuffle
    by account, and the Unicode step reads each stored email once.
    """
    emails = current.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("sales"), money_sum("revenue").alias("revenue"), F.collect_set("order_date").alias("days"))
    keyed = emails.withColumn("email_key", canonical_key(F.col("customer_email"))).where(F.col("email_key").isNotNull())
    accounts = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("sales").cast("long").alias("sales"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        _rounded_sum("revenue").alias("total_revenue"))
    return accounts.select(
        "email_key", "spellings", "sales", F.size("days").cast("long").alias("order_days"),
        F.array_min("days").alias("first_order_date"), F.array_max("days").alias("last_order_date"), "total_revenue")
