"""Sales questions over a data-set folder: each function takes ``(spark, data_dir)``.

The SQL constants beside them state the same answers in plain SQL over a view
named ``sales_transactions``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import checks, sales
from tablelens.sources.synthetic import generate_sales as synth_sales
from tablelens.sources.synthetic import overwrite_table
from tablelens.sources.tables import job_dir, read_table

SALES = "sales_transactions"
AS_OF = dt.date(2026, 3, 15)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES)


def customer_accounts(spark, data_dir):
    needed = _sales(spark, data_dir).select("transaction_id", "ingested_at", "order_date", "customer_email", "revenue")
    return sales.customer_accounts(sales.current_sales(needed))


def total_revenue(spark, data_dir):
    return sales.total_revenue(_sales(spark, data_dir))


def top_products_by_revenue(spark, data_dir):
    return sales.top_products_by_revenue(_sales(spark, data_dir))


def region_transaction_count(spark, data_dir):
    return sales.region_transaction_count(_sales(spark, data_dir))


def avg_revenue_by_region(spark, data_dir):
    return sales.avg_revenue_by_region(_sales(spark, data_dir))


def best_avg_revenue_product(spark, data_dir):
    return sales.best_avg_revenue_product(_sales(spark, data_dir))


def distinct_customers(spark, data_dir):
    return sales.distinct_customers(_sales(spark, data_dir))


def quantity_by_product(spark, data_dir):
    return sales.quantity_by_product(_sales(spark, data_dir))


def null_revenue_count(spark, data_dir):
    return sales.null_revenue_count(_sales(spark, data_dir))


def lowest_revenue_region(spark, data_dir):
    return sales.lowest_revenue_region(_sales(spark, data_dir))


def max_revenue(spark, data_dir):
    return sales.max_revenue(_sales(spark, data_dir))


def large_order_count(spark, data_dir):
    return sales.large_order_count(_sales(spark, data_dir))


def top_product_regions(spark, data_dir):
    return sales.top_product_regions(_sales(spark, data_dir))


def transaction_count(spark, data_dir):
    return sales.transaction_count(_sales(spark, data_dir))


def avg_quantity(spark, data_dir):
    return sales.avg_quantity(_sales(spark, data_dir))


def least_ordered_products(spark, data_dir):
    return sales.least_ordered_products(_sales(spark, data_dir))


def top_products_last_month(spark, data_dir, as_of: dt.date = AS_OF):
    return sales.top_products_last_month(_sales(spark, data_dir), as_of)


def region_totals_last_month(spark, data_dir, as_of: dt.date = AS_OF):
    return sales.region_totals_last_month(_sales(spark, data_dir), as_of)


def current_sales(spark, data_dir):
    """The current version of every sale, written as a table and read back."""
    path = job_dir(spark, "current_sales")
    sales.current_sales(_sales(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sales_corrections(spark, data_dir):
    return sales.sales_corrections(_sales(spark, data_dir))


def normalize_sales_text(spark, data_dir):
    return sales.normalize_sales_text(_sales(spark, data_dir))


def clean_product_revenue(spark, data_dir):
    needed = _sales(spark, data_dir).select("transaction_id", "ingested_at", "product", "revenue", "quantity")
    return sales.clean_product_revenue(sales.current_sales(needed))


def revenue_quantiles_approx(spark, data_dir):
    return checks.revenue_quantiles(_sales(spark, data_dir))


def generate_sales(spark, data_dir, seed: int = 42):
    """A synthetic stand-in for the sales table, as many rows as the real one.

    The row count is taken from the data set, so the generated table grows with
    it; the rows overwrite the job's copy of the table.
    """
    n = _sales(spark, data_dir).count()
    return overwrite_table(synth_sales(spark, n, seed), job_dir(spark, "generated_sales"))


# Plain-SQL statements of the same answers (NULLS FIRST spelled out for both engines).
TOTAL_REVENUE_SQL = "SELECT ROUND(SUM(revenue), 2) AS total_revenue FROM sales_transactions"
TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT product, ROUND(SUM(revenue), 2) AS total_revenue FROM sales_transactions
GROUP BY product ORDER BY total_revenue DESC NULLS LAST, product ASC NULLS FIRST LIMIT 5"""
REGION_TRANSACTION_COUNT_SQL = "SELECT COUNT(*) AS txn_count FROM sales_transactions WHERE region = 'West'"
AVG_REVENUE_BY_REGION_SQL = """
SELECT region, ROUND(AVG(revenue), 2) AS avg_revenue FROM sales_transactions GROUP BY region"""
BEST_AVG_REVENUE_PRODUCT_SQL = """
SELECT product, ROUND(AVG(revenue), 2) AS avg_revenue FROM sales_transactions GROUP BY product
HAVING AVG(revenue) IS NOT NULL ORDER BY avg_revenue DESC, product ASC NULLS FIRST LIMIT 1"""
DISTINCT_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_email) AS distinct_customers FROM sales_transactions"
QUANTITY_BY_PRODUCT_SQL = """
SELECT product, SUM(quantity) AS total_quantity FROM sales_transactions GROUP BY product"""
NULL_REVENUE_COUNT_SQL = "SELECT COUNT(*) AS null_revenue_count FROM sales_transactions WHERE revenue IS NULL"
LOWEST_REVENUE_REGION_SQL = """
SELECT region, ROUND(SUM(revenue), 2) AS total_revenue FROM sales_transactions GROUP BY region
HAVING SUM(revenue) IS NOT NULL ORDER BY total_revenue ASC, region ASC NULLS FIRST LIMIT 1"""
MAX_REVENUE_SQL = "SELECT MAX(revenue) AS max_revenue FROM sales_transactions"
LARGE_ORDER_COUNT_SQL = "SELECT COUNT(*) AS large_orders FROM sales_transactions WHERE quantity > 5"
TOP_PRODUCT_REGIONS_SQL = """
SELECT product, region, ROUND(SUM(revenue), 2) AS total_revenue FROM sales_transactions
GROUP BY product, region
ORDER BY total_revenue DESC NULLS LAST, product ASC NULLS FIRST, region ASC NULLS FIRST LIMIT 5"""
TRANSACTION_COUNT_SQL = "SELECT COUNT(*) AS total_transactions FROM sales_transactions"
AVG_QUANTITY_SQL = "SELECT ROUND(AVG(quantity), 2) AS avg_quantity FROM sales_transactions"
LEAST_ORDERED_PRODUCTS_SQL = """
SELECT product, COUNT(*) AS order_count FROM sales_transactions GROUP BY product
ORDER BY order_count ASC, product ASC NULLS FIRST LIMIT 3"""
TOP_PRODUCTS_LAST_MONTH_SQL = """
SELECT product, ROUND(SUM(revenue), 2) AS total_revenue FROM sales_transactions
WHERE order_date >= DATE '2026-02-01' AND order_date < DATE '2026-03-01'
GROUP BY product ORDER BY total_revenue DESC NULLS LAST, product ASC NULLS FIRST LIMIT 5"""
REGION_TOTALS_LAST_MONTH_SQL = """
SELECT region, ROUND(SUM(revenue), 2) AS total_revenue, SUM(quantity) AS total_quantity
FROM sales_transactions WHERE order_date >= DATE '2026-02-01' AND order_date < DATE '2026-03-01'
GROUP BY region"""
CURRENT_SALES_SQL = """
SELECT DISTINCT s.* FROM sales_transactions s
JOIN (SELECT transaction_id, MAX(ingested_at) AS ingested_at FROM sales_transactions GROUP BY transaction_id) m
USING (transaction_id, ingested_at)"""
