import pytest

from helpers import duck, rows_of, same_rows
from tablelens.plans import sales_queries as q

CASES = [
    ("total_revenue", q.TOTAL_REVENUE_SQL, 0.0),
    ("top_products_by_revenue", q.TOP_PRODUCTS_BY_REVENUE_SQL, 0.0),
    ("region_transaction_count", q.REGION_TRANSACTION_COUNT_SQL, 0.0),
    ("avg_revenue_by_region", q.AVG_REVENUE_BY_REGION_SQL, 0.01),
    ("best_avg_revenue_product", q.BEST_AVG_REVENUE_PRODUCT_SQL, 0.01),
    ("distinct_customers", q.DISTINCT_CUSTOMERS_SQL, 0.0),
    ("quantity_by_product", q.QUANTITY_BY_PRODUCT_SQL, 0.0),
    ("null_revenue_count", q.NULL_REVENUE_COUNT_SQL, 0.0),
    ("lowest_revenue_region", q.LOWEST_REVENUE_REGION_SQL, 0.0),
    ("max_revenue", q.MAX_REVENUE_SQL, 0.0),
    ("large_order_count", q.LARGE_ORDER_COUNT_SQL, 0.0),
    ("top_product_regions", q.TOP_PRODUCT_REGIONS_SQL, 0.0),
    ("transaction_count", q.TRANSACTION_COUNT_SQL, 0.0),
    ("avg_quantity", q.AVG_QUANTITY_SQL, 0.01),
    ("least_ordered_products", q.LEAST_ORDERED_PRODUCTS_SQL, 0.0),
    ("top_products_last_month", q.TOP_PRODUCTS_LAST_MONTH_SQL, 0.0),
    ("region_totals_last_month", q.REGION_TOTALS_LAST_MONTH_SQL, 0.0),
    ("current_sales", q.CURRENT_SALES_SQL, 0.0),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql, tol):
    data_dir = f"{data_root}/{scale}"
    got = rows_of(getattr(q, name)(spark, data_dir))
    want = [tuple(r) for r in duck(data_dir).execute(sql).fetchall()]
    want = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in want]
    assert same_rows(got, want, tol), (got[:10], want[:10])


