import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of, same_rows
from tablelens.plans import quality as q

CASES = [
    ("profile_nulls", q.PROFILE_NULLS_SQL, None),
    ("key_integrity", q.KEY_INTEGRITY_SQL, None),
    ("rows_per_entity", q.ROWS_PER_ENTITY_SQL, None),
    ("quality_gate", q.QUALITY_GATE_SQL, None),
    ("late_arrivals", q.LATE_ARRIVALS_SQL, None),
    ("date_coverage", q.DATE_COVERAGE_SQL, None),
    ("null_concentration", q.NULL_CONCENTRATION_SQL, None),
    ("duplicate_rows", q.DUPLICATE_ROWS_SALES_SQL, "sales_transactions"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,table", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql, table):
    data_dir = f"{data_root}/{scale}"
    df = getattr(q, name)(spark, data_dir)
    if table:
        df = df.where(F.col("table_name") == table)
    got = rows_of(df)
    want = [tuple(round(x, 6) if isinstance(x, float) else x for x in r)
            for r in duck(data_dir).execute(sql).fetchall()]
    assert same_rows(got, want, 1e-4), (sorted(got, key=str)[:5], sorted(want, key=str)[:5])
