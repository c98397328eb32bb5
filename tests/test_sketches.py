"""Estimates stay within their stated error bounds against exact answers."""

from __future__ import annotations

from tests.oracle import duckdb_rows
from starhouse.plans import sketches as s
from starhouse.plans.reports import VALID_ORDERS_CTE


def test_distinct_buyers_within_five_percent(spark, medium):
    got = {r.order_month: r for r in s.approx_distinct_buyers_per_month(spark, medium).collect()}
    _, exact = duckdb_rows(medium, VALID_ORDERS_CTE + """
        SELECT CAST(date_trunc('month', date) AS DATE), count(*), count(DISTINCT user_id)
        FROM v GROUP BY 1""")
    assert len(got) == len(exact)
    for month, n, buyers in exact:
        assert got[month].orders == n
        assert abs(got[month].approx_buyers - buyers) <= 0.05 * buyers


def test_quantiles_within_rank_error(spark, medium):
    got = {r.order_month: r for r in s.approx_order_value_quantiles(spark, medium).collect()}
    _, rows = duckdb_rows(medium, VALID_ORDERS_CTE + """
        SELECT CAST(date_trunc('month', date) AS DATE), list(final_price) FROM v GROUP BY 1""")
    assert len(got) == len(rows)
    for month, values in rows:
        n = len(values)
        assert got[month].orders == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_top_products_exact_counts(spark, small):
    got = s.approx_top_products(spark, small).orderBy("rank").collect()
    _, exact = duckdb_rows(small, VALID_ORDERS_CTE + """
        SELECT product_id, count(*) AS n FROM v GROUP BY 1 ORDER BY n DESC, product_id LIMIT 20""")
    assert [(r.product_id, r.approx_orders) for r in got] == [(p, float(n)) for p, n in exact]
    assert [r.rank for r in got] == list(range(1, 21))
