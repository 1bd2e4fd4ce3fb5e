"""Stored daily metrics stay within their limits, also merged into months, and a day can be loaded again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockroom.plans.sales_metrics import load_sales_days, sales_metrics, sales_metrics_history
from tests.oracle import duck

EXACT_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) purchase_id, customer_id, CAST(purchase_date AS DATE) AS d FROM purchases),
g AS (SELECT *, 'day' AS grain, d AS start FROM p
      UNION ALL SELECT *, 'month', CAST(date_trunc('month', d) AS DATE) FROM p),
i AS (SELECT grain, start, list(product_price) AS prices FROM g JOIN purchase_items USING (purchase_id)
      WHERE product_price IS NOT NULL GROUP BY ALL)
SELECT grain, start, n, customers, prices
FROM (SELECT grain, start, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS customers FROM g GROUP BY ALL) LEFT JOIN i USING (grain, start)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_period_is_within_the_limits(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = {row[:2]: row[2:] for row in duck(path).execute(EXACT_SQL).fetchall()}
    found = {tuple(row[:2]): row[2:] for row in sales_metrics_history(spark, path).collect()}
    assert found.keys() == want.keys()
    for period, (purchases, customers, median) in found.items():
        n, exact, prices = want[period]
        assert purchases == n and abs(customers - exact) <= max(1, 0.05 * exact)
        if prices is None:
            assert median is None
        else:
            assert median in prices
            assert min(sum(p <= median for p in prices), sum(p >= median for p in prices)) >= 0.48 * len(prices)


def test_loading_a_day_again_replaces_it(spark, scratch):
    def load(sales, first=None, last=None):
        purchases = spark.createDataFrame([(n, c, d) for n, c, d, _ in sales],
                                          "purchase_id long, customer_id long, purchase_date timestamp_ntz")
        items = spark.createDataFrame([(n, p) for n, _, _, p in sales], "purchase_id long, product_price int").selectExpr(
            "purchase_id", "CAST(product_price AS DECIMAL(9,2)) AS product_price")
        load_sales_days(scratch, purchases, items, first, last)
        return {(r.grain, r.period_start.day): (r.purchases, r.customers, r.median_price and int(r.median_price))
                for r in sales_metrics(spark, scratch).collect()}

    one, two = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 23, 59)
    assert load([(1, 7, one, 5), (2, 8, one, 5), (3, 7, two, 9)]) == {("day", 1): (2, 2, 5), ("day", 2): (1, 1, 9), ("month", 1): (3, 2, 5)}
    # The extract of the second day alone, with a guest; its row of another day is ignored.
    again = load([(4, None, two, None), (5, 9, one, 1)], two.date(), two.date())
    assert again == {("day", 1): (2, 2, 5), ("day", 2): (1, 0, None), ("month", 1): (3, 2, 5)}
    assert load([], one.date(), one.date()) == {("day", 2): (1, 0, None), ("month", 1): (1, 0, None)}
