import bisect

import pytest

from ordermart.plans import approx as AP
from ordermart.plans.model import Mart

from .conftest import data_dir


def _rank_ok(values_sorted, q, value, tol):
    """value is present and some rank of its tied run is within tol*n of q*n."""
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value)
    hi = bisect.bisect_right(values_sorted, value)
    if lo == hi:
        return False
    target = q * n
    return (lo - tol * n) <= target <= (hi + tol * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_quartiles_within_rank_error(spark, folder):
    src = data_dir(folder)
    m = Mart(spark, src)
    fo = m.fact_orders.where("order_status = 'delivered' AND delivery_time_days IS NOT NULL")
    exact = (fo.join(m.raw("customers"), "customer_id").select("customer_state", "delivery_time_days")
               .toPandas())
    out = AP.approx_delivery_quartiles(spark, src).collect()
    assert len(out) == exact["customer_state"].nunique(dropna=False)
    for r in out:
        vals = sorted(exact[exact["customer_state"].isna()]["delivery_time_days"]
                      if r.customer_state is None else
                      exact[exact["customer_state"] == r.customer_state]["delivery_time_days"])
        assert r.order_count == len(vals)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, v, 0.01), (r, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_customers_within_five_percent(spark, folder):
    src = data_dir(folder)
    m = Mart(spark, src)
    m.fact_orders.where(m.in_calendar()).join(m.raw("customers"), "customer_id") \
        .createOrReplaceTempView("orders_with_people")
    exact = {(r.y, r.m): (r.n, r.u) for r in spark.sql(
        "SELECT year(order_date_key) y, month(order_date_key) m, count(*) n, "
        "count(DISTINCT customer_unique_id) u FROM orders_with_people GROUP BY 1, 2").collect()}
    out = AP.approx_unique_customers_by_month(spark, src).collect()
    assert len(out) == len(exact)
    for r in out:
        n, true = exact[(r.year, r.month)]
        assert r.order_count == n
        assert abs(r.approx_unique_customers - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_outliers_fence(spark, folder):
    src = data_dir(folder)
    prices = sorted(x.price for x in Mart(spark, src).raw("order_items")
                    .where("price IS NOT NULL").collect())
    r = AP.approx_price_outliers(spark, src).first()
    assert r.row_count == len(prices)
    assert _rank_ok(prices, 0.25, r.p25, 0.005) and _rank_ok(prices, 0.75, r.p75, 0.005)
    assert r.fence == pytest.approx(r.p75 + 1.5 * (r.p75 - r.p25))
    assert r.outlier_count == sum(1 for p in prices if p > r.fence)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_temporal_approx(spark, folder):
    src = data_dir(folder)
    o = Mart(spark, src).clean_orders
    out = AP.approx_describe_temporal(spark, src).collect()
    assert len(out) == 5
    for r in out:
        vals = sorted(x[0] for x in o.select(r.column_name).where(f"{r.column_name} IS NOT NULL").collect())
        assert r["count"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, v, 0.01), (r.column_name, q)
