"""Measures on seven hand-made orders whose values were worked out by hand."""

import os
import tempfile

import pytest

from ordermart.plans import reports
from ordermart.plans.measures import evaluate
from ordermart.plans.model import Mart
from ordermart.sources.schemas import RAW_SCHEMAS

# Made-up orders for the test: one second short of 8 days, exactly 60 days,
# just past both thresholds, a junk delivery time, an order with nothing
# attached, an extreme delay on a canceled order and a delivery before purchase.
ORDERS = [
    ("o1", "c1", "delivered", "2017-01-10 10:00:00", "2017-01-10 11:00:00",
     "2017-01-11 09:00:00", "2017-01-18 09:59:59", "2017-01-25 00:00:00"),
    ("o2", "c2", "delivered", "2017-03-03 23:00:00", "2017-03-12 08:00:00",
     "2017-03-05 08:00:00", "2017-05-03 22:00:00", "2017-03-20 00:00:00"),
    ("o3", "c3", "delivered", "2018-01-06 12:00:00", "2018-01-15 12:00:01",
     "2018-01-08 12:00:00", "2018-03-08 12:00:00", "2018-02-01 00:00:00"),
    ("o4", "c4", "delivered", "2018-01-20 08:00:00", "2018-01-20 09:00:00",
     "2018-01-22 08:00:00", "junk", "2018-02-10 00:00:00"),
    ("o5", "c5", "canceled", "2018-02-01 09:00:00", None, None, None, "2018-02-20 00:00:00"),
    ("o6", "c6", "canceled", "2018-02-05 10:00:00", "2018-02-05 11:00:00",
     "2018-02-06 10:00:00", "2018-04-20 10:00:00", "2018-02-25 00:00:00"),
    ("o7", "c7", "delivered", "2018-02-10 10:00:00", "2018-02-10 11:00:00",
     "2018-02-11 10:00:00", "2018-02-10 08:00:00", "2018-02-28 00:00:00"),
]
CUSTOMERS = [("c1", "u1", 1000, "x", "SP"), ("c2", "u2", 1000, "x", "RJ"),
             ("c3", "u1", 1000, "x", "SP"), ("c4", "u3", 1000, "x", "RJ"),
             ("c5", "u4", 1000, "x", "SP"), ("c6", "u5", 1000, "x", "SP"),
             ("c7", "u3", 1000, "x", "RJ")]
SELLERS = [("s1", 1000, "x", "SP"), ("s2", 1000, "x", "MG")]
TRANSLATION = [("cat_a", "alpha")]
PRODUCTS = [("p1", "cat_a", None, None, None, 500.0, None, None, None),
            ("p2", "cat_b", None, None, None, 0.0, None, None, None),
            ("p3", None, None, None, None, None, None, None, None)]
ITEMS = [("o1", 1, "p1", "s1", None, 100.0, 10.0), ("o1", 2, "p2", "s2", None, 50.0, 5.0),
         ("o2", 1, "p1", "s1", None, 200.0, 20.0), ("o3", 1, "p3", "s2", None, 300.0, 30.0),
         ("o4", 1, "p1", "s1", None, 80.0, 8.0), ("o6", 1, "p2", "s2", None, 40.0, 4.0),
         ("o7", 1, "p1", "s1", None, 60.0, 6.0)]
PAYMENTS = [("o1", 1, "credit_card", 3, 150.0), ("o1", 2, "voucher", 1, 15.0),
            ("o2", 1, "credit_card", 4, 220.0), ("o3", 1, "boleto", 1, 330.0),
            ("o4", 1, "credit_card", 0, 88.0), ("o6", 1, "voucher", 1, 0.0),
            ("o7", 1, "credit_card", 4, 66.0)]
REVIEWS = [("r1", "o1", 5), ("r2", "o2", 2), ("r3", "o2", 3), ("r4", "o3", 1), ("r4", "o4", 1),
           ("r5", "o7", 4)]


@pytest.fixture(scope="module")
def mart(spark):
    root = tempfile.mkdtemp(prefix="ordermart-seven-")
    tables = {
        "order_headers": ORDERS, "customers": CUSTOMERS, "sellers": SELLERS,
        "category_translation": TRANSLATION, "products": PRODUCTS, "order_items": ITEMS,
        "order_payments": PAYMENTS,
        "order_reviews": [(i, o, s, None, None, None, None) for i, o, s in REVIEWS],
        "geolocation": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return Mart(spark, root)


def by_year(mart, measures):
    return {r.year: r for r in evaluate(mart, measures, by=["year"]).collect()}


def test_core_measures_by_year(mart):
    y = by_year(mart, ["total_revenue", "total_orders", "average_order_value",
                       "delivered_orders", "extreme_delay_orders", "delivery_delay_rate",
                       "avg_review_score", "avg_delivery_days", "avg_estimated_delivery_days"])
    assert (y[2017].total_revenue, y[2017].total_orders, y[2017].average_order_value) == \
        (385.0, 2, 192.5)
    assert (y[2018].total_revenue, y[2018].total_orders) == (528.0, 5)
    assert y[2018].average_order_value == pytest.approx(105.6)
    assert (y[2017].delivered_orders, y[2017].extreme_delay_orders) == (2, None)
    assert y[2017].delivery_delay_rate is None
    assert (y[2018].delivered_orders, y[2018].extreme_delay_orders) == (3, 2)
    assert y[2018].delivery_delay_rate == pytest.approx(2 / 3)
    assert (y[2017].avg_review_score, y[2018].avg_review_score) == (3.75, 2.0)
    assert y[2017].avg_delivery_days == 33.5
    assert y[2018].avg_delivery_days == pytest.approx(134 / 3)
    assert (y[2017].avg_estimated_delivery_days, y[2018].avg_estimated_delivery_days) == \
        (16.0, pytest.approx(20.8))


def test_year_over_year_and_status_colours(mart):
    y = by_year(mart, ["revenue_yoy_pct", "orders_yoy_pct", "average_order_value_yoy_pct",
                       "review_score_point_diff", "delivery_delay_rate_point_diff",
                       "revenue_yoy_color", "orders_yoy_color", "aov_yoy_color",
                       "review_score_diff_color", "delivery_delay_rate_color"])
    assert (y[2017].revenue_yoy_pct, y[2017].orders_yoy_pct) == (None, None)
    assert y[2018].revenue_yoy_pct == pytest.approx(143 / 385)
    assert y[2018].orders_yoy_pct == 1.5
    assert y[2018].average_order_value_yoy_pct == pytest.approx((105.6 - 192.5) / 192.5)
    # a missing prior year counts as 0 in a difference
    assert y[2017].review_score_point_diff == 3.75
    assert y[2018].review_score_point_diff == pytest.approx(-1.75)
    assert y[2018].delivery_delay_rate_point_diff == pytest.approx(2 / 3)
    good, bad = "#00D9A3", "#FF5C5C"
    assert [y[2017][c] for c in ("revenue_yoy_color", "orders_yoy_color", "aov_yoy_color",
                                 "review_score_diff_color")] == [good] * 4
    assert [y[2018][c] for c in ("revenue_yoy_color", "orders_yoy_color", "aov_yoy_color",
                                 "review_score_diff_color", "delivery_delay_rate_color")] == \
        [good, good, bad, bad, bad]


def test_customers(mart):
    y = by_year(mart, ["total_unique_customers", "repeat_customers", "repeat_customer_rate",
                       "one_time_customers", "repeat_customer_rate_all_time"])
    assert (y[2017].total_unique_customers, y[2017].repeat_customers,
            y[2017].repeat_customer_rate, y[2017].one_time_customers) == (2, None, None, 2)
    assert (y[2018].total_unique_customers, y[2018].repeat_customers,
            y[2018].repeat_customer_rate, y[2018].one_time_customers) == (4, 1, 0.25, 3)
    assert y[2017].repeat_customer_rate_all_time == y[2018].repeat_customer_rate_all_time == 0.4


def test_year_to_date_and_prior_year_over_gaps(mart):
    m = {(r.year, r.month): r for r in evaluate(
        mart, ["total_revenue", "revenue_ytd", "revenue_py", "revenue_ytd_py",
               "revenue_yoy_pct", "revenue_ytd_yoy_pct"], by=["year", "month"]).collect()}
    feb = m[(2018, 2)]
    assert (feb.revenue_ytd, feb.revenue_ytd_py) == (528.0, 165.0)
    assert feb.revenue_ytd_yoy_pct == pytest.approx(2.2)
    march = m[(2018, 3)]
    assert (march.total_revenue, march.revenue_ytd, march.revenue_py) == (None, 528.0, 220.0)
    assert march.revenue_yoy_pct == -1.0


def test_filter_reachability_and_override(mart):
    cat = {r.product_category_english: r for r in evaluate(
        mart, ["total_orders", "total_orders_by_category", "average_order_value"],
        by=["product_category_english"]).collect()}
    alpha = cat["alpha"]
    # the order fact is not reached by category: all 7 orders
    assert (alpha.total_orders, alpha.total_orders_by_category) == (7, 4)
    assert alpha.average_order_value == pytest.approx(484 / 7)
    status = {r.order_status: r for r in evaluate(
        mart, ["total_orders", "delivered_orders"], by=["order_status"]).collect()}
    assert status["canceled"].total_orders == 2
    assert status["canceled"].delivered_orders == status["delivered"].delivered_orders == 5


def test_kpi_scorecard(mart, spark):
    kpis = {r.kpi: r for r in reports.kpi_scorecard(spark, mart.source_dir, 2018).collect()}
    assert set(kpis) == {"revenue", "orders", "average_order_value", "review_score",
                         "delivery_delay_rate"}
    assert kpis["revenue"].current_value == 528.0 and kpis["revenue"].prior_year_value == 385.0
    assert (kpis["review_score"].change, kpis["review_score"].status) == \
        (pytest.approx(-1.75), "bad")
    assert kpis["delivery_delay_rate"].color == "#FF5C5C"
    empty = reports.kpi_scorecard(spark, mart.source_dir, 2030).collect()
    assert len(empty) == 5 and all(r.current_value is None for r in empty)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_intelligence_by_state_matches_brute_force(spark, folder):
    from pyspark.sql import functions as F

    from .conftest import data_dir
    m = Mart(spark, data_dir(folder))
    out = evaluate(m, ["total_revenue", "revenue_ytd", "revenue_py", "revenue_yoy_pct"],
                   by=["year", "month", "customer_state"]).collect()
    rows = (m.fact_order_items.where(m.in_calendar())
            .join(m.dim_customers.select("customer_id", "customer_state"), "customer_id")
            .select(F.year("order_date_key").alias("y"), F.month("order_date_key").alias("m"),
                    "customer_state", "item_total").collect())
    rev = {}
    for r in rows:
        k = (r.customer_state, r.y, r.m)
        if r.item_total is None:
            rev.setdefault(k, None)
        else:
            rev[k] = (rev.get(k) or 0.0) + r.item_total
    expected = {}
    for state in {k[0] for k in rev}:
        for y in (2016, 2017, 2018):
            ytd = None
            for mo in range(1, 13):
                cur = rev.get((state, y, mo))
                if cur is not None:
                    ytd = (ytd or 0.0) + cur
                py = rev.get((state, y - 1, mo))
                if cur is None and ytd is None and py is None:
                    continue
                diff = None if cur is None and py is None else (cur or 0.0) - (py or 0.0)
                yoy = None if not py else diff / py
                expected[(state, y, mo)] = (cur, ytd, py, yoy)
    got = {(r.customer_state, r.year, r.month): (r.total_revenue, r.revenue_ytd, r.revenue_py,
                                                 r.revenue_yoy_pct) for r in out}
    assert got.keys() == expected.keys()
    for k, want in expected.items():
        for a, b in zip(got[k], want):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-6), (k, got[k], want)


def test_filters_reach_only_their_facts(mart):
    sp = by_year_where(mart, ["total_revenue", "total_orders", "average_order_value"],
                       {"customer_state": "SP"})
    # customers reach both facts: o1 in 2017; o3, o5 and o6 in 2018
    assert (sp[2017].total_revenue, sp[2017].total_orders) == (165.0, 1)
    assert (sp[2018].total_revenue, sp[2018].total_orders) == (374.0, 3)
    assert sp[2018].average_order_value == pytest.approx(374 / 3)
    alpha = evaluate(mart, ["total_revenue", "total_orders"],
                     where={"product_category_english": "alpha"}).first()
    # a category filter does not reach the order fact
    assert (alpha.total_revenue, alpha.total_orders) == (484.0, 7)
    several = evaluate(mart, ["total_revenue"],
                       where={"product_category_english": ["alpha", "unknown"]}).first()
    assert several.total_revenue == 484.0 + 330.0 + 55.0 + 44.0


def test_own_filter_replaces_a_filter_on_the_same_column(mart):
    r = evaluate(mart, ["total_orders", "delivered_orders"],
                 where={"order_status": "canceled"}).first()
    assert (r.total_orders, r.delivered_orders) == (2, 5)


def by_year_where(mart, measures, where):
    return {r.year: r for r in evaluate(mart, measures, by=["year"], where=where).collect()}


def test_measure_whose_own_filter_drops_the_only_grouping_column(mart):
    rows = {r.order_status: r.delivered_orders
            for r in evaluate(mart, ["delivered_orders"], by=["order_status"]).collect()}
    assert rows == {"delivered": 5, "canceled": 5}


def test_people_measures_by_person(mart):
    rows = {r.customer_unique_id: r for r in evaluate(
        mart, ["total_unique_customers", "repeat_customers", "total_orders"],
        by=["customer_unique_id"]).collect()}
    assert (rows["u1"].total_unique_customers, rows["u1"].repeat_customers,
            rows["u1"].total_orders) == (1, 1, 2)
    assert rows["u2"].repeat_customers is None


def test_prior_year_under_date_filters(mart):
    both = evaluate(mart, ["total_revenue", "revenue_py"], [], {"year": [2017, 2018]}).collect()
    assert [tuple(r) for r in both] == [(913.0, 385.0)]
    quarter = evaluate(mart, ["revenue_py", "total_revenue"], ["year"], {"quarter": 1}).orderBy("year").collect()
    assert [tuple(r) for r in quarter] == [(2017, None, 385.0), (2018, 385.0, 528.0)]
    with pytest.raises(ValueError):
        evaluate(mart, ["revenue_ytd"], [], {"year": [2017, 2018]})


def test_period_labels_with_time_measures(mart):
    quarters = {(r.year, r.quarter_label): r.revenue_py
                for r in evaluate(mart, ["total_revenue", "revenue_py"], ["year", "quarter_label"]).collect()}
    assert quarters[2018, "Q1"] == 385.0
    months = {(r.year, r.month_abbr): r.revenue_ytd
              for r in evaluate(mart, ["revenue_ytd"], ["year", "month_abbr"]).collect()}
    assert (months[2017, "Jan"], months[2017, "Mar"], months[2018, "Jan"]) == (165.0, 385.0, 418.0)


def test_sales_performance_filters_reach_every_part(mart, spark):
    rows = {(r.part, r.member, r.metric): r.value
            for r in reports.sales_performance(spark, mart.source_dir, 2018, "SP", mart=mart).collect()}
    # o3, o5 and o6 are the orders of 2018 from SP; s2 sold all their items.
    assert rows["page", None, "total_sellers"] == 1
    assert rows["seller", "s2", "total_revenue"] == 374.0 and rows["seller", "s2", "total_orders_by_category"] == 2
    assert rows["payment", "boleto", "share"] == 1 and rows["payment", "voucher", "total_value"] == 0
    assert not any(member in ("s1", "credit_card") for _, member, _ in rows)
    none = reports.sales_performance(spark, mart.source_dir, 2018, "XX", mart=mart).collect()
    assert [tuple(r) for r in none if r.part == "page"] == [("page", None, "total_sellers", None)]
    assert [r for r in none if r.part in ("seller", "payment")] == []
