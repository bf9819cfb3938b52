import pytest

from ordermart.plans import reports as R

from .conftest import check_against_sql, data_dir

CASES = [
    (R.sales_measures_by_year, R.SALES_MEASURES_BY_YEAR_SQL, True),
    (R.delivery_measures_by_year, R.DELIVERY_MEASURES_BY_YEAR_SQL, True),
    (R.customer_loyalty_by_year, R.CUSTOMER_LOYALTY_BY_YEAR_SQL, True),
    (R.monthly_revenue_trend, R.MONTHLY_REVENUE_TREND_SQL, True),
    (R.monthly_order_trend, R.MONTHLY_ORDER_TREND_SQL, True),
    (R.quarterly_trend, R.QUARTERLY_TREND_SQL, True),
    (R.coverage_window_trend, R.COVERAGE_WINDOW_TREND_SQL, True),
    (R.delivered_orders_by_status, R.DELIVERED_ORDERS_BY_STATUS_SQL, False),
    (R.category_metric_breakdown, R.CATEGORY_METRIC_BREAKDOWN_SQL, False),
    (R.revenue_decomposition, R.REVENUE_DECOMPOSITION_SQL, False),
    (R.payment_mix, R.PAYMENT_MIX_SQL, True),
    (R.regional_delivery, R.REGIONAL_DELIVERY_SQL, False),
    (R.delivery_by_weekday, R.DELIVERY_BY_WEEKDAY_SQL, True),
    (R.estimated_vs_actual, R.ESTIMATED_VS_ACTUAL_SQL, True),
    (R.review_trend, R.REVIEW_TREND_SQL, True),
    (R.review_score_distribution, R.REVIEW_SCORE_DISTRIBUTION_SQL, True),
    (R.satisfaction_by_speed, R.SATISFACTION_BY_SPEED_SQL, True),
    (R.seller_reach_by_state, R.SELLER_REACH_BY_STATE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, folder, job, sql, ordered):
    src = data_dir(folder)
    check_against_sql(job(spark, src), sql, src, ordered=ordered)


def test_trend_grains_agree_on_totals(spark):
    src = data_dir("sf0.01")
    months = R.trend(spark, src, ["total_revenue", "revenue_ytd"], "month").collect()
    quarters = R.trend(spark, src, ["total_revenue", "revenue_ytd"], "quarter").collect()
    by_year_m, by_year_q = {}, {}
    for r in months:
        by_year_m[r.year] = by_year_m.get(r.year, 0) + (r.total_revenue or 0)
    for r in quarters:
        by_year_q[r.year] = by_year_q.get(r.year, 0) + (r.total_revenue or 0)
    assert by_year_m.keys() == by_year_q.keys()
    for y in by_year_m:
        assert abs(by_year_m[y] - by_year_q[y]) < 1e-6
    assert {r.period_label for r in quarters} <= {"Q1", "Q2", "Q3", "Q4"}
    assert "Jan" in {r.period_label for r in months}
    # December year to date equals the year's revenue
    dec = {r.year: r.revenue_ytd for r in months if r.month == 12}
    for y, v in dec.items():
        assert abs(v - by_year_m[y]) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_hides_months_but_never_changes_values(spark, folder):
    src = data_dir(folder)
    full = {(r.year, r.month): (r.total_revenue, r.revenue_py, r.revenue_yoy_pct)
            for r in R.monthly_revenue_trend(spark, src).collect()}
    shown = R.coverage_window_trend(spark, src).collect()
    assert shown
    for r in shown:
        assert 201609 <= r.year * 100 + r.month <= 201808
        assert (r.total_revenue, r.revenue_py, r.revenue_yoy_pct) == full[(r.year, r.month)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decomposition_total_equals_revenue_measure(spark, folder):
    from ordermart.plans.measures import evaluate
    from ordermart.plans.model import Mart
    src = data_dir(folder)
    rows = R.revenue_decomposition(spark, src).collect()
    total = [r.total_revenue for r in rows if r.level == 0]
    assert len(total) == 1
    measure = evaluate(Mart(spark, src), ["total_revenue"]).first().total_revenue
    assert total[0] == pytest.approx(measure, rel=1e-12)
    # each level's subtotals add up to the level above
    for level in (1, 2, 3):
        assert sum(r.total_revenue or 0 for r in rows if r.level == level) == \
            pytest.approx(total[0], rel=1e-9)


def test_sales_page_under_filters(spark):
    src = data_dir("sf0.01")
    page = R.sales_page(spark, src, year=2018, customer_state="SP")
    mix = page["payment_mix"].collect()
    assert mix and abs(sum(r.share for r in mix) - 1) < 1e-9
    sellers = page["top_sellers"].collect()
    assert 0 < len(sellers) <= 10
    assert [r.total_revenue for r in sellers] == sorted((r.total_revenue for r in sellers),
                                                        reverse=True)
    metrics = {r.metric for r in page["categories"].collect()}
    assert metrics == set(R.CATEGORY_METRICS)


def test_executive_breakdowns_add_up_under_filters(spark):
    from ordermart.plans.measures import evaluate
    from ordermart.plans.model import Mart
    src = data_dir("sf0.01")
    rows = R.executive_breakdowns(spark, src, where={"year": 2018}).collect()
    assert {r.breakdown for r in rows} == {"category", "customer_state", "delivery_bucket"}
    year = evaluate(Mart(spark, src), ["total_revenue", "total_orders"],
                    where={"year": 2018}).first()
    by_cat = sum(r.value for r in rows if r.breakdown == "category" and r.measure == "total_revenue")
    by_state = sum(r.value for r in rows
                   if r.breakdown == "customer_state" and r.measure == "total_revenue")
    assert by_cat == pytest.approx(year.total_revenue, rel=1e-6)
    assert by_state <= year.total_revenue + 1e-6
    buckets = sum(r.value for r in rows if r.breakdown == "delivery_bucket")
    assert buckets == year.total_orders
