import datetime as dt

import pytest
from pyspark.sql import Row

from ordermart.operators import cleaning, star
from ordermart.plans import model as M
from ordermart.plans import model_sql as S
from ordermart.sources.schemas import RAW_SCHEMAS

from .conftest import check_against_sql, data_dir

CASES = [
    (M.clean_orders, S.CLEAN_ORDERS_SQL),
    (M.clean_order_items, S.CLEAN_ORDER_ITEMS_SQL),
    (M.clean_order_reviews, S.CLEAN_ORDER_REVIEWS_SQL),
    (M.clean_products, S.CLEAN_PRODUCTS_SQL),
    (M.dim_customers, S.DIM_CUSTOMERS_SQL),
    (M.dim_sellers, S.DIM_SELLERS_SQL),
    (M.dim_products, S.DIM_PRODUCTS_SQL),
    (M.fact_order_items, S.FACT_ORDER_ITEMS_SQL),
    (M.fact_orders, S.FACT_ORDERS_SQL),
    (M.payments_by_order, S.PAYMENTS_BY_ORDER_SQL),
    (M.reviews_by_order, S.REVIEWS_BY_ORDER_SQL),
    (M.order_labels, S.ORDER_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, folder, job, sql):
    src = data_dir(folder)
    check_against_sql(job(spark, src), sql, src)


def _orders(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], RAW_SCHEMAS["order_headers"])


# Seven hand-made orders pinning the thresholds: one second short of 8 days,
# a gap of exactly 7 days, exactly 60 days, just past both thresholds, a junk
# delivery time, no delivery at all, an extreme delay on a canceled order and
# a delivery before the purchase.
SEVEN_ORDERS = [
    ("o1", "c1", "delivered", "2017-01-10 10:00:00", "2017-01-10 11:00:00",
     "2017-01-11 09:00:00", "2017-01-18 09:59:59", "2017-01-25 00:00:00"),
    ("o2", "c2", "delivered", "2017-03-03 23:00:00", "2017-03-12 08:00:00",
     "2017-03-05 08:00:00", "2017-05-02 23:00:00", "2017-03-20 00:00:00"),
    ("o3", "c3", "delivered", "2018-01-06 12:00:00", "2018-01-15 12:00:01",
     "2018-01-08 12:00:00", "2018-03-08 12:00:00", "2018-02-01 00:00:00"),
    ("o4", "c4", "delivered", "2018-01-20 08:00:00", "2018-01-20 09:00:00",
     "2018-01-22 08:00:00", "junk", "2018-02-10 00:00:00"),
    ("o5", "c5", "canceled", "2018-02-01 09:00:00", None, None, None, "2018-02-20 00:00:00"),
    ("o6", "c6", "canceled", "2018-02-05 10:00:00", "2018-02-05 11:00:00",
     "2018-02-06 10:00:00", "2018-04-20 10:00:00", "2018-02-25 00:00:00"),
    ("o7", "c7", "delivered", "2018-02-10 10:00:00", "2018-02-10 11:00:00",
     "2018-02-11 10:00:00", "2018-02-10 08:00:00", "2018-02-28 00:00:00"),
    ("o8", "c8", "Delivered ", "2016-02-29 23:00:00", None, None, "2018-02-30 10:00:00",
     "2016-03-20 00:00:00"),
]


def test_clean_orders_thresholds(spark):
    out = {r.order_id: r for r in cleaning.clean_orders(_orders(spark, SEVEN_ORDERS)).collect()}
    assert out["o1"].delivery_time_days == 7.0
    assert out["o2"].approval_date_suspicious_flag is False
    assert out["o2"].delivery_time_days == 60.0 and out["o2"].extreme_delivery_delay_flag is False
    assert out["o3"].approval_date_suspicious_flag is True
    assert out["o3"].delivery_time_days == 61.0 and out["o3"].extreme_delivery_delay_flag is True
    assert out["o4"].delivery_date_missing_flag is True and out["o4"].delivery_time_days is None
    assert out["o5"].delivery_date_missing_flag is False
    assert out["o6"].extreme_delivery_delay_flag is True
    assert out["o7"].delivery_time_days == -1.0
    assert out["o8"].order_purchase_timestamp == dt.datetime(2016, 2, 29, 23, 0)
    assert out["o8"].order_delivered_customer_date is None
    # a dirty status is not 'delivered'
    assert out["o8"].delivery_date_missing_flag is False
    for r in out.values():
        for f in ("delivery_date_missing_flag", "approval_date_suspicious_flag",
                  "extreme_delivery_delay_flag"):
            assert getattr(r, f) is not None


def test_fact_orders_keeps_one_row_per_order_and_no_fanout(spark):
    orders = cleaning.clean_orders(_orders(spark, SEVEN_ORDERS + SEVEN_ORDERS[:1]))
    pay = spark.createDataFrame(
        [("o1", 1, "credit_card", 3, 150.0), ("o1", 2, "voucher", 1, 15.0),
         ("o6", 1, "voucher", 1, 0.0), (None, 1, "boleto", 1, 5.0)],
        RAW_SCHEMAS["order_payments"])
    rev = spark.createDataFrame(
        [("r1", "o1", 5, None, None, None, None), ("r2", "o2", 2, None, None, None, None),
         ("r3", "o2", 3, None, None, None, None)], RAW_SCHEMAS["order_reviews"])
    fo = {r.order_id: r for r in star.fact_orders(orders, pay, rev).collect()}
    assert len(fo) == 8
    assert (fo["o1"].total_payment_value, fo["o1"].payment_count) == (165.0, 2)
    assert (fo["o2"].avg_review_score, fo["o2"].review_count) == (2.5, 2)
    assert fo["o5"].payment_count is None and fo["o5"].review_count is None
    labels = {r.order_id: r for r in star.order_labels(star.fact_orders(orders, pay, rev)).collect()}
    assert labels["o2"].review_score_whole == 3
    assert labels["o2"].estimated_delivery_days == 17
    assert labels["o7"].delivery_bucket == "0-7 days"
    assert labels["o4"].delivery_bucket_sort == 5


def test_dim_date_bounds(spark):
    d = star.dim_date(spark)
    assert d.count() == 1096
    first = d.orderBy("date_key").first()
    assert first.date_key == dt.date(2016, 1, 1)
    assert first.weekday_name == "Friday" and first.month_name == "January"
    assert first.is_weekend == 0
    assert d.where("date_key = DATE'2016-01-02'").first().is_weekend == 1


def test_time_arithmetic_ignores_session_time_zone(spark):
    from ordermart.operators import profiling
    # 2017-10-15 00:30 did not exist on São Paulo clocks (daylight saving began),
    # and 2018-02-17 23:30 happened twice there
    rows = SEVEN_ORDERS + [
        ("o9", "c9", "delivered", "2017-10-14 12:00:00", "2017-10-15 00:30:00",
         "2017-10-15 00:30:00", "2017-10-22 11:59:59", "2017-11-01 00:00:00"),
        ("o10", "c10", "delivered", "2018-02-17 23:30:00", "2018-02-17 23:30:00",
         "2018-02-18 00:10:00", "2018-02-25 23:29:59", "2018-03-01 00:00:00")]

    def run():
        orders = cleaning.clean_orders(_orders(spark, rows))
        clean = sorted(tuple(r) for r in orders.collect())
        temporal = sorted(tuple(r) for r in profiling.describe_temporal(
            orders, ["order_purchase_timestamp", "order_approved_at"]).collect())
        return clean, temporal

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
    days = {r[0]: r[10] for r in utc[0]}
    assert days["o9"] == 7.0 and days["o10"] == 7.0


def test_calendar_bounds_from_session(spark):
    from ordermart.plans import analytics
    from .conftest import data_dir
    src = data_dir("sf0.01")
    try:
        spark.conf.set(M.CALENDAR_START_KEY, "2017-01-01")
        spark.conf.set(M.CALENDAR_END_KEY, "2017-06-30")
        assert M.dim_date(spark, src).count() == 181
        months = {(r.year, r.month) for r in analytics.monthly_revenue(spark, src).collect()}
        assert months and all(y == 2017 and m <= 6 for y, m in months)
    finally:
        spark.conf.unset(M.CALENDAR_START_KEY)
        spark.conf.unset(M.CALENDAR_END_KEY)
    assert M.dim_date(spark, src).count() == 1096
