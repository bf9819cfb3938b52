import pytest

from ordermart.plans import analytics as A

from .conftest import check_against_sql, data_dir

CASES = [
    (A.revenue_by_category, A.REVENUE_BY_CATEGORY_SQL, True),
    (A.top_sellers, A.TOP_SELLERS_SQL, True),
    (A.delivery_by_state, A.DELIVERY_BY_STATE_SQL, True),
    (A.monthly_revenue, A.MONTHLY_REVENUE_SQL, True),
    (A.payment_breakdown, A.PAYMENT_BREAKDOWN_SQL, True),
    (A.review_by_delivery_bucket, A.REVIEW_BY_DELIVERY_BUCKET_SQL, True),
    (A.repeat_customer_summary, A.REPEAT_CUSTOMER_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, folder, job, sql, ordered):
    src = data_dir(folder)
    check_against_sql(job(spark, src), sql, src, ordered=ordered)
