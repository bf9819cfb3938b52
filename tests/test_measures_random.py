"""The measure engine against a plain-Python computation on random small marts."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.plans.measures import evaluate
from ordermart.plans.model import Mart
from ordermart.sources.schemas import RAW_SCHEMAS

order_rows = st.lists(st.tuples(
    st.sampled_from(["delivered", "canceled", "shipped"]),
    st.sampled_from(["2016-12-30 10:00:00", "2017-03-01 00:00:00", "2017-12-31 23:59:59",
                     "2018-06-15 12:00:00", "2019-01-02 08:00:00", "junk"]),
    st.integers(0, 3),            # customer
    st.lists(st.tuples(st.integers(0, 2), st.integers(-500, 50000)), max_size=3),  # items
), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_rows)
def test_year_by_state_measures(spark, orders):
    root = tempfile.mkdtemp(prefix="ordermart-random-")
    people = {0: ("u0", "SP"), 1: ("u1", "RJ"), 2: ("u0", "SP"), 3: ("u3", None)}
    headers, items = [], []
    for n, (status, purchase, cust, its) in enumerate(orders):
        oid = f"o{n}"
        headers.append((oid, f"c{cust}", status, purchase, None, None, None, None))
        for k, (prod, cents) in enumerate(its):
            items.append((oid, k + 1, f"p{prod}", "s1", None, cents / 100, 1.0))
    tables = {
        "order_headers": headers, "order_items": items,
        "customers": [(f"c{c}", u, 1000, "x", st_) for c, (u, st_) in people.items()],
        "products": [("p0", "a", None, None, None, 1.0, 1.0, 1.0, 1.0),
                     ("p1", "b", None, None, None, 1.0, 1.0, 1.0, 1.0)],
        "category_translation": [("a", "alpha")], "sellers": [("s1", 1, "x", "MG")],
        "order_payments": [], "order_reviews": [], "geolocation": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    got = {(r.year, r.customer_state): r for r in evaluate(
        Mart(spark, root), ["total_revenue", "total_orders", "average_order_value",
                            "delivered_orders", "total_unique_customers", "repeat_customers"],
        by=["year", "customer_state"]).collect()}

    # plain-Python computation of the same slice
    exp = {}
    per_person = {}
    for n, (status, purchase, cust, its) in enumerate(orders):
        year = int(purchase[:4]) if purchase[:4].isdigit() else None
        if year not in (2016, 2017, 2018):
            continue
        person, state = people[cust]
        e = exp.setdefault((year, state), {"rev": None, "orders": 0, "delivered": 0})
        e["orders"] += 1
        e["delivered"] += status == "delivered"
        for _, cents in its:
            e["rev"] = (e["rev"] or 0) + cents / 100 + 1.0
        per_person.setdefault((year, state), {}).setdefault(person, 0)
        per_person[(year, state)][person] += 1
    assert set(got) == set(exp)
    for key, e in exp.items():
        r = got[key]
        assert r.total_orders == e["orders"]
        assert r.delivered_orders == (e["delivered"] or None)
        assert (r.total_revenue is None and e["rev"] is None) or \
            r.total_revenue == pytest.approx(e["rev"], abs=1e-9)
        want_aov = None if e["rev"] is None else e["rev"] / e["orders"]
        assert (r.average_order_value is None and want_aov is None) or \
            r.average_order_value == pytest.approx(want_aov, abs=1e-9)
        pp = per_person[key]
        assert r.total_unique_customers == len(pp)
        assert r.repeat_customers == (sum(1 for v in pp.values() if v > 1) or None)
