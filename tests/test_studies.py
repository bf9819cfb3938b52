"""Studies at the grain of an order, against SQL and hand-computed rows."""

import os
import tempfile

import pytest

from ordermart.operators.correlation import correlations
from ordermart.plans import quality as Q
from ordermart.sources.schemas import RAW_SCHEMAS


def _order(oid, customer, purchase, carrier=None, delivered=None, estimated="2017-02-01 00:00:00"):
    return (oid, customer, "delivered", purchase, purchase, carrier, delivered, estimated)


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up tables: a shared order, a late and an early hand-over, an order
    without items, an unknown order, customer, product and place."""
    tables = {
        "order_headers": [
            _order("a", "c1", "2017-01-10 10:00:00", "2017-01-12 10:00:00", "2017-01-15 10:00:00"),
            _order("a", "c1", "2017-01-10 10:00:00", "2017-01-12 10:00:00", "2017-01-15 10:00:00"),
            _order("b", "c2", "2017-03-01 10:00:00", "2017-03-02 10:00:00", "2017-03-11 10:00:00"),
            _order("c", "c3", "2017-01-31 10:00:00"), _order("d", "c9", "2017-01-31 10:00:00")],
        "customers": [("c1", "ann", 1, "x", "SP"), ("c2", "ann", 2, "x", "RJ"), ("c3", "bob", 9, "x", None), ("c4", None, 1, "x", "SP")],
        "sellers": [("s1", 1, "x", "SP"), ("s2", 2, "x", "RJ"), ("s3", 1, "x", "SP")],
        "products": [("p1", "toys") + (None,) * 7, ("p2", "arts") + (None,) * 7, ("p3", None) + (None,) * 7],
        "category_translation": [("toys", "toys"), ("pets", "pets")],
        "order_items": [
            ("a", 1, "p1", "s1", "2017-01-12 09:00:00", 10.0, 1.0), ("a", 2, "p1", "s1", "2017-01-12 10:00:00", 10.0, 2.0),
            ("a", 3, "p2", "s2", None, 5.0, None), ("b", 1, "p9", "s1", "2017-03-09 00:00:00", 7.5, 2.5),
            ("z", 1, "p1", "s1", "2017-03-09 00:00:00", 99.0, 1.0), (None, 1, "p1", None, None, 1.0, 1.0)],
        "order_payments": [("a", 1, "voucher", 1, 20.0), ("a", 2, "voucher", 1, 3.01), ("b", 1, "boleto", 1, 10.0), ("c", 1, "boleto", 1, 4.0)],
        "order_reviews": [("r1", "a", 5) + (None,) * 4, ("r2", "a", 2) + (None,) * 4, ("r3", "b", 1) + (None,) * 4],
        # prefix 1 has a repeated point and one beyond the pole; its median is 0, 0
        "geolocation": [(1, 0.0, 0.0, "x", "SP"), (1, 0.0, 0.0, "x", "SP"), (1, -1.0, 1.0, "x", "SP"), (1, 1.0, -1.0, "x", "SP"),
                        (1, 91.0, 0.0, "x", "SP"), (2, 0.0, 89.0, "x", "RJ"), (2, 0.0, 91.0, "x", "RJ"), (2, None, 91.0, "x", "RJ")],
    }
    root = tempfile.mkdtemp(prefix="ordermart-shop-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _by(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r)[len(keys):] for r in df.collect()}


def test_links_name_orphans_and_childless_parents(spark, shop):
    assert _by(Q.relationship_checks(spark, shop), "child_table", "child_column") == {
        ("order_headers", "customer_id"): ("customers", 5, 0, 1, 1, 1), ("order_items", "order_id"): ("order_headers", 6, 1, 1, 1, 2),
        ("order_payments", "order_id"): ("order_headers", 4, 0, 0, 0, 1), ("order_reviews", "order_id"): ("order_headers", 3, 0, 0, 0, 2),
        ("order_items", "product_id"): ("products", 6, 0, 1, 1, 1), ("order_items", "seller_id"): ("sellers", 6, 1, 0, 0, 1),
        ("products", "product_category_name"): ("category_translation", 3, 1, 1, 1, 1)}


def test_rank_correlation_shares_ranks_of_equal_values(spark):
    rows = [("a", x, y) for x, y in [(1.0, 1.0), (2.0, 2.0), (2.0, 4.0), (3.0, 100.0), (None, 1.0), (5.0, None)]]
    rows += [("b", 1.0, 1.0), ("b", 1.0, 2.0), ("c", 7.0, 7.0)]
    got = _by(correlations(spark.createDataFrame(rows, "k string, v double, w double"), "k", "v", "w"), "k")
    # ranks 1, 2.5, 2.5, 4 against 1, 2, 3, 4
    assert got[("a",)] == (4, pytest.approx(99 / (2 * 7158.75) ** 0.5), pytest.approx(4.5 / (4.5 * 5) ** 0.5))
    assert got[("b",)] == (2, None, None) and got[("c",)] == (1, None, None)
