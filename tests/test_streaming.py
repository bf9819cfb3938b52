import os
import tempfile

import pytest

from ordermart.operators import cleaning, star
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.streaming import orders as stream_orders
from ordermart.streaming import upsert


def _df(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def _order(oid, status="delivered", purchase="2018-01-01 10:00:00",
           delivered="2018-01-05 09:00:00"):
    return (oid, "c" + oid, status, purchase, purchase, purchase, delivered, "2018-01-20 00:00:00")


def _pay(oid, seq, value):
    return (oid, seq, "credit_card", 1, value)


def _rev(rid, oid, score):
    return (rid, oid, score, None, None, None, None)


# made-up batches: a repeated order row, payments arriving before their order,
# a review for an order that never arrives, a null score and a null order id
BATCHES = [
    ([_order("a"), _order("a"), _order("b", "canceled", delivered=None)],
     [_pay("a", 1, 10.0), _pay("c", 1, 7.5), _pay(None, 1, 1.0)],
     [_rev("r1", "a", 4), _rev("r9", "zz", 1)]),
    ([_order("c", delivered="junk")],
     [_pay("a", 2, 2.25), _pay("c", 2, None)],
     [_rev("r2", "a", None), _rev("r3", "c", 5), _rev("r3", "c", 2)]),
    ([_order("b", "canceled", delivered=None)], [], [_rev("r4", "b", 3)]),
]


def _rebuilt(spark):
    orders = _df(spark, "order_headers", [r for b in BATCHES for r in b[0]])
    pays = _df(spark, "order_payments", [r for b in BATCHES for r in b[1]])
    revs = _df(spark, "order_reviews", [r for b in BATCHES for r in b[2]])
    fact = star.fact_orders(cleaning.clean_orders(orders), pays, revs)
    return sorted(tuple(r) for r in fact.select(*upsert.FACT_COLUMNS).collect())


def test_merge_equals_rebuild_and_replay_is_harmless(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "fact")
    for i, (o, p, r) in enumerate(BATCHES):
        args = (_df(spark, "order_headers", o), _df(spark, "order_payments", p),
                _df(spark, "order_reviews", r))
        upsert.merge_batch(spark, table, f"b{i}", *args)
        # merging the same batch again, as after a restart, changes nothing
        upsert.merge_batch(spark, table, f"b{i}", *args)
    merged = sorted(tuple(r) for r in upsert.order_fact_view(spark, table).collect())
    assert merged == _rebuilt(spark)
    by_id = {r[0]: r for r in merged}
    assert set(by_id) == {"a", "b", "c"}
    assert by_id["a"][3:] == (12.25, 2, 4.0, 2)
    assert by_id["c"][3:] == (7.5, 2, 3.5, 2)


def _merge(spark, table, i):
    o, p, r = BATCHES[i]
    return upsert.merge_batch(spark, table, f"b{i}", _df(spark, "order_headers", o), _df(spark, "order_payments", p),
                              _df(spark, "order_reviews", r))


def test_cleaning_stream_survives_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, table, chk = (os.path.join(run, p) for p in ("landing", "table", "chk"))
    first = [_order("a"), _order("a"), _order("b", delivered="2018-02-30 10:00:00")]
    second = [_order("c", purchase="2017-06-01 00:00:00"), _order("d", "shipped", delivered=None)]
    _df(spark, "order_headers", first).write.mode("append").parquet(landing)
    stream_orders.run_order_cleaning(spark, landing, table, chk)
    # a restart with nothing new writes nothing twice
    stream_orders.run_order_cleaning(spark, landing, table, chk)
    _df(spark, "order_headers", second).write.mode("append").parquet(landing)
    stream_orders.run_order_cleaning(spark, landing, table, chk)
    got = sorted(tuple(r) for r in stream_orders.read_clean_order_table(spark, table).collect())
    want = sorted(tuple(r) for r in cleaning.clean_orders(
        _df(spark, "order_headers", first + second)).collect())
    assert got == want


def test_daily_revenue_streams_with_late_and_orphan_rows(spark):
    from ordermart.streaming import revenue
    run = tempfile.mkdtemp(prefix="revenue-")
    o_land, i_land, state = (os.path.join(run, p) for p in ("orders", "items", "state"))

    def item(oid, price, freight):
        return (oid, 1, "p", "s", None, price, freight)

    # made-up rows: items of order "a" arrive before the order itself, order "a"
    # arrives twice, "zz" never arrives, "j" has a junk purchase time
    _df(spark, "order_items", [item("a", 10.0, 1.0), item("zz", 99.0, 0.0)]) \
        .write.mode("append").parquet(i_land)
    _df(spark, "order_headers", [_order("b", purchase="2018-01-02 08:00:00")]) \
        .write.mode("append").parquet(o_land)
    revenue.run_daily_revenue_streams(spark, o_land, i_land, state)
    _df(spark, "order_headers", [_order("a"), _order("a"), _order("j", purchase="junk")]) \
        .write.mode("append").parquet(o_land)
    _df(spark, "order_items", [item("a", 5.25, 0.0), item("b", 3.0, 0.5), item("j", 1.0, 1.0)]) \
        .write.mode("append").parquet(i_land)
    revenue.run_daily_revenue_streams(spark, o_land, i_land, state)
    # a restart with nothing new changes nothing
    revenue.run_daily_revenue_streams(spark, o_land, i_land, state)
    got = {str(r.order_date_key): (r.total_revenue, r.order_count)
           for r in revenue.daily_revenue_view(spark, state).collect()}
    assert got == {"2018-01-01": (16.25, 1), "2018-01-02": (3.5, 1)}
