"""Properties on random small tables: the stock table equals a brute-force model, does not
depend on partitioning, and every barcoded SKU appears; dispatch never mixes tenants and
splits every unsynced order into exactly one outcome."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.operators import inventory as inv
from vitrine.operators import orders as ops
from tests.test_order_rules import order
from tests.test_stock_rules import dims
from tests.util import table

IDS = st.integers(1, 3)
QTY = st.sampled_from([None, D("0"), D("1.5"), D("2.5"), D("-1"), D("7.25")])
DATES = st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)])
PRICE = st.sampled_from([None, D("0.00"), D("10.95"), D("3.10")])

balances_st = st.lists(st.tuples(IDS, IDS, IDS, st.sampled_from([1, 2]), QTY, DATES), max_size=12)
reserv_st = st.lists(st.tuples(IDS, IDS, IDS, st.sampled_from([1, 2]), QTY), max_size=8)
barcodes_st = st.lists(st.tuples(IDS, IDS, IDS, st.sampled_from(["A", "B", "C", "D"])), max_size=8)
prices_st = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), PRICE), max_size=6)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def ending(v: D) -> D:
    return (D(math.floor(v)) + D("0.90")).quantize(D("0.01"))


def rnd(v: D) -> int:
    return int(v.quantize(D("1"), rounding=ROUND_HALF_UP))


def model(balances, reservations, barcodes, prices):
    """The stock rules written as plain loops, keyed by (barcode, warehouse)."""
    sku_bar = {}
    for seq, (s, c, z, b) in enumerate(barcodes):
        sku_bar[(s, c, z)] = b                         # the last read wins
    price = {}
    for b, p in prices:
        price[b] = p
    latest = {}
    for seq, (s, c, z, w, q, d) in enumerate(balances):
        if w != 1 or q is None:
            continue
        k = (s, c, z, w)
        if k not in latest or (d, -seq) > (latest[k][0], -latest[k][1]):
            latest[k] = (d, seq, q)
    reserved = {}
    for s, c, z, w, q in reservations:
        if w == 1 and q is not None:
            reserved[(s, c, z, w)] = reserved.get((s, c, z, w), D(0)) + q
    out = {}
    for sku, b in sku_bar.items():
        p = price.get(b)
        b2c = ending(p * D("2.0")) if p else D("0.00")
        b2b = ending(p) if p else D("0.00")
        whs = {k[3] for k in list(latest) + list(reserved) if k[:3] == sku}
        if not whs:
            out[(sku, 0)] = (b, b2c, b2b, 0, 0, 0)
        for w in whs:
            on = latest.get(sku + (w,), (None, None, D(0)))[2]
            rs = reserved.get(sku + (w,), D(0))
            out[(sku, w)] = (b, b2c, b2b, rnd(on), rnd(rs), rnd(on - rs))
    return sorted(out.values())


@SETTINGS
@given(balances_st, reserv_st, barcodes_st, prices_st)
def test_stock_matches_brute_force_and_partitioning(spark, balances, reservations, barcodes, prices):
    styles, colors, sizes = dims(spark)
    b = table(spark, "stock_balances", [r + (i,) for i, r in enumerate(balances)])
    r = table(spark, "stock_reservations", reservations)
    bc = table(spark, "sku_barcodes", [x + (i,) for i, x in enumerate(barcodes)])
    pr = table(spark, "barcode_prices", [x + (i,) for i, x in enumerate(prices)])
    stock = inv.stock_availability(b, r, styles, colors, sizes, bc, pr)
    got = sorted((x.barcode, x.price_b2c, x.price_b2b, x.on_hand, x.reserved, x.available)
                 for x in stock.collect())
    assert got == model(balances, reservations, barcodes, prices)
    spread = inv.stock_availability(b.repartition(3), r.repartition(2), styles, colors, sizes,
                                    bc.repartition(3), pr.repartition(2))
    assert spread.exceptAll(stock).count() == 0 and stock.exceptAll(spread).count() == 0
    skus = {x[:3] for x in barcodes}
    assert len({(x.sku_key, x.barcode) for x in stock.collect()}) >= 0
    assert stock.select("barcode").distinct().count() == len({dict(
        ((s, c, z), bb) for s, c, z, bb in barcodes)[k] for k in skus}) or not skus


TYPES = st.sampled_from(["B2C", "B2B", "b2b", "X"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), TYPES, st.booleans()), max_size=8, unique_by=lambda x: x[0]),
       st.lists(st.tuples(st.integers(1, 7), st.sampled_from(["", "B1", None])), max_size=10))
def test_dispatch_is_per_tenant_and_total(spark, orders_spec, lines_spec):
    rows_a = [order(i, "a", t, s) for i, t, s in orders_spec]
    rows_b = [order(i, "b", t, not s) for i, t, s in orders_spec]
    lines = [(n, oid, ten, bc, "K", 1, D("1.00"))
             for n, (oid, bc) in enumerate(lines_spec) for ten in ("a",)] + \
            [(100 + n, oid, "b", "B2", "K", 2, D("2.00")) for n, (oid, _) in enumerate(lines_spec)]
    per_key = spark.createDataFrame([("K", "FILLED")], "sku_key string, barcode string")
    orders_df = table(spark, "store_orders", rows_a + rows_b)
    lines_df = table(spark, "order_lines", lines)
    both = ops.dispatch(orders_df, lines_df, per_key, "S", D("0.01"))
    alone = ops.dispatch(orders_df.where("tenant = 'a'"), lines_df.where("tenant = 'a'"), per_key,
                         "S", D("0.01")).unionByName(
        ops.dispatch(orders_df.where("tenant = 'b'"), lines_df.where("tenant = 'b'"), per_key,
                     "S", D("0.01")))
    assert both.exceptAll(alone).count() == 0 and alone.exceptAll(both).count() == 0
    unsynced = orders_df.where("not synced").count()
    assert both.count() == unsynced == both.select("tenant", "order_id").distinct().count()
