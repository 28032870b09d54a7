"""Order rules on small hand-built tables. Names, tax ids and contacts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from vitrine.operators import orders as ops
from vitrine.operators.relational import assign_row_ids, ordered_positions
from tests.util import table

T0 = dt.datetime(2025, 1, 1, 12, 0)


def order(oid, tenant="a", otype="B2C", synced=False, remark=None, tax=" 12345678901 ",
          email=None, phone=None, erp=None, released=None, number=None):
    return (oid, tenant, number or f"N{oid}", f"CLIENTE {oid}", tax, otype, remark, T0, synced,
            erp, None, released, email, phone, None, None, None, None, None, None, None, None,
            None, None, None, None, None)


def test_dispatch_outcomes_and_payloads(spark):
    orders = table(spark, "store_orders", [
        order(1), order(2, otype="b2b"), order(3, otype="B2B", remark=None), order(4),
        order(5, otype="MARKETPLACE"), order(6, synced=True), order(1, tenant="b", otype="B2B",
                                                                    remark="Frete")])
    lines = table(spark, "order_lines", [
        (10, 1, "a", "", "K1", 2, D("9.99")), (11, 1, "a", "B", "K2", 1, D("5.00")),
        (12, 2, "a", "B", "K2", 1, D("5.00")),
        (13, 3, "a", "B", "K2", 3, D("7.50")), (14, 3, "a", "B", "K2", 1, D("7.50")),
        (15, 4, "a", None, "UNKNOWN", 1, D("1.00")), (16, 1, "b", "Z", "K9", 4, D("2.00"))])
    per_key = spark.createDataFrame([("K1", "A1")], "sku_key string, barcode string")
    out = {(r.tenant, r.order_id): r for r in
           ops.dispatch(orders, lines, per_key, "STORE", D("0.01")).collect()}
    assert set(out) == {("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1)}
    assert out[("a", 5)].outcome == "no_items"
    assert out[("a", 2)].outcome == "unsupported_type"
    assert out[("a", 4)].outcome == "missing_barcode"
    assert out[("a", 4)].items is None and out[("a", 4)].customer is None
    a1 = out[("a", 1)]
    assert a1.outcome == "accepted" and a1.customer == "STORE"
    assert [tuple(i) for i in a1.items] == [("A1", 2, D("0.01")), ("B", 1, D("0.01"))]
    assert a1.installment_days == [120]
    assert a1.note == "Pedido N°: N1 | Cliente: CLIENTE 1."
    a3 = out[("a", 3)]
    assert a3.customer == " 12345678901 " and a3.installment_days == []
    assert [tuple(i) for i in a3.items] == [("B", 3, D("7.50")), ("B", 1, D("7.50"))]
    assert a3.note == "Pedido N°: N3 | Cliente: CLIENTE 3 | Obs: ."
    assert out[("b", 1)].note == "Pedido N°: N1 | Cliente: CLIENTE 1 | Obs: Frete."


def test_payload_json_keeps_price_types(spark):
    orders = table(spark, "store_orders", [order(1), order(2, otype="B2B")])
    lines = table(spark, "order_lines", [(1, 1, "a", "X", "K", 1, D("3.50")),
                                         (2, 2, "a", "Y", "K", 2, D("4.50"))])
    per_key = spark.createDataFrame([], "sku_key string, barcode string")
    sent = ops.dispatch(orders, lines, per_key, "STORE", D("0.01"))
    import json
    docs = {r.order_id: json.loads(r.payload) for r in ops.payload_json(sent, "SELLER").collect()}
    assert docs[1]["items"] == [{"barcode": "X", "order": 1, "price": "0.01"}]
    assert docs[1]["installments"] == [{"days": 120}] and docs[1]["bank"] == "001"
    assert docs[2]["items"] == [{"barcode": "Y", "order": 2, "price": 4.5}]
    assert "bank" not in docs[2] and docs[2]["async"] is True


def test_contact_completion_rules(spark):
    orders = table(spark, "store_orders", [
        order(1, email=None, phone=""), order(2, email=None, phone=None, tax="123"),
        order(3, email=None, phone=None, tax="99999999999")])
    contacts = table(spark, "contact_history", [
        (1, "12345678901", "OLD", "old@x.test", "111"),
        (2, "12345678901", "NEW", "", "222"),           # newest: empty email is not used
        (3, "99999999999", "C", "c@x.test", None)])
    out = {r.order_id: r for r in ops.contact_completion(orders, contacts).collect()}
    assert set(out) == {1, 3}                           # tax id of order 2 is too short
    assert (out[1].email, out[1].phone, out[1].filled) == (None, "", 0)
    assert (out[3].email, out[3].phone, out[3].filled) == ("c@x.test", None, 1)


def test_reconcile_matches_whole_tokens(spark):
    orders = table(spark, "store_orders", [order(1, number="12"), order(2, number=" 77 ")])
    failed = spark.createDataFrame([("a", 1), ("a", 2)], "tenant string, order_id bigint")
    pages = spark.createDataFrame([
        ("a", "1", '{"data": [{"number": 5, "note": "PED-123"}, {"number": 6, "note": "x PED-77."}]}'),
        ("a", "2", '{"data": [{"number": 7, "note": "PED-12 ok"}, {"number": 8, "note": "PED-77"}]}')],
        "tenant string, key string, body string")
    got = {r.order_id: r.erp_number for r in ops.reconcile_by_note(failed, orders, pages).collect()}
    assert got == {1: 7, 2: 6}


def test_acknowledgements_and_patch(spark):
    orders = table(spark, "store_orders", [order(1), order(2), order(3)])
    replies = spark.createDataFrame([
        ("a", "order", "1", 200, '{"data": [{"number": "55"}]}', None),
        ("a", "order", "2", 200, "not json", None),
        ("a", "order", "3", 500, None, "HTTP 500")],
        "tenant string, kind string, key string, status int, body string, error string")
    acks = ops.acknowledgements(replies)
    assert {(r.order_id, r.erp_number, r.outcome) for r in acks.collect()} == {
        (1, 55, "synced"), (2, None, "synced_without_number")}
    after = {r.order_id: r for r in ops.apply_acknowledgements(orders, acks).collect()}
    assert after[1].synced and after[1].status == "Pedido Recebido" and after[1].erp_number == 55
    assert after[2].synced and after[2].erp_number is None
    assert not after[3].synced


def test_release_queue_and_pending_work(spark):
    orders = table(spark, "store_orders", [
        order(3, synced=True, erp=9, released=False), order(1, synced=True, erp=8, released=False),
        order(2, synced=True, erp=0, released=False), order(4, synced=True, erp=7, released=None),
        order(5)])
    q = ops.release_queue(orders, dt.date(2025, 3, 10)).orderBy("position").collect()
    assert [(r.order_id, r.position) for r in q] == [(1, 1), (3, 2)]
    assert (q[0].window_from, q[0].window_to) == (dt.date(2025, 3, 5), dt.date(2025, 3, 15))
    w = ops.pending_work(orders).first()
    assert (w.any_unsynced, w.any_unreleased, w.unsynced, w.unreleased) == (True, True, 1, 2)


def test_check_keys(spark):
    orders = table(spark, "store_orders", [order(1), order(1), order(2)])
    lines = table(spark, "order_lines", [(1, 1, "a", "X", "K", 1, D("1")),
                                         (2, 3, "a", "X", "K", 1, D("1"))])
    got = {(r.kind, r.order_id, r.item_id, r.n) for r in ops.check_keys(orders, lines).collect()}
    assert got == {("duplicate_order", 1, None, 2), ("orphan_line", 3, 2, 1)}


def test_positions_and_row_ids_are_dense_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).cast("string").alias("g"),
                                     F.col("id").alias("k")).repartition(7)
    pos = ordered_positions(df, ["g"], [F.col("k").desc()])
    for g in ("0", "1", "2"):
        got = [r.k for r in pos.where(F.col("g") == g).orderBy("position").collect()]
        assert got == sorted(got, reverse=True)
        ranks = [r.position for r in pos.where(F.col("g") == g).collect()]
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    ids = [r.row_id for r in assign_row_ids(df, ["k"]).orderBy("k").collect()]
    assert ids == list(range(1, 1001))


def test_demand_over_stock_counts_only_unsynced_demand(spark):
    from vitrine.operators import inventory as inv
    orders = table(spark, "store_orders", [
        order(1), order(2), order(3, synced=True), order(1, tenant="b")])
    lines = table(spark, "order_lines", [
        (10, 1, "a", "A1", "K1", 2, D("1")), (11, 1, "a", "A1", "K1", 3, D("1")),  # same order twice
        (12, 2, "a", "", "K1", 1, D("1")),          # barcode filled from its SKU key
        (13, 2, "a", None, "UNKNOWN", 9, D("1")),   # still without barcode: left out
        (14, 3, "a", "A1", "K1", 50, D("1")),       # synced: already a reservation in the ERP
        (15, 1, "b", "B1", "K2", 4, D("1")), (16, 1, "b", "C1", "K3", 1, D("1")),
        (17, 1, "b", "N1", "K4", 2, D("1"))])       # barcode with no stock row at all
    per_key = spark.createDataFrame([("K1", "A1")], "sku_key string, barcode string")
    d = dt.date(2025, 1, 1)
    balances = table(spark, "stock_balances", [
        (1, 1, 1, 1, D("4.5"), d, 1), (2, 1, 1, 1, D("1"), d, 2), (3, 1, 1, 1, D("9"), d, 3),
        (1, 1, 1, 2, D("100"), d, 4)])               # other warehouse: not the store's stock
    reservations = table(spark, "stock_reservations", [(2, 1, 1, 1, D("3"))])
    barcodes = table(spark, "sku_barcodes", [
        (1, 1, 1, "A1", 1), (2, 1, 1, "B1", 2), (3, 1, 1, "C1", 3)])
    available = inv.barcode_availability(balances, reservations, barcodes, 1)
    out = {r.barcode: (r.orders, r.demand, r.available, r.shortfall)
           for r in ops.demand_over_stock(orders, lines, per_key, available).collect()}
    assert out == {
        "A1": (2, 6, 5, 1),      # 4.5 rounds half away to 5
        "B1": (1, 4, -2, 4),     # oversold already: the whole demand is short
        "N1": (1, 2, 0, 2)}      # C1 has enough stock


def test_open_orders_are_those_a_later_step_can_change(spark):
    from vitrine.operators import documents as docs
    orders = table(spark, "store_orders", [
        order(1),                                                     # unsynced
        order(2, synced=True, erp=5, released=False, email="e", phone="p"),   # waiting release
        order(3, synced=True, erp=0, released=False, email="e", phone="p"),   # number 0: never released
        order(4, synced=True, erp=5, released=None, email="e", phone="p"),    # NULL is not false
        order(5, synced=True, erp=5, released=True, email=None, phone="p"),   # contact to fill
        order(6, synced=True, erp=5, released=True, tax="123", phone="p")])   # tax id too short
    got = {r.order_id: r.open for r in
           orders.select("order_id", ops.needs_work(orders).alias("open")).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False}
    with_docs = orders.select(
        "order_id", F.lit("S").alias("sale_number"), F.lit("N").alias("invoice_number"),
        F.when(F.col("order_id") == 1, F.lit("I")).alias("invoice_id"),
        F.lit(None).cast("decimal(19,2)").alias("invoice_total"),
        F.lit(None).cast("decimal(19,2)").alias("freight"))
    lacking = {r.order_id: r.open for r in
               with_docs.select("order_id", docs.lacks_documents().alias("open")).collect()}
    assert lacking == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_style_sales_monthly_counts_every_line_once(spark):
    from vitrine.operators import inventory as inv
    from tests.test_stock_rules import dims

    def dated(row, day):
        return row[:20] + (day,) + row[21:]

    d = dt.date
    orders = table(spark, "store_orders", [
        dated(order(1), d(2025, 2, 10)),                 # invoiced: month of its order date
        order(2, synced=True),                           # synced counts; no date: month placed
        dated(order(3), d(2025, 3, 5)), dated(order(3), d(2025, 2, 20)),  # repeated key
        dated(order(1, tenant="b"), d(2025, 2, 1))])
    lines = table(spark, "order_lines", [
        (10, 1, "a", "A1", "K1", 2, D("10.00")), (11, 1, "a", "", "K1", 1, D("10.00")),
        (12, 1, "a", "B1", "K2", 3, D("5.00")),
        (13, 1, "a", None, "UNKNOWN", 4, D("1.00")),    # barcode stays unknown
        (14, 1, "a", "Z9", "K9", 1, D("2.00")),         # barcode of no SKU
        (15, 2, "a", "A1", "K1", 5, D("9.00")), (16, 3, "a", "A1", "K1", 1, D("10.00")),
        (17, 9, "a", "A1", "K1", 100, D("1.00")),       # line of no known order
        (18, 1, "b", "A1", "K1", 7, D("1.00"))])
    per_key = spark.createDataFrame([("K1", "A1")], "sku_key string, barcode string")
    styles, _, _ = dims(spark)
    barcodes = table(spark, "sku_barcodes", [
        (1, 1, 1, "A1", 1), (2, 1, 1, "B1", 2), (3, 1, 1, "B1", 1)])  # B1 keeps its latest SKU
    out = {(r.tenant, r.month, r.style_id, r.style_code): (r.orders, r.units, r.value)
           for r in ops.style_sales_monthly(orders, lines, per_key,
                                            inv.barcode_styles(barcodes, styles)).collect()}
    feb, jan = d(2025, 2, 1), d(2025, 1, 1)
    assert out == {
        ("a", feb, 1, "10.001"): (2, 4, D("40.00")),
        ("a", feb, 2, "10.002"): (1, 3, D("15.00")),
        ("a", feb, None, None): (1, 5, D("6.00")),
        ("a", jan, 1, "10.001"): (1, 5, D("45.00")),
        ("b", feb, 1, "10.001"): (1, 7, D("7.00"))}


def test_recovery_runs_the_dispatch_once(spark):
    from pyspark.sql import functions as F
    runs = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def outcome(order_id):
        runs.add(1)
        return "accepted"
    orders = table(spark, "store_orders", [order(i) for i in (1, 2, 3)])
    dispatched = orders.select("tenant", "order_id", outcome("order_id").alias("outcome"))
    sends = spark.createDataFrame([("a", 1, 1, 500, None)], "tenant string, key long, reply_id long, status int, body string")
    listed = spark.createDataFrame([], "tenant string, number long, note string, page long, place int")
    got = {r.order_id: r.action for r in ops.dispatch_recovery(orders, dispatched, sends, listed).collect()}
    assert got == {1: "resend", 2: "send", 3: "send"} and runs.value == 3
