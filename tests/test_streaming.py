"""Streams on small tables: the maintained result equals the batch result, also after a
restart, with out-of-order arrival and with a file read twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from decimal import Decimal as D

import pytest

from vitrine.operators import inventory as inv
from vitrine.streaming.stock import StockStream, current_stock
from tests.test_stock_rules import dims
from tests.util import table

F1, M1 = dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def drop_in(df, target, name):
    """Write ``df`` as one new file in a stream's input folder."""
    tmp = f"{target}.staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(target, f"{name}-{f}"))


def test_stock_stream_equals_batch_after_restart(spark, scratch):
    styles, colors, sizes = dims(spark)
    barcodes = table(spark, "sku_barcodes", [(1, 1, 1, "111", 1), (2, 2, 2, "222", 2),
                                             (3, 3, 1, "333", 3)])
    prices = table(spark, "barcode_prices", [("111", D("10.00"), 1), ("222", D("5.00"), 2)])
    new = table(spark, "stock_balances", [(1, 1, 1, 1, D("5"), M1, 10), (1, 1, 1, 1, D("6"), M1, 11)])
    late = table(spark, "stock_balances", [(1, 1, 1, 1, D("99"), F1, 50), (2, 2, 2, 1, D("3"), F1, 51)])
    res1 = table(spark, "stock_reservations", [(1, 1, 1, 1, D("2")), (2, 2, 2, 1, D("1"))])
    res2 = table(spark, "stock_reservations", [(2, 2, 2, 1, D("-1")), (1, 1, 1, 1, D("0.5"))])
    d = dict(styles=styles, colors=colors, sizes=sizes, barcodes=barcodes, prices=prices)
    job = StockStream(spark, f"{scratch}/in/b", f"{scratch}/in/r", f"{scratch}/out", f"{scratch}/ckpt")
    drop_in(new, f"{scratch}/in/b", "new")
    drop_in(res1, f"{scratch}/in/r", "r1")
    job.start().awaitTermination()
    drop_in(late, f"{scratch}/in/b", "late")
    drop_in(res2, f"{scratch}/in/r", "r2")
    job.start().awaitTermination()
    job.start().awaitTermination()                  # nothing new: nothing changes
    got = current_stock(spark, f"{scratch}/out", d)
    assert job.compact() == 1
    compacted = current_stock(spark, f"{scratch}/out", d)
    assert compacted.exceptAll(got).count() == 0 and got.exceptAll(compacted).count() == 0
    drop_in(table(spark, "stock_reservations", [(3, 3, 1, 1, D("1"))]), f"{scratch}/in/r", "r3")
    job.start().awaitTermination()                  # a batch after compaction
    after = [(r.barcode, r.warehouse_id, r.reserved)
             for r in current_stock(spark, f"{scratch}/out", d).collect()]
    assert sorted(after) == [("111", 1, 3), ("222", 1, 0), ("333", 1, 1)]
    want = inv.stock_availability(new.unionByName(late), res1.unionByName(res2), styles, colors,
                                  sizes, barcodes, prices)
    assert got.count() == want.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A new price and a late barcode show without any stock movement.
    d["prices"] = prices.unionByName(table(spark, "barcode_prices", [("222", D("7.00"), 9)]))
    d["barcodes"] = barcodes.unionByName(table(spark, "sku_barcodes", [(4, 4, 1, "444", 4)]))
    now = {r.barcode: r.price_b2b for r in current_stock(spark, f"{scratch}/out", d).collect()}
    assert now["222"] == D("7.90") != {r.barcode: r.price_b2b for r in want.collect()}["222"] and "444" in now


def test_late_documents_keep_only_usable_replies(spark, scratch):
    """Reply bodies are made up for the test."""
    from tests.test_order_rules import order
    from vitrine.streaming.orders import LateDocumentsStream, current_orders, fold_closed
    schema = "tenant string, kind string, key string, status int, body string, error string"
    detail = '{"data":{"valorNota":100.1,"valorFrete":9,"itens":[{},{}]}}'
    rounds = [
        [("a", "detail", "I1", 200, detail, None),            # before its invoice is known
         ("a", "sale", "2", 200, '{"data":[{"numero":"S2","numeroLoja":"2"}]}', None),
         ("a", "sale", "99", 200, '{"data":[{"numero":"S99","numeroLoja":"99"}]}', None)],
        [("a", "sale", "1", 200, '{"data":[{"numero":"S1","numeroLoja":"1"}]}', None),
         ("a", "invoice", "1", 200, '{"data":[{"id":"I1","numero":"N1"}]}', None),
         ("a", "invoice", "2", 200, '{"data":[{"id":"I2","numero":"N2"}]}', None)],
        [("a", "detail", "I2", 200, detail, None)]]
    orders = table(spark, "store_orders", [order(1), order(2)])
    job = LateDocumentsStream(spark, orders, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    kept = []
    for i, rows in enumerate(rounds):
        drop_in(spark.createDataFrame(rows, schema), f"{scratch}/in", f"r{i}")
        job.start().awaitTermination()
        kept.append(sorted((r.kind, r.key) for r in
                           spark.read.parquet(f"{scratch}/out/replies/batch_id={i}").collect()))
    assert kept == [[("detail", "I1"), ("sale", "2")],
                    [("detail", "I1"), ("invoice", "1"), ("invoice", "2"), ("sale", "1")],
                    [("detail", "I2")]]
    got = {r.order_id: (r.sale_number, r.invoice_number, r.invoice_id, r.invoice_total, r.freight)
           for r in current_orders(spark, f"{scratch}/out").collect()}
    assert got == {1: ("S1", "N1", "I1", D("100.10"), D("9.00")),
                   2: ("S2", "N2", "I2", D("100.10"), D("9.00"))}
    assert spark.read.parquet(f"{scratch}/out/open/batch_id=2").count() == 0
    before = sorted(tuple(r) for r in current_orders(spark, f"{scratch}/out").collect())
    assert fold_closed(spark, f"{scratch}/out") == 2
    assert fold_closed(spark, f"{scratch}/out") == 2              # folding again is harmless
    assert sorted(tuple(r) for r in current_orders(spark, f"{scratch}/out").collect()) == before


def test_late_documents_spread_orders_without_an_invoice(spark, scratch):
    """The reply body is made up for the test."""
    from collections import Counter
    from pyspark.sql import functions as F
    from tests.test_order_rules import order
    from vitrine.streaming.orders import LateDocumentsStream
    reply = ("a", "detail", "I1", 200, '{"data":{"valorNota":5,"valorFrete":1}}', None)
    drop_in(spark.createDataFrame([reply], "tenant string, kind string, key string, status int, body string, error string"),
            f"{scratch}/in", "r")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        LateDocumentsStream(spark, table(spark, "store_orders", [order(i) for i in range(400)]), f"{scratch}/in",
                            f"{scratch}/out", f"{scratch}/ckpt").start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Each task writes its orders as one file.
    tasks = Counter(r.task for r in spark.read.parquet(f"{scratch}/out/open/batch_id=0").select(
        F.input_file_name().alias("task")).collect())
    assert tasks.total() == 400 and max(tasks.values()) < 100


class CountingErp:
    """Made-up ERP that accepts every order and notes each call in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, tenant, kind, key, payload=None):
        import uuid
        with open(f"{self.folder}/{key}-{uuid.uuid4()}", "w"):
            return 200, '{"data": [{"number": %d}]}' % (900 + int(key))

    def sends(self):
        return sorted(int(name.split("-")[0]) for name in os.listdir(self.folder))


def order_job(spark, scratch, kind, **extra):
    from vitrine.sources.tables import Tables
    for name in ("sku_barcodes", "erp_styles", "erp_colors", "erp_sizes", "contact_history"):
        table(spark, name, []).write.parquet(f"{scratch}/tables/{name}.parquet")

    def lookups():
        t = Tables(spark, f"{scratch}/tables")
        return dict(lines=t.order_lines, barcodes=t.sku_barcodes, styles=t.erp_styles,
                    colors=t.erp_colors, sizes=t.erp_sizes, contacts=t.contact_history)
    os.makedirs(f"{scratch}/calls", exist_ok=True)
    erp = CountingErp(f"{scratch}/calls")
    return erp, kind(spark, f"{scratch}/in", lookups, f"{scratch}/out", f"{scratch}/ckpt", "1", D("0.01"),
                     transport=erp, partitions=1, **extra)


def lines(spark, scratch, *orders):
    rows = [(o, o, "a", "1234567890123", "k", 1, D("5.00")) for o in orders]
    table(spark, "order_lines", rows).write.mode("append").parquet(f"{scratch}/tables/order_lines.parquet")


def test_cycle_sends_once_after_a_failure_and_a_file_read_again(spark, scratch, monkeypatch):
    import pytest
    from tests.test_order_rules import order
    from vitrine.streaming import orders as streams
    lines(spark, scratch, 1, 2)
    erp, job = order_job(spark, scratch, streams.OrderCycleStream)
    first = table(spark, "store_orders", [order(1), order(2)])
    drop_in(first, f"{scratch}/in", "first")
    with monkeypatch.context() as broken:
        broken.setattr(streams.ops, "release_queue", lambda orders: 1 / 0)
        with pytest.raises(Exception):
            job.start().awaitTermination()                       # fails after the orders were sent
    assert erp.sends() == [1, 2]
    job.start().awaitTermination()
    drop_in(first, f"{scratch}/in", "again")
    job.start().awaitTermination()
    assert erp.sends() == [1, 2]
    got = {r.order_id: (r.synced, r.erp_number) for r in streams.current_orders(spark, f"{scratch}/out").collect()}
    assert got == {1: (True, 901), 2: (True, 902)}


class ForgetfulErp(CountingErp):
    """Made-up ERP that takes every order and lists it, but whose first reply to a send gets lost."""

    def __call__(self, tenant, kind, key, payload=None):
        if kind == "list":
            held = sorted(set(self.sends())) if key == "1" else []
            return 200, '{"data": [%s]}' % ", ".join('{"number": %d, "note": "PED-N%d"}' % (500 + k, k) for k in held)
        reply = super().__call__(tenant, kind, key, payload)
        if int(key) == 1:
            raise TimeoutError("no reply")
        return reply


@pytest.mark.parametrize("kind", ["OrderCycleStream", "DispatchOnceStream"])
def test_lost_replies_are_settled_without_new_files(spark, scratch, kind):
    from tests.test_order_rules import order
    from vitrine.streaming import orders as streams
    lines(spark, scratch, 1, 2)
    erp, job = order_job(spark, scratch, getattr(streams, kind))
    erp = job.transport = ForgetfulErp(erp.folder)
    drop_in(table(spark, "store_orders", [order(1), order(2)]), f"{scratch}/in", "first")
    job.start().awaitTermination()
    assert erp.sends() == [1, 2]
    time.sleep(2)
    job.start().awaitTermination()                               # time alone starts a batch
    assert erp.sends() == [1, 2]
    if kind == "OrderCycleStream":
        got = {r.order_id: (r.synced, r.erp_number) for r in streams.current_orders(spark, f"{scratch}/out").collect()}
        assert got == {1: (True, 501), 2: (True, 902)}
    else:
        last = max(os.listdir(f"{scratch}/out/unsent"), key=lambda n: int(n.split("=")[1]))
        assert spark.read.parquet(f"{scratch}/out/unsent/{last}").count() == 0


def test_an_old_version_after_a_synced_one_sends_nothing(spark, scratch):
    from tests.test_order_rules import order
    from vitrine.streaming import orders as streams
    lines(spark, scratch, 1)
    erp, job = order_job(spark, scratch, streams.OrderCycleStream)
    for name, row in (("synced", order(1, synced=True, erp=77)), ("older", order(1))):
        drop_in(table(spark, "store_orders", [row]), f"{scratch}/in", name)
        job.start().awaitTermination()
    got = streams.current_orders(spark, f"{scratch}/out").first()
    assert erp.sends() == [] and got.synced and got.erp_number == 77
    once = streams.DispatchOnceStream(spark, f"{scratch}/in", job.t, f"{scratch}/once", f"{scratch}/once-ckpt", "1", D("0.01"))
    once.start().awaitTermination()
    assert streams.dispatched_orders(spark, f"{scratch}/once").count() == 0


class Invoicing:
    """Made-up invoicing service that knows the orders in a file."""

    def __init__(self, path):
        self.path = path

    def __call__(self, tenant, kind, key, payload=None):
        if key.removeprefix("I") not in open(self.path).read().split():
            return 404, "{}"
        if kind == "sale":
            return 200, '{"data":[{"numero":"S%s","numeroLoja":"%s"}]}' % (key, key)
        if kind == "invoice":
            return 200, '{"data":[{"id":"I%s","numero":"N%s"}]}' % (key, key)
        return 200, '{"data":{"valorNota":100.1,"valorFrete":9,"itens":[{},{}]}}'


def test_orders_placed_later_get_their_documents(spark, scratch):
    from tests.test_order_rules import order
    from vitrine.streaming.orders import LateDocumentsStream, current_orders
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/known", "w") as known:
        known.write("1")
    job = LateDocumentsStream(spark, None, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt",
                              orders_dir=f"{scratch}/orders", transport=Invoicing(f"{scratch}/known"), partitions=1)
    for name, row in (("a", order(1)), ("b", order(2))):
        drop_in(table(spark, "store_orders", [row]), f"{scratch}/orders", name)
        job.start().awaitTermination()
    found = lambda: {r.order_id: (r.sale_number, r.invoice_id, r.invoice_total) for r in current_orders(spark, f"{scratch}/out").collect()}
    assert found() == {1: ("S1", "I1", D("100.10")), 2: (None, None, None)}
    with open(f"{scratch}/known", "a") as known:
        known.write(" 2")
    time.sleep(2)
    job.start().awaitTermination()
    assert found()[2] == ("S2", "I2", D("100.10"))


def test_order_waits_for_its_lines(spark, scratch):
    from tests.test_order_rules import order
    from vitrine.streaming.orders import DispatchOnceStream, dispatched_orders
    lines(spark, scratch, 1)
    erp, job = order_job(spark, scratch, DispatchOnceStream)
    for name, rows in (("a", [order(1), order(2)]), ("b", [order(3)])):
        drop_in(table(spark, "store_orders", rows), f"{scratch}/in", name)
        job.start().awaitTermination()
        lines(spark, scratch, *((2,) if name == "a" else ()))
    outcomes = {r.order_id: r.outcome for r in dispatched_orders(spark, f"{scratch}/out").collect()}
    assert outcomes == {1: "accepted", 2: "accepted", 3: "no_items"}
    assert erp.sends() == [1, 2]


def test_small_files_share_a_batch_of_stock_news(spark, scratch):
    job = StockStream(spark, f"{scratch}/in/b", f"{scratch}/in/r", f"{scratch}/out", f"{scratch}/ckpt",
                      max_bytes_per_trigger=1_000_000)
    for i in range(4):
        drop_in(table(spark, "stock_balances", [(i, 1, 1, 1, D("5"), M1, i)]), f"{scratch}/in/b", f"b{i}")
        drop_in(table(spark, "stock_reservations", [(i, 1, 1, 1, D("2"))]), f"{scratch}/in/r", f"r{i}")
    job.start().awaitTermination()
    log = spark.read.parquet(job.stock_log)
    assert (log.count(), log.select("batch_id").distinct().count()) == (4, 1)
