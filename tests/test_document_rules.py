"""Invoicing-service replies: parsing, outcomes and patches. Reply bodies are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from vitrine.operators import documents as docs
from tests.test_order_rules import order
from tests.util import table

REPLY = "tenant string, kind string, key string, status int, body string, error string"


def replies(spark, rows):
    return spark.createDataFrame(rows, REPLY)


def test_sale_outcomes(spark):
    orders = table(spark, "store_orders", [order(i) for i in (7, 8, 9, 10, 11, 12)])
    rep = replies(spark, [
        ("a", "sale", "7", 200, '{"data":[{"numero":"S7","numeroLoja":" 007 ","data":"2025-02-03",'
                                '"totalProdutos":12.5,"total":15}]}', None),
        ("a", "sale", "8", 200, '{"data":[{"numero":"S8","numeroLoja":"9"}]}', None),
        ("a", "sale", "9", 200, '{"data":[{"numero":"S9","numeroLoja":"abc"}]}', None),
        ("a", "sale", "10", 200, '{"data":[{"numero":"S10","numeroLoja":"10","totalProdutos":null}]}', None),
        ("a", "sale", "11", None, None, "timeout"),
        ("a", "sale", "12", 200, '{"data":[{"numero":"S12","numeroLoja":"12"}]}', None)])
    got = {r.order_id: r for r in docs.sale_patch(orders, rep).collect()}
    assert {k: v.sale_outcome for k, v in got.items()} == {
        7: "match", 8: "mismatch", 9: "invalid", 10: "invalid", 11: "not_found", 12: "match"}
    assert (got[7].sale_number, got[7].goods_total, got[7].order_date) == (
        "S7", D("12.50"), dt.date(2025, 2, 3))
    assert got[12].goods_total == D("0.00")          # an absent amount counts as 0
    freight = {r.order_id: r.freight for r in docs.freight_residual(orders, rep).collect()}
    assert freight == {7: D("2.50"), 12: D("0.00")}


def test_invoice_skipped_after_bad_sale_and_details(spark):
    orders = table(spark, "store_orders", [order(1), order(2), order(3)])
    rep = replies(spark, [
        ("a", "sale", "1", 200, '{"data":[{"numero":"S1","numeroLoja":"1"}]}', None),
        ("a", "sale", "2", 200, '{"data":[{"numero":"S2","numeroLoja":"5"}]}', None),
        ("a", "invoice", "1", 200, '{"data":[{"id":"I1","numero":"N1","contato":{"endereco":{"uf":"SP"}}}]}', None),
        ("a", "invoice", "2", 200, '{"data":[{"id":"I2","numero":"N2"}]}', None),
        ("a", "invoice", "3", 200, '{"data":[{"id":"I3","numero":"N3"}]}', None),
        ("a", "detail", "I1", 200, '{"data":{"valorNota":100.1,"valorFrete":9,"itens":[{},{},{}]}}', None),
        ("a", "detail", "I3", 200, '{"data":{}}', None)])
    enriched, outcomes = docs.enrich(orders, rep, rep, rep)
    got = {r.order_id: r for r in enriched.collect()}
    assert (got[1].sale_number, got[1].invoice_number, got[1].state, got[1].invoice_id) == (
        "S1", "N1", "SP", "I1")
    assert (got[1].invoice_total, got[1].freight, got[1].line_count) == (D("100.10"), D("9.00"), 3)
    assert got[2].sale_number is None and got[2].invoice_number is None   # mismatch skips invoice
    assert got[3].invoice_number == "N3" and got[3].state is None
    assert got[3].invoice_total is None                                  # empty data: no change
    steps = {(r.order_id, r.step): r.outcome for r in outcomes.collect()}
    assert steps[(2, "sale")] == "mismatch" and (2, "invoice") not in steps
    assert steps[(3, "detail")] == "empty" and steps[(1, "detail")] == "match"


def test_detail_nulls_and_non_list_items(spark):
    orders = table(spark, "store_orders", [order(1), order(2)])
    orders = orders.withColumn("invoice_id", orders.order_id.cast("string"))
    rep = replies(spark, [
        ("a", "detail", "1", 200, '{"data":{"valorNota":5,"valorFrete":1,"itens":"x"}}', None),
        ("a", "detail", "2", 200, '{"data":null}', None)])
    got = {r.order_id: r for r in docs.detail_patch(orders, rep).collect()}
    assert got[1].detail_outcome == "match" and got[1].line_count is None
    assert got[2].detail_outcome == "invalid"


def test_worklists(spark):
    o = order(1)
    base = table(spark, "store_orders", [o, order(2), order(3)])
    from pyspark.sql import functions as F
    df = (base.withColumn("sale_number", F.when(F.col("order_id") == 1, F.lit("S")))
          .withColumn("invoice_id", F.when(F.col("order_id") == 2, F.lit("I"))))
    got = {(r.order_id, r.list, r.position) for r in docs.document_worklists(df).collect()}
    assert got == {(3, "sale", 1), (2, "sale", 2), (3, "invoice", 1), (2, "invoice", 2),
                   (1, "invoice", 3), (2, "detail", 1)}


def test_orders_without_an_invoice_do_not_meet_in_one_task(spark):
    from pyspark.sql import functions as F
    orders = table(spark, "store_orders", [order(i) for i in range(400)])
    rep = replies(spark, [("a", "detail", "I1", 200, '{"data":{"valorNota":5,"valorFrete":1}}', None)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        enriched, _ = docs.enrich(orders, rep, rep, rep)
        tasks = Counter(r.task for r in enriched.withColumn("task", F.spark_partition_id()).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks.total() == 400 and max(tasks.values()) < 100
