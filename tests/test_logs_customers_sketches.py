"""The run-log listing and the customer master on hand-built rows, and the approximate stock
statistics against exact answers over the same sample. Names, tax ids and contacts are made
up for the test."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from tests.util import table
from vitrine.operators import customers, inventory as inv, runlog
from vitrine.sources.tables import Tables

T = dt.datetime


def test_run_history_filters_orders_and_limits(spark):
    logs = table(spark, "run_logs", [
        (1, "a", "order_dispatch", "3 pedidos", T(2025, 1, 1, 10)),
        (2, "a", "ORDER_DISPATCH", "1 pedido", T(2025, 1, 2, 10)),
        (3, "a", "contact_completion", "2 pedidos", T(2025, 1, 3, 10)),
        (4, "b", "order_dispatch", "9 pedidos", T(2025, 1, 4, 10)),     # other tenant
        (5, "a", "order_dispatch", "sem hora", None),                    # no time: listed first
        (6, "a", "orderXdispatch", "curinga", T(2025, 1, 1, 9))])        # '_' is a wildcard
    got = [r.log_id for r in runlog.run_history(logs, "a", "Order_Dispatch").collect()]
    assert got == [5, 2, 1, 6]
    assert [r.log_id for r in runlog.run_history(logs, "a", "dispatch", k=2).collect()] == [5, 2]
    with pytest.raises(ValueError):
        runlog.run_history(logs, "a", "")


def test_customer_master_ids_status_and_rejects(spark):
    extract = table(spark, "erp_customers", [
        (2, "12345678901", "LOJA DOIS", "b@x.test", "11", "987654321"),
        (1, "98765432100", "LOJA UM", None, None, None),
        (3, None, "SEM DOCUMENTO", None, None, None),                 # tax id required
        (4, "11122233344", "DDD LONGO", None, "123456", None),        # area code over 5
        (0, "55566677788", "PRIMEIRA", "a@x.test", "21", "33334444")])
    loaded, rejected = customers.customer_master(extract)
    rows = [(r.customer_id, r.customer_code, r.status) for r in loaded.orderBy("customer_id").collect()]
    assert rows == [(1, 0, "ATIVO"), (2, 1, "ATIVO"), (3, 2, "ATIVO")]
    assert {(r.customer_code, r.reason) for r in rejected.collect()} == {
        (3, "tax_id"), (4, "area_code")}


def exact_distinct_skus(root):
    return dict(duckdb.sql(
        f"SELECT warehouse_id, count(DISTINCT (style_id, color_id, size_id)) "
        f"FROM '{root}/stock_balances.parquet' GROUP BY warehouse_id").fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_skus_within_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = exact_distinct_skus(root)
    rows = dict(duckdb.sql(f"SELECT warehouse_id, count(*) FROM '{root}/stock_balances.parquet' "
                           "GROUP BY warehouse_id").fetchall())
    got = inv.approx_skus_per_warehouse(Tables(spark, root).stock_balances, rsd=0.015).collect()
    assert {r.warehouse_id for r in got} == set(exact)
    for r in got:
        assert r.rows == rows[r.warehouse_id]
        # Four standard errors of the sketch.
        assert abs(r.skus - exact[r.warehouse_id]) <= max(2, 4 * 0.015 * exact[r.warehouse_id])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_price_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    prices = sorted(p for (p,) in duckdb.sql(
        f"SELECT p FROM (SELECT arg_max_null(price, seq) AS p FROM '{root}/barcode_prices.parquet' "
        "GROUP BY barcode) WHERE p IS NOT NULL AND p <> 0").fetchall())
    n, accuracy = len(prices), 10_000
    row = inv.approx_price_quantiles(Tables(spark, root).barcode_prices, accuracy).collect()[0]
    assert row.n == n
    slack = math.ceil(n / accuracy) + 1
    for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        rank = math.ceil(q * n) - 1
        window = prices[max(0, rank - slack):min(n, rank + slack + 1)]
        assert min(window) <= got <= max(window), (q, got, window)
