"""Stock rules on small hand-built tables with ties, late rows, misses and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from vitrine.operators import inventory as inv
from tests.util import table

J1, F1, M1 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def dims(spark):
    styles = table(spark, "erp_styles", [(1, "10.001", "TOP", 26), (2, "10.002", "SAIA", 7),
                                         (3, "10.003", "CALÇA", None)])
    colors = table(spark, "erp_colors", [(1, 107, "PRETO (TOM (ESCURO)) LISO"), (2, None, " azul "),
                                         (3, 121, None)])
    sizes = table(spark, "erp_sizes", [(1, "P"), (2, "g ")])
    return styles, colors, sizes


def test_latest_balance_ties_late_rows_and_nulls(spark):
    balances = table(spark, "stock_balances", [
        (1, 1, 1, 1, D("3"), F1, 5), (1, 1, 1, 1, D("7"), F1, 2), (1, 1, 1, 1, D("7"), F1, 2),
        (1, 1, 1, 1, D("9"), J1, 99), (1, 1, 1, 1, None, M1, 100),
        (1, 1, 1, 2, None, M1, 1)])
    rows = inv.latest_balance(balances).collect()
    assert len(rows) == 1
    assert (rows[0].qty, rows[0].as_of, rows[0].seq) == (D("7"), F1, 2)


def test_stock_availability_universe_and_rounding(spark):
    styles, colors, sizes = dims(spark)
    balances = table(spark, "stock_balances", [
        (1, 1, 1, 1, D("2.5"), F1, 1),          # barcoded SKU, warehouse 1
        (1, 1, 1, 2, D("50"), F1, 2),           # other warehouse: ignored
        (9, 9, 9, 1, D("4"), F1, 3)])           # SKU without barcode: dropped
    reservations = table(spark, "stock_reservations", [
        (1, 1, 1, 1, D("0.4")), (1, 1, 1, 1, None), (2, 2, 2, 1, D("1")), (2, 2, 2, 1, D("-1"))])
    barcodes = table(spark, "sku_barcodes", [
        (1, 1, 1, "111", 1), (1, 1, 1, "112", 2),   # two barcodes: the last read wins
        (2, 2, 2, "222", 3), (3, 3, 1, "333", 4), (4, 4, 4, "444", 5)])
    prices = table(spark, "barcode_prices", [
        ("112", D("10.95"), 1), ("112", D("20.00"), 2), ("222", D("0"), 3), ("333", None, 4)])
    out = {r.barcode: r for r in inv.stock_availability(
        balances, reservations, styles, colors, sizes, barcodes, prices).collect()}
    assert set(out) == {"112", "222", "333", "444"}
    a = out["112"]
    assert (a.warehouse_id, a.on_hand, a.reserved, a.available) == (1, 3, 0, 2)
    assert (a.price_b2c, a.price_b2b) == (D("40.90"), D("20.90"))
    assert (a.sku_key, a.sku_color_key, a.variation, a.style_code) == (
        "10-001-107-P", "10-001-PRETO)-LISO-P", "PRETO) LISO-P", "10.001")
    b = out["222"]     # reservations net to zero, style of another type, colour without code
    assert (b.warehouse_id, b.on_hand, b.reserved, b.available) == (1, 0, 0, 0)
    assert (b.style_code, b.sku_key, b.sku_color_key, b.price_b2c) == (
        "N/A", "N/A-0-g ", "N/A-azul-g ", D("0.00"))
    c = out["333"]     # no position: one zero row in warehouse 0; colour name NULL is a miss
    assert (c.warehouse_id, c.on_hand, c.variation, c.sku_key) == (0, 0, "N/A-P", "N/A-121-P")
    d = out["444"]     # every lookup misses
    assert (d.sku_key, d.variation) == ("N/A-0-N/A", "N/A-N/A")


def test_stock_on_record_is_balance_driven(spark):
    styles, colors, sizes = dims(spark)
    balances = table(spark, "stock_balances", [(1, 1, 1, 1, D("5"), F1, 1),
                                               (9, 9, 9, 1, D("4"), F1, 2)])
    reservations = table(spark, "stock_reservations", [(1, 1, 1, 1, D("1")),
                                                       (2, 2, 2, 1, D("3"))])
    barcodes = table(spark, "sku_barcodes", [(1, 1, 1, "111", 1), (2, 2, 2, "222", 2)])
    prices = table(spark, "barcode_prices", [("111", D("10.00"), 1)])
    rows = sorted(inv.stock_on_record(balances, reservations, styles, colors, sizes, barcodes,
                                      prices).collect(), key=lambda r: r.barcode)
    assert [(r.barcode, r.on_hand, r.reserved, r.available, r.price_b2b) for r in rows] == [
        ("", 4, 0, 4, D("0.00")), ("111", 5, 1, 4, D("10.90"))]


def test_stock_rejects_first_broken_column(spark):
    df = spark.createDataFrame(
        [("k" * 501, "x", "s", "v", "1234567890123456", 1, 5, 0, 5),
         ("k", "x", "s", "v", "b", 1, None, 0, 5)],
        "sku_key string, sku_color_key string, style_code string, variation string, "
        "barcode string, warehouse_id int, on_hand int, reserved int, available int")
    assert sorted(r.reason for r in inv.stock_rejects(df).collect()) == ["on_hand", "sku_key"]


def test_union_keys_and_warehouses(spark):
    balances = table(spark, "stock_balances", [(1, 1, 1, 3, None, F1, 1), (1, 1, 1, 1, D("1"), F1, 2)])
    reservations = table(spark, "stock_reservations", [(1, 1, 1, 1, D("1")), (1, 1, 1, 2, None)])
    keys = {(r.warehouse_id, r.in_balances, r.in_reservations)
            for r in inv.position_keys(balances, reservations).collect()}
    assert keys == {(1, True, True), (2, False, True), (3, True, False)}
    assert inv.warehouses_per_sku(balances, reservations).first().warehouses == [1, 2, 3]


def test_top_reserved_ranks_ties_by_sku(spark):
    reservations = table(spark, "stock_reservations", [
        (s, 1, 1, 1, D("5")) for s in range(1, 13)] + [(20, 1, 1, 1, D("9"))])
    rows = sorted(inv.top_reserved(reservations, 3).collect(), key=lambda r: r["rank"])
    assert [(r.style_id, r["rank"]) for r in rows] == [(20, 1), (1, 2), (2, 3)]


def test_history_carries_forward(spark):
    balances = table(spark, "stock_balances", [
        (1, 1, 1, 1, D("5"), J1, 1), (1, 1, 1, 1, D("6"), dt.date(2024, 1, 20), 2),
        (2, 1, 1, 1, D("1"), M1, 3)])
    rows = {(r.style_id, r.month): r.qty for r in inv.stock_history_monthly(balances).collect()}
    assert rows == {(1, J1): D("6"), (1, F1): D("6"), (1, M1): D("6"), (2, M1): D("1")}


def test_stock_turnover_carries_stock_through_quiet_months(spark):
    styles, _, _ = dims(spark)
    d = dt.date
    balances = table(spark, "stock_balances", [
        (1, 1, 1, 1, D("10"), d(2024, 1, 10), 1), (1, 1, 1, 1, D("99"), d(2024, 1, 10), 5),
        (1, 1, 1, 1, D("6"), d(2024, 1, 20), 2), (1, 1, 1, 1, None, d(2024, 2, 3), 3),
        (1, 1, 1, 1, D("8"), d(2024, 3, 5), 4), (1, 1, 1, 1, D("3"), d(2024, 3, 25), 6),
        (1, 2, 1, 1, D("4"), d(2024, 2, 15), 7), (1, 2, 1, 1, D("4"), d(2024, 2, 20), 8),
        (1, 2, 1, 1, D("4"), d(2024, 2, 20), 8),
        (2, 1, 1, 2, D("-2"), d(2024, 3, 1), 9), (2, 1, 1, 2, D("-4"), d(2024, 3, 10), 10),
        (9, 1, 1, 1, D("5"), d(2024, 4, 1), 11)])
    out = {(r.style_id, r.warehouse_id, r.month): r
           for r in inv.stock_turnover(balances, styles).collect()}
    assert set(out) == {(1, 1, d(2024, m, 1)) for m in (1, 2, 3, 4)} | {
        (2, 2, d(2024, 3, 1)), (2, 2, d(2024, 4, 1)), (9, 1, d(2024, 4, 1))}
    got = {k: (r.opening, r.closing, r.units_in, r.units_out, r.avg_balance)
           for k, r in out.items()}
    assert got[(1, 1, d(2024, 1, 1))] == (10, 6, 0, 4, 8)
    assert got[(1, 1, d(2024, 2, 1))] == (10, 10, 0, 0, 10)     # one carried, one new position
    assert got[(1, 1, d(2024, 3, 1))] == (10, 7, 2, 5, D("8.5"))
    assert got[(1, 1, d(2024, 4, 1))] == (7, 7, 0, 0, 7)
    assert got[(2, 2, d(2024, 3, 1))] == (-2, -4, 0, 2, -3)
    assert out[(1, 1, d(2024, 1, 1))].turnover == 0.5
    assert abs(out[(1, 1, d(2024, 3, 1))].turnover - 5 / 8.5) < 1e-12
    assert out[(2, 2, d(2024, 3, 1))].turnover is None           # no positive average stock
    assert out[(9, 1, d(2024, 4, 1))].style_code is None
    assert out[(1, 1, d(2024, 1, 1))].style_code == "10.001"
    for r in out.values():
        assert r.closing == r.opening + r.units_in - r.units_out


def test_price_changes_compare_the_two_latest_reads(spark):
    prices = table(spark, "barcode_prices", [
        ("A", D("5.00"), 1), ("A", D("10.95"), 2), ("A", D("10.99"), 3),   # same channel prices
        ("B", D("10.00"), 4), ("B", D("12.00"), 5), ("B", D("12.00"), 5),  # copies of one read
        ("C", None, 6), ("C", D("3.50"), 7),                                # priced at last
        ("D", D("7.00"), 8),                                                # one read only
        ("E", D("4.00"), 9), ("E", D("0"), 10)])                            # price removed
    out = {r.barcode: (r.previous_price, r.latest_price, r.previous_b2c, r.latest_b2c,
                       r.previous_b2b, r.latest_b2b)
           for r in inv.price_changes(prices, D("2.0")).collect()}
    assert out == {
        "B": (D("10.00"), D("12.00"), D("20.90"), D("24.90"), D("10.90"), D("12.90")),
        "C": (None, D("3.50"), D("0.00"), D("7.90"), D("0.00"), D("3.90")),
        "E": (D("4.00"), D("0.00"), D("8.90"), D("0.00"), D("4.90"), D("0.00"))}


def test_dated_balances_are_shuffled_before_they_are_reduced(spark):
    balances = table(spark, "stock_balances", [(1, 1, 1, 1, D("5"), dt.date(2025, 1, 1), 2), (1, 1, 1, 1, D("6"), dt.date(2025, 1, 1), 1)])
    dated = inv.first_read_per_date(balances)
    assert [(r.qty, r.seq) for r in dated.collect()] == [(D("6"), 1)]
    plan = dated._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan and plan.count(" Sort ") == 1
