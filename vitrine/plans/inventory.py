"""Stock queries over the ERP stock extracts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import inventory as inv
from vitrine.sources.tables import Tables


def _stock_inputs(t: Tables) -> dict:
    return dict(balances=t.stock_balances, reservations=t.stock_reservations,
                styles=t.erp_styles, colors=t.erp_colors, sizes=t.erp_sizes,
                barcodes=t.sku_barcodes, prices=t.barcode_prices)


def stock_availability(spark: SparkSession, root: str, multiplier: Decimal = Decimal("2.0"),
                       warehouses: tuple[int, ...] = (1,), style_type: int = 26) -> DataFrame:
    """Current stock per barcoded SKU and warehouse with channel prices."""
    return inv.stock_availability(**_stock_inputs(Tables(spark, root)), multiplier=multiplier,
                                  warehouses=warehouses, style_type=style_type)


def stock_on_record(spark: SparkSession, root: str, multiplier: Decimal = Decimal("2.0"),
                    warehouses: tuple[int, ...] = (1,), style_type: int = 26) -> DataFrame:
    """Legacy stock table, driven by the positions that have a balance."""
    return inv.stock_on_record(**_stock_inputs(Tables(spark, root)), multiplier=multiplier,
                               warehouses=warehouses, style_type=style_type)


def stock_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows that break the store table's limits."""
    return inv.stock_rejects(stock_availability(spark, root))


def stock_by_style(spark: SparkSession, root: str) -> DataFrame:
    """Stock totals per style code and warehouse."""
    return inv.stock_by_style(stock_availability(spark, root))


def latest_balance(spark: SparkSession, root: str) -> DataFrame:
    """Newest balance of every position in every warehouse."""
    return inv.latest_balance(Tables(spark, root).stock_balances)


def position_balance_reserved(spark: SparkSession, root: str, warehouse: int = 1) -> DataFrame:
    """Latest balance, reservation total and availability per position of one warehouse."""
    t = Tables(spark, root)
    return inv.balance_and_reserved(t.stock_balances, t.stock_reservations, (warehouse,))


def union_position_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every position in the balances or the reservations."""
    t = Tables(spark, root)
    return inv.position_keys(t.stock_balances, t.stock_reservations)


def warehouses_per_sku(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses in which each SKU has a balance or a reservation."""
    t = Tables(spark, root)
    return inv.warehouses_per_sku(t.stock_balances, t.stock_reservations)


def distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    """Every barcoded SKU and its number of barcodes."""
    return inv.distinct_skus(Tables(spark, root).sku_barcodes)


def duplicate_barcode_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs with several barcodes and barcodes of several SKUs."""
    return inv.duplicate_barcodes(Tables(spark, root).sku_barcodes)


def sku_keys(spark: SparkSession, root: str, style_type: int = 26) -> DataFrame:
    """The three text keys of every barcoded SKU."""
    t = Tables(spark, root)
    return inv.sku_keys(t.sku_barcodes, t.erp_styles, t.erp_colors, t.erp_sizes, style_type)


def channel_prices(spark: SparkSession, root: str,
                   multiplier: Decimal = Decimal("2.0")) -> DataFrame:
    """Retail and wholesale price of every priced barcode."""
    return inv.priced_barcodes(Tables(spark, root).barcode_prices, multiplier)


def barcode_per_sku(spark: SparkSession, root: str) -> DataFrame:
    """One barcode per SKU key text."""
    t = Tables(spark, root)
    return inv.barcode_per_sku_key(t.sku_barcodes, t.erp_styles, t.erp_colors, t.erp_sizes)


def negative_availability(spark: SparkSession, root: str) -> DataFrame:
    """Oversold positions in every warehouse."""
    t = Tables(spark, root)
    return inv.negative_availability(t.stock_balances, t.stock_reservations)


def unpriced_skus(spark: SparkSession, root: str) -> DataFrame:
    """Barcoded SKUs whose chosen barcode has no usable price."""
    t = Tables(spark, root)
    return inv.unpriced_skus(t.sku_barcodes, t.barcode_prices)


def orphan_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stock positions of SKUs that have no barcode."""
    t = Tables(spark, root)
    return inv.orphan_positions(t.stock_balances, t.stock_reservations, t.sku_barcodes)


def top_reserved_skus(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most reserved SKUs of each warehouse."""
    return inv.top_reserved(Tables(spark, root).stock_reservations, k)


def reservation_deltas_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Net reserved quantity and number of changes per position."""
    return inv.reservation_totals(Tables(spark, root).stock_reservations)


def balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change between consecutive dated balances of each position."""
    return inv.balance_changes(Tables(spark, root).stock_balances)


def stock_history_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month-end stock of every position, carried forward."""
    return inv.stock_history_monthly(Tables(spark, root).stock_balances)


def price_changes(spark: SparkSession, root: str,
                  multiplier: Decimal = Decimal("2.0")) -> DataFrame:
    """Barcodes whose channel prices changed between their two latest price reads."""
    return inv.price_changes(Tables(spark, root).barcode_prices, multiplier)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Monthly opening and closing stock, units in and out and turnover per style and
    warehouse."""
    t = Tables(spark, root)
    return inv.stock_turnover(t.stock_balances, t.erp_styles)


def approx_skus_per_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct SKUs with a balance per warehouse."""
    return inv.approx_skus_per_warehouse(Tables(spark, root).stock_balances)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quartiles and median of priced barcodes."""
    return inv.approx_price_quantiles(Tables(spark, root).barcode_prices)


def style_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Sellable units and stock value per style code and warehouse."""
    return inv.style_stock_value(stock_availability(spark, root))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each stock position was sold out."""
    return inv.stockout_periods(Tables(spark, root).stock_balances)
