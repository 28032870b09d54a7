"""Order queries over the store's order, order-line and contact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import settings
from vitrine.operators import customers as cust
from vitrine.operators import inventory as inv
from vitrine.operators import orders as ops
from vitrine.sources.tables import Tables


def _barcode_per_key(t: Tables) -> DataFrame:
    return inv.barcode_per_sku_key(t.sku_barcodes, t.erp_styles, t.erp_colors, t.erp_sizes)


def pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Unsynced orders, oldest id first, as the dispatch worklist."""
    return ops.pending_orders(Tables(spark, root).store_orders)


def empty_orders(spark: SparkSession, root: str) -> DataFrame:
    """Unsynced orders that have no lines."""
    t = Tables(spark, root)
    return ops.empty_orders(t.store_orders, t.order_lines)


def nest_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Each order's lines as one list."""
    return ops.nest_order_items(Tables(spark, root).order_lines)


def backfill_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes found for the unsynced orders' lines that lack one."""
    t = Tables(spark, root)
    return ops.backfill_barcodes(t.store_orders, t.order_lines, _barcode_per_key(t))


def order_dispatch(spark: SparkSession, root: str,
                   store_customer: str = settings.TENANTS["a"].store_customer_code,
                   flat_price=settings.TENANTS["a"].flat_b2c_price) -> DataFrame:
    """Payload or reject of every unsynced order."""
    t = Tables(spark, root)
    return ops.dispatch(t.store_orders, t.order_lines, _barcode_per_key(t), store_customer,
                        flat_price)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated order keys and lines without an order."""
    t = Tables(spark, root)
    return ops.check_keys(t.store_orders, t.order_lines)


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: any unsynced order, any order waiting for release."""
    return ops.pending_work(Tables(spark, root).store_orders)


def order_release(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """The release queue with its picking-list date window, and whether each order's newest
    picking list failed (NULL where none was tried)."""
    t = Tables(spark, root)
    return ops.release_queue(t.store_orders, run_date).join(
        ops.picking_outcomes(t.erp_replies), ops.ORDER_KEY, "left")


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """The ERP's customer extract as the store's customer table, with new row ids."""
    return cust.customer_master(Tables(spark, root).erp_customers)[0]


def erp_order_list(spark: SparkSession, root: str) -> DataFrame:
    """Every order in the ERP's paged order list, once, at its first place."""
    return ops.erp_order_list(Tables(spark, root).erp_replies)


def erp_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders missing in the store or in the ERP, and orders the ERP holds twice."""
    t = Tables(spark, root)
    return ops.erp_order_audit(t.store_orders, ops.erp_order_list(t.erp_replies))


def dispatch_recovery(spark: SparkSession, root: str) -> DataFrame:
    """What to do with each unsynced order, given its earlier sends and the ERP's order list."""
    t = Tables(spark, root)
    sends = t.erp_replies.where("kind = 'send'")
    return ops.dispatch_recovery(t.store_orders, order_dispatch(spark, root), sends,
                                 ops.erp_order_list(t.erp_replies))


def missing_contact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders lacking an email or phone whose tax id can be looked up."""
    return ops.missing_contact_orders(Tables(spark, root).store_orders)


def latest_contact(spark: SparkSession, root: str) -> DataFrame:
    """Newest contact record per tax id."""
    return ops.latest_contact(Tables(spark, root).contact_history).select(
        "tax_id", "contact_id", "name", "email", "phone")


def contact_completion(spark: SparkSession, root: str) -> DataFrame:
    """Missing emails and phones filled from the newest contact record."""
    t = Tables(spark, root)
    return ops.contact_completion(t.store_orders, t.contact_history)


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order count and value per customer tax id and tenant."""
    return ops.customer_orders(Tables(spark, root).store_orders)


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders per tenant and processing state."""
    return ops.order_backlog(Tables(spark, root).store_orders)


def demand_over_stock(spark: SparkSession, root: str, warehouse: int = 1) -> DataFrame:
    """Barcodes whose quantity in unsynced orders exceeds the available stock of the store's
    warehouse, so they would be oversold once those orders reach the ERP."""
    t = Tables(spark, root)
    available = inv.barcode_availability(t.stock_balances, t.stock_reservations,
                                         t.sku_barcodes, warehouse)
    return ops.demand_over_stock(t.store_orders, t.order_lines, _barcode_per_key(t), available)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Styles that customers order together, for the storefront's related products."""
    t = Tables(spark, root)
    return ops.bought_together(t.order_lines, _barcode_per_key(t), inv.barcode_styles(t.sku_barcodes, t.erp_styles))


def style_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Units, value and orders per tenant, order month and style."""
    t = Tables(spark, root)
    return ops.style_sales_monthly(t.store_orders, t.order_lines, _barcode_per_key(t),
                                   inv.barcode_styles(t.sku_barcodes, t.erp_styles))


def b2b_price_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Unsynced B2B order lines priced differently from the barcode's wholesale price."""
    t = Tables(spark, root)
    priced = inv.priced_barcodes(t.barcode_prices, settings.TENANTS["a"].retail_multiplier)
    return ops.b2b_price_mismatches(t.store_orders, t.order_lines, _barcode_per_key(t), priced)
