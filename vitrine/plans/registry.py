"""Named queries of the library, for the command line and the tests."""

from __future__ import annotations

from vitrine.plans import documents, inventory, orders

QUERIES = {
    name: getattr(inventory, name)
    for name in [
        "stock_availability", "stock_on_record", "stock_rejects", "stock_by_style",
        "latest_balance", "position_balance_reserved", "union_position_keys",
        "warehouses_per_sku", "distinct_skus", "duplicate_barcode_skus", "sku_keys",
        "channel_prices", "barcode_per_sku", "negative_availability", "unpriced_skus",
        "orphan_positions", "top_reserved_skus", "reservation_deltas_by_position",
        "balance_changes", "stock_history_monthly", "approx_skus_per_warehouse",
        "approx_price_quantiles", "style_stock_value", "stock_turnover", "price_changes", "stockout_periods",
    ]
}

QUERIES.update({
    name: getattr(orders, name)
    for name in [
        "pending_orders", "empty_orders", "nest_order_items", "backfill_barcodes",
        "order_dispatch", "check_keys", "pending_work", "order_release",
        "missing_contact_orders", "latest_contact", "contact_completion", "customer_orders",
        "order_backlog", "b2b_price_mismatches", "demand_over_stock",
        "style_sales_monthly", "customer_master", "erp_order_list",
        "erp_order_audit", "dispatch_recovery", "bought_together",
    ]
})
QUERIES.update({
    name: getattr(documents, name) for name in ["document_worklists", "sales_by_state_month"]
})
