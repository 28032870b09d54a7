"""Load jobs: the queries with their sinks.

Store tables live under ``store_root/<table>`` as versioned snapshots (see
``vitrine.sources.sinks``): a refresh writes the next complete version, a keyed update writes
only the changed values, and readers always see the newest version with its changes. Rows
that break a store table's limits go to ``store_root/quarantine/<table>`` instead, and each
job appends one line per tenant to ``store_root/run_logs``. Row counts for the log are
observed while the data is written, so nothing is computed twice.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine import settings
from vitrine.operators import catalog as cat
from vitrine.operators import customers as cust
from vitrine.operators import documents as docs
from vitrine.operators import inventory as inv
from vitrine.operators import orders as ops
from vitrine.operators.relational import assign_row_ids, split_valid
from vitrine.plans.dispatching import dispatch_round
from vitrine.session import saved
from vitrine.sources import rest, sinks
from vitrine.sources.ledger import SendLedger
from vitrine.sources.tables import Tables

ORDER_KEY = ops.ORDER_KEY


def _table(store_root: str, name: str, tenant: str | None = None) -> str:
    base = f"{store_root.rstrip('/')}/{name}"
    return f"{base}/tenant={tenant}" if tenant else base


def _log(spark: SparkSession, store_root: str, tenant: str, job: str, text: str) -> None:
    row = spark.createDataFrame([(tenant, job, text)], "tenant string, job string, output string")
    _append_log(row, store_root)


def _append_log(rows: DataFrame, store_root: str) -> None:
    """Append run-log rows (tenant, job, output) with their time and an id. Ids are counted on from the
    greatest one in the log, so none repeats and the newest entry has the greatest."""
    path = _table(store_root, "run_logs")
    last = rows.sparkSession.read.parquet(path).agg(F.max("log_id")).first()[0] if sinks.exists(
        rows.sparkSession, path) else 0
    numbered = assign_row_ids(rows.select("tenant", "job", "output"), ["tenant", "job", "output"], "log_id",
                              start=(last or 0) + 1)
    sinks.append_rows(numbered.select("log_id", "tenant", "job", "output",
                                      F.current_timestamp().alias("created_at")), path)


def _replace(df: DataFrame, store_root: str, name: str, tenant: str,
             rules=None) -> tuple[int, int]:
    """Write the valid rows as the next version of a tenant's table and quarantine the
    rest; returns (loaded, rejected) counts observed during the writes. With rules, the rows
    are computed once and saved for both writes."""
    df = saved(df) if rules else df
    loaded_obs, rejected_obs = Observation(f"{name}_loaded"), Observation(f"{name}_rejected")
    valid, rejected = (split_valid(df, rules) if rules else (df, None))
    sinks.write_version(valid.observe(loaded_obs, F.count(F.lit(1)).alias("n")),
                        _table(store_root, name, tenant))
    n_rejected = 0
    if rejected is not None:
        sinks.append_rows(rejected.observe(rejected_obs, F.count(F.lit(1)).alias("n"))
                          .withColumn("rejected_at", F.current_timestamp()),
                          _table(store_root, f"quarantine/{name}", tenant))
        n_rejected = int(rejected_obs.get["n"])
    return int(loaded_obs.get["n"]), n_rejected


def run_stock_refresh(spark: SparkSession, root: str, store_root: str, tenant: str) -> tuple[int, int]:
    """Replace a tenant's stock table with current availability, quarantining rows over
    the table's limits, and log the row count."""
    s = settings.tenant_settings(tenant)
    t = Tables(spark, root)
    stock = inv.stock_availability(t.stock_balances, t.stock_reservations, t.erp_styles,
                                   t.erp_colors, t.erp_sizes, t.sku_barcodes, t.barcode_prices,
                                   s.retail_multiplier, s.stock_warehouses, s.stocked_style_type)
    loaded, rejected = _replace(stock, store_root, "stock", tenant, inv.stock_unrounded_rules())
    _log(spark, store_root, tenant, "stock_refresh", f"{loaded} linhas, {rejected} rejeitadas")
    return loaded, rejected


def run_legacy_stock_refresh(spark: SparkSession, root: str, store_root: str, tenant: str) -> int:
    """Replace a tenant's legacy stock table whole."""
    s = settings.tenant_settings(tenant)
    t = Tables(spark, root)
    stock = inv.stock_on_record(t.stock_balances, t.stock_reservations, t.erp_styles,
                                t.erp_colors, t.erp_sizes, t.sku_barcodes, t.barcode_prices,
                                s.retail_multiplier, s.stock_warehouses, s.stocked_style_type)
    loaded, _ = _replace(stock, store_root, "stock_legacy", tenant)
    _log(spark, store_root, tenant, "legacy_stock_refresh", f"{loaded} linhas")
    return loaded


def run_catalog_refresh(spark: SparkSession, root: str, store_root: str, tenant: str) -> tuple[int, int]:
    """Replace a tenant's catalogue whole, quarantining rows over the length limits."""
    s = settings.tenant_settings(tenant)
    t = Tables(spark, root)
    catalog = cat.product_catalog(t.product_variants, t.product_notes, s.catalog_scope,
                                  s.title_suffix, s.care_text_1, s.care_text_2)
    loaded, rejected = _replace(catalog, store_root, "catalog", tenant, cat.catalog_rules())
    _log(spark, store_root, tenant, "catalog_refresh", f"{loaded} produtos, {rejected} rejeitados")
    return loaded, rejected


def run_customer_refresh(spark: SparkSession, extract: DataFrame, store_root: str,
                         tenant: str) -> tuple[int, int]:
    """Replace a tenant's customer table with the ERP extract, with new row ids."""
    loaded_df, rejected_df = cust.customer_master(extract)
    obs = Observation("customers")
    sinks.write_version(loaded_df.observe(obs, F.count(F.lit(1)).alias("n")),
                        _table(store_root, "customers", tenant))
    rej = Observation("customers_rejected")
    sinks.append_rows(rejected_df.observe(rej, F.count(F.lit(1)).alias("n")),
                      _table(store_root, "quarantine/customers", tenant))
    loaded, rejected = int(obs.get["n"]), int(rej.get["n"])
    _log(spark, store_root, tenant, "customer_refresh", f"{loaded} clientes, {rejected} rejeitados")
    return loaded, rejected


def current_orders(spark: SparkSession, store_root: str) -> DataFrame:
    return sinks.read_latest(spark, _table(store_root, "orders"))


def _change_orders(patch: DataFrame, store_root: str) -> None:
    sinks.write_changes(patch, _table(store_root, "orders"), ORDER_KEY)


def run_order_dispatch(spark: SparkSession, root: str, store_root: str, transport,
                       store_customer: str, flat_price: Decimal, seller: str = "",
                       partitions: int = 8, erp_pages: DataFrame | None = None) -> DataFrame:
    """Dispatch every unsynced order once.

    Stores backfilled barcodes on the lines, settles earlier sends, sends the orders the ERP doesn't
    hold yet (see ``vitrine.plans.dispatching``), marks those it holds synced, and returns the
    dispatch table; rejected orders stay pending. Only changed values of lines and orders are written.
    Orders that are synced already keep their status and number, whatever was once replied.

    ``erp_pages`` are landed pages of the ERP's order list; without them the list is fetched when an
    earlier send has no good outcome.
    """
    t = Tables(spark, root)
    orders = current_orders(spark, store_root)
    lines = sinks.read_latest(spark, _table(store_root, "order_lines"))
    per_key = inv.barcode_per_sku_key(t.sku_barcodes, t.erp_styles, t.erp_colors, t.erp_sizes)
    filled = ops.backfill_barcodes(orders, lines, per_key).where(F.col("barcode").isNotNull())
    sinks.write_changes(filled.select("item_id", "barcode"), _table(store_root, "order_lines"), ["item_id"])
    lines = sinks.read_latest(spark, _table(store_root, "order_lines"))
    ledger = SendLedger(spark, _table(store_root, "order"))
    dispatched, acks = dispatch_round(orders, lines, per_key, ledger, transport, store_customer,
                                      flat_price, seller, partitions, erp_pages)
    _change_orders(ops.acknowledgement_patch(orders, acks), store_root)
    counts = dispatched.groupBy("tenant").pivot("outcome", ["accepted", "no_items",
                                                            "unsupported_type",
                                                            "missing_barcode"]).count()
    for r in counts.collect():
        _log(spark, store_root, r.tenant, "order_dispatch",
             f"aceitos {r.accepted or 0}, sem itens {r.no_items or 0}, tipo {r.unsupported_type or 0}, "
             f"sem barcode {r.missing_barcode or 0}")
    return dispatched


def run_order_release(spark: SparkSession, store_root: str, run_date: dt.date,
                      step_outcomes: DataFrame | None = None) -> DataFrame:
    """Queue the releasable orders, mark them released and return the queue with
    ``picking_failed`` set from the picking-list step outcomes, if given.
    The flag is set first, as the store does, so a failed picking list is reported rather
    than retried."""
    orders = current_orders(spark, store_root)
    queue = ops.release_queue(orders, run_date).checkpoint(eager=True)
    released = queue.select(*ORDER_KEY).withColumn("released", F.lit(True))
    _change_orders(released, store_root)
    if step_outcomes is not None:
        failed = step_outcomes.where(~F.col("picking_ok")).select(*ORDER_KEY).withColumn(
            "picking_failed", F.lit(True))
        queue = queue.join(failed, ORDER_KEY, "left").withColumn(
            "picking_failed", F.coalesce("picking_failed", F.lit(False)))
    return queue


def run_contact_completion(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Fill missing order emails and phones and log, per tenant,
    the candidates, the orders updated and the fields filled."""
    t = Tables(spark, root)
    orders = current_orders(spark, store_root)
    result = ops.contact_completion(orders, t.contact_history).checkpoint(eager=True)
    patch = result.where(F.col("filled") > 0).drop("filled")
    _change_orders(patch, store_root)
    summary = result.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("filled") > 0).alias("updated"),
        F.sum("filled").alias("fields"))
    for r in summary.collect():
        _log(spark, store_root, r.tenant, "contact_completion",
             f"{r.candidates} candidatos, {r.updated} atualizados, {r.fields} campos")
    return result


def run_document_enrichment(spark: SparkSession, store_root: str, transport,
                            partitions: int = 8) -> DataFrame:
    """Look up sales and invoices of the orders lacking them, then the details of the
    invoices known after that, and write what the matching replies bring once. Failed calls
    become log lines; their orders stay on the worklists for the next run. The cost follows the
    orders that lack a document, not the whole table."""
    orders = saved(current_orders(spark, store_root).where(docs.lacks_documents()))
    first = rest.fetch_replies(docs.lookup_requests(orders), transport, partitions)
    first = first.checkpoint(eager=True)
    after, _ = docs.enrich(orders, first, first)
    after = after.checkpoint(eager=True)
    second = rest.fetch_replies(docs.detail_requests(after), transport, partitions)
    second = second.checkpoint(eager=True)
    enriched, outcomes = docs.enrich(orders, first, first, second)
    matched = outcomes.where("outcome = 'match'").select(*ORDER_KEY).distinct()
    _change_orders(enriched.join(matched, ORDER_KEY, "left_semi").select(*ORDER_KEY, *docs.DOCUMENT_COLUMNS), store_root)
    _append_log(rest.failure_log(first.unionByName(second), "document_enrichment"), store_root)
    return outcomes
