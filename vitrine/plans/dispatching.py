"""One round of order dispatch: settle earlier sends, then send what the ERP doesn't hold yet.

The load job and the order streams share this round. An order whose earlier send has no known or
no good outcome is looked up in the ERP's order list first, fetched in that same round, so neither
a lost reply nor a job that stopped halfway leads to a second order at the ERP.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import orders as ops
from vitrine.session import saved, shared_folder
from vitrine.sources.ledger import SendLedger
from vitrine.sources.paging import PagedList
from vitrine.sources.rest import Transport

ORDER_KEY = ops.ORDER_KEY
LISTED = "tenant string, number long, note string, page long, place int"


def dispatch_round(orders: DataFrame, lines: DataFrame, barcode_per_key: DataFrame, ledger: SendLedger,
                   transport: Transport, store_customer: str, flat_price: Decimal, seller: str = "",
                   partitions: int = 8, erp_pages: DataFrame | None = None,
                   dispatched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Returns (dispatched, acknowledged): payload or reject of every unsynced order, and the orders
    that the ERP holds now, by an earlier send or this one, with their ERP number.

    ``erp_pages`` are the pages of the ERP's order list (tenant, key, status, body). Without them the
    list is fetched with the transport, as kind 'list', when an earlier send needs it. If some of its
    pages can't be had, the orders in doubt wait for the next round; new orders are sent all the same.
    """
    spark = orders.sparkSession
    if dispatched is None:
        dispatched = saved(ops.dispatch(orders, lines, barcode_per_key, store_customer, flat_price))
    oldest = ops.unsynced(orders).agg(F.date_sub(F.to_date(F.min("created_at")), 1)).first()[0]
    sends = ledger.history(oldest)
    if sends is None:
        sends = spark.createDataFrame([], "tenant string, key string, reply_id long, status int, body string")
    sends = saved(sends.join(dispatched.select("tenant", F.col("order_id").cast("string").alias("key")),
                             ["tenant", "key"], "left_semi"))
    in_doubt = ops.send_history(sends).where(~F.col("_accepted"))
    listed, complete = spark.createDataFrame([], LISTED), True
    if erp_pages is not None:
        good = F.col("status") == 200
        listed = ops.listed_orders(erp_pages.where(good).select("tenant", F.col("key").cast("long").alias("page"), "body"))
    elif not in_doubt.isEmpty():
        tenants = [r.tenant for r in in_doubt.select("tenant").distinct().collect()]
        pages = PagedList(spark, f"{shared_folder(spark)}/erp-orders-{uuid.uuid4()}", "list", tenants)
        complete = pages.fetch(transport, partitions=partitions).isEmpty() and pages.ended()
        listed = ops.listed_orders(pages.pages())
    plan = saved(ops.dispatch_recovery(orders, dispatched, sends, listed))
    due = plan.where(F.col("action").isin("send", *(["resend"] if complete else [])))
    outbox = ops.payload_json(dispatched.join(due, ORDER_KEY, "left_semi"), seller).select(
        "tenant", F.lit("order").alias("kind"), F.col("order_id").alias("key"), "payload").dropDuplicates(["tenant", "key"])
    replies = ledger.send(outbox, transport, partitions, order=[F.col("tenant"), F.col("key").cast("long")])
    known = plan.where(F.col("action").isin("acknowledged", "recovered")).select(*ORDER_KEY, "erp_number")
    return dispatched, known.unionByName(ops.acknowledgements(replies).select(*ORDER_KEY, "erp_number"))
