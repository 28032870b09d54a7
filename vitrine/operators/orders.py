"""Order operators: dispatch worklist, line nesting, barcode backfill, payload validation,
key checks, release queue, contact completion and order statistics.

Orders are keyed by (tenant, order_id); every join and aggregation uses that key, so all
tenants run in one plan and never mix.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import settings
from vitrine.functions import text
from vitrine.operators.relational import (apply_patch, duplicate_keys, ordered_positions,
                                         orphans, top_one)
from vitrine.session import saved

ORDER_KEY = ["tenant", "order_id"]
PRICE = T.DecimalType(13, 2)
ITEM = T.StructType([T.StructField("barcode", T.StringType()),
                     T.StructField("quantity", T.IntegerType()),
                     T.StructField("price", PRICE)])


def unsynced(orders: DataFrame) -> DataFrame:
    return orders.where(~F.col("synced"))


def pending_orders(orders: DataFrame) -> DataFrame:
    """Orders not yet synced, numbered by ascending order id within each tenant."""
    base = unsynced(orders).select(*ORDER_KEY, "order_number", "order_type", "created_at")
    out = ordered_positions(base, ["tenant"], [F.col("order_id").asc()])
    return out.select("tenant", "order_id", "order_number", "order_type", "created_at",
                      F.col("position").cast("int").alias("position"))


def empty_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Unsynced orders without any line; they are reported and stay pending."""
    return (unsynced(orders).join(lines.select(*ORDER_KEY), ORDER_KEY, "left_anti")
            .select(*ORDER_KEY, "order_number"))


def nest_order_items(lines: DataFrame) -> DataFrame:
    """Each order's lines as one list of (barcode, quantity, unit_price) in item id
    order; repeated barcodes are kept apart."""
    item = F.struct("item_id", "barcode", "quantity", "unit_price")
    return (lines.groupBy(*ORDER_KEY)
            .agg(F.array_sort(F.collect_list(item)).alias("_items"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("quantity"))
            .select(*ORDER_KEY,
                    F.transform("_items", lambda i: F.struct(
                        i["barcode"].alias("barcode"), i["quantity"].alias("quantity"),
                        i["unit_price"].alias("unit_price"))).alias("items"),
                    "lines", "quantity"))


def missing_barcode(c: Column) -> Column:
    return c.isNull() | (c == "")


def lines_of_unsynced(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.join(unsynced(orders).select(*ORDER_KEY), ORDER_KEY, "left_semi")


def backfill_barcodes(orders: DataFrame, lines: DataFrame,
                      barcode_per_key: DataFrame) -> DataFrame:
    """Lines of unsynced orders that lack a barcode, with the barcode their SKU key text
    gives (NULL when the key is unknown). Lines of synced orders are never touched."""
    todo = lines_of_unsynced(orders, lines).where(missing_barcode(F.col("barcode")))
    found = barcode_per_key.select("sku_key", F.col("barcode").alias("_found"))
    return (todo.join(found, "sku_key", "left")
            .select("item_id", "tenant", "order_id", "sku_key", F.col("_found").alias("barcode")))


def filled_lines(orders: DataFrame, lines: DataFrame, barcode_per_key: DataFrame) -> DataFrame:
    """Lines of unsynced orders with missing barcodes filled where the key is known.

    Only the lines that lack a barcode go through the lookup join on the SKU key; the
    others pass straight on, so the bulk of the lines is not shuffled by SKU key (where a
    best-selling SKU would also be a hot key) before being grouped by order.
    """
    return fill_barcodes(lines_of_unsynced(orders, lines), barcode_per_key)


def fill_barcodes(lines: DataFrame, barcode_per_key: DataFrame) -> DataFrame:
    """``lines`` with a missing barcode replaced by the one its SKU key gives (NULL when
    the key is unknown); only the lines lacking a barcode take part in the lookup join."""
    lacking = missing_barcode(F.col("barcode"))
    found = barcode_per_key.select("sku_key", F.col("barcode").alias("_found"))
    filled = (lines.where(lacking).join(found, "sku_key", "left")
              .withColumn("barcode", F.col("_found")).select(*lines.columns))
    return lines.where(~lacking).unionByName(filled)


def order_note(order_type: Column) -> Column:
    """Note sent with an order: its number and customer; B2B adds the remark."""
    head = F.concat(F.lit("Pedido N°: "), F.col("order_number"),
                    F.lit(" | Cliente: "), F.col("customer_name"))
    return (F.when(order_type == "B2B",
                   F.concat(head, F.lit(" | Obs: "), F.coalesce(F.col("remark"), F.lit("")),
                            F.lit(".")))
            .otherwise(F.concat(head, F.lit("."))))


def dispatch(orders: DataFrame, lines: DataFrame, barcode_per_key: DataFrame,
             store_customer: str, flat_price: Decimal) -> DataFrame:
    """Validate every unsynced order and build its ERP payload, or reject it.

    Outcome, first that applies: 'no_items', 'unsupported_type' (not exactly B2C or B2B),
    'missing_barcode' (a line whose barcode is still missing after the backfill), else
    'accepted'. A rejected order blocks nothing else and stays pending.
    """
    items = (filled_lines(orders, lines, barcode_per_key)
             .groupBy(*ORDER_KEY)
             .agg(F.array_sort(F.collect_list(
                      F.struct("item_id", "barcode", "quantity", "unit_price"))).alias("_lines"),
                  F.max(missing_barcode(F.col("barcode")).cast("int")).alias("_missing")))
    joined = unsynced(orders).join(items, ORDER_KEY, "left")
    ot = F.col("order_type")
    outcome = (F.when(F.col("_lines").isNull(), F.lit("no_items"))
               .when(~ot.isin("B2C", "B2B"), F.lit("unsupported_type"))
               .when(F.col("_missing") == 1, F.lit("missing_barcode"))
               .otherwise(F.lit("accepted")))
    ok = F.col("outcome") == "accepted"
    flat = F.lit(Decimal(flat_price)).cast(PRICE)
    payload_items = F.transform("_lines", lambda i: F.struct(
        i["barcode"].alias("barcode"), i["quantity"].alias("quantity"),
        F.when(ot == "B2C", flat).otherwise(i["unit_price"]).cast(PRICE).alias("price")))
    days = F.when(ot == "B2C", F.array(F.lit(settings.B2C_INSTALLMENT_DAYS))).otherwise(
        F.array().cast("array<int>"))
    return (joined.withColumn("outcome", outcome)
            .select(*ORDER_KEY, "outcome", "order_type",
                    F.when(ok, F.when(ot == "B2C", F.lit(store_customer))
                           .otherwise(F.col("tax_id"))).alias("customer"),
                    F.when(ok, order_note(ot)).alias("note"),
                    F.when(ok, payload_items).cast(T.ArrayType(ITEM)).alias("items"),
                    F.when(ok, days).alias("installment_days")))


def payload_json(dispatched: DataFrame, seller: str) -> DataFrame:
    """The JSON document sent to the ERP for each accepted order. The B2C price travels as
    text and the B2B price as a number, as the ERP expects."""
    ok = dispatched.where(F.col("outcome") == "accepted")
    b2c_items = F.transform("items", lambda i: F.struct(
        i["barcode"].alias("barcode"), i["quantity"].alias("order"),
        i["price"].cast("string").alias("price")))
    b2b_items = F.transform("items", lambda i: F.struct(
        i["barcode"].alias("barcode"), i["quantity"].alias("order"),
        i["price"].alias("price")))
    opts = {"ignoreNullFields": "false"}
    b2c = F.to_json(F.struct(
        F.lit(True).alias("async"), F.lit(settings.B2C_ORDER_TYPE_CODE).alias("type"),
        F.col("customer").alias("customer"), F.lit(seller).alias("seller"),
        F.lit(settings.B2C_BANK).alias("bank"), F.col("note").alias("note"),
        b2c_items.alias("items"),
        F.transform("installment_days", lambda d: F.struct(d.alias("days"))).alias("installments")),
        opts)
    b2b = F.to_json(F.struct(
        F.lit(True).alias("async"), F.lit(settings.B2B_ORDER_TYPE_CODE).alias("type"),
        F.col("customer").alias("customer"), F.lit(seller).alias("seller"),
        F.col("note").alias("note"), b2b_items.alias("items")), opts)
    return ok.select(*ORDER_KEY, F.when(F.col("order_type") == "B2C", b2c).otherwise(b2b)
                     .alias("payload"))


def check_keys(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Key violations: order keys held by several rows, and lines without an order."""
    dup = (duplicate_keys(orders, ORDER_KEY)
           .select(F.lit("duplicate_order").alias("kind"), *ORDER_KEY,
                   F.lit(None).cast("long").alias("item_id"), "n"))
    orphan = (orphans(lines, orders, ORDER_KEY)
              .select(F.lit("orphan_line").alias("kind"), *ORDER_KEY, "item_id",
                      F.lit(1).cast("long").alias("n")))
    return dup.unionByName(orphan)


def waiting_release(orders: DataFrame) -> Column:
    """Released is false (NULL does not count) and an ERP number is present."""
    return (F.col("released") == F.lit(False)) & (F.coalesce(F.col("erp_number"), F.lit(0)) != 0)


def pending_work(orders: DataFrame) -> DataFrame:
    """Per tenant: is any order unsynced, is any waiting for release, and how many."""
    return (orders.groupBy("tenant")
            .agg(F.count_if(~F.col("synced")).alias("unsynced"),
                 F.count_if(waiting_release(orders)).alias("unreleased"))
            .select("tenant", (F.col("unsynced") > 0).alias("any_unsynced"),
                    (F.col("unreleased") > 0).alias("any_unreleased"), "unsynced",
                    "unreleased"))


def picking_outcomes(replies: DataFrame) -> DataFrame:
    """Whether each order's newest picking-list reply is a failure."""
    lists = replies.where(F.col("kind") == "picking").withColumnRenamed("key", "order_id")
    return (lists.groupBy(*ORDER_KEY)
            .agg(F.max_by(F.coalesce(F.col("status"), F.lit(0)), "reply_id").alias("_status"))
            .select(*ORDER_KEY, (F.col("_status") != 200).alias("picking_failed")))


def release_queue(orders: DataFrame, run_date: dt.date | None = None,
                  window_days: int = 5) -> DataFrame:
    """Orders to release, by ascending id within the tenant, with the picking-list window
    around the run date."""
    day = F.lit(run_date) if run_date is not None else F.current_date()
    base = orders.where(waiting_release(orders)).select(*ORDER_KEY, "erp_number")
    return (ordered_positions(base, ["tenant"], [F.col("order_id").asc()])
            .select(*ORDER_KEY, "erp_number", F.col("position").cast("int").alias("position"),
                    F.date_sub(day, window_days).alias("window_from"),
                    F.date_add(day, window_days).alias("window_to")))


def lacks_contact(min_tax_len: int = 11) -> Column:
    """An email or a phone is NULL and the stripped tax id is long enough to look up."""
    return ((F.col("email").isNull() | F.col("phone").isNull())
            & (F.length(text.strip("tax_id")) >= min_tax_len))


def needs_work(orders: DataFrame) -> Column:
    """True while the order cycle can still change an order: it is unsynced, waiting for
    release, or lacks a contact that a contact record could fill. Never NULL."""
    return (F.coalesce(~F.col("synced"), F.lit(False))
            | F.coalesce(waiting_release(orders), F.lit(False))
            | F.coalesce(lacks_contact(), F.lit(False)))


def missing_contact_orders(orders: DataFrame, min_tax_len: int = 11) -> DataFrame:
    """Orders lacking an email or a phone (NULL only) whose stripped tax id is long enough
    to look up."""
    key = text.strip("tax_id")
    return (orders.where(lacks_contact(min_tax_len))
            .select(*ORDER_KEY, key.alias("tax_key"),
                    F.col("email").isNull().alias("email_missing"),
                    F.col("phone").isNull().alias("phone_missing")))


def latest_contact(contacts: DataFrame) -> DataFrame:
    """The newest contact record (greatest id) of each tax id, compared as stored."""
    return top_one(contacts, ["tax_id"], [F.col("contact_id")],
                   ["contact_id", "name", "email", "phone"])


def contact_completion(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """New email and phone of each candidate order, filled from the newest contact of its
    tax id where the order's value is NULL and the contact's is non-empty."""
    cands = orders.where(lacks_contact()).select(*ORDER_KEY, "email", "phone", text.strip("tax_id").alias("tax_key"))
    newest = latest_contact(contacts).select(
        F.col("tax_id").alias("tax_key"), F.col("email").alias("_c_email"),
        F.col("phone").alias("_c_phone"))
    j = cands.join(newest, "tax_key", "left")
    fill_email = F.col("email").isNull() & (F.coalesce(F.col("_c_email"), F.lit("")) != "")
    fill_phone = F.col("phone").isNull() & (F.coalesce(F.col("_c_phone"), F.lit("")) != "")
    return j.select(*ORDER_KEY,
                    F.when(fill_email, F.col("_c_email")).otherwise(F.col("email")).alias("email"),
                    F.when(fill_phone, F.col("_c_phone")).otherwise(F.col("phone")).alias("phone"),
                    (fill_email.cast("int") + fill_phone.cast("int")).alias("filled"))


def customer_orders(orders: DataFrame) -> DataFrame:
    """Order count, synced count, goods value and first and last order per tax id."""
    return (orders.withColumn("tax_key", text.strip("tax_id"))
            .groupBy("tenant", "tax_key")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("synced")).alias("synced_orders"),
                 F.sum("goods_total").cast("decimal(19,2)").alias("goods_total"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def processing_state() -> Column:
    """The first unfinished step of an order."""
    return (F.when(~F.col("synced"), F.lit("unsynced"))
            .when(F.coalesce(F.col("erp_number"), F.lit(0)) == 0, F.lit("no_number"))
            .when(~F.coalesce(F.col("released"), F.lit(False)), F.lit("to_release"))
            .when(F.col("sale_number").isNull(), F.lit("no_sale"))
            .when(F.col("invoice_number").isNull(), F.lit("no_invoice"))
            .otherwise(F.lit("done")))


def order_backlog(orders: DataFrame) -> DataFrame:
    """Orders per tenant and processing state, with the oldest creation time."""
    return (orders.withColumn("state", processing_state()).groupBy("tenant", "state")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("oldest")))


def erp_number(body: Column) -> Column:
    """The ERP order number of a send reply: ``data[0].number`` as an integer, NULL when
    absent or not a number."""
    return F.try_variant_get(F.try_parse_json(body), "$.data[0].number", "long")


def acknowledgements(send_replies: DataFrame) -> DataFrame:
    """Orders the ERP accepted (HTTP 200), with their ERP number when the reply has one.
    An accepted reply without a readable number still marks the order synced."""
    ok = send_replies.where(F.col("status") == 200)
    return ok.select("tenant", F.col("key").cast("long").alias("order_id"),
                     erp_number(F.col("body")).alias("erp_number")).withColumn(
        "outcome", F.when(F.col("erp_number").isNull(), F.lit("synced_without_number"))
        .otherwise(F.lit("synced")))


def failed_sends(send_replies: DataFrame) -> DataFrame:
    return send_replies.where(F.coalesce(F.col("status"), F.lit(0)) != 200).select(
        "tenant", F.col("key").cast("long").alias("order_id"))


def reconcile_by_note(failed: DataFrame, orders: DataFrame, erp_pages: DataFrame,
                      marker: str = "PED-") -> DataFrame:
    """For each order whose send failed, the first ERP order (page, then position in the
    page) whose note holds the marker followed by the store order number as a whole token
    (spaces around the number ignored), and its ERP number. Written as an equi-join on the
    extracted tokens, never as a substring join, so 'PED-12' does not match 'PED-123'."""
    entries = erp_pages.select(
        "tenant", F.col("key").cast("long").alias("page"),
        F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>"))
        .alias("pos", "_e"))
    notes = entries.select(
        "tenant", "page", "pos",
        F.try_variant_get("_e", "$.number", "long").alias("erp_number"),
        F.try_variant_get("_e", "$.note", "string").alias("note"))
    pattern = marker.replace("-", r"\-") + r"(?U)\s*([^\s|,;]+?)[.,;:]*(?=\s|$|[|,;])"
    tokens = notes.select("tenant", "page", "pos", "erp_number",
                          F.explode(F.regexp_extract_all("note", F.lit(pattern), 1)).alias("order_number"))
    wanted = failed.join(orders.select(*ORDER_KEY, text.strip("order_number").alias("order_number")),
                         ORDER_KEY)
    matched = wanted.join(tokens, ["tenant", "order_number"])
    return top_one(matched, ORDER_KEY, [-F.col("page"), -F.col("pos")], ["erp_number"])


def acknowledgement_patch(orders: DataFrame, acks: DataFrame) -> DataFrame:
    """New values of acknowledged orders: synced, the received status and their ERP number. Orders
    synced already get none: their status may have moved on since."""
    return (acks.select(*ORDER_KEY, "erp_number").join(unsynced(orders).select(*ORDER_KEY), ORDER_KEY, "left_semi")
            .groupBy(*ORDER_KEY).agg(F.max("erp_number").alias("erp_number"))
            .withColumn("synced", F.lit(True))
            .withColumn("status", F.lit(settings.RECEIVED_STATUS)))


def apply_acknowledgements(orders: DataFrame, acks: DataFrame) -> DataFrame:
    """All orders, the acknowledged ones with their new values (see ``acknowledgement_patch``)."""
    return apply_patch(orders, acknowledgement_patch(orders, acks), ORDER_KEY, ["synced", "status", "erp_number"])


def demand_over_stock(orders: DataFrame, lines: DataFrame, barcode_per_key: DataFrame,
                      available: DataFrame) -> DataFrame:
    """Barcodes that unsynced orders ask for in larger quantity than the stock has.

    Orders already sent to the ERP are reservations there and so already lower the
    available stock; unsynced orders are the demand the stock does not yet reflect. Their
    lines (barcodes filled as for dispatch; lines still without one are left out) are summed
    per barcode over all tenants and compared with ``available`` (barcode, available; a
    barcode missing there has none). Returns the number of orders, the demand, the available
    units and the shortfall, the demand beyond the positive part of the stock.
    """
    demand = (filled_lines(orders, lines, barcode_per_key)
              .where(F.col("barcode").isNotNull())
              .groupBy("barcode")
              .agg(F.count_distinct("tenant", "order_id").alias("orders"),
                   F.sum("quantity").cast("long").alias("demand")))
    have = F.coalesce(F.col("available"), F.lit(0).cast("long"))
    return (demand.join(available.select("barcode", "available"), "barcode", "left")
            .select("barcode", "orders", "demand", have.alias("available"))
            .withColumn("shortfall", F.col("demand") - F.greatest(F.col("available"), F.lit(0)))
            .where(F.col("shortfall") > 0))


def b2b_price_mismatches(orders: DataFrame, lines: DataFrame, barcode_per_key: DataFrame,
                         priced: DataFrame) -> DataFrame:
    """Lines of unsynced B2B orders (barcodes filled as for dispatch) whose unit price is
    not the barcode's current wholesale price; lines whose barcode has no price count too."""
    b2b = unsynced(orders).where(F.col("order_type") == "B2B").select(*ORDER_KEY)
    filled = filled_lines(orders, lines, barcode_per_key).join(b2b, ORDER_KEY, "left_semi")
    j = filled.where(F.col("barcode").isNotNull()).join(
        priced.select("barcode", "price_b2b"), "barcode", "left")
    return (j.where(F.col("price_b2b").isNull() | (F.col("unit_price") != F.col("price_b2b")))
            .select("tenant", "order_id", "item_id", "barcode", "unit_price", "price_b2b"))


def style_sales_monthly(orders: DataFrame, lines: DataFrame, barcode_per_key: DataFrame,
                        barcode_styles: DataFrame) -> DataFrame:
    """Units and value sold per tenant, order month and style: the demand side to set
    against the stock movement of the same styles.

    Every order line counts, synced or not, once its order exists. An order's month is
    that of its order date, or of the day it was placed (UTC) while it has none; an order
    key repeated in the orders table takes the earliest such day, and an order with no day
    at all falls in a NULL month. Missing barcodes are filled from the SKU key as for dispatch; a line whose
    barcode stays unknown or maps to no SKU is kept under a NULL style, so the totals are
    whole. ``barcode_styles`` holds one style per barcode (barcode, style_id, style_code).

    Lines are first summed per order and barcode next to the order join, so the join on
    barcodes and the final grouping see one row per order and barcode, not per line; the
    distinct-order count aggregates per (group, order) before the groups meet, so a
    best-selling style is not gathered row by row in one task.
    """
    dated = (orders.groupBy(*ORDER_KEY)
             .agg(F.trunc(F.min(F.coalesce(F.col("order_date"), F.to_date("created_at"))),
                          "month").cast("date").alias("month")))
    per_order = (fill_barcodes(lines.join(dated, ORDER_KEY), barcode_per_key)
                 .groupBy("tenant", "month", "order_id", "barcode")
                 .agg(F.sum("quantity").cast("long").alias("_units"),
                      F.sum(F.col("quantity") * F.col("unit_price")).alias("_value")))
    styled = per_order.join(barcode_styles.select("barcode", "style_id", "style_code"),
                            "barcode", "left")
    return (styled.groupBy("tenant", "month", "style_id", "style_code")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("_units").cast("long").alias("units"),
                 F.sum("_value").cast("decimal(38,2)").alias("value")))


def erp_order_list(replies: DataFrame) -> DataFrame:
    """The orders in the ERP's paged list: tenant, number, note, page and place on the page.

    Of a page's fetches, the newest that succeeded with a JSON body counts. An order listed
    again, on this page or a later one, keeps its first place.
    """
    pages = (replies.where((F.col("kind") == "list") & (F.col("status") == 200)
                           & F.try_parse_json("body").isNotNull())
             .groupBy("tenant", F.col("key").alias("page"))
             .agg(F.max_by("body", "reply_id").alias("body")))
    return listed_orders(pages)


def listed_orders(pages: DataFrame) -> DataFrame:
    """The orders on the given pages (tenant, page, body), each once, at its first place."""
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    rows = pages.select("tenant", "page", F.posexplode(data).alias("_at", "_o")).select(
        "tenant", F.try_variant_get("_o", "$.number", "long").alias("number"),
        F.try_variant_get("_o", "$.note", "string").alias("note"), "page",
        (F.col("_at") + 1).alias("place"))
    first = F.min_by(F.struct("note", "page", "place"), F.struct("page", "place")).alias("_f")
    return (rows.where(F.col("number").isNotNull()).groupBy("tenant", "number").agg(first)
            .select("tenant", "number", "_f.note", "_f.page", "_f.place"))


def unfetched_pages(replies: DataFrame) -> DataFrame:
    """(tenant, page) of list pages that no fetch has brought yet."""
    good = (F.col("status") == 200) & F.try_parse_json("body").isNotNull()
    return (replies.where(F.col("kind") == "list").groupBy("tenant", F.col("key").alias("page"))
            .agg(F.max(F.coalesce(good, F.lit(False))).alias("_ok")).where(~F.col("_ok")).drop("_ok"))


def marked_orders(orders: DataFrame, listed: DataFrame, marker: str = "PED-") -> DataFrame:
    """Which listed ERP orders carry which store order's marker: tenant, order_id, number, page, place.

    A note carries an order's marker if it holds ``marker`` and the order number exactly as stored,
    with no letter or digit right after it. Order numbers may hold spaces and punctuation, so they
    can't be cut out of a note by a pattern. Instead, the text after each marker is cut to every
    length that order numbers have, and these beginnings are joined with the order numbers. The
    lengths are few whatever the number of orders.
    """
    numbers = orders.select(*ORDER_KEY, "order_number").distinct()
    lengths = sorted(r[0] for r in orders.select(F.length("order_number")).where(
        F.col("order_number").isNotNull()).distinct().collect())
    # A note is split at the markers and joined again from each on, as a number may hold one itself.
    parts = F.split("note", F.lit(marker.replace("-", r"\-")), -1)
    after = F.transform(F.sequence(F.lit(2), F.size(parts)),
                        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), marker))
    texts = listed.where(F.contains("note", F.lit(marker))).select("tenant", "number", "page", "place",
                                                                    F.explode(after).alias("_text"))
    cut = F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("_length")
    begins = (texts.select("*", cut)
              .where((F.length("_text") >= F.col("_length"))
                     & ~F.substring("_text", F.col("_length") + 1, F.lit(1)).rlike(r"[\p{L}\p{Nd}]"))
              .select("tenant", "number", "page", "place",
                      F.substring("_text", F.lit(1), F.col("_length")).alias("order_number")))
    return (begins.join(numbers, ["tenant", "order_number"])
            .select(*ORDER_KEY, "number", "page", "place").distinct())


def erp_order_audit(orders: DataFrame, listed: DataFrame) -> DataFrame:
    """Differences between the store's orders and the ERP's list, one row per finding.

    'not_in_erp': the order has an ERP number that the list lacks. 'not_in_store': an ERP number that
    no store order has. 'held_twice': ``n`` ERP orders carry the order's marker.
    """
    none = F.lit(None).cast("long")
    stored = orders.where(F.coalesce("erp_number", F.lit(0)) != 0).select(*ORDER_KEY, "erp_number").distinct()
    erp = listed.select("tenant", F.col("number").alias("erp_number"))
    lost = stored.join(erp, ["tenant", "erp_number"], "left_anti").select(
        "tenant", F.lit("not_in_erp").alias("issue"), "order_id", "erp_number", F.lit(1).cast("long").alias("n"))
    foreign = erp.join(orders.select("tenant", "erp_number"), ["tenant", "erp_number"], "left_anti").select(
        "tenant", F.lit("not_in_store").alias("issue"), none.alias("order_id"), "erp_number",
        F.lit(1).cast("long").alias("n"))
    twice = (marked_orders(orders, listed).groupBy(*ORDER_KEY).agg(F.count_distinct("number").alias("n"))
             .where("n > 1").select("tenant", F.lit("held_twice").alias("issue"), "order_id",
                                    none.alias("erp_number"), "n"))
    return lost.unionByName(foreign).unionByName(twice)


def send_history(sends: DataFrame) -> DataFrame:
    """Per order that was ever sent: how often, whether the ERP accepted it, and the number in its
    newest accepting reply that has one. ``sends`` holds one row per send (tenant, key, reply_id,
    status, body); a send without a known outcome has no status."""
    accepted = F.coalesce(F.col("status") == 200, F.lit(False))
    number = F.when(accepted, erp_number(F.col("body")))
    return (sends.groupBy("tenant", F.col("key").cast("long").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("sends"), F.max(accepted).alias("_accepted"),
                 F.max_by(number, F.when(number.isNotNull(), F.col("reply_id"))).alias("_number")))


def dispatch_recovery(orders: DataFrame, dispatched: DataFrame, sends: DataFrame,
                      listed: DataFrame) -> DataFrame:
    """What to do with each unsynced order, so that none reaches the ERP twice: tenant, order_id,
    action, erp_number and sends (how often it was sent before).

    Action, first that applies: 'acknowledged' (the ERP accepted an earlier send), 'recovered' (an
    earlier send seemed to fail, yet an order in the ERP's list carries this one's marker, outer
    spaces of the order number included or not), 'reject'
    (``dispatched`` has no payload for it), 'resend', else 'send'. ``erp_number`` is that of the first
    two, and of several listed orders that of the first.
    """
    # Both are needed more than once; saved, they keep the dispatch out of the tasks that join them.
    outcomes = saved(dispatched.select(*ORDER_KEY, (F.col("outcome") == "accepted").alias("_valid")).distinct())
    sent = saved(send_history(sends.join(outcomes.select("tenant", F.col("order_id").alias("key")),
                                         ["tenant", "key"], "left_semi")))
    unsure = unsynced(orders).join(sent.where(~F.col("_accepted")), ORDER_KEY, "left_semi")
    named = unsure.unionByName(unsure.withColumn("order_number", text.strip("order_number")))
    found = (marked_orders(named, listed).groupBy(*ORDER_KEY)
             .agg(F.min_by("number", F.struct("page", "place")).alias("_found")))
    action = (F.when(F.col("_accepted"), "acknowledged").when(F.col("_found").isNotNull(), "recovered")
              .when(~F.col("_valid"), "reject").when(F.col("sends").isNotNull(), "resend").otherwise("send"))
    return (outcomes.join(sent, ORDER_KEY, "left").join(found, ORDER_KEY, "left")
            .select(*ORDER_KEY, action.alias("action"),
                    F.when(F.col("_accepted"), F.col("_number")).otherwise(F.col("_found")).alias("erp_number"),
                    F.coalesce("sends", F.lit(0)).cast("long").alias("sends")))


#: Most styles of one order that meet in one task, on average.
BASKET_PART = 200


def bought_together(lines: DataFrame, barcode_per_key: DataFrame, barcode_styles: DataFrame,
                    part: int = BASKET_PART) -> DataFrame:
    """Pairs of styles that orders hold together: style_a < style_b, orders with both and with each,
    and lift, the pair's count against what it would be if styles were bought independently.

    A style counts once an order, whatever its lines and quantities; lines without a known style
    are ignored. An order's styles are dealt into parts of about ``part``, and each two parts meet
    on their own, so one order with thousands of styles is spread over many tasks.
    """
    held = (fill_barcodes(lines, barcode_per_key)
            .join(barcode_styles.where(F.col("style_id").isNotNull()).select("barcode", "style_id"), "barcode")
            .select(*ORDER_KEY, "style_id").distinct())
    held = saved(held)
    per_style = held.groupBy("style_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.select(*ORDER_KEY).distinct().count()
    sizes = held.groupBy(*ORDER_KEY).agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("_parts"))
    dealt = held.join(sizes, ORDER_KEY).withColumn("_own", F.pmod(F.xxhash64("style_id"), F.col("_parts")).cast("int"))
    left = dealt.select(*ORDER_KEY, F.col("style_id").alias("_a"), F.col("_own").alias("_i"),
                        F.explode(F.sequence("_own", F.col("_parts") - 1)).alias("_j"))
    right = dealt.select(*ORDER_KEY, F.col("style_id").alias("_b"), F.col("_own").alias("_j"),
                         F.explode(F.sequence(F.lit(0), F.col("_own"))).alias("_i"))
    pairs = (left.join(right, [*ORDER_KEY, "_i", "_j"])
             .where((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b")))
             .groupBy(F.least("_a", "_b").alias("style_a"), F.greatest("_a", "_b").alias("style_b"))
             .agg(F.count(F.lit(1)).alias("orders")))
    for side in ("a", "b"):
        pairs = pairs.join(per_style.select(F.col("style_id").alias(f"style_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"style_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("style_a", "style_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
