"""Invoicing documents: the enrichment worklists, the parsing of the invoicing service's
replies, and the sale, invoice and invoice-detail patches applied to the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.relational import ordered_positions

ORDER_KEY = ["tenant", "order_id"]


def worklist_conditions() -> list[tuple[str, Column]]:
    """The three worklists: no sale; no invoice; invoiced (has an invoice id) but an
    amount missing."""
    return [
        ("sale", F.col("sale_number").isNull()),
        ("invoice", F.col("invoice_number").isNull()),
        ("detail", F.col("invoice_id").isNotNull()
         & (F.col("invoice_total").isNull() | F.col("freight").isNull())),
    ]


def lacks_documents() -> Column:
    """True while an order is on any of the three worklists, so that enrichment can still
    change it. Never NULL."""
    cond = F.lit(False)
    for _, on_list in worklist_conditions():
        cond = cond | F.coalesce(on_list, F.lit(False))
    return cond


def document_worklists(orders: DataFrame) -> DataFrame:
    """One row per order and worklist it is on, numbered by descending order id within
    (tenant, list), the order in which enrichment calls the service."""
    lists = F.array(*[F.when(cond, F.lit(name)) for name, cond in worklist_conditions()])
    tagged = (orders.select(*ORDER_KEY, F.explode(lists).alias("list"))
              .where(F.col("list").isNotNull()))
    return ordered_positions(tagged, ["tenant", "list"], [F.col("order_id").desc()]).select(
        *ORDER_KEY, "list", F.col("position").cast("int").alias("position"))


def sales_by_state_month(orders: DataFrame) -> DataFrame:
    """Invoiced orders, goods, invoice and freight totals per tenant, state and month."""
    return (orders.where(F.col("invoice_number").isNotNull())
            .withColumn("month", F.trunc("order_date", "month").cast("date"))
            .groupBy("tenant", "state", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 *[F.sum(c).cast("decimal(19,2)").alias(c)
                   for c in ("goods_total", "invoice_total", "freight")]))


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _is_json_null(v: Column, path: str) -> Column:
    return F.is_variant_null(F.try_variant_get(v, path, "variant"))


def _present(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull()


def _amount(v: Column, path: str) -> Column:
    """An amount that defaults to 0 when absent (a JSON null stays NULL)."""
    return F.when(_present(v, path), _get(v, path, "decimal(19,2)")).otherwise(
        F.lit(0).cast("decimal(19,2)"))


def _sale(v: Column) -> Column:
    """Outcome and values of a sale reply to the order in ``order_id``.

    Outcomes: 'match'; 'mismatch' (another store number; an absent one counts as 0);
    'invalid' (unparsable store number, or a JSON-null goods total); 'not_found' (no
    sale, or the call failed)."""
    first = "$.data[0]"
    store_no = F.trim(F.coalesce(_get(v, f"{first}.numeroLoja", "string"), F.lit("0"))).try_cast("long")
    outcome = (F.when(~F.coalesce(_present(v, first), F.lit(False)), F.lit("not_found"))
               .when(store_no.isNull(), F.lit("invalid"))
               .when(store_no != F.col("order_id"), F.lit("mismatch"))
               .when(_is_json_null(v, f"{first}.totalProdutos"), F.lit("invalid"))
               .otherwise(F.lit("match")))
    return F.struct(outcome.alias("sale_outcome"), _get(v, f"{first}.numero", "string").alias("sale_number"),
                    _amount(v, f"{first}.totalProdutos").alias("goods_total"),
                    _get(v, f"{first}.data", "string").try_cast("date").alias("order_date"),
                    _amount(v, f"{first}.total").alias("_sale_total"))


def _invoice(v: Column) -> Column:
    """Outcome and values of an invoice reply: 'match' when the first invoice has a number."""
    first = "$.data[0]"
    number = F.nullif(F.trim(_get(v, f"{first}.numero", "string")), F.lit(""))
    outcome = F.when(number.isNotNull(), F.lit("match")).otherwise(F.lit("not_found"))
    return F.struct(outcome.alias("invoice_outcome"), number.alias("invoice_number"),
                    _get(v, f"{first}.contato.endereco.uf", "string").alias("state"),
                    _get(v, f"{first}.id", "string").alias("invoice_id"))


def _detail(v: Column) -> Column:
    """Outcome and values of an invoice detail reply. An empty ``data`` object changes nothing
    ('empty'); a JSON-null ``data`` or amount leaves the order untouched ('invalid'); the line
    count is the number of invoice lines, NULL when not a list."""
    data = "$.data"
    keys_count = F.size(F.try_variant_get(v, data, "map<string,string>"))
    outcome = (F.when(~F.coalesce(_present(v, data), F.lit(False)), F.lit("not_found"))
               .when(_is_json_null(v, data), F.lit("invalid"))
               .when(F.coalesce(keys_count, F.lit(-1)) == 0, F.lit("empty"))
               .when(_is_json_null(v, f"{data}.valorNota") | _is_json_null(v, f"{data}.valorFrete"),
                     F.lit("invalid"))
               .otherwise(F.lit("match")))
    items = F.try_variant_get(v, f"{data}.itens", "array<variant>")
    return F.struct(outcome.alias("detail_outcome"), _amount(v, f"{data}.valorNota").alias("invoice_total"),
                    _amount(v, f"{data}.valorFrete").alias("freight"),
                    F.when(items.isNotNull(), F.size(items)).cast("int").alias("line_count"))


def _bodies(replies: DataFrame, *kinds: str) -> DataFrame:
    """One row per request key with the reply body of each kind, NULL where there is none."""
    return (replies.where(F.col("kind").isin(*kinds)).groupBy(F.col("tenant").alias("_t"), F.col("key").alias("_k"))
            .agg(*[F.max(F.when(F.col("kind") == k, F.col("body"))).alias(f"_{k}") for k in kinds]))


def _with_bodies(orders: DataFrame, replies: DataFrame, key: Column, *kinds: str) -> DataFrame:
    """The orders with the reply bodies to ``key``. Orders without a key have no reply; they are spread
    by their id, or all of a tenant's would meet in one task."""
    spread = F.when(key.isNull(), F.xxhash64("order_id")).otherwise(F.xxhash64(key))
    return orders.withColumn("_spread", spread).join(
        _bodies(replies, *kinds), (F.col("tenant") == F.col("_t")) & (key == F.col("_k"))
        & (F.col("_spread") == F.xxhash64("_k")), "left").drop("_t", "_k", "_spread")


def _order_text() -> Column:
    return F.col("order_id").cast("string")


def sale_patch(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcome of the sale lookup of every order without a sale, and the new sale number,
    goods total and order date where the first sale's store number equals the order id."""
    todo = orders.where(F.col("sale_number").isNull()).select(*ORDER_KEY)
    found = _with_bodies(todo, replies, _order_text(), "sale")
    return found.select(*ORDER_KEY, _sale(F.try_parse_json("_sale")).alias("_s")).select(*ORDER_KEY, "_s.*")


def invoice_patch(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcome of the invoice lookup of every order without an invoice, and the invoice
    number, state and invoice id when the first invoice has a number."""
    todo = orders.where(F.col("invoice_number").isNull()).select(*ORDER_KEY)
    found = _with_bodies(todo, replies, _order_text(), "invoice")
    return found.select(*ORDER_KEY, _invoice(F.try_parse_json("_invoice")).alias("_i")).select(*ORDER_KEY, "_i.*")


def _lacks_amount() -> Column:
    return F.col("invoice_id").isNotNull() & (F.col("invoice_total").isNull() | F.col("freight").isNull())


def detail_patch(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Invoice total, freight and line count of every order with an invoice id and a
    missing amount, from the invoice detail reply."""
    found = _with_bodies(orders.where(_lacks_amount()).select(*ORDER_KEY, "invoice_id"), replies,
                         F.col("invoice_id"), "detail")
    return found.select(*ORDER_KEY, _detail(F.try_parse_json("_detail")).alias("_d")).select(*ORDER_KEY, "_d.*")


#: The order columns that documents fill.
DOCUMENT_COLUMNS = ["sale_number", "goods_total", "order_date", "invoice_number", "state", "invoice_id",
                    "invoice_total", "freight", "line_count"]


def lacks_documents() -> Column:
    """Orders that ``enrich`` may still change."""
    return F.col("sale_number").isNull() | F.col("invoice_number").isNull() | _lacks_amount()


def _taken(parsed: str, outcome: str, *columns: str) -> dict[str, Column]:
    """The parsed columns where the outcome is 'match', else those that the order has."""
    return {c: F.when(F.col(f"{parsed}.{outcome}") == "match", F.col(f"{parsed}.{c}")).otherwise(F.col(c)) for c in columns}


def enrich(orders: DataFrame, sale_replies: DataFrame, invoice_replies: DataFrame,
           detail_replies: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Attach sales, then invoices, then invoice amounts. Returns the new orders and one
    outcome row per order and step looked up.

    Sale and invoice replies answer to the same key, so they reach the orders in one join, and a second
    one brings the details. An order whose sale lookup gives 'mismatch' or 'invalid' skips its
    invoice lookup this run.
    """
    both = sale_replies.where(F.col("kind") == "sale").unionByName(invoice_replies.where(F.col("kind") == "invoice"))
    out = _with_bodies(orders, both, _order_text(), "sale", "invoice")
    out = out.withColumn("_s", F.when(F.col("sale_number").isNull(), _sale(F.try_parse_json("_sale"))))
    skipped = F.coalesce(F.col("_s.sale_outcome").isin("mismatch", "invalid"), F.lit(False))
    out = out.withColumn("_i", F.when(F.col("invoice_number").isNull() & ~skipped, _invoice(F.try_parse_json("_invoice"))))
    out = out.withColumns(_taken("_s", "sale_outcome", "sale_number", "goods_total", "order_date")
                          | _taken("_i", "invoice_outcome", "invoice_number", "state", "invoice_id"))
    steps = [("sale", "_s.sale_outcome"), ("invoice", "_i.invoice_outcome")]
    if detail_replies is not None:
        out = _with_bodies(out, detail_replies, F.col("invoice_id"), "detail")
        out = out.withColumn("_d", F.when(_lacks_amount(), _detail(F.try_parse_json("_detail"))))
        out = out.withColumns(_taken("_d", "detail_outcome", "invoice_total", "freight", "line_count"))
        steps.append(("detail", "_d.detail_outcome"))
    outcomes = F.array(*[F.struct(F.lit(step).alias("step"), F.col(c).alias("outcome")) for step, c in steps])
    return out.select(*orders.columns), out.select(*ORDER_KEY, F.explode(outcomes).alias("_o")).select(
        *ORDER_KEY, "_o.*").where(F.col("outcome").isNotNull())


def freight_residual(orders: DataFrame, sale_replies: DataFrame) -> DataFrame:
    """Older freight rule: the first sale's total minus its goods total, each 0 when
    absent, for every order whose sale lookup matched."""
    sales = sale_patch(orders, sale_replies).where(F.col("sale_outcome") == "match")
    return sales.select(*ORDER_KEY, (F.col("_sale_total") - F.col("goods_total"))
                        .cast("decimal(19,2)").alias("freight"))


def lookup_requests(orders: DataFrame) -> DataFrame:
    """The sale and invoice lookups the worklists need, as (tenant, kind, key)."""
    sale = orders.where(F.col("sale_number").isNull()).select(
        "tenant", F.lit("sale").alias("kind"), F.col("order_id").cast("string").alias("key"))
    inv = orders.where(F.col("invoice_number").isNull()).select(
        "tenant", F.lit("invoice").alias("kind"), F.col("order_id").cast("string").alias("key"))
    return sale.unionByName(inv)


def detail_requests(orders: DataFrame) -> DataFrame:
    """Invoice detail lookups for invoiced orders that lack an amount."""
    return (orders.where(F.col("invoice_id").isNotNull()
                         & (F.col("invoice_total").isNull() | F.col("freight").isNull()))
            .select("tenant", F.lit("detail").alias("kind"), F.col("invoice_id").alias("key")))
