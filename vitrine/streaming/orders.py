"""Order streams: dispatch each arriving order once, the five-minute order cycle, and
invoicing documents that arrive late.

State that must survive restarts lives in three places: Spark's checkpoint (which input files were
read, and what was seen of each order), tables written per batch under ``batch_id=<id>``, and the
send ledger. A retried batch rewrites its own folder with the same content, and sends are settled
before any is repeated (see ``vitrine.plans.dispatching``). A clock runs beside the input files, so
each trigger starts a batch and open work is tried again although nothing new has arrived.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import documents as docs
from vitrine.operators import inventory as inv
from vitrine.operators import orders as ops
from vitrine.operators.relational import apply_patch, top_one
from vitrine.plans.dispatching import dispatch_round
from vitrine.session import saved
from vitrine.sources import rest
from vitrine.sources.ledger import SendLedger
from vitrine.sources.sinks import filesystem
from vitrine.sources.tables import SCHEMAS

ORDER_KEY = ops.ORDER_KEY


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = filesystem(spark, path)
    return fs.exists(p)


def _complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders under ``root`` that were written completely, ascending."""
    fs, p, jvm = filesystem(spark, root)
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _latest_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest complete batch folder before ``batch_id``, found by listing folders."""
    done = [n for n in _complete_batches(spark, root) if n < batch_id]
    if not done:
        return None
    return spark.read.parquet(f"{root}/batch_id={max(done)}")


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool,
           processing_time: str, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def _current(tables) -> dict:
    """The lookup tables of a batch. A function is called anew for each batch, so that rows
    added since the stream started are seen; a static frame never shows new files."""
    return tables() if callable(tables) else tables


def _with_clock(rows: DataFrame) -> DataFrame:
    """``rows`` and one row of nulls for each second, which makes every trigger run a batch."""
    ticks = rows.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return rows.unionByName(ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]))


def best_versions(versions: DataFrame) -> DataFrame:
    """What is known of each order from all versions that have arrived: a synced version never gives
    way to an unsynced one, else the one that came last counts. Kept as streaming state, so a
    batch gives the orders it has news of. ``first`` tells whether the order's first unsynced
    version came with this batch."""
    others = [c for c in versions.columns if c not in (*ORDER_KEY, "synced")]
    return versions.withColumn("_seen", F.current_timestamp()).groupBy(*ORDER_KEY).agg(
        F.max(F.struct("synced", "_seen", *others)).alias("_best"),
        F.min(F.when(~F.col("synced"), F.col("_seen"))).alias("_first")).select(
        *[c if c in ORDER_KEY else F.col(f"_best.{c}").alias(c) for c in versions.columns],
        F.coalesce(F.col("_first") == F.current_timestamp(), F.lit(False)).alias("first"))


class DispatchOnceStream:
    """Dispatch every newly arriving unsynced order exactly once.

    Orders arrive as versions, and Spark's state keeps what is known of each. An order is taken up
    by its first unsynced version; one that was seen synced before is not, as the ERP holds it.
    It is validated and its payload built as in the batch dispatch. An order whose lines have not
    arrived waits under ``waiting/batch_id=<id>`` and is tried again in every batch, unless a
    synced version comes first. ``tables`` may be a function that gives the lookup tables as they
    are now. With a transport, accepted payloads are sent, and orders whose send failed stay
    under ``unsent/batch_id=<id>`` until the ERP holds them. Each batch costs work in proportion to
    its own and the open orders, not to the history.
    """

    def __init__(self, spark: SparkSession, orders_dir: str, tables: dict, out_root: str,
                 checkpoint: str, store_customer: str, flat_price: Decimal,
                 transport=None, seller: str = "", partitions: int | None = None):
        self.spark, self.orders_dir, self.t = spark, orders_dir, tables
        self.out, self.checkpoint = out_root.rstrip("/"), checkpoint
        self.store_customer, self.flat_price = store_customer, flat_price
        self.transport, self.seller, self.partitions = transport, seller, partitions
        self.ledger = SendLedger(spark, f"{self.out}/sends/order")

    def _carried(self, name: str, news: DataFrame, batch_id: int) -> DataFrame:
        """Open orders of the batch before, less those that have been seen synced since."""
        before = _latest_before(self.spark, f"{self.out}/{name}", batch_id)
        if before is None:
            return news.limit(0)
        return before.join(news.where("synced").select(*ORDER_KEY), ORDER_KEY, "left_anti")

    def _apply(self, news: DataFrame, batch_id: int) -> None:
        t = _current(self.t)
        news = saved(news.where(F.col("order_id").isNotNull()))
        fresh, news = news.where("first and not synced").drop("first"), news.drop("first")
        todo = saved(fresh.unionByName(self._carried("waiting", news, batch_id)))
        per_key = inv.barcode_per_sku_key(t["barcodes"], t["styles"], t["colors"], t["sizes"])
        result = saved(ops.dispatch(todo, t["lines"], per_key, self.store_customer, self.flat_price))
        no_lines = F.col("outcome") == "no_items"
        result.where(no_lines).write.mode("overwrite").parquet(f"{self.out}/unfilled/batch_id={batch_id}")
        todo.join(result.where(no_lines).select(*ORDER_KEY), ORDER_KEY, "left_semi").write.mode(
            "overwrite").parquet(f"{self.out}/waiting/batch_id={batch_id}")
        ready = result.where(~no_lines)
        ready.write.mode("overwrite").parquet(f"{self.out}/dispatched/batch_id={batch_id}")
        if self.transport is None:
            return
        accepted = ready.where(F.col("outcome") == "accepted").select(*ORDER_KEY)
        unsent = saved(todo.join(accepted, ORDER_KEY, "left_semi").unionByName(
            self._carried("unsent", news, batch_id)))
        held = None
        if not unsent.isEmpty():
            _, held = dispatch_round(unsent, t["lines"], per_key, self.ledger, self.transport, self.store_customer,
                                     self.flat_price, self.seller, self.partitions or 8)
        (unsent if held is None else unsent.join(held, ORDER_KEY, "left_anti")).write.mode("overwrite").parquet(
            f"{self.out}/unsent/batch_id={batch_id}")

    def start(self, available_now: bool = True, processing_time: str = "5 minutes"):
        orders = self.spark.readStream.schema(SCHEMAS["store_orders"]).parquet(self.orders_dir)
        return _start(best_versions(_with_clock(orders)), self._apply, self.checkpoint, available_now,
                      processing_time, "update")


def dispatched_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """Every order the stream has taken up, once each: those dispatched or rejected, and those
    still waiting for their lines."""
    out = out_root.rstrip("/")
    done = spark.read.parquet(f"{out}/dispatched").drop("batch_id")
    last = _complete_batches(spark, f"{out}/unfilled")[-1]
    return done.unionByName(spark.read.parquet(f"{out}/unfilled/batch_id={last}"))


class OrderCycleStream:
    """The order cycle over arriving orders: merge the batch into the open orders,
    dispatch unsynced orders (when there are any), release the synced ones waiting
    (when there are any), then fill missing contacts, and log one row per tenant and step.
    A failed send is settled with the ERP and tried again in the next cycle, whether or not a new
    file has come, and a late unsynced version of a synced order changes nothing.

    Only orders the cycle can still change are carried from batch to batch: the open set
    (unsynced, waiting for release, or lacking a contact a record could fill) is rewritten
    whole under ``open/batch_id=<id>``, and orders that leave it are appended once under
    ``closed/batch_id=<id>``. A batch therefore reads and writes the open set and its own
    arrivals, not the order history; ``current_orders`` gives the whole table. A new
    version of a closed order simply re-enters the open set and, being newer, wins.
    """

    def __init__(self, spark: SparkSession, orders_dir: str, tables: dict, out_root: str,
                 checkpoint: str, store_customer: str, flat_price: Decimal, transport,
                 seller: str = "", partitions: int | None = None):
        self.spark, self.orders_dir, self.t = spark, orders_dir, tables
        self.out, self.checkpoint = out_root.rstrip("/"), checkpoint
        self.store_customer, self.flat_price = store_customer, flat_price
        self.transport, self.seller, self.partitions = transport, seller, partitions
        self.ledger = SendLedger(spark, f"{self.out}/sends/order")

    def _apply(self, arrived: DataFrame, batch_id: int) -> None:
        spark = self.spark
        t = _current(self.t)
        arrived = arrived.where(F.col("order_id").isNotNull()).drop("first")
        versions = arrived.withColumn("_new", F.lit(1))
        carried = _latest_before(spark, f"{self.out}/open", batch_id)
        if carried is not None:
            versions = versions.unionByName(carried.withColumn("_new", F.lit(0)))
        # A synced version never gives way to an unsynced one; else the arriving one counts.
        orders = saved(top_one(versions, ORDER_KEY, [F.col("synced"), F.col("_new")],
                               [c for c in arrived.columns if c not in ORDER_KEY]).select(*arrived.columns))
        logs = []
        if not orders.where(~F.col("synced")).isEmpty():
            per_key = inv.barcode_per_sku_key(t["barcodes"], t["styles"], t["colors"], t["sizes"])
            _, held = dispatch_round(orders, t["lines"], per_key, self.ledger, self.transport, self.store_customer,
                                     self.flat_price, self.seller, self.partitions or 8)
            held = saved(held)
            orders = saved(ops.apply_acknowledgements(orders, held))
            logs.append(held.groupBy("tenant").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.lit("dispatch")))
        queue = ops.release_queue(orders)
        if not queue.isEmpty():
            released = queue.select(*ORDER_KEY).withColumn("released", F.lit(True))
            logs.append(queue.groupBy("tenant").agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("step", F.lit("release")))
            orders = apply_patch(orders, released, ORDER_KEY, ["released"])
        filled = ops.contact_completion(orders, t["contacts"]).where(F.col("filled") > 0)
        logs.append(filled.groupBy("tenant").agg(F.sum("filled").alias("n"))
                    .withColumn("step", F.lit("contacts")))
        orders = apply_patch(orders, filled.drop("filled"), ORDER_KEY, ["email", "phone"])
        orders = orders.checkpoint(eager=True)
        still_open = ops.needs_work(orders)
        orders.where(~still_open).write.mode("overwrite").parquet(
            f"{self.out}/closed/batch_id={batch_id}")
        orders.where(still_open).write.mode("overwrite").parquet(
            f"{self.out}/open/batch_id={batch_id}")
        log = logs[0]
        for extra in logs[1:]:
            log = log.unionByName(extra)
        log.withColumn("n", F.col("n").cast("long")).write.mode("overwrite").parquet(
            f"{self.out}/log/batch_id={batch_id}")

    def start(self, available_now: bool = True, processing_time: str = "5 minutes"):
        orders = self.spark.readStream.schema(SCHEMAS["store_orders"]).parquet(self.orders_dir)
        return _start(best_versions(_with_clock(orders)), self._apply, self.checkpoint, available_now,
                      processing_time, "update")


def _folds(spark: SparkSession, out: str) -> list[int]:
    """Batch ids up to which closed orders were folded, ascending (complete folds only)."""
    fs, p, jvm = filesystem(spark, f"{out}/closed_folded")
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _closed_rows(spark: SparkSession, out: str, last: int,
                 fold_below: int | None = None) -> DataFrame | None:
    """Orders closed up to batch ``last``, each row with its batch id: the newest fold at or
    before ``last`` (and below ``fold_below``, when given) plus the closed batches after it."""
    folds = [f for f in _folds(spark, out)
             if f <= last and (fold_below is None or f < fold_below)]
    start = folds[-1] if folds else -1
    parts = []
    if folds:
        parts.append(spark.read.parquet(f"{out}/closed_folded/upto={start}"))
    batches = [n for n in _complete_batches(spark, f"{out}/closed") if start < n <= last]
    if batches:
        parts.append(spark.read.option("basePath", f"{out}/closed")
                     .parquet(*[f"{out}/closed/batch_id={n}" for n in batches]))
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def _newest_per_order(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy(*ORDER_KEY).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*ORDER_KEY, "batch_id"], "left_semi").select(*rows.columns)


def current_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """The orders table an order stream maintains, as of its newest complete batch: the
    newest row of each order among that batch's open set and the orders closed up to it."""
    out = out_root.rstrip("/")
    opened = _complete_batches(spark, f"{out}/open")
    if not opened:
        raise ValueError(f"no complete batch under {out}/open")
    last = opened[-1]
    rows = spark.read.parquet(f"{out}/open/batch_id={last}").withColumn("batch_id", F.lit(last))
    closed = _closed_rows(spark, out, last)
    if closed is not None:
        rows = rows.unionByName(closed)
    columns = [c for c in rows.columns if c != "batch_id"]
    return _newest_per_order(rows).select(*columns)


def fold_closed(spark: SparkSession, out_root: str, upto: int | None = None) -> int:
    """Fold the closed orders of an order stream up to batch ``upto`` (default: the newest
    complete one) into one folder, ``closed_folded/upto=<id>``, holding the newest row of each
    order with its batch id; returns ``upto``.

    Readers then take that fold and only the closed batches after it, so reads stop growing
    with the number of batches. It writes a new folder and changes nothing else, so it may
    run while the stream runs; the folded batch folders stay until their owner removes them.
    """
    out = out_root.rstrip("/")
    batches = _complete_batches(spark, f"{out}/closed")
    if not batches:
        raise ValueError(f"no complete batch under {out}/closed")
    upto = batches[-1] if upto is None else upto
    rows = _closed_rows(spark, out, upto, fold_below=upto)
    if rows is None:
        raise ValueError(f"no closed orders up to batch {upto}")
    _newest_per_order(rows).write.mode("overwrite").parquet(f"{out}/closed_folded/upto={upto}")
    return upto


class LateDocumentsStream:
    """Attach sales, invoices and invoice amounts whenever they appear at the invoicing service.

    Orders come from the table given at the start, from files that arrive in ``orders_dir``, or both.
    Replies arrive as files of landed rows in ``replies_dir``; with a transport, every trigger also asks
    the service for what its open orders lack. Replies are never dropped for being late, and
    an order that lacks a document is tried in every batch until it has it. As in the order cycle,
    only those open orders are carried between batches (``open/batch_id=<id>``); completed ones are
    appended once under ``closed/batch_id=<id>``, and ``current_orders`` gives the whole table. Kept
    replies are trimmed to those a later batch could still use.
    """

    def __init__(self, spark: SparkSession, orders: DataFrame | None, replies_dir: str,
                 out_root: str, checkpoint: str, orders_dir: str | None = None, transport=None,
                 partitions: int = 8):
        self.spark, self.initial, self.replies_dir = spark, orders, replies_dir
        self.out, self.checkpoint, self.orders_dir = out_root.rstrip("/"), checkpoint, orders_dir
        self.transport, self.partitions = transport, partitions

    def _usable(self, replies: DataFrame, orders: DataFrame, batch_id: int) -> DataFrame:
        """The replies a batch from this one on could still use.

        Sale and invoice replies are kept while an open order still asks for them (no sale yet, or
        no invoice yet) or, where orders arrive, while their order is unknown. Detail replies are
        keyed by an invoice id that may only become known later, so they are kept, except those
        of the orders closed in the previous batch (unless an open order has the same invoice id).
        """
        by_order = replies.where(F.col("kind").isin("sale", "invoice"))
        asked = by_order.join(docs.lookup_requests(orders), ["tenant", "kind", "key"], "left_semi")
        details = replies.where(~F.col("kind").isin("sale", "invoice"))
        closed = _latest_before(self.spark, f"{self.out}/closed", batch_id)
        if self.orders_dir is not None:
            known = orders if closed is None else orders.unionByName(closed)
            asked = asked.unionByName(by_order.join(known.select("tenant", F.col("order_id").cast("string").alias("key")),
                                                    ["tenant", "key"], "left_anti"))
        if closed is not None:
            done = (closed.where(F.col("invoice_id").isNotNull())
                    .select("tenant", F.col("invoice_id").alias("key"))
                    .join(orders.select("tenant", F.col("invoice_id").alias("key")),
                          ["tenant", "key"], "left_anti"))
            details = details.join(done, ["tenant", "key"], "left_anti")
        return asked.unionByName(details)

    def _ask(self, requests: DataFrame) -> DataFrame:
        return saved(rest.fetch_replies(requests, self.transport, self.partitions))

    def _apply(self, arrived: DataFrame, batch_id: int) -> None:
        spark = self.spark
        arrived = saved(arrived)
        orders = _latest_before(spark, f"{self.out}/open", batch_id)
        if orders is None:
            orders = self.initial
        placed = arrived.where(F.col("placed").isNotNull()).select("placed.*")
        if orders is not None:
            placed = orders.unionByName(placed.join(orders.select(*ORDER_KEY), ORDER_KEY, "left_anti"))
        orders = saved(placed)
        news = arrived.where(F.col("kind").isNotNull()).drop("placed")
        if self.transport is not None:
            news = news.unionByName(self._ask(docs.lookup_requests(orders)))
        replies = news.withColumn("batch_id", F.lit(batch_id))
        kept = _latest_before(spark, f"{self.out}/replies", batch_id)
        if kept is not None:
            replies = replies.unionByName(kept.withColumn("batch_id", F.lit(batch_id - 1)))
        # A failed lookup never hides a reply that came before it.
        good = F.coalesce(F.col("status") == 200, F.lit(False))
        replies = top_one(replies, ["tenant", "kind", "key"], [good, F.col("batch_id")],
                          ["status", "body", "error"])
        self._usable(replies, orders, batch_id).write.mode("overwrite").parquet(
            f"{self.out}/replies/batch_id={batch_id}")
        replies = spark.read.parquet(f"{self.out}/replies/batch_id={batch_id}")
        enriched = saved(docs.enrich(orders, replies, replies, replies)[0])
        if self.transport is not None:
            details = self._ask(docs.detail_requests(enriched))
            late = replies.join(details, ["tenant", "kind", "key"], "left_anti").unionByName(details)
            enriched = saved(docs.enrich(orders, replies, replies, late)[0])
        still_open = docs.lacks_documents()
        enriched.where(~still_open).write.mode("overwrite").parquet(
            f"{self.out}/closed/batch_id={batch_id}")
        enriched.where(still_open).write.mode("overwrite").parquet(
            f"{self.out}/open/batch_id={batch_id}")

    def start(self, available_now: bool = True, processing_time: str = "10 minutes"):
        replies = self.spark.readStream.schema(rest.REPLY_SCHEMA).parquet(self.replies_dir)
        schema = SCHEMAS["store_orders"]
        rows = replies.withColumn("placed", F.lit(None).cast(schema))
        if self.orders_dir is not None:
            orders = self.spark.readStream.schema(schema).parquet(self.orders_dir).dropDuplicates(ORDER_KEY)
            rows = rows.unionByName(orders.select("tenant", F.struct(*schema.names).alias("placed")), allowMissingColumns=True)
        return _start(_with_clock(rows), self._apply, self.checkpoint, available_now, processing_time)
