"""Keep the stock table current as balance snapshots and reservation changes arrive.

Both inputs are read as file streams. One stateful aggregation keyed by position holds the
latest balance (greatest ``as_of``, then smallest ``seq``) and the net reservation; it is
reduced map-side before the shuffle, so a hot key costs no single task, and Spark's state
store and checkpoint count every input row exactly once across restarts, whatever the
arrival order. Each micro-batch receives only the positions it changed and writes them to the
position log under ``batch_id=<id>``; a retried batch rewrites its own folder.

The log is an upsert keyed by SKU and warehouse, merged on read: the newest row of each position
wins. Barcodes, labels and prices are joined on read too, so a new price or a late barcode shows
at once, without any stock movement. ``compact`` folds the log into a new generation so reads
stay proportional to the table, not to its history.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import inventory as inv
from vitrine.operators.relational import top_one
from vitrine.sources import sinks
from vitrine.sources.tables import SCHEMAS

SKU, POSITION = inv.SKU, inv.POSITION
QUANTITIES = ["on_hand", "reserved", "available"]
BAL_TYPE = "struct<as_of:date,nseq:bigint,qty:decimal(18,4)>"


def position_aggregate(balances: DataFrame, reservations: DataFrame,
                       warehouses: Sequence[int]) -> DataFrame:
    """Streaming (or batch) aggregate per position: latest balance and net reservation."""
    b = inv.counted_rows(balances, warehouses).select(
        *POSITION, F.struct("as_of", (-F.col("seq")).alias("nseq"), "qty").alias("bal"),
        F.lit(None).cast("decimal(18,4)").alias("res"))
    r = inv.counted_rows(reservations, warehouses).select(
        *POSITION, F.lit(None).cast(BAL_TYPE).alias("bal"), F.col("qty").alias("res"))
    return (b.unionByName(r).groupBy(*POSITION)
            .agg(F.max("bal").alias("bal"), F.sum("res").cast("decimal(28,4)").alias("res")))


def _positions_frame(log: DataFrame) -> DataFrame:
    zero = F.lit(Decimal("0")).cast(inv.QTY)
    return log.select(*POSITION,
                      F.coalesce(F.col("bal.qty"), zero).alias("on_hand"),
                      F.coalesce(F.col("res"), zero).cast(inv.QTY).alias("reserved")
                      ).withColumn("available", (F.col("on_hand") - F.col("reserved")).cast(inv.QTY))


def stock_rows(positions: DataFrame, dims: dict, multiplier: Decimal) -> DataFrame:
    """The stock table of the given positions with today's barcodes, prices and labels: the same rules
    and columns as the batch stock table."""
    per_sku = inv.sku_barcode(dims["barcodes"]).join(
        inv.priced_barcodes(dims["prices"], multiplier).drop("price"), "barcode", "left")
    labelled = inv.with_sku_labels(per_sku, dims["styles"], dims["colors"], dims["sizes"])
    zero = F.lit(Decimal("0")).cast(inv.QTY)
    zero_price = F.lit(Decimal("0.00")).cast("decimal(13,2)")
    rows = labelled.join(positions, SKU, "left").select(
        "sku_key", "sku_color_key", "style_code", "variation", "barcode",
        F.coalesce("price_b2c", zero_price).alias("price_b2c"),
        F.coalesce("price_b2b", zero_price).alias("price_b2b"),
        F.coalesce("warehouse_id", F.lit(0)).cast("int").alias("warehouse_id"),
        *[F.coalesce(c, zero).alias(c) for c in QUANTITIES])
    return rows.select(*inv.STOCK_COLUMNS[:8], *[inv.rounded_qty(c) for c in QUANTITIES])


class StockStream:
    """The stock stream: inputs, output and checkpoint.

    A batch may be limited by files or by bytes, not both. Every batch has a fixed cost for
    saving the state, so a backlog of many small files is read faster with a limit in bytes.
    """

    def __init__(self, spark: SparkSession, balances_dir: str, reservations_dir: str,
                 out_root: str, checkpoint: str, warehouses: Sequence[int] = (1,),
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None):
        self.spark = spark
        self.balances_dir, self.reservations_dir = balances_dir, reservations_dir
        self.out_root, self.checkpoint = out_root.rstrip("/"), checkpoint
        self.warehouses = tuple(warehouses)
        self.limits = {"maxFilesPerTrigger": max_files_per_trigger, "maxBytesPerTrigger": max_bytes_per_trigger}

    @property
    def stock_log(self) -> str:
        return stock_log(self.spark, self.out_root)

    def _read(self, path: str, table: str) -> DataFrame:
        limits = {name: limit for name, limit in self.limits.items() if limit}
        return self.spark.readStream.schema(SCHEMAS[table]).options(**limits).parquet(path)

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        _positions_frame(changed).write.mode("overwrite").parquet(f"{self.stock_log}/batch_id={batch_id}")

    def start(self, available_now: bool = True,
              processing_time: str = "10 minutes") -> StreamingQuery:
        agg = position_aggregate(self._read(self.balances_dir, "stock_balances"),
                                 self._read(self.reservations_dir, "stock_reservations"),
                                 self.warehouses)
        writer = (agg.writeStream.outputMode("update").foreachBatch(self._apply)
                  .option("checkpointLocation", self.checkpoint))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=processing_time))
        return writer.start()

    def compact(self) -> int:
        """Fold the current log into the next generation (run while the stream is stopped);
        later batches go there. Earlier generations stay until removed by their owner."""
        current_gen = _generation(self.spark, self.out_root)
        log = self.spark.read.parquet(self.stock_log)
        last = log.agg(F.max("batch_id")).first()[0]
        folded = _merged(log)
        target = f"{self.out_root}/generation={current_gen + 1}/batch_id={last}"
        folded.write.mode("overwrite").parquet(target)
        return current_gen + 1


def _generation(spark: SparkSession, out_root: str) -> int:
    fs, p, _ = sinks.filesystem(spark, out_root)
    gens = [0]
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("generation="):
                gens.append(int(name.split("=", 1)[1]))
    return max(gens)


def stock_log(spark: SparkSession, out_root: str) -> str:
    """Folder of the newest generation of the stock log."""
    return f"{out_root.rstrip('/')}/generation={_generation(spark, out_root)}"


def _merged(log: DataFrame) -> DataFrame:
    """The newest row of each position."""
    return top_one(log, POSITION, [F.col("batch_id")], QUANTITIES)


def current_stock(spark: SparkSession, out_root: str, dims: dict, multiplier: Decimal = Decimal("2.0")) -> DataFrame:
    """The maintained stock table: the newest quantities of each position, with the barcodes, prices
    and labels in ``dims`` (styles, colors, sizes, barcodes, prices) as they are now."""
    return stock_rows(_merged(spark.read.parquet(stock_log(spark, out_root))), dims, multiplier)
