"""Stock operators: latest balances, reservation totals, SKU lookups, SKU keys, channel
prices and the stock tables the storefront loads.

Positions are (style_id, color_id, size_id, warehouse_id); a SKU drops the warehouse.
Every aggregation runs on those keys, so a hot style is spread over its many positions and
is reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import settings
from vitrine.functions import money, text
from vitrine.operators.relational import first_violation, top_one

SKU = ["style_id", "color_id", "size_id"]
POSITION = SKU + ["warehouse_id"]
QTY = "decimal(18,4)"
STOCK_COLUMNS = ["sku_key", "sku_color_key", "style_code", "variation", "barcode",
                 "price_b2c", "price_b2b", "warehouse_id", "on_hand", "reserved", "available"]


def counted_rows(df: DataFrame, warehouses: Sequence[int] | None = None) -> DataFrame:
    """Rows with a quantity, optionally limited to some warehouses (pushed to the scan)."""
    out = df.where(F.col("qty").isNotNull())
    if warehouses is not None:
        out = out.where(F.col("warehouse_id").isin(list(warehouses)))
    return out


def first_read_per_date(balances: DataFrame, keys: Sequence[str] = POSITION) -> DataFrame:
    """One balance per key and date: the first read (smallest ``seq``).

    Dates of a position rarely repeat, so reducing them before the shuffle would only fill a
    task's memory with all rows of its input. Rows are shuffled by position and sorted once, which
    also serves the windows over a position's dates.
    """
    reads = Window.partitionBy(*keys, "as_of").orderBy(F.col("seq").asc_nulls_last())
    return (balances.repartition(*POSITION).withColumn("_read", F.row_number().over(reads)).where("_read = 1")
            .select(*keys, "as_of", F.when(F.col("seq").isNotNull(), F.col("qty")).alias("qty"), "seq"))


def latest_balance(balances: DataFrame, warehouses: Sequence[int] | None = None) -> DataFrame:
    """The newest balance of each position: greatest ``as_of``, then smallest ``seq``.

    Rows without a quantity are ignored; a late row (old ``as_of``, high ``seq``) never
    beats a newer date, and repeated identical rows change nothing. Date and read order form
    one fixed-width number, so a single hash aggregation with a map-side partial step does,
    and a hot position is reduced before the only shuffle.
    """
    newest = (F.unix_date("as_of").cast("decimal(10,0)") * F.lit("1" + 20 * "0").cast("decimal(21,0)")
              - F.col("seq")).cast("decimal(38,0)")
    return (counted_rows(balances, warehouses).withColumn("_newest", newest).groupBy(*POSITION)
            .agg(*[F.max_by(c, "_newest").alias(c) for c in ("qty", "as_of", "seq")])
            .select(*POSITION, "qty", "as_of", "seq"))


def reservation_totals(reservations: DataFrame,
                       warehouses: Sequence[int] | None = None) -> DataFrame:
    """Net reserved quantity and number of changes per position; repeats count each time
    and cancellations (negative rows) subtract."""
    return (counted_rows(reservations, warehouses).groupBy(*POSITION)
            .agg(F.sum("qty").cast(QTY).alias("net_reserved"),
                 F.count(F.lit(1)).alias("changes")))


def balance_and_reserved(balances: DataFrame, reservations: DataFrame,
                         warehouses: Sequence[int] | None = None) -> DataFrame:
    """Every position with a balance or a reservation: ``on_hand`` (latest balance, 0 if
    none), ``reserved`` (sum, 0 if none) and ``available``, unrounded.

    Both sides are aggregated on the position before the full outer join, so the join
    reuses their hash partitioning instead of shuffling raw rows again.
    """
    latest = latest_balance(balances, warehouses).select(*POSITION, F.col("qty").alias("_bal"))
    reserved = reservation_totals(reservations, warehouses).select(
        *POSITION, F.col("net_reserved").alias("_res"))
    zero = F.lit(Decimal("0")).cast(QTY)
    return (latest.join(reserved, POSITION, "full")
            .select(*POSITION,
                    F.coalesce("_bal", zero).cast(QTY).alias("on_hand"),
                    F.coalesce("_res", zero).cast(QTY).alias("reserved"))
            .withColumn("available", (F.col("on_hand") - F.col("reserved")).cast(QTY)))


def sku_barcode(barcodes: DataFrame) -> DataFrame:
    """One barcode per SKU: that of the row read last (greatest ``seq``)."""
    return top_one(barcodes, SKU, [F.col("seq")], ["barcode"])


def barcode_price(prices: DataFrame) -> DataFrame:
    """One price per barcode: that of the row read last (greatest ``seq``), NULL if that
    row's price is NULL. ``max_by`` over fixed-width columns runs as a hash aggregate."""
    return prices.groupBy("barcode").agg(F.max_by("price", "seq").alias("price"))


def priced_barcodes(prices: DataFrame, multiplier: Decimal) -> DataFrame:
    """Retail and wholesale price of every barcode, from its winning price row."""
    b2c, b2b = money.channel_prices(F.col("price"), multiplier)
    return barcode_price(prices).select("barcode", "price", b2c.alias("price_b2c"),
                                        b2b.alias("price_b2b"))


def price_changes(prices: DataFrame, multiplier: Decimal) -> DataFrame:
    """Barcodes whose retail or wholesale channel price differs between their latest price
    read (greatest ``seq``) and the read before it, so the storefront must be updated.

    Only the two newest reads of each barcode are kept, with a ``dense_rank`` filter that
    Spark applies per task before the shuffle, so a barcode with many reads costs no more.
    """
    newest = Window.partitionBy("barcode").orderBy(F.col("seq").desc())
    two = (prices.withColumn("_r", F.dense_rank().over(newest)).where(F.col("_r") <= 2)
           .groupBy("barcode")
           .agg(F.max_by("price", "_r").alias("previous_price"),
                F.min_by("price", "_r").alias("latest_price"),
                F.max("_r").alias("_reads"))
           .where(F.col("_reads") == 2))
    old_b2c, old_b2b = money.channel_prices(F.col("previous_price"), multiplier)
    new_b2c, new_b2b = money.channel_prices(F.col("latest_price"), multiplier)
    return (two.select("barcode", "previous_price", "latest_price",
                       old_b2c.alias("previous_b2c"), new_b2c.alias("latest_b2c"),
                       old_b2b.alias("previous_b2b"), new_b2b.alias("latest_b2b"))
            .where((F.col("previous_b2c") != F.col("latest_b2c"))
                   | (F.col("previous_b2b") != F.col("latest_b2b"))))


def style_codes(styles: DataFrame, style_type: int | None) -> DataFrame:
    """Style id to code; with ``style_type`` only styles of that type are known."""
    out = styles
    if style_type is not None:
        out = out.where(F.col("style_type") == style_type)
    return out.select("style_id", "style_code")


def color_lookup(colors: DataFrame) -> DataFrame:
    """Colour id to its code and its name without parenthesised groups."""
    return colors.select("color_id", F.col("color_code").alias("_color_code"),
                         text.strip_parentheticals("color_name").alias("_color_name"))


def size_lookup(sizes: DataFrame) -> DataFrame:
    return sizes.select("size_id", F.col("size_name").alias("_size_name"))


def with_sku_labels(skus: DataFrame, styles: DataFrame, colors: DataFrame,
                    sizes: DataFrame, style_type: int | None = 26) -> DataFrame:
    """Add the store's text keys to rows that carry a SKU.

    Lookups are left joins by id; a miss or a NULL looked-up value gives 'N/A' (colour
    code '0'). ``sku_key`` is style-code-size, ``sku_color_key`` style-colourslug-size and
    ``variation`` colourname-size; the style code has '.' replaced by '-'.
    """
    miss = F.lit(settings.LOOKUP_MISS)
    joined = (skus.join(style_codes(styles, style_type), "style_id", "left")
              .join(color_lookup(colors), "color_id", "left")
              .join(size_lookup(sizes), "size_id", "left"))
    style = F.coalesce(F.col("style_code"), miss)
    slug = F.coalesce(text.dots_to_dashes(F.col("style_code")), miss)
    color_name = F.coalesce(F.col("_color_name"), miss)
    color_code = F.coalesce(F.col("_color_code").cast("string"), F.lit("0"))
    size = F.coalesce(F.col("_size_name"), miss)
    return (joined
            .withColumn("sku_key", F.concat_ws("-", slug, color_code, size))
            .withColumn("sku_color_key",
                        F.concat_ws("-", slug, text.spaces_to_dashes(color_name), size))
            .withColumn("variation", F.concat_ws("-", color_name, size))
            .withColumn("style_code", style)
            .drop("_color_code", "_color_name", "_size_name"))


def sku_keys(barcodes: DataFrame, styles: DataFrame, colors: DataFrame, sizes: DataFrame,
             style_type: int | None = 26) -> DataFrame:
    """The three text keys of every distinct barcoded SKU."""
    skus = barcodes.select(*SKU).distinct()
    return with_sku_labels(skus, styles, colors, sizes, style_type).select(
        *SKU, "sku_key", "sku_color_key", "variation")


def barcode_per_sku_key(barcodes: DataFrame, styles: DataFrame, colors: DataFrame,
                        sizes: DataFrame) -> DataFrame:
    """One barcode per SKU key text (any style type): the smallest barcode among all rows
    whose SKU builds that key. Used to fill order lines that lack a barcode."""
    per_sku = barcodes.groupBy(*SKU).agg(F.min("barcode").alias("barcode"))
    labelled = with_sku_labels(per_sku, styles, colors, sizes, style_type=None)
    return labelled.groupBy("sku_key").agg(F.min("barcode").alias("barcode"))


def barcode_styles(barcodes: DataFrame, styles: DataFrame) -> DataFrame:
    """One style per barcode: that of the barcode's SKU row with the greatest sequence
    number, with its code (NULL when the style is unknown)."""
    chosen = top_one(barcodes.where(F.col("barcode").isNotNull()), ["barcode"],
                     [F.col("seq"), F.col("style_id")], ["style_id"])
    return chosen.join(style_codes(styles, None), "style_id", "left")


def barcode_availability(balances: DataFrame, reservations: DataFrame, barcodes: DataFrame,
                         warehouse: int = 1) -> DataFrame:
    """Available units per barcode in one warehouse, as the store's stock table shows them:
    each SKU's availability rounded half away from zero, summed over the SKUs whose chosen
    barcode it is. Barcodes of SKUs without a position there are absent."""
    positions = balance_and_reserved(balances, reservations, (warehouse,))
    return (sku_barcode(barcodes).join(positions, SKU)
            .groupBy("barcode")
            .agg(F.sum(money.round_half_away(F.col("available"))).cast("long").alias("available")))


def rounded_qty(c: str) -> Column:
    """Quantity column ``c`` rounded half away from zero to a 32-bit int (NULL when out of range)."""
    return money.to_int32(money.round_half_away(F.col(c))).alias(c)


def stock_availability(balances: DataFrame, reservations: DataFrame, styles: DataFrame,
                       colors: DataFrame, sizes: DataFrame, barcodes: DataFrame,
                       prices: DataFrame, multiplier: Decimal = Decimal("2.0"),
                       warehouses: Sequence[int] = (1,), style_type: int = 26) -> DataFrame:
    """Current stock per barcoded SKU and warehouse with channel prices.

    Every SKU of the barcode table appears once per position it has in the balances or
    reservations of ``warehouses``; a SKU with no position gets one row in warehouse 0
    with zero quantities. Positions of SKUs without a barcode are dropped. Quantities are
    computed exactly and rounded half away from zero at the end.
    """
    positions = balance_and_reserved(balances, reservations, warehouses)
    skus = (sku_barcode(barcodes)
            .join(priced_barcodes(prices, multiplier).drop("price"), "barcode", "left"))
    labelled = with_sku_labels(skus, styles, colors, sizes, style_type)
    zero = F.lit(Decimal("0")).cast(QTY)
    zero_price = F.lit(Decimal("0.00")).cast(money.PRICE)
    stock = (labelled.join(positions, SKU, "left")
             .select("sku_key", "sku_color_key", "style_code", "variation", "barcode",
                     F.coalesce("price_b2c", zero_price).alias("price_b2c"),
                     F.coalesce("price_b2b", zero_price).alias("price_b2b"),
                     F.coalesce("warehouse_id", F.lit(0)).cast("int").alias("warehouse_id"),
                     F.coalesce("on_hand", zero).alias("on_hand"),
                     F.coalesce("reserved", zero).alias("reserved"),
                     F.coalesce("available", zero).alias("available")))
    return stock.select(*STOCK_COLUMNS[:8], rounded_qty("on_hand"), rounded_qty("reserved"),
                        rounded_qty("available"))


def stock_unrounded_rules() -> list[tuple[str, Column]]:
    """Limits of the store's stock table, in output column order."""
    rules = [(c, F.length(F.col(c)) > n) for c, n in settings.STOCK_LIMITS]
    rules = sorted(rules, key=lambda r: STOCK_COLUMNS.index(r[0]))
    for q in ("on_hand", "reserved", "available"):
        rules.append((q, F.col(q).isNull()))
    return rules


def stock_on_record(balances: DataFrame, reservations: DataFrame, styles: DataFrame,
                    colors: DataFrame, sizes: DataFrame, barcodes: DataFrame,
                    prices: DataFrame, multiplier: Decimal = Decimal("2.0"),
                    warehouses: Sequence[int] = (1,), style_type: int = 26) -> DataFrame:
    """Legacy stock table: balances drive the rows.

    One row per position with a balance in ``warehouses``; its reservation sum (0 if
    none). Reservation-only positions and SKUs without a position give no row. A position
    whose SKU has no barcode still appears, with barcode '' and zero prices.
    """
    latest = latest_balance(balances, warehouses).select(*POSITION, F.col("qty").alias("on_hand"))
    reserved = reservation_totals(reservations, warehouses).select(
        *POSITION, F.col("net_reserved").alias("reserved"))
    zero = F.lit(Decimal("0")).cast(QTY)
    positions = (latest.join(reserved, POSITION, "left")
                 .withColumn("reserved", F.coalesce("reserved", zero))
                 .withColumn("available", (F.col("on_hand") - F.col("reserved")).cast(QTY)))
    skus = (sku_barcode(barcodes)
            .join(priced_barcodes(prices, multiplier).drop("price"), "barcode", "left"))
    with_barcode = positions.join(skus, SKU, "left")
    labelled = with_sku_labels(with_barcode, styles, colors, sizes, style_type)
    zero_price = F.lit(Decimal("0.00")).cast(money.PRICE)
    return labelled.select(
        "sku_key", "sku_color_key", "style_code", "variation",
        F.coalesce("barcode", F.lit("")).alias("barcode"),
        F.coalesce("price_b2c", zero_price).alias("price_b2c"),
        F.coalesce("price_b2b", zero_price).alias("price_b2b"),
        F.col("warehouse_id").cast("int").alias("warehouse_id"),
        rounded_qty("on_hand"), rounded_qty("reserved"), rounded_qty("available"))


def stock_rejects(stock: DataFrame) -> DataFrame:
    """Rows of a stock table that break the store table's limits, with the first broken
    column. A quantity outside the 32-bit range arrives as NULL from the rounding step."""
    reason = first_violation(stock_unrounded_rules())
    return (stock.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("barcode", "warehouse_id", "sku_key", "reason"))


def stock_by_style(stock: DataFrame) -> DataFrame:
    """Stock totals per style code and warehouse."""
    return (stock.groupBy("style_code", "warehouse_id")
            .agg(F.count(F.lit(1)).alias("skus"),
                 F.sum("on_hand").cast("long").alias("on_hand"),
                 F.sum("reserved").cast("long").alias("reserved"),
                 F.sum("available").cast("long").alias("available"),
                 F.count_if(F.col("available") <= 0).alias("stockouts")))


def position_keys(balances: DataFrame, reservations: DataFrame) -> DataFrame:
    """Every position in either source, whatever its quantity, and which sources hold it."""
    b = balances.select(*POSITION).distinct().withColumn("in_balances", F.lit(True))
    r = reservations.select(*POSITION).distinct().withColumn("in_reservations", F.lit(True))
    return (b.join(r, POSITION, "full")
            .select(*POSITION, F.coalesce("in_balances", F.lit(False)).alias("in_balances"),
                    F.coalesce("in_reservations", F.lit(False)).alias("in_reservations")))


def warehouses_per_sku(balances: DataFrame, reservations: DataFrame) -> DataFrame:
    """The distinct warehouses, ascending, in which each SKU has any row.

    One set aggregation over both sources: its map-side step already keeps each SKU's
    warehouses once per task, so the rows are shuffled once, by SKU."""
    both = balances.select(*POSITION).unionByName(reservations.select(*POSITION))
    return (both.groupBy(*SKU)
            .agg(F.array_sort(F.collect_set("warehouse_id")).alias("warehouses")))


def distinct_skus(barcodes: DataFrame) -> DataFrame:
    """Every barcoded SKU with its number of distinct barcodes."""
    return barcodes.groupBy(*SKU).agg(F.count_distinct("barcode").alias("barcodes"))


def duplicate_barcodes(barcodes: DataFrame) -> DataFrame:
    """Conflicts: SKUs with two or more barcodes, and barcodes shared by two or more SKUs."""
    pairs = barcodes.select(*SKU, "barcode").distinct()
    by_sku = (pairs.groupBy(*SKU)
              .agg(F.array_sort(F.collect_list("barcode")).alias("barcodes"),
                   F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select(F.lit("sku").alias("kind"), *SKU, "barcodes", "n"))
    by_barcode = (pairs.groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1)
                  .select(F.lit("barcode").alias("kind"),
                          *[F.lit(None).cast("long").alias(c) for c in SKU],
                          F.array("barcode").alias("barcodes"), "n"))
    return by_sku.unionByName(by_barcode)


def orphan_positions(balances: DataFrame, reservations: DataFrame,
                     barcodes: DataFrame) -> DataFrame:
    """Positions whose SKU has no barcode, with the number of rows found there."""
    rows = (balances.select(*POSITION).unionByName(reservations.select(*POSITION))
            .groupBy(*POSITION).agg(F.count(F.lit(1)).alias("rows")))
    return rows.join(barcodes.select(*SKU).distinct(), SKU, "left_anti")


def unpriced_skus(barcodes: DataFrame, prices: DataFrame) -> DataFrame:
    """SKUs whose chosen barcode has no price row ('missing'), or whose winning price is
    NULL ('null') or zero ('zero')."""
    chosen = sku_barcode(barcodes)
    winning = barcode_price(prices).withColumn("_priced", F.lit(True))
    reason = (F.when(F.col("_priced").isNull(), F.lit("missing"))
              .when(F.col("price").isNull(), F.lit("null"))
              .when(F.col("price") == 0, F.lit("zero")))
    return (chosen.join(winning, "barcode", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*SKU, "barcode", "reason"))


def negative_availability(balances: DataFrame, reservations: DataFrame) -> DataFrame:
    """Oversold positions of every warehouse: reservations above the latest balance."""
    return (balance_and_reserved(balances, reservations)
            .where(F.col("available") < 0)
            .select(*POSITION, "on_hand", "reserved",
                    (-F.col("available")).cast(QTY).alias("shortfall")))


def top_reserved(reservations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most net reservation per warehouse, ties by SKU ascending.

    The window is partitioned by warehouse after the position aggregate, and its
    rank filter is pushed below the shuffle as a per-task group limit.
    """
    totals = reservation_totals(reservations)
    w = Window.partitionBy("warehouse_id").orderBy(F.desc("net_reserved"), *SKU)
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*POSITION, "net_reserved", F.col("rank").cast("int")))


def balance_changes(balances: DataFrame) -> DataFrame:
    """Change between consecutive dated balances of each position (one balance per date:
    the first read)."""
    per_date = first_read_per_date(counted_rows(balances)).drop("seq")
    w = Window.partitionBy(*POSITION).orderBy("as_of")
    return (per_date
            .withColumn("prev_as_of", F.lag("as_of").over(w))
            .withColumn("prev_qty", F.lag("qty").over(w))
            .where(F.col("prev_as_of").isNotNull())
            .withColumn("delta", (F.col("qty") - F.col("prev_qty")).cast(QTY))
            .select(*POSITION, "as_of", "qty", "prev_as_of", "prev_qty", "delta"))


def stock_history_monthly(balances: DataFrame) -> DataFrame:
    """Month-end stock of every position from its first balance month to the table's last
    month, carrying the latest known balance forward through months without rows.

    Each position's rows are first reduced to one per month (the latest in that month);
    months are then generated per position between consecutive month rows, so the work
    grows with positions times months and no global calendar is joined.
    """
    rows = counted_rows(balances).withColumn("month", F.trunc("as_of", "month").cast("date"))
    # One shuffle by position serves the first reads, the month's latest balance and the window.
    monthly = (first_read_per_date(rows, POSITION + ["month"])
               .groupBy(*POSITION, "month").agg(F.max_by("qty", "as_of").alias("qty")))
    last = rows.agg(F.max("month")).scalar()
    w = Window.partitionBy(*POSITION).orderBy("month")
    spans = (monthly.withColumn("_next", F.lead("month").over(w))
             .withColumn("_until", F.coalesce(F.add_months(F.col("_next"), -1), last)))
    months = F.sequence(F.col("month"), F.col("_until"), F.expr("INTERVAL 1 MONTH"))
    return (spans.select(*POSITION, F.explode(months).alias("month"), "qty")
            .select(*POSITION, F.col("month").cast("date").alias("month"), "qty"))


def stock_turnover(balances: DataFrame, styles: DataFrame) -> DataFrame:
    """Monthly stock movement per style and warehouse, to spot slow movers.

    For every style, warehouse and month from the style's first balance month to the
    table's last month: ``opening`` and ``closing`` stock (sums over the style's positions of
    the last balance before the month, or the month's first balance for a new position, and
    of the last balance at the month's end), ``units_in`` and ``units_out`` (rises and falls
    between consecutive dated balances inside the month), their mean ``avg_balance`` and
    ``turnover`` = units out / average stock (NULL unless the average is positive).

    No position is expanded over the calendar. Each dated balance becomes an event (its
    quantity when it starts a position, else its rise or fall against the previous one);
    events are summed per style, warehouse and month, partially on the map side, and the
    closing stock is their running sum. Windows therefore hold one position's dates or one
    style's months, however hot a style is.
    """
    zero = F.lit(Decimal("0")).cast(QTY)
    dated = first_read_per_date(counted_rows(balances)).drop("seq")
    by_date = Window.partitionBy(*POSITION).orderBy("as_of")
    change = F.coalesce(F.col("qty") - F.col("_prev"), zero)
    # A position's first balance starts its stock; each later one moves it up or down.
    events = (dated.withColumn("_prev", F.lag("qty").over(by_date))
              .select("style_id", "warehouse_id",
                      F.trunc("as_of", "month").cast("date").alias("month"),
                      F.when(F.col("_prev").isNull(), F.col("qty")).otherwise(zero)
                      .alias("_started"),
                      F.greatest(change, zero).alias("_in"), F.greatest(-change, zero).alias("_out"))
              .groupBy("style_id", "warehouse_id", "month")
              .agg(F.sum("_started").alias("_started"), F.sum("_in").alias("units_in"),
                   F.sum("_out").alias("units_out")))
    # Closing stock is the running sum of starts, rises and falls over the event months, in
    # the same window that finds the span until the next event month; the months between
    # events repeat the closing stock, so they are generated afterwards without a sort.
    last = counted_rows(balances).agg(F.max(F.trunc("as_of", "month"))).scalar()
    style_months = Window.partitionBy("style_id", "warehouse_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(style_months), -1), F.lit(last))
    moved = F.col("_started") + F.col("units_in") - F.col("units_out")
    closing = F.sum(moved).over(style_months.rowsBetween(Window.unboundedPreceding, 0))
    spans = (events.withColumn("_until", until).withColumn("_closing", closing.cast(QTY))
             .withColumn("_opening", (F.col("_closing") - F.col("units_in")
                                      + F.col("units_out")).cast(QTY)))
    filled = spans.select("style_id", "warehouse_id", "_opening", "_closing", "units_in",
                          "units_out",
                          F.posexplode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))
                          .alias("_i", "month"))
    first = F.col("_i") == 0
    totals = filled.select(
        "style_id", "warehouse_id", F.col("month").cast("date").alias("month"),
        F.when(first, F.col("_opening")).otherwise(F.col("_closing")).alias("opening"),
        F.col("_closing").alias("closing"),
        *[F.when(first, F.col(c)).otherwise(zero).alias(c) for c in ("units_in", "units_out")])
    average = ((F.col("opening") + F.col("closing")).cast("decimal(19,5)") / 2).cast("decimal(19,5)")
    turnover = F.when(F.col("avg_balance") > 0,
                      F.col("units_out").cast("double") / F.col("avg_balance").cast("double"))
    return (totals.withColumn("avg_balance", average)
            .join(style_codes(styles, None), "style_id", "left")
            .select("style_id", "style_code", "warehouse_id", "month", "opening", "closing",
                    F.col("units_in").cast(QTY).alias("units_in"),
                    F.col("units_out").cast(QTY).alias("units_out"),
                    "avg_balance", turnover.alias("turnover")))


def approx_skus_per_warehouse(balances: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct SKUs with any balance row per warehouse (HyperLogLog++ sketches
    merged across tasks), with the exact row count."""
    return (balances.groupBy("warehouse_id")
            .agg(F.approx_count_distinct(F.struct(*SKU), rsd).alias("skus"),
                 F.count(F.lit(1)).alias("rows")))


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of the winning non-zero price of each barcode.

    ``percentile_approx`` merges per-task summaries; its rank error is at most
    ``count / accuracy``.
    """
    usable = barcode_price(prices).where(F.col("price").isNotNull() & (F.col("price") != 0))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (usable.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("n", *[F.col("_q")[i].cast("decimal(13,2)").alias(name)
                           for i, name in enumerate(("p25", "p50", "p75"))]))


def style_stock_value(stock: DataFrame) -> DataFrame:
    """Sellable units and their value at retail and wholesale prices per style code and
    warehouse; negative availability counts as none."""
    units = F.greatest(F.col("available"), F.lit(0))
    return (stock.groupBy("style_code", "warehouse_id")
            .agg(F.sum(units).cast("long").alias("units"),
                 F.sum(units * F.col("price_b2c")).cast("decimal(18,2)").alias("retail_value"),
                 F.sum(units * F.col("price_b2b")).cast("decimal(18,2)").alias("wholesale_value")))


def stockout_periods(balances: DataFrame) -> DataFrame:
    """Periods without stock of every position: from the first balance of zero or less to the
    next one with stock, NULL while still sold out, and the days between."""
    dated = first_read_per_date(balances.where(F.col("qty").isNotNull()))
    line = Window.partitionBy(*POSITION).orderBy("as_of")
    out = F.col("qty") <= 0
    changes = (dated.withColumn("_out", out).withColumn("_before", F.lag("_out").over(line))
               .where(F.col("_before").isNull() | (F.col("_out") != F.col("_before")))
               .withColumn("until_date", F.lead("as_of").over(line)))
    return changes.where("_out").select(*POSITION, F.col("as_of").alias("from_date"), "until_date",
                                        F.date_diff("until_date", "as_of").alias("days"))
