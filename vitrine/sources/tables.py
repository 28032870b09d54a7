"""Declared schemas of the input tables and a reader that applies them.

Tables are read with their schema declared rather than inferred, so a scan never samples
the data and a changed upstream type fails loudly instead of flowing through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stock_balances": _schema(("style_id", _L), ("color_id", _L), ("size_id", _L),
                              ("warehouse_id", _I), ("qty", T.DecimalType(18, 4)),
                              ("as_of", T.DateType()), ("seq", _L)),
    "stock_reservations": _schema(("style_id", _L), ("color_id", _L), ("size_id", _L),
                                  ("warehouse_id", _I), ("qty", T.DecimalType(18, 4))),
    "erp_styles": _schema(("style_id", _L), ("style_code", _S), ("description", _S),
                          ("style_type", _I)),
    "erp_colors": _schema(("color_id", _L), ("color_code", _I), ("color_name", _S)),
    "erp_sizes": _schema(("size_id", _L), ("size_name", _S)),
    "sku_barcodes": _schema(("style_id", _L), ("color_id", _L), ("size_id", _L),
                            ("barcode", _S), ("seq", _L)),
    "barcode_prices": _schema(("barcode", _S), ("price", T.DecimalType(13, 2)), ("seq", _L)),
    "product_variants": _schema(("product_id", _L), ("style_code", _S), ("description", _S),
                                ("color_code", _S), ("color_name", _S), ("size_name", _S),
                                ("composition", _S), ("care_code", _S), ("tariff_code", _S),
                                ("brand", _S), ("weight", T.DecimalType(10, 3)),
                                ("collection", _S)),
    "product_notes": _schema(("product_id", _L), ("note_type", _S), ("note", _S), ("seq", _L)),
    "store_orders": _schema(("order_id", _L), ("tenant", _S), ("order_number", _S),
                            ("customer_name", _S), ("tax_id", _S), ("order_type", _S),
                            ("remark", _S), ("created_at", T.TimestampType()),
                            ("synced", T.BooleanType()), ("erp_number", _L), ("status", _S),
                            ("released", T.BooleanType()), ("email", _S), ("phone", _S),
                            ("state", _S), ("carrier", _S), ("payment", _S),
                            ("installments", _S), ("card_brand", _S), ("line_count", _I),
                            ("order_date", T.DateType()), ("sale_number", _S),
                            ("invoice_number", _S), ("invoice_id", _S),
                            ("goods_total", T.DecimalType(19, 2)),
                            ("invoice_total", T.DecimalType(19, 2)),
                            ("freight", T.DecimalType(19, 2))),
    "order_lines": _schema(("item_id", _L), ("order_id", _L), ("tenant", _S), ("barcode", _S),
                           ("sku_key", _S), ("quantity", _I),
                           ("unit_price", T.DecimalType(13, 2))),
    "contact_history": _schema(("contact_id", _L), ("tax_id", _S), ("name", _S),
                               ("email", _S), ("phone", _S)),
    "erp_replies": _schema(("reply_id", _L), ("tenant", _S), ("kind", _S), ("key", _L),
                           ("sent_at", T.TimestampType()), ("status", _I), ("body", _S)),
    "erp_customers": _schema(("customer_code", _L), ("tax_id", _S), ("name", _S),
                             ("email", _S), ("area_code", _S), ("phone", _S)),
    "run_logs": _schema(("log_id", _L), ("tenant", _S), ("job", _S), ("output", _S),
                        ("created_at", T.TimestampType())),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder of that name."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).stock_balances``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def for_tenant(df: DataFrame, tenant: str) -> DataFrame:
    """The rows of one known tenant; an unknown tenant is an error, never an empty result.
    With tables written partitioned by ``tenant`` the filter prunes whole folders."""
    from pyspark.sql import functions as F

    from vitrine.settings import tenant_settings
    tenant_settings(tenant)
    return df.where(F.col("tenant") == tenant)
