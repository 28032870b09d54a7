"""Invoicing document queries over the store orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import documents as docs
from vitrine.sources.tables import Tables


def document_worklists(spark: SparkSession, root: str) -> DataFrame:
    """The three enrichment worklists."""
    return docs.document_worklists(Tables(spark, root).store_orders)


def sales_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced orders and amounts per tenant, state and month."""
    return docs.sales_by_state_month(Tables(spark, root).store_orders)
