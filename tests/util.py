"""Small helpers to build input tables from literal rows."""

from __future__ import annotations

from vitrine.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A DataFrame of table ``name`` from tuples in its declared column order."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def cols(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
