"""ERP and store databases over JDBC.

Reads are split into parallel range scans on a numeric column, so a large ERP table is
read by many tasks at once; a query can be given instead of a table. A replacing write
goes to a staging table first and is swapped in by the caller's database, because a
truncate-and-insert from many tasks is not one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or a query; with a partition column and bounds, as parallel range
    scans. Filters and column selections on the result are pushed into the SQL."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    if partition_column is not None:
        if table is None:
            raise ValueError("partitioned reads need a table or a subquery alias as table")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Write rows in batches; ``mode="overwrite"`` truncates instead of dropping the
    table so its definition and grants stay. Write to a staging table and swap it in to
    make a refresh atomic for readers."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true").mode(mode))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
