"""Positions and row ids over tables that fill many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators import customers, orders
from vitrine.operators.relational import assign_row_ids
from vitrine.sources.tables import Tables

COPIES = 60


@pytest.fixture(scope="module")
def many_orders(spark, data_dir, tmp_path_factory):
    """Over a million orders in 16 files: copies of the sample with their ids moved apart."""
    path = str(tmp_path_factory.mktemp("orders") / "orders")
    sample = Tables(spark, f"{data_dir}/sf0.1").store_orders.dropDuplicates(["tenant", "order_id"])
    copies = sample.withColumn("_n", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    (copies.withColumn("order_id", F.col("order_id") * COPIES + F.col("_n")).drop("_n")
     .repartition(16).write.parquet(path))
    return spark.read.parquet(path)


def _positions_are_ranks(numbered, expected_rows: int) -> None:
    order = F.lag("position").over(Window.partitionBy("tenant").orderBy("order_id"))
    step = numbered.select((F.col("position") - F.coalesce(order, F.lit(0))).alias("step"))
    assert step.where("step = 1").count() == expected_rows == numbered.count()


def test_every_pending_order_has_its_rank(many_orders):
    _positions_are_ranks(orders.pending_orders(many_orders), many_orders.where("not synced").count())


def test_every_releasable_order_is_queued(many_orders):
    expected = many_orders.where("released = false and coalesce(erp_number, 0) <> 0").count()
    _positions_are_ranks(orders.release_queue(many_orders), expected)


def test_customer_ids_are_dense(spark):
    n = 1_200_000
    extract = spark.range(0, n, 1, 16).select(
        F.col("id").alias("customer_code"), F.col("id").cast("string").alias("tax_id"),
        F.repeat(F.lit("x"), 40).alias("name"), *[F.lit(None).cast("string").alias(c) for c in ("email", "area_code", "phone")])
    loaded, _ = customers.customer_master(extract)
    assert loaded.where("customer_id = customer_code + 1").count() == n


def test_row_ids_keep_rows_with_null_keys(spark):
    rows = spark.createDataFrame([(None,), (2,), (1,), (None,)], "k int")
    assert sorted(r.row_id for r in assign_row_ids(rows, ["k"]).collect()) == [1, 2, 3, 4]
