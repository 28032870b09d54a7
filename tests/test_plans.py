"""Physical plans: no row-at-a-time Python, no cartesian products, pruned and filtered
scans, and partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from vitrine.plans.registry import QUERIES


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_rows_or_cartesian_products(spark, data_dir, name):
    text = plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scans_are_pruned_and_filtered(spark, data_dir):
    text = plan(QUERIES["pending_work"](spark, f"{data_dir}/sf0.001"))
    schema = [l for l in text.splitlines() if l.startswith("ReadSchema")][0]
    assert "customer_name" not in schema and "synced" in schema
    text = plan(QUERIES["stock_availability"](spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(qty), IsNotNull(warehouse_id), EqualTo(warehouse_id,1)" in text \
        or "In(warehouse_id, [1])" in text or "EqualTo(warehouse_id,1)" in text
    assert "partial_max_by" in text and "partial_sum" in text


def test_latest_balance_shuffles_once(spark, data_dir):
    text = plan(QUERIES["latest_balance"](spark, f"{data_dir}/sf0.001"))
    headers = [line for line in text.splitlines() if line.startswith("(")]
    assert sum("Exchange" in h for h in headers) == 1
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    text = plan(QUERIES["top_reserved_skus"](spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def single_partition_inputs(text: str) -> list[str]:
    """For every exchange into one partition, the operator that feeds it."""
    nodes = [l for l in text.splitlines() if l.startswith("(")]
    feeders, current = [], None
    for line in text.splitlines():
        if line.startswith("("):
            current = line
        elif "SinglePartition" in line and current and "Exchange" in current:
            number = int(current[1:current.index(")")])
            before = [n for n in nodes if n.startswith(f"({number - 1})")]
            feeders.append(before[0] if before else "")
    return feeders


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_only_partial_aggregates_reach_a_single_task(spark, data_dir, name):
    """No query funnels raw rows into one task: a global window or an unbounded global
    sort would; a global aggregate only sends one partial result per task."""
    text = plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    for feeder in single_partition_inputs(text):
        assert "Aggregate" in feeder, (name, feeder)
