"""Sinks: versioned snapshots, keyed patches, exports and the REST landing step."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators.relational import apply_patch
from vitrine.sources import rest


def test_patch_can_set_null_and_never_inserts(spark):
    base = spark.createDataFrame([(1, "x", "keep"), (2, "y", "keep")], "k int, a string, b string")
    patch = spark.createDataFrame([(1, None), (3, "new")], "k int, a string")
    got = {r.k: (r.a, r.b) for r in apply_patch(base, patch, ["k"], ["a"]).collect()}
    assert got == {1: (None, "keep"), 2: ("y", "keep")}


class FlakyService:
    """Answers even keys, fails odd ones and raises for one; made up for the test."""

    def __call__(self, tenant, kind, key, payload=None):
        k = int(key)
        if k == 13:
            raise ConnectionError("connection reset")
        if k % 2:
            return 503, "busy " * 100
        return 200, rest.json_reply({"data": [{"numero": key, "eco": payload}]})


def test_fetch_and_send_land_every_reply(spark):
    keys = spark.createDataFrame([("a", "sale", str(i)) for i in range(1, 15)] * 2,
                                 "tenant string, kind string, key string")
    got = {r.key: r for r in rest.fetch_replies(keys, FlakyService(), partitions=3).collect()}
    assert len(got) == 14
    assert got["2"].status == 200 and got["2"].error is None
    assert got["3"].status == 503 and got["3"].body is None
    assert got["3"].error == "HTTP 503: " + "busy " * 100             # kept whole; the log shortens it
    assert got["13"].status is None and "connection reset" in got["13"].error
    outbox = spark.createDataFrame([("a", "order", "4", '{"x": 1}')],
                                   "tenant string, kind string, key string, payload string")
    sent = rest.send_payloads(outbox, FlakyService()).first()
    assert sent.status == 200 and '"eco": "{\\"x\\": 1}"' in sent.body
    log = rest.failure_log(rest.fetch_replies(keys, FlakyService()), "docs").collect()
    assert len(log) == 7 and all(r.job == "docs" for r in log)
    assert max(len(r.output) for r in log) == 200 + len("sale 11 ")


def test_ordered_calls_follow_the_worklist_within_each_task(spark):
    seen = []

    class Recorder:
        """Answers everything; made up for the test."""

        def __call__(self, tenant, kind, key, payload=None):
            return 200, key

    keys = spark.createDataFrame([("a", "sale", str(i)) for i in range(50, 0, -1)],
                                 "tenant string, kind string, key string")
    out = rest.fetch_replies(keys, Recorder(), partitions=1,
                             order=[F.col("key").cast("long").desc()])
    seen = [int(r.body) for r in out.collect()]
    assert seen == list(range(50, 0, -1))
