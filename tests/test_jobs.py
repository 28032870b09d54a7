"""Load jobs end to end on the smallest sample, into a scratch store folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from vitrine.plans import jobs
from vitrine.sources import rest


class AcceptAll:
    """Stand-in ERP accepting every order; made up for the test."""

    def __init__(self):
        self.calls = 0

    def __call__(self, tenant, kind, key, payload=None):
        return 200, rest.json_reply({"data": [{"number": 700000 + int(key)}]})


class TimeOut:
    """Stand-in ERP whose replies never arrive; made up for the test."""

    def __call__(self, tenant, kind, key, payload=None):
        raise TimeoutError("no reply")


class HalfwayErp:
    """Made-up ERP that keeps orders in a folder, lists them, and breaks down after some sends."""

    def __init__(self, folder, breaks_after=None):
        self.folder, self.breaks_after = folder, breaks_after

    def __call__(self, tenant, kind, key, payload=None):
        held = sorted(os.listdir(self.folder))
        if kind == "list":
            return 200, rest.json_reply({"data": [{"number": 10 + i, "note": open(f"{self.folder}/{n}").read()}
                                                  for i, n in enumerate(held)] if key == "1" else []})
        if self.breaks_after is not None and len(held) >= self.breaks_after:
            raise SystemExit("stopped")
        with open(f"{self.folder}/{len(held):03}-{tenant}-{key}", "w") as order:
            order.write(f"PED-N {key}/1 and more")
        return 200, rest.json_reply({"data": [{"number": 10 + len(held)}]})


def test_log_ids_are_unique(spark, scratch):
    for _ in range(2):
        jobs._append_log(spark.range(3000).selectExpr("'a' as tenant", "'j' as job", "cast(id as string) as output"), scratch)
    assert spark.read.parquet(f"{scratch}/run_logs").select("log_id").distinct().count() == 6000


class Invoices:
    """Made-up invoicing service that knows the order with id 1."""

    def __call__(self, tenant, kind, key, payload=None):
        if key not in ("1", "I1"):
            return 500, "down"
        return 200, {"sale": '{"data":[{"numero":"S1","numeroLoja":"1"}]}', "invoice": '{"data":[{"id":"I1","numero":"N1"}]}',
                     "detail": '{"data":{"valorNota":5,"valorFrete":1,"itens":[{}]}}'}[kind]
