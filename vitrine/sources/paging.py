"""Paged lists of an outside service, fetched page by page until they end.

Pages are asked for in waves that grow with the list. Each wave is written to a folder of its own
before the next one starts, so a stopped run loses at most one wave, and a later run asks only for
the pages that haven't landed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import rest, sinks

PAGE_SCHEMA = "tenant string, page long, status int, body string, requests int"
FIRST_WAVE, LARGEST_WAVE = 16, 4096


def entries_of(body: str | None) -> list | None:
    """The entries of a page's body, or None if it is no page."""
    try:
        data = json.loads(body or "")["data"]
    except (ValueError, TypeError, KeyError):
        return None
    return data if isinstance(data, list) else None


def _ask(transport: rest.Transport, kind: str, attempts: int):
    def run(batches):
        for pdf in batches:
            rows = []
            for tenant, page in zip(pdf["tenant"], pdf["page"]):
                for n in range(1, attempts + 1):
                    try:
                        status, body = transport(tenant, kind, str(page), None)
                    except Exception as exc:  # a failed call is data, not a failed job
                        status, body = None, str(exc)
                    if status == 200 and entries_of(body) is not None:
                        break
                    status = None if status == 200 else status
                rows.append((tenant, page, status, body, n))
            yield pd.DataFrame(rows, columns=["tenant", "page", "status", "body", "requests"])
    return run


class PagedList:
    """The list ``kind`` of each tenant, landed under ``root`` as ``run=<n>/wave=<n>``."""

    def __init__(self, spark: SparkSession, root: str, kind: str, tenants: Sequence[str]):
        self.spark, self.root, self.kind, self.tenants = spark, root.rstrip("/"), kind, list(tenants)

    def _answers(self) -> DataFrame:
        """Every page's last answer in each wave; none before the first wave."""
        waves = [f"{self.root}/run={run}/wave={wave}" for run in self._numbers(self.root, "run")
                 for wave in self._numbers(f"{self.root}/run={run}", "wave")
                 if sinks.exists(self.spark, f"{self.root}/run={run}/wave={wave}/_SUCCESS")]
        if not waves:
            return self.spark.createDataFrame([], f"{PAGE_SCHEMA}, run int")
        return self.spark.read.schema(f"{PAGE_SCHEMA}, run int").option("basePath", self.root).parquet(*waves)

    def _numbers(self, folder: str, name: str) -> list[int]:
        fs, path, _ = sinks.filesystem(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{name}="))

    def pages(self) -> DataFrame:
        """The landed pages: tenant, page, body, run (in which it landed) and requests (all made)."""
        answers, landed = self._answers(), F.col("status") == 200
        return (answers.groupBy("tenant", "page").agg(
            F.min_by("body", F.when(landed, F.col("run"))).alias("body"), F.min(F.when(landed, F.col("run"))).alias("run"),
            F.sum("requests").cast("int").alias("requests")).where(F.col("run").isNotNull()))

    def ended(self) -> bool:
        """Whether every tenant's list has answered with an empty page."""
        ends = self._answers().where((F.col("status") == 200) & _is_empty()).select("tenant").distinct()
        return ends.count() == len(set(self.tenants))

    def missing(self) -> DataFrame:
        """(tenant, page) of the pages asked for in vain that lie before the tenant's last landed one
        or, while no page has answered empty, anywhere."""
        landed = F.col("status") == 200
        asked = self._answers().groupBy("tenant", "page").agg(
            F.max(F.coalesce(landed, F.lit(False))).alias("_landed"), F.max(landed & _is_empty()).alias("_empty"))
        ends = asked.groupBy("tenant").agg(F.min(F.when(F.col("_empty"), F.col("page"))).alias("_end"))
        return asked.join(ends, "tenant").where(~F.col("_landed") & (F.col("_end").isNull() | (F.col("page") < F.col("_end")))
                                                ).select("tenant", "page")

    def fetch(self, transport: rest.Transport, attempts: int = 3, partitions: int = 8) -> DataFrame:
        """Ask for the pages that haven't landed, each at most ``attempts`` times, then for further
        ones until each tenant's list answers with an empty page. Returns the pages still missing."""
        rest.ship(transport)
        run = max(self._numbers(self.root, "run"), default=0) + 1
        state = {r.tenant: r for r in self._answers().where(F.col("status") == 200).groupBy("tenant").agg(
            F.max(F.when(~_is_empty(), F.col("page"))).alias("last"), F.max(_is_empty()).alias("ended")).collect()}
        todo = self.missing()
        at = {t: (state[t].last or 0) + 1 if t in state else 1 for t in self.tenants if not (t in state and state[t].ended)}
        wave = 0
        while at or (wave == 0 and not todo.isEmpty()):
            width = min(max([FIRST_WAVE, *at.values()]), LARGEST_WAVE)
            ranges = self.spark.createDataFrame(list(at.items()), "tenant string, first long").select(
                "tenant", F.explode(F.sequence("first", F.col("first") + width - 1)).alias("page"))
            asked = (ranges.unionByName(todo) if wave == 0 else ranges).distinct().repartition(partitions, "tenant", "page")
            path = f"{self.root}/run={run}/wave={wave}"
            asked.mapInPandas(_ask(transport, self.kind, attempts), PAGE_SCHEMA).write.parquet(path)
            answers = self.spark.read.schema(PAGE_SCHEMA).parquet(path).where(F.col("status") == 200)
            found = {r.tenant: r.ended for r in answers.groupBy("tenant").agg(F.max(_is_empty()).alias("ended")).collect()}
            # A wave without any answer means that the service is down; the next run goes on from here.
            at = {t: first + width for t, first in at.items() if found.get(t) is False}
            wave += 1
        return self.missing()


def _is_empty():
    return F.size(F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")) == 0
