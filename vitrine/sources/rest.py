"""REST replies as a Spark source and sink.

Calls to an outside service (the invoicing service's sale and invoice lookups, the ERP's
order endpoint) run on the executors with ``mapInPandas``: the distinct request keys are
spread over a chosen number of partitions, which also caps the request rate, and each task
calls an injected transport. The replies are landed as rows ``(tenant, kind, key, status,
body, error)`` and parsed afterwards by plain Spark expressions, so a reply is fetched once
and the parsing can be re-run and tested without the network.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = ("tenant string, kind string, key string, status int, body string, "
                "error string")
LOG_TEXT_LIMIT = 200
INTERRUPTED = "interrupted, outcome unknown"

# A transport answers one request: (tenant, kind, key, payload or None) -> (status, body).
Transport = Callable[[str, str, str, "str | None"], tuple[int, str]]


class HttpTransport:
    """Transport over HTTP with a per-request timeout. ``routes`` maps a request kind to
    (method, URL template); the key fills ``{key}`` and a payload is sent as JSON."""

    def __init__(self, routes: dict[str, tuple[str, str]], headers: dict[str, str] | None = None,
                 timeout: float = 20.0):
        self.routes, self.headers, self.timeout = routes, dict(headers or {}), timeout

    def __call__(self, tenant: str, kind: str, key: str, payload: str | None = None):
        import requests
        method, template = self.routes[kind]
        url = template.format(key=key, tenant=tenant)
        resp = requests.request(method, url, headers=self.headers, timeout=self.timeout,
                                data=payload if payload is not None else None)
        return resp.status_code, resp.text


def _tried_before() -> bool:
    """Whether Spark runs this task again after losing an earlier try."""
    context = TaskContext.get()
    return context is not None and context.attemptNumber() > 0


def _call_all(transport: Transport, with_payload: bool):
    def run(batches):
        if with_payload and _tried_before():
            # The lost try may have sent any of these, so none is sent again from here.
            for pdf in batches:
                yield pdf[["tenant", "kind", "key"]].assign(status=None, body=None, error=INTERRUPTED)
            return
        for pdf in batches:
            rows = []
            payloads = pdf["payload"] if with_payload else [None] * len(pdf)
            for tenant, kind, key, payload in zip(pdf["tenant"], pdf["kind"], pdf["key"], payloads):
                try:
                    status, body = transport(tenant, kind, key, payload)
                    if status == 200:
                        rows.append((tenant, kind, key, status, body, None))
                    else:
                        rows.append((tenant, kind, key, status, None,
                                     f"HTTP {status}: {body or ''}"))
                except Exception as exc:  # a failed call is data, not a failed job
                    rows.append((tenant, kind, key, None, None, str(exc)))
            yield pd.DataFrame(rows, columns=["tenant", "kind", "key", "status", "body", "error"])
    return run


def ship(transport: Transport) -> None:
    """Pickle the task code and the transport by value, so executors need neither this
    package nor the transport's module on their import path."""
    from pyspark import cloudpickle
    for name in {__name__, type(transport).__module__, getattr(transport, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def spread(df: DataFrame, partitions: int | None, order=None) -> DataFrame:
    """Spread requests over ``partitions`` tasks (the cap on concurrent calls); with an
    order, as ranges called in that order within each task (the worklist order)."""
    if order is not None:
        parts = [partitions] if partitions else []
        return df.repartitionByRange(*parts, *order).sortWithinPartitions(*order)
    if partitions:
        return df.repartition(partitions, "tenant", "key")
    return df


def fetch_replies(requests_df: DataFrame, transport: Transport,
                  partitions: int | None = None, order=None) -> DataFrame:
    """One landed reply per distinct (tenant, kind, key) request."""
    ship(transport)
    keys = requests_df.select("tenant", "kind", F.col("key").cast("string")).distinct()
    keys = spread(keys, partitions, order)
    return keys.mapInPandas(_call_all(transport, False), REPLY_SCHEMA)


def send_payloads(outbox: DataFrame, transport: Transport,
                  partitions: int | None = None, order=None) -> DataFrame:
    """POST each outbox payload ``(tenant, kind, key, payload)`` and land the reply; with
    an order (ascending order id for dispatch), calls follow it within each task.

    A task that runs again after a lost executor sends nothing: its payloads come back without
    a status, to be looked up at the receiver before anyone sends them again.
    """
    ship(transport)
    out = outbox.select("tenant", "kind", F.col("key").cast("string"), "payload")
    out = spread(out, partitions, order)
    return out.mapInPandas(_call_all(transport, True), REPLY_SCHEMA)


def failure_log(replies: DataFrame, job: str) -> DataFrame:
    """Run-log rows for the failed calls."""
    return (replies.where(F.col("error").isNotNull())
            .select("tenant", F.lit(job).alias("job"),
                    F.concat_ws(" ", F.col("kind"), F.col("key"), F.left("error", F.lit(LOG_TEXT_LIMIT))).alias("output")))


def json_reply(obj) -> str:
    """Serialise a reply body the way a service would send it."""
    return json.dumps(obj, ensure_ascii=False)
