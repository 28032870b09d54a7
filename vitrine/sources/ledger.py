"""Send ledger: what was about to be sent, and what came of it.

Every send is noted as an intent before the first request goes out, and settled by its reply. If
a job stops in between, its intents stay unsettled, and the next job knows which orders the
receiver may hold without having said so. Both logs are split by day, so a job reads only the days
since its oldest open order was placed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import saved
from vitrine.sources import rest, sinks

_INTENT = ["tenant", "key", "reply_id"]
_INTENTS = "tenant string, key string, reply_id long, sent_on date"


class SendLedger:
    """The ledger kept under ``<root>_intents`` and ``<root>_replies``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.intents, self.replies = f"{root.rstrip('/')}_intents", f"{root.rstrip('/')}_replies"

    def _append(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("append").partitionBy("sent_on").parquet(path)

    def send(self, outbox: DataFrame, transport: rest.Transport, partitions: int | None = None,
             order=None) -> DataFrame:
        """Note the payloads (tenant, kind, key, payload), send them and keep the replies, which
        are returned.

        The payloads are saved as the tasks will send them. The sending stage then depends on no
        shuffle, so Spark never starts it anew, and a task that it repeats is known to be one.
        """
        outbox = saved(rest.spread(outbox, partitions, order))
        send_id = self.spark.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
        stamp = {"reply_id": F.lit(send_id), "sent_on": F.to_date(F.timestamp_micros(F.lit(send_id)))}
        empty = outbox.isEmpty()
        if not empty:
            self._append(outbox.select("tenant", F.col("key").cast("string").alias("key")).withColumns(stamp),
                         self.intents)
        replies = saved(rest.send_payloads(outbox, transport).withColumns(stamp))
        if not empty:
            self._append(replies, self.replies)
        return replies.drop("sent_on")

    def history(self, since: dt.date | None = None) -> DataFrame | None:
        """One row per send noted on or after ``since``: tenant, key, reply_id (greater is newer),
        status and body, both null where no reply is known. None before the first send."""
        if not sinks.exists(self.spark, self.intents):
            return None
        day = F.lit(True) if since is None else F.col("sent_on") >= F.lit(since)
        sends = self.spark.read.schema(_INTENTS).parquet(self.intents).where(day).select(*_INTENT)
        if not sinks.exists(self.spark, self.replies):
            return sends.withColumns({"status": F.lit(None).cast("int"), "body": F.lit(None).cast("string")})
        replies = self.spark.read.schema(f"{rest.REPLY_SCHEMA}, reply_id long, sent_on date").parquet(self.replies).where(day).select(*_INTENT, "status", "body")
        return sends.join(replies, _INTENT, "left")
