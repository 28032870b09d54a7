"""The run log: one text row per job run and tenant, and its newest-first listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_history(logs: DataFrame, tenant: str, term: str, k: int = 20) -> DataFrame:
    """The ``k`` newest entries of one tenant whose job name contains ``term``, ignoring
    case. '_' and '%' in the term keep their wildcard meaning, as in SQL ``ILIKE``. Entries
    without a time sort first, as the store database lists them."""
    if not term:
        raise ValueError("a job name term is required")
    return (logs.where((F.col("tenant") == tenant) & F.col("job").ilike(f"%{term}%"))
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("log_id").desc())
            .limit(k))


def run_health(logs: DataFrame) -> DataFrame:
    """Per tenant and job, case ignored: runs, failed runs, the times of the last run and the
    last clean one, and how many runs failed since. A run failed if its output reports an
    error; runs are ordered by time, then log id."""
    failed = F.coalesce(F.lower("output").rlike("erro|falha"), F.lit(False))
    runs = logs.select("tenant", F.lower("job").alias("job"), failed.alias("_failed"), "created_at",
                       F.struct("created_at", "log_id").alias("_at"))
    clean = runs.where(~F.col("_failed")).groupBy("tenant", "job").agg(F.max("_at").alias("_clean"))
    return (runs.join(clean, ["tenant", "job"], "left").groupBy("tenant", "job")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if("_failed").alias("failed"),
                 F.max("created_at").alias("last_run"), F.max("_clean.created_at").alias("last_clean"),
                 F.count_if(F.col("_failed") & F.coalesce(F.col("_at") > F.col("_clean"), F.lit(True)))
                 .alias("failing")))
