"""Generic relational building blocks: one row per key, keyed patches, load-time
conformance, dense ids and positions without single-task windows, and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import saved


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            values: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest, returning ``values``.

    Written as ``max(struct(order..., values...))`` so Spark aggregates partially before
    the shuffle: a hot key is reduced on every map task instead of being sorted whole in
    one reducer. For "smallest wins" pass a negated order column. Rows equal in the whole
    order tuple must be copies, or the winner among them is the greatest value tuple.
    """
    parts = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(v) for v in values]
    return (df.groupBy(*keys).agg(F.max(F.struct(*parts)).alias("_w"))
            .select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values]))


def apply_patch(base: DataFrame, patch: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Keyed update: rows of ``base`` whose key is in ``patch`` take the patch's values of
    ``columns`` (NULL included); other rows are unchanged and no row is inserted.

    The patch must hold one row per key. The result is a new table version; it is never
    written over the table it was read from.
    """
    renamed = patch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                           F.lit(True).alias("_hit"))
    joined = base.join(renamed, list(keys), "left")
    out = []
    for c in base.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def first_violation(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first broken rule in order, or NULL when the row is valid."""
    expr = F.lit(None).cast("string")
    for name, broken in reversed(list(rules)):
        expr = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]],
                reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Conform rows to a table's limits: ``(valid, rejected)``, the rejected rows carrying
    the first broken rule. Both come from one tagged frame, so the plan is shared."""
    tagged = df.withColumn(reason_col, first_violation(rules))
    valid = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.where(F.col(reason_col).isNotNull())
    return valid, rejected


def length_over(c: str, limit: int) -> Column:
    """True when text column ``c`` has more than ``limit`` characters."""
    return F.length(F.col(c)) > limit


def assign_row_ids(df: DataFrame, order: Sequence[str], id_col: str = "row_id",
                   start: int = 1) -> DataFrame:
    """Dense surrogate ids ``start..`` in ``order`` without a single-task global window."""
    numbered = ordered_positions(df, [], [F.col(c) for c in order], id_col)
    return numbered.withColumn(id_col, F.col(id_col) + F.lit(start - 1))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row count ``n``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row (a foreign-key check)."""
    return child.join(parent.select(*keys), list(keys), "left_anti")


def ordered_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                      out_col: str = "position") -> DataFrame:
    """1-based position of each row in ``order`` within its group, for few, large groups
    (a tenant, a worklist) where a window partitioned by the group would put a whole group
    on one task.

    Rows are range-partitioned on (groups, order), sorted and saved with their place; a row's
    position is its place in the partition plus the rows of the same group in earlier
    partitions. The counts are taken from the saved rows, so both always speak of the same
    partitions. Only one count per (partition, group) is aggregated and broadcast. ``order``
    must be a total order within a group, or rows equal in it are numbered as they come.
    """
    keys = [F.col(g) for g in groups] + list(order)
    place = F.monotonically_increasing_id()
    tagged = saved(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_place", place))
    tagged = (tagged.withColumn("_part", F.shiftright("_place", 33))
              .withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_place").alias("_first"))
    before = (Window.partitionBy(*groups).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups],
                            "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_part") == F.col("_p")
    for g in groups:
        same = same & tagged[g].eqNullSafe(F.col(f"_g_{g}"))
    return (tagged.join(F.broadcast(offsets), same)
            .withColumn(out_col, F.col("_offset") + F.col("_place") - F.col("_first") + 1)
            .select(*df.columns, out_col))
