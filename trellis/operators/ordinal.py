"""Positions and keep-one-row-per-key selections that scale past one task.

A global `row_number()` gathers every row into one task. The functions here
split the ordering into ranges first: rows are ranked inside each range by a
window partitioned on the range, and a cumulative count over the (small,
bounded) table of range sizes turns local ranks into global positions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The table of range sizes never has more rows than this, so it is always
# cheap to broadcast and to sum cumulatively in one task.
MAX_RANGES = 4096


def keep_first(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest `order`.

    A hash aggregate with map-side partial aggregation, so a key held by many
    rows is reduced before the shuffle. Returns keys, values and `order`.
    """
    picked = F.min_by(F.struct(*values, order), F.col(order)).alias("_w")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*values, order]])


def keep_last(df: DataFrame, keys: list[str], order: str, values: list[str], first: str) -> DataFrame:
    """One row per key: the values of the row with the largest `order`.

    Also returns, as `first`, the smallest `order` of the key.
    """
    picked = F.max_by(F.struct(*values, order), F.col(order)).alias("_w")
    return (
        df.groupBy(*keys)
        .agg(picked, F.min(order).alias(first))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*values, order]], first)
    )


def value_range(df: DataFrame, order: str) -> tuple[int, int] | None:
    """Smallest and largest value of an integer column; None when it has none."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    return None if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def dense_positions(
    df: DataFrame, order: str, out: str, bounds: tuple[int, int] | None = None, known: bool = False
) -> DataFrame:
    """Add `out` = 1-based position of each row by an integer column of distinct values.

    The value range is cut into at most MAX_RANGES equal ranges; each range
    is ranked by its own window task, offset by the sizes of the ranges
    before it. Because the values are distinct integers, a range never holds
    more rows than its width, (hi - lo + 1) / MAX_RANGES, however the values
    cluster. Deterministic, so a recomputed task yields the same positions.
    `bounds` (with `known=True`) passes a value range already computed.
    """
    if not known:
        bounds = value_range(df, order)
    if bounds is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    lo, hi = bounds
    width = max(1, math.ceil((hi - lo + 1) / MAX_RANGES))
    ranged = df.withColumn("_range", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy(order)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + F.row_number().over(local)).cast("bigint"))
        .drop("_range", "_offset")
    )


def stored_positions(table: DataFrame, out: str) -> DataFrame:
    """Add `out` = 1-based position of each row of a Parquet table that was written sorted.

    A sorted write puts its ranges into part files in name order, so a row's place is
    its index in the file after the rows of the files before it. Nothing is sorted or
    moved. `table` must be the table as read, before any filter. The offsets have one row per file.
    """
    file = F.col("_metadata.file_path")
    sizes = table.groupBy(file.alias("_file")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    indexed = table.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_index"))
    return (
        indexed.join(F.broadcast(offsets), "_file")
        .withColumn(out, (F.col("_offset") + F.col("_index") + F.lit(1)).cast("bigint"))
        .drop("_file", "_index", "_offset")
    )


def sorted_positions(df: DataFrame, order: list, out: str) -> DataFrame:
    """Add `out` = 1-based position of each row in a total order over any columns.

    The data is range-partitioned and sorted on the order, tagged with its
    partition and row index, and checkpointed to the shared checkpoint folder,
    so the tags stay fixed if a task is recomputed. Partition sizes, one row
    per partition, give each partition's offset. The order should make rows
    distinct (end it with columns that tell identical rows apart): many
    identical rows can then be spread over several sort ranges, and each
    row's range depends on its data alone.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_tag", 33)).withColumn(
        "_index", F.col("_tag").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_index") + F.lit(1)).cast("bigint"))
        .drop("_tag", "_part", "_index", "_offset")
    )
