"""Shards cut from a Hilbert curve over several metadata columns.

Each dimension is quantised at its quantiles, so a value that fills a third of
the table takes its share of the grid and no more. Rows are ordered by the
Hilbert index of their grid cell and the order is cut into runs of equal row
counts. Neighbours on the curve are neighbours in every dimension, so a file
covers a narrow range of each column and readers can skip files whichever
column they filter on.

The exact position of a row comes from counts per (cell, id block), not from one
global sort: no task sees more than a block of ids of one cell. NULL dimensions
sort first; NULL ids are spread over blocks by content; identical rows take
consecutive places. Fewer rows than shards leave some shards empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.text import crc32_of

#: Grid resolution: 2^BITS steps in each dimension.
BITS = 3
#: Ids per block; a block of one cell is numbered by one task.
BLOCK_IDS = 1 << 14


def curve_order(dims: int, bits: int) -> list[int]:
    """Hilbert index of every grid cell, cells numbered with the first dimension highest."""
    order = []
    for cell in range(1 << dims * bits):
        x = [cell >> (dims - 1 - d) * bits & (1 << bits) - 1 for d in range(dims)]
        # Undo the rotations and reflections of the nested cubes, from the largest down.
        for level in range(bits - 1, 0, -1):
            low = (1 << level) - 1
            for d in range(dims):
                if x[d] >> level & 1:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[d]) & low
                    x[0] ^= swap
                    x[d] ^= swap
        # What is left is a Gray code over the interleaved bits.
        index, ones = 0, 0
        for level in range(bits - 1, -1, -1):
            for d in range(dims):
                ones ^= x[d] >> level & 1
                index = index << 1 | ones
        order.append(index)
    return order


def _numeric(df: DataFrame, dims: list[str]) -> DataFrame:
    """Dimensions as numbers in the same order; texts by the characters after their common start."""
    texts = [c for c, kind in df.dtypes if c in dims and kind == "string"]
    if not texts:
        return df
    ends = df.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in texts for f in (F.min, F.max)]).first()
    shared = {}
    for c in texts:
        low, high = ends[f"{c}_min"] or "", ends[f"{c}_max"] or ""
        shared[c] = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    key = lambda c: F.conv(F.rpad(F.substring(F.hex(F.encode(F.substring(c, shared[c] + 1, 6), "UTF-8")), 1, 12), 12, "0"), 16, 10)
    return df.withColumns({c: key(c).cast("bigint") for c in texts})


def grid_cell(df: DataFrame, dims: list[str], bits: int = BITS) -> Column:
    """Place on the curve of each row's grid cell; `df` holds numeric dimensions."""
    steps = 1 << bits
    shares = F.array(*[F.lit(i / steps) for i in range(1, steps)])
    cuts = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in dims]).first()
    cell = F.lit(0)
    for c in dims:
        # A value at several quantiles takes the middle of its steps, so hot values keep to one cell.
        level = F.lit(0)
        for cut in sorted(set(cuts[c] or [])):
            level = level + F.when(F.col(c) > cut, sum(x == cut for x in cuts[c])).otherwise(0)
        cell = cell * steps + level
    table = F.split(F.lit(",".join(map(str, curve_order(len(dims), bits)))), ",").cast("array<int>")
    return F.get(table, cell)


def assign(docs: DataFrame, shards: int = 8, dims: tuple[str, ...] = ("source", "lang", "size", "doc_id"), keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, size, text_crc32, curve position, shard and slot within the shard, with the `keep` columns.

    `size` is the text's UTF-8 length plus one. Shards differ by at most one row.
    """
    sized = docs.select(
        *[F.col(c) for c in dict.fromkeys([*dims, "doc_id"]) if c != "size"],
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint").alias("size"),
        crc32_of(F.col("text")).alias("text_crc32"),
        F.struct(*keep).alias("_kept") if keep else F.lit(None).cast("int").alias("_kept"),
    ).withColumn("_id", F.col("doc_id"))
    numeric = _numeric(sized, list(dims))
    placed = numeric.select(
        F.col("_id").alias("doc_id"), "size", "text_crc32", "_kept",
        grid_cell(numeric.select(*dims), list(dims)).alias("curve"),
        F.coalesce(F.floor(F.col("_id") / BLOCK_IDS), -1 - F.shiftright("text_crc32", 20)).alias("_block"),
    )
    counts = placed.groupBy("curve", "_block").agg(F.count("*").alias("n"))
    # At most one row per grid cell, so one task can add them up.
    cells = counts.groupBy("curve").agg(F.sum("n").alias("n")).select(
        "curve",
        (F.sum("n").over(Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("curve").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("earlier", F.sum("n").over(within) - F.col("n")).join(cells, "curve").select(
        "curve", "_block", (F.col("before") + F.col("earlier")).alias("offset"), "total"
    )
    number = F.row_number().over(Window.partitionBy("curve", "_block").orderBy("doc_id", "text_crc32", "size"))
    ranked = placed.withColumn("number", number).join(offsets, ["curve", "_block"]).withColumn(
        "place", F.col("offset") + F.col("number") - 1
    )
    return ranked.withColumn("shard", F.expr(f"cast(place * {shards} div total as int)")).select(
        "doc_id", "size", "text_crc32", "curve", "shard",
        (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"),
        *([F.col("_kept")] if keep else []),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, dims: tuple[str, ...] = ("source", "lang", "size", "doc_id")) -> None:
    """Write the documents as one folder per shard, in curve order within and across its files."""
    placed = assign(docs, shards, dims, tuple(docs.columns)).select("shard", "slot", "_kept")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select(F.col("shard").alias("_shard"), "_kept.*").write.partitionBy("_shard").parquet(path)
