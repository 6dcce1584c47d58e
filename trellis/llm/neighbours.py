"""Nearest neighbours by cosine with multi-probe p-stable hashing.

Vectors are scaled to length one, so cosine order is distance order. Each of
`TABLES` tables projects a vector on a few Gaussian directions and cuts each
projection into slots; the slots together name a bucket. A query knows how likely
its neighbour at the typical cosine falls into each bucket, visits buckets from
the likeliest down until `SUCCESS` is reached, and ranks the vectors it meets in
any table by their exact cosine.

Several buckets share a group, which is one unit of work, and crowded groups are
split, so memory is bounded even if a third of all vectors are equal. A query that
meets fewer than `k` vectors, or whose `k`-th best lies below the typical cosine,
visits all buckets.

Vectors that are NULL, zero, of another length than most, or hold NULL or
non-finite components take no part. Ties go to the smaller vec_id. Repeated ids
count once, with their best score. No vectors give no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.components import _stored

TABLES = 4
#: Chance, per table, that the buckets visited hold a neighbour at the typical cosine.
SUCCESS = 0.6
BUCKET_ROWS = 512
GROUP_ROWS = 8192
#: Width of a slot; projections of a vector of length one spread by one.
WIDTH = 1.0
EDGE = 4
#: Vectors that the typical cosine of neighbours is estimated from, at most.
SAMPLE = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and components of the vectors that take part."""
    x = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec"))
    whole = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    x = x.where(F.col("vec_id").isNotNull() & whole & F.exists("vec", lambda v: v != 0))
    common = x.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return x.where(F.size("vec") == (common.n if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    largest = np.abs(x).max(axis=1, keepdims=True)
    x = x / largest
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def typical_cosine(vectors: DataFrame, k: int) -> float:
    """Cosine that the k-th neighbour of nine in ten sampled vectors reaches within the sample; lower than among all vectors, so the search is on the safe side."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["vec"]
    x = _unit(np.array(rows.tolist()))
    near = np.sort(x[:256] @ x.T, axis=1)[:, ::-1]
    return float(np.clip(np.quantile(near[:, min(k, len(x) - 1)], 0.1), 0.0, 0.95))


class Tables:
    """Directions, offsets and slot arithmetic of all tables."""

    def __init__(self, dims: int, count: int):
        self.depth = max(1, round(math.log2(max(2, count / BUCKET_ROWS)) / 2))
        self.groups = count // GROUP_ROWS + 1
        random = np.random.default_rng(20)
        self.directions = random.standard_normal((TABLES, dims, self.depth))
        self.offsets = random.uniform(0, WIDTH, (TABLES, self.depth))
        self.places = (2 * EDGE + 1) ** np.arange(self.depth, dtype=np.int64)

    def buckets(self, x: np.ndarray, table: int) -> np.ndarray:
        slots = np.floor((x @ self.directions[table] + self.offsets[table]) / WIDTH)
        return (np.clip(slots, -EDGE, EDGE) + EDGE).astype(np.int64) @ self.places

    def visits(self, x: np.ndarray, table: int, cosine: float, success: float) -> np.ndarray:
        """Buckets from the likeliest down, until their chances add up to `success`.

        A neighbour's projection is normal around cosine * own projection. Dropping the
        unlikeliest starts after each direction keeps the list short; they
        hold at most half of what may be missed.
        """
        edges = np.concatenate([[-math.inf], np.arange(-EDGE + 1, EDGE + 1) * WIDTH, [math.inf]])
        spread = math.sqrt(1 - cosine * cosine)
        codes, chances = np.zeros(1, np.int64), np.ones(1)
        for d, centre in enumerate(cosine * (x @ self.directions[table])):
            below = np.array([0.5 * (1 + math.erf((e - self.offsets[table, d] - centre) / spread / math.sqrt(2))) for e in edges])
            codes = (codes[:, None] + np.arange(2 * EDGE + 1) * self.places[d]).ravel()
            chances = np.outer(chances, np.diff(below)).ravel()
            order = np.argsort(-chances, kind="stable")
            left_out = np.cumsum(chances[order][::-1])[::-1]
            order = order[left_out > (1 - success) / (2 * self.depth)] if success < 1 else order
            codes, chances = codes[order], chances[order]
        needed = np.searchsorted(np.cumsum(chances), success) + 1 if success < 1 else len(codes)
        return codes[:needed]


def _visited(vectors: DataFrame, queries: DataFrame, tables: Tables, k: int, cosine: float, success: float) -> DataFrame:
    """(query_id, vec_id, score): the best k of each query in every group that it visits."""

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch.column("vec")))
                for t in range(TABLES):
                    bucket = tables.buckets(x, t)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), t, np.int32)), pa.array((bucket % tables.groups).astype(np.int32)), pa.array(bucket),
                         batch.column("vec_id"), batch.column("vec")], ["table", "group", "bucket", "vec_id", "vec"])

    def visit(batches):
        for batch in batches:
            rows = []
            for query, vec in zip(batch.column("vec_id").to_pylist(), batch.column("vec").to_pylist()):
                x = _unit(np.array([vec]))[0]
                for t in range(TABLES):
                    codes = tables.visits(x, t, cosine, success)
                    for g in np.unique(codes % tables.groups).tolist():
                        rows.append({"table": t, "group": g, "query_id": query, "query": vec, "buckets": codes[codes % tables.groups == g]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("table", pa.int32()), ("group", pa.int32()), ("query_id", pa.int64()),
                                                             ("query", pa.list_(pa.float64())), ("buckets", pa.list_(pa.int64()))]))

    placed = vectors.mapInArrow(place, "table int, group int, bucket long, vec_id long, vec array<double>")
    # Crowded groups are split by id; each part meets the same queries.
    crowds = placed.groupBy("table", "group").agg((F.count("*") / (2 * GROUP_ROWS)).cast("int").alias("last_part"))
    parted = placed.join(crowds, ["table", "group"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("last_part") + 1).cast("int"))
    asked = queries.mapInArrow(visit, "table int, group int, query_id long, query array<double>, buckets array<long>")
    spread = asked.join(crowds, ["table", "group"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("last_part"))))

    def rank(own: pa.Table, asking: pa.Table) -> pa.Table:
        own, asking = own.combine_chunks(), asking.combine_chunks()
        out = ([], [], [])
        if own.num_rows and asking.num_rows:
            raw, ids = _matrix(own.column("vec").combine_chunks()), own.column("vec_id").to_numpy()
            buckets, wanted = own.column("bucket").to_numpy(), asking.column("buckets").to_pylist()
            lengths, scaled = np.sqrt((raw * raw).sum(axis=1)), _unit(raw)
            queries_ = _matrix(asking.column("query").combine_chunks())
            for query_id, q, codes in zip(asking.column("query_id").to_pylist(), queries_, wanted):
                met = np.flatnonzero(np.isin(buckets, codes) & (ids != query_id))
                if not len(met):
                    continue
                rough = scaled[met] @ _unit(q[None])[0]
                # Rounding must not decide ties: everything near the k-th is scored again, row by row.
                met = met[rough >= np.partition(rough, -min(k, len(met)))[-min(k, len(met))] - 1e-9]
                score = (raw[met] * q).sum(axis=1) / (lengths[met] * math.sqrt((q * q).sum()))
                best = np.lexsort((ids[met], -score))[:k]
                for column, values in zip(out, ([query_id] * len(best), ids[met][best].tolist(), score[best].tolist())):
                    column.extend(values)
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])

    own = parted.select("table", "group", "part", "bucket", "vec_id", "vec").groupBy("table", "group", "part")
    asking = spread.select(F.col("table").alias("t"), F.col("group").alias("g"), F.col("part").alias("p"), "query_id", "query", "buckets")
    return own.cogroup(asking.groupBy("t", "g", "p")).applyInArrow(rank, "query_id long, vec_id long, score double")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors found for each query, its own id left out."""
    vectors = _stored(usable(vectors), "vectors")
    count = vectors.count()
    if not count:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    queries = vectors.join(queries.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct(), "vec_id", "left_semi")
    tables = Tables(len(vectors.first().vec), count)
    cosine = typical_cosine(vectors, k)
    found = _stored(_visited(vectors, queries, tables, k, cosine, SUCCESS), "found")
    # The buckets visited were chosen for neighbours at least that near; others may lie outside them.
    near = found.where(F.col("score") >= cosine).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n"))
    short = _stored(queries.join(near.where(F.col("n") >= min(k, count - 1)), F.col("vec_id") == F.col("query_id"), "left_anti"), "short")
    if not short.isEmpty():
        found = found.unionByName(_visited(vectors, short, tables, k, 0.0, 1.0))
    single = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
