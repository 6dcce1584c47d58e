"""Whiten embeddings: uncorrelated components of variance one, largest variance first.

The covariance is never formed, which would square the condition number. Each task reduces its
centred rows to a triangular factor by QR, block by block, and the factors are reduced
the same way, a few at a time, until one is left. It has the size of a vector squared, whatever
the number of rows. Householder reflections make it bidiagonal, dqds steps find
its singular values to full relative accuracy, and twisted factorisations give the directions.

Entries are quantised first: floor(1024 * entry) + 100000. Sums and deviations are exact
integers; a deviation beyond the range of a long is NULL.

Vectors that are NULL, empty, hold NULL or non-finite entries, or have another length
than most, take no part. Repeated rows count each time. Components without
variance are left out, so equal vectors, a single one or none give no rows. Columns
other than vec_id and embedding are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import _stored

#: Triangular factors that one task reduces to one.
FAN_IN = 16
BLOCK_ROWS = 4096
EPS = float(np.finfo(float).eps)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and quantised entries of the vectors that take part."""
    x = vectors.select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    x = x.where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size("x") > 0))
    common = x.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return x.where(F.size("x") == (common.n if common else 0)).select(
        "vec_id", F.transform("x", lambda v: F.floor(v * 1024).cast("bigint") + 100000).alias("x")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reduced(rows: np.ndarray) -> np.ndarray:
    """The triangular factor R of rows, with R'R = rows'rows."""
    return np.linalg.qr(rows, mode="r")


def triangular_factor(x: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R with R'R = the scatter matrix of the centred rows."""
    dims = len(sums)

    def read(batches):
        from pyspark import TaskContext

        factor = np.zeros((0, dims))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                centred = (n * _matrix(batch.column("x").slice(start, BLOCK_ROWS)) - sums) / n
                factor = _reduced(np.vstack([factor, centred]))
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([factor.tobytes()])], ["part", "factor"])

    def merge(own: pa.Table) -> pa.Table:
        stacked = np.vstack([np.frombuffer(f, float).reshape(-1, dims) for f in own.column("factor").to_pylist()])
        return pa.table({"part": [own.column("part")[0].as_py() // FAN_IN], "factor": [_reduced(stacked).tobytes()]})

    factors = _stored(x.select("x").mapInArrow(read, "part long, factor binary"), "factors")
    while factors.count() > 1:
        groups = factors.groupBy((F.col("part") / FAN_IN).cast("bigint"))
        factors = _stored(groups.applyInArrow(merge, "part long, factor binary"), "factors")
    return np.frombuffer(factors.first().factor, float).reshape(-1, dims)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, with matrix = U B V'."""
    dims = matrix.shape[1]
    a = np.vstack([matrix, np.zeros((max(0, dims - len(matrix)), dims))])
    v = np.eye(dims)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """Unit normal of the mirror that turns x to its first axis; None if it lies there."""
        if not np.any(x[1:]):
            return None
        scale = np.abs(x).max()
        normal = x / scale
        normal[0] += np.copysign(np.sqrt(normal @ normal), normal[0])
        return normal / np.sqrt(normal @ normal)

    for k in range(dims):
        if (normal := reflector(a[k:, k].copy())) is not None:
            a[k:, k:] -= 2 * np.outer(normal, normal @ a[k:, k:])
        if k < dims - 1 and (normal := reflector(a[k, k + 1 :].copy())) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ normal, normal)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ normal, normal)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform; None if the shift lies above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + e_i
        ratio = q_next / total if total else 0.0
        new_q.append(total)
        new_e.append(e_i * ratio)
        d = d * ratio - shift if total else q_next - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds."""
    q, e, found, total = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], [], 0.0
    while len(q) > 1:
        if e[-1] <= EPS * EPS * (total + q[-1]) or e[-1] <= np.finfo(float).tiny:
            found.append(total + q.pop())
            e.pop()
            continue
        # The smaller value of the last two rows is close to the smallest of all, from above.
        half, tail = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
        shift = tail / (half + max(0.0, half * half - tail) ** 0.5) if half else 0.0
        for tried in (shift * (1 - 4 * EPS), shift * 0.9, shift * 0.5, shift * 0.1, 0.0):
            if stepped := _qd_step(q, e, tried):
                (q, e), total = stepped, total + tried
                break
    return np.sort(found + [total + x for x in q])[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, callable]:
    """For B'B - value: the pivots of the factorisations twisted at each place, and the vector that each one gives."""
    n = len(diagonal)
    tiny = EPS * max(EPS * float((diagonal**2).max()), np.finfo(float).tiny)
    d, low = diagonal**2, np.append(upper / diagonal[:-1], 0.0)
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1] or tiny
        up[i] = d[i] * low[i] / pivot
        p[i] = d[i] * (p[i + 1] / pivot if low[i] else 1.0) - value

    def vector(twist: int) -> np.ndarray:
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        return z / np.sqrt(z @ z)

    return np.abs(s + p + value), vector


def directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a matrix and its right singular vectors as columns: the `count` largest, as far as they are not zero."""
    diagonal, upper, v = bidiagonalise(factor)
    largest = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    if not largest:
        return np.zeros(0), np.zeros((len(v), 0))
    # A zero on the diagonal would break the factorisations; a change below rounding does not matter.
    diagonal = np.where(np.abs(diagonal) < EPS * largest, EPS * largest, diagonal)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > values[0] * len(v) ** 2 * EPS**2 * 100]
    found = []
    for k, value in enumerate(values):
        pivots, vector = _twisted(diagonal, upper, value)
        near = [z for z, other in zip(found, values) if other - value < 1e-3 * value]
        # Among close values, take the best twist whose vector is not yet spanned by theirs.
        for twist in np.argsort(pivots, kind="stable"):
            z = vector(int(twist))
            for _ in range(2):
                for other in near:
                    z = z - other * (other @ z)
            if (length := np.sqrt(z @ z)) > 0.1:  # not so if it overflowed
                break
        found.append(z / length)
    return values, v @ np.array(found).T


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """vec_id, n, deviation, whitened (array), explained (array) and identity_error for each vector that takes part.

    `deviation` is the squared distance to the mean, times n squared. `identity_error`
    is the largest difference between the covariance of the whitened values and the identity.
    """
    x = _stored(usable(vectors), "quantised")

    def add_up(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([_matrix(batch.column("x")).sum(axis=0)])], ["n", "sums"])

    partial = _stored(x.select("x").mapInArrow(add_up, "n long, sums array<long>"), "sums")
    n = partial.agg(F.sum("n")).first()[0] or 0
    sums = np.array([r.s for r in partial.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()], np.int64)
    factor = triangular_factor(x, n, sums) if n else np.zeros((0, 1))
    values, basis = directions(factor, count) if n else (np.zeros(0), np.zeros((1, 0)))
    to_unit = basis / np.sqrt(values / max(n, 1))

    def project(batches):
        for batch in batches:
            apart = n * _matrix(batch.column("x")) - sums if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            deviation, rough = (apart * apart).sum(axis=1), (apart.astype(float) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.int64(), mask=rough > 9.2e18), pa.array(list(apart / n @ to_unit), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    kind = x.schema["vec_id"].dataType.simpleString()
    done = x if len(values) else x.limit(0)
    done = _stored(done.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>"), "whitened")
    pairs = [F.abs(F.covar_pop(F.get("whitened", i), F.get("whitened", k)) - int(i == k)) for i in range(len(values)) for k in range(i + 1)]
    error = done.agg(F.array_max(F.array(*pairs))).first()[0] if pairs else None
    shares = (values / (factor**2).sum()).tolist() if len(values) else []
    return done.select(
        "vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", F.lit(shares).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
