"""The set-based keyed merge (upsert) that replaces one MERGE statement per row.

The source holds one row per key. Target rows whose key equals a source key
take the source's values in the updated columns (a NULL from the source
overwrites); all other target rows and columns pass through unchanged.
Source keys absent from the target become new rows, with insert-only values
and, when the target has one, a new id above every existing id, increasing
with the source's ordinal. Keys compare with plain equality, so a NULL key
never matches.

The result carries a `_merge` column ('inserted', 'updated' or
'unchanged') so a writer can count outcomes in the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.operators.ordinal import dense_positions

MERGE_FLAG = "_merge"


@dataclass(frozen=True)
class MergeSpec:
    """How one target is merged: its key, updated columns, id and column order."""

    keys: tuple[str, ...]
    updates: tuple[str, ...]
    columns: tuple[str, ...]
    id_column: str | None = None
    order_column: str | None = None
    insert_only: dict[str, Column] = field(default_factory=dict)


def _id_start_and_order_range(
    target: DataFrame, new_rows: DataFrame, spec: MergeSpec
) -> tuple[int, tuple[int, int] | None]:
    """The first free id and the new rows' ordinal range, fetched in one job.

    Two single-row aggregates are stacked, so the driver receives two rows.
    """
    order, id_col = spec.order_column, spec.id_column
    none = F.lit(None).cast("bigint")
    stats = new_rows.agg(
        F.min(order).cast("bigint").alias("lo"), F.max(order).cast("bigint").alias("hi"), none.alias("top")
    ).unionByName(
        target.agg(none.alias("lo"), none.alias("hi"), F.max(id_col).cast("bigint").alias("top"))
    ).collect()
    lo = next((r["lo"] for r in stats if r["lo"] is not None), None)
    hi = next((r["hi"] for r in stats if r["hi"] is not None), None)
    top = next((r["top"] for r in stats if r["top"] is not None), None)
    start = 1 if top is None else int(top) + 1
    return start, (None if lo is None else (int(lo), int(hi)))


def merge(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Upsert `source` into `target`; see the module docstring.

    `source` must have the key columns, the updated columns and, when new ids
    are assigned, the order column. It is read three times, so pass a stored
    table. New ids start above every existing one (at 1 for an empty target).
    """
    src = source.select(
        *spec.keys,
        *[F.col(c).alias(f"_src_{c}") for c in spec.updates],
        F.lit(True).alias("_matched"),
    )
    # A target row with a NULL key part can match nothing. Such rows bypass the
    # join: they would otherwise all hash to one shuffle partition.
    has_key = F.lit(True)
    for k in spec.keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = target.where(has_key)
    joined = keyed.join(src, list(spec.keys), "left")
    matched = F.col("_matched").eqNullSafe(True)
    kept = joined.select(
        *[
            F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c) if c in spec.updates else F.col(c)
            for c in spec.columns
        ],
        F.when(matched, F.lit("updated")).otherwise(F.lit("unchanged")).alias(MERGE_FLAG),
    )
    unkeyed = target.where(~has_key).select(*spec.columns, F.lit("unchanged").alias(MERGE_FLAG))

    # Target keys may repeat; reduced to distinct keys (map-side first), so the
    # anti join never holds one key's many rows on its unsplittable side.
    new_rows = source.join(keyed.select(*spec.keys).distinct(), list(spec.keys), "left_anti")
    if spec.id_column is not None:
        start, bounds = _id_start_and_order_range(target, new_rows, spec)
        new_rows = dense_positions(
            new_rows, spec.order_column, "_position", bounds=bounds, known=True
        ).withColumn(spec.id_column, F.col("_position") + F.lit(start - 1))
    types = dict(target.dtypes)
    inserted = new_rows.select(
        *[
            (spec.insert_only[c] if c in spec.insert_only else F.col(c)).cast(types[c]).alias(c)
            for c in spec.columns
        ],
        F.lit("inserted").alias(MERGE_FLAG),
    )
    return kept.unionByName(unkeyed).unionByName(inserted)


def outcome_counts() -> list[Column]:
    """Aggregates counting merge outcomes, for `DataFrame.observe`."""
    flag = F.col(MERGE_FLAG)
    return [
        F.count_if(flag == "inserted").alias("inserted"),
        F.count_if(flag == "updated").alias("updated"),
        F.count_if(flag == "unchanged").alias("unchanged"),
    ]
