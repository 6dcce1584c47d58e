"""What each filter of a corpus removes, for every order in which the filters can run.

Each text fails some of five filters, which gives it one of 32 masks. For a mask,
the outcome at every step of every order (600 steps) is fixed, so it is laid out
once as a big integer with a 64-bit field per step. Adding up the integers of a
part's documents counts all steps at once. A field never reaches into the next one,
because it counts documents, and their number fits a 64-bit integer.

Filters: A under 100 words; B fewer than 80 distinct words per 100; C more than 10
capitals (A-Z) per 100 characters; D holds one of `#$%&*|`; E equal to the text of
a document with a smaller id, removed or not.

NULL texts count as empty. A row without a doc_id is nobody's copy and nobody copies it;
rows that share an id are not copies of each other. A document is good (toxic) if
any label row of its id says so. Columns other than doc_id, text and lang are
ignored. No documents give no rows.
"""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import _stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: The filter that runs at each of the 600 steps, order by order.
RUNNING = "".join(ORDERS)
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = re.compile(rb"[#$%&*|]")
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_alone(text: str | None) -> int:
    """Bits of the filters A to D that a text fails by itself."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text or "")) << 2
        | (SYMBOLS.search(data) is not None) << 3
    )


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language) and `failed`, the bits of all filters that each document fails."""

    def read(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(failed_alone, texts), pa.int32()),
                 pa.array([xxhash.xxh3_128_digest((t or "").encode("utf-8", "surrogatepass")) for t in texts], pa.binary())],
                ["doc_id", "part", "failed", "sign"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    seen = _stored(rows.mapInArrow(read, "doc_id long, part string, failed int, sign binary"), "judged")
    # The first document of each text. Joining on its id as well spreads the copies of a frequent text.
    first = seen.groupBy("sign").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return seen.join(first, ["doc_id", "sign"], "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(F.when(copied, 16).otherwise(0)).alias("failed")
    )


def outcomes() -> dict[str, list[int]]:
    """For each measure, the packed integer of every mask: its outcome at all 600 steps."""
    fields = {name: np.zeros((32, len(RUNNING)), "<u8") for name in ("kept", "removed", "redundant", "unique_fails")}
    for mask in range(32):
        for at, letter in enumerate(RUNNING):
            step = at % len(FILTERS)
            fails = mask >> FILTERS.index(letter) & 1
            gone = any(mask >> FILTERS.index(x) & 1 for x in RUNNING[at - step : at])
            fields["kept"][mask, at] = not (fails or gone)
            fields["removed"][mask, at] = fails and not gone
            fields["redundant"][mask, at] = fails and gone
            fields["unique_fails"][mask, at] = mask == 1 << FILTERS.index(letter)
    return {name: [int.from_bytes(row.tobytes(), "little") for row in table] for name, table in fields.items()}


def audit(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order and step: documents kept, removed, already gone, failing this filter alone, and lost good and toxic ones.

    `shapley` adds up what the filter removes over all orders, whatever its step.
    """
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = judged.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    packed = outcomes()
    measures = {
        "kept": ("kept", "n"), "removed": ("removed", "n"), "redundant": ("redundant", "n"), "unique_fails": ("unique_fails", "n"),
        "good_lost": ("removed", "good"), "toxic_lost": ("removed", "toxic"),
    }

    def add_up(own: pa.Table) -> pa.Table:
        rows, columns = own.to_pylist(), {}
        for name, (outcome, weight) in measures.items():
            total = sum(r[weight] * packed[outcome][r["failed"]] for r in rows)
            columns[name] = np.frombuffer(total.to_bytes(8 * len(RUNNING), "little"), "<i8")
        running = np.array(list(RUNNING))
        columns["shapley"] = sum(np.where(running == f, columns["removed"][running == f].sum(), 0) for f in FILTERS)
        steps = len(FILTERS)
        place = {
            "part": pa.array([rows[0]["part"]] * len(RUNNING)),
            "filter_order": pa.array([order for order in ORDERS for _ in range(steps)]),
            "step": pa.array([1 + at % steps for at in range(len(RUNNING))], pa.int32()),
        }
        return pa.table(place | columns)

    # At most 32 rows per part, one per mask.
    return counts.groupBy("part").applyInArrow(add_up, RESULT)
