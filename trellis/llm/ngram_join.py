"""Join texts whose word n-gram sets have a Jaccard similarity of 0.75 or more.

A text's set holds its distinct five-word shingles (the whole word sequence, if
shorter). Equal sets form one class, and classes are compared:

* Elements have one global order, rare ones first, so similar sets must share
  elements near the start. Frequencies come from a fixed-size sketch over all
  texts; it steers the order and the work, never the result.
* Light (small) sets list every two-element subset of their first elements and
  meet on whole subsets, which unrelated texts hardly ever share.
* Heavy (large) sets would have too many subsets; they scan the inverted lists of
  single first elements. The boundary is the size at which listing subsets
  starts to cost more than reading the lists the sketch predicts.

In a list of many near copies each set is first compared with the one that
shares most, and then only with sets that are not connected to it yet, so a
large group costs its size rather than its square. Every comparison counts
shared elements of the whole sets.

NULL, empty and blank texts have an empty set and link with nothing. Rows that
share a doc_id count as one document. A row without a doc_id belongs to the
component of an equal text that has one, or to none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import _stored, connected

WORDS = 5
#: Counters of the frequency sketch.
SLOTS = 1 << 18
#: Odd multipliers that tell the word positions of a shingle apart.
PLACES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit codes of a text's distinct shingles; A-Z count as a-z, ASCII white space separates words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(words) - WORDS + 1
    mixed = np.zeros(last, np.uint64)
    for i, factor in enumerate(PLACES):
        mixed += codes[i : last + i] * np.uint64(factor)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(PLACES[0]) >> np.uint64(64 - 18)).astype(np.int64)


def frequency_sketch(docs: DataFrame) -> np.ndarray:
    """How many sets hold an element of each slot, over all texts."""

    def count(batches):
        total, waiting, held = np.zeros(SLOTS, np.int64), [], 0
        for batch in batches:
            for text in batch.column("text"):
                waiting.append(_slots(shingles(text.as_py())))
                held += len(waiting[-1])
                if held > 4 * SLOTS:
                    total += np.bincount(np.concatenate(waiting), minlength=SLOTS)
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    # At most SLOTS rows, whatever the corpus.
    found = counts.toPandas()
    total = np.zeros(SLOTS, np.int64)
    total[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def light_limit(sketch: np.ndarray) -> int:
    """Largest set that lists subsets: p(p-1)/2 subsets must cost no more than p lists of the expected length.

    A list holds the posting itself and those of other sets. Counts of slots
    spread more than chance when elements repeat, and variance over mean is the
    expected list length. Slots above the median are left out: their elements
    come last in the order and are seldom looked up.
    """
    middle = float(np.median(sketch)) or 1.0
    low = sketch[sketch <= middle]
    length = 1 + float(np.mean((middle - low) ** 2)) / middle
    size = 3
    while True:
        first = size + 1 - _least(size + 1) + 2
        if first * (first - 1) / 2 > (first - 1) * (1 + length):
            return size
        size += 1


def _least(size: int) -> int:
    """Elements a set of this size must share with any similar set."""
    return -(-3 * size // 4)


def keys_of(codes: np.ndarray, sketch: np.ndarray, light: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Keys under which a set meets similar ones, and how many elements come before each key's last.

    Without subsets those numbers are the keys' own places, and None stands for them.
    """
    size = len(codes)
    order = np.lexsort((codes, sketch[_slots(codes)]))
    spare = size - _least(size)
    keys, places = [], []
    if size <= light:
        first = codes[order[: spare + 2]]
        i, j = np.triu_indices(len(first), 1)
        keys.append(first[i] * np.uint64(PLACES[1]) + first[j] * np.uint64(PLACES[2]) | np.uint64(1))
        places.append(j - 1)
    if size >= _least(light + 1):
        # Heavy sets, and light ones large enough to resemble a heavy one.
        keys.append(codes[order[: spare + 1]] & ~np.uint64(1))
        places.append(np.arange(spare + 1))
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    return np.concatenate(keys).view(np.int64), np.concatenate(places).astype(np.int32) if size <= light else None


def _signed(docs: DataFrame, sketch: np.ndarray, light: int) -> DataFrame:
    """Per row: doc_id, size and signature of the set, and its keys."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def sign(batches):
        for batch in batches:
            ids, sizes, signs, keys, places = [], [], [], [], []
            for text in batch.column("text"):
                codes = shingles(text.as_py())
                k, p = keys_of(codes, shared.value, light)
                sizes.append(len(codes))
                signs.append(xxhash.xxh3_128_digest(codes.tobytes()))
                keys.append(k)
                places.append(p)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(signs, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "size", "sign", "keys", "places"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id long, size int, sign binary, keys array<long>, places array<int>")


def _overlap(size_a: Column, size_b: Column) -> Column:
    """Elements that two sets of these sizes must share."""
    return F.ceil(3 * (size_a + size_b) / 7)


def _named_in(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose `id` stands in a pair (a, b), and perhaps a few others.

    Ids are reduced to a fixed number of slots, small enough to send to every
    task, so rows in no pair are left out before anything is shuffled.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS * 4))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot.alias("slot")).distinct()
    return rows.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").drop("slot")


def _promising(signed: DataFrame, pairs: DataFrame, light: int) -> DataFrame:
    """Leave out pairs (a, b) whose sizes differ too much, and heavy ones that share too few of their first elements.

    Common elements up to the earlier end of the two stored starts are in both;
    beyond it, at most the rest of that set can be common.
    """
    starts = _named_in(pairs, signed.select(F.col("doc_id").alias("id"), "size", "keys"))
    sides = [starts.select(*[F.col(c).alias(f"{c}_{x}") for c in starts.columns]) for x in "ab"]
    joined = pairs.join(sides[0], F.col("a") == F.col("id_a")).join(sides[1], F.col("b") == F.col("id_b"))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    beyond = F.greatest(F.col("size_a") - F.size("keys_a"), F.col("size_b") - F.size("keys_b"))
    enough = F.size(F.array_intersect("keys_a", "keys_b")) + beyond >= _overlap(F.col("size_a"), F.col("size_b"))
    return joined.where((4 * small >= 3 * large) & ((small <= light) | enough)).select("a", "b").distinct()


def _similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    def read(batches):
        for batch in batches:
            sets = [shingles(t.as_py()).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "codes"])

    near = _named_in(pairs, docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("id"), "text"))
    sets = _stored(near.mapInArrow(read, "id long, codes array<long>"), "sets")
    left, right = (sets.select(F.col("id").alias(c), F.col("codes").alias(f"{c}_codes")) for c in "ab")
    shared = F.size(F.array_intersect("a_codes", "b_codes"))
    union = F.size("a_codes") + F.size("b_codes") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= 75 * union).select("a", "b")


def link(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, size of its set (n_shingles) and component_id, the smallest doc_id it is linked to."""
    sketch = frequency_sketch(docs)
    light = light_limit(sketch)
    signed = _stored(_signed(docs, sketch, light), "signed")
    classes = signed.where("size > 0 and doc_id is not null").groupBy("sign").agg(
        F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("keys").alias("keys"), F.first("places").alias("places")
    )
    compare = lambda pairs: _similar(docs, _stored(_promising(signed, _stored(pairs, "candidates"), light), "pairs"))
    postings = classes.select("node", "size", "places", F.posexplode("keys").alias("at", "key")).select(
        "key", "node", "size", F.coalesce(F.get("places", F.col("at")), F.col("at")).alias("place")
    )
    lists = postings.groupBy("key").agg(F.count("*").alias("n"), F.min("size").alias("least")).where("n > 1")
    # With the smallest partner in the list, this many elements must still follow to reach the overlap.
    near = F.col("place") <= F.col("size") - _overlap(F.col("size"), F.col("least"))
    live = _stored(postings.join(lists, "key").where(near).select("key", "node", "size", "place", "n"), "postings")

    # First every set against the one in its list that shares most.
    weight = live.groupBy("node").agg(F.sum("n").alias("weight"))
    weighed = live.select("key", "node").join(weight, "node")
    centres = weighed.groupBy("key").agg(F.max(F.struct("weight", (-F.col("node")).alias("least"))).alias("top"))
    stars = weighed.join(centres, "key").select(F.col("node").alias("a"), (-F.col("top.least")).alias("b")).where("a <> b").distinct()
    merged = connected(compare(stars))

    # Then the sets of one list that are still apart.
    placed = live.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = placed.join(split.select("key"), "key").select("key", "node", "size", "place", "component")
    a, b = (open_.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "place", "component")]) for x in "ab")
    overlap = _overlap(F.col("size_a"), F.col("size_b"))
    rest = a.join(b, "key").where(
        (F.col("component_a") < F.col("component_b"))
        & (F.col("place_a") <= F.col("size_a") - overlap) & (F.col("place_b") <= F.col("size_b") - overlap)
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    tried = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = _stored(compare(rest.join(tried, ["a", "b"], "left_anti")), "bridges")
    if not found.isEmpty():
        known = merged.select(F.col("node").alias("a"), F.col("component").alias("b"))
        merged = connected(known.unionByName(found))

    # A document may stand in several classes if its id repeats; equal sets share the class's component.
    named = signed.where("size > 0 and doc_id is not null").groupBy("sign").agg(F.min("doc_id").alias("node"))
    named = named.join(merged, "node", "left").select("sign", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "size", "sign").join(named, "sign", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with the columns of `docs`.

    Texts without words and rows without a doc_id stay. Of several rows with one
    doc_id, one stays.
    """
    found = link(docs).where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.count("*").alias("_rows"), F.min("component_id").alias("_first")
    ).select(F.col("doc_id").alias("_id"), "_rows", (F.col("_first") == F.col("doc_id")).alias("_stays"))
    others = _stored(found.where("_rows > 1 or not _stays"), "duplicates")
    single = docs.join(others, F.col("doc_id") == F.col("_id"), "left_anti")
    repeated = docs.join(others.where("_stays"), F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated)
