"""Find benchmark passages in texts by winnowing.

Texts and items are cut into words: runs of letters, digits and non-ASCII characters,
with A-Z in small letters. Of every `SPAN` consecutive words, winnowing keeps the
smallest hash of a `GRAM`-word sequence, so two texts that share a span of that
length share a fingerprint inside it. Fingerprints of texts and items are joined, and each hit is
extended to both sides over the words around it; it counts from `SPAN` words on.
An item with fewer words is one sequence of its own length and is looked up whole.

Before the join, a bitmap of fixed size over the items' fingerprints leaves out most
of the fingerprints of the texts, right where they are read. Items with equal words
around a fingerprint are joined as one, so neither a passage that many texts
hold nor one that many items share multiplies.

NULL and blank texts have no words and no hits, as have items without words. Items
that share an id count as one item; the passages of an item without an id are marked,
but it is not listed. Rows that share a doc_id are judged one by one. Other columns
than those named in `keep` are ignored. No documents give no rows; without items no word is hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import _stored
from trellis.llm.text import scanned

SPAN, GRAM = 10, 5
#: Words beside a fingerprint that a span around it can reach.
REACH = SPAN - GRAM
#: Bits of the bitmap over the items' fingerprints (1 MB).
BITS = 1 << 23
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of a word as they are, A-Z as a-z; all others part words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every sequence of `size` words."""
    count = max(0, len(codes) - size + 1)
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = mixed * FACTOR + codes[i : count + i]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in each window (the first one, if equal)."""
    width = SPAN - GRAM + 1
    if len(hashes) < width:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def fingerprints(codes: np.ndarray, short: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place, size) of the winnowed sequences, and of all sequences of the `short` sizes."""
    hashes = grams(codes, GRAM)
    places = winnow(hashes)
    found = [(hashes[places], places, np.full(len(places), GRAM))]
    for size in short:
        whole = grams(codes, size) * FACTOR
        found.append((whole, np.arange(len(whole)), np.full(len(whole), -size)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _around(codes: np.ndarray, places: np.ndarray, edge: int) -> np.ndarray:
    """Codes of the words from `REACH` before each place to `REACH` behind its sequence; `edge` stands for words beyond the text."""
    padded = np.concatenate([np.full(REACH, edge, np.uint64), codes, np.full(SPAN + REACH, edge, np.uint64)])
    return padded[places[:, None] + np.arange(GRAM + 2 * REACH)].view(np.int64)


HIT = "struct<key:long,place:int,size:int,around:array<long>>"


def _hits(codes: np.ndarray, chosen: tuple[np.ndarray, ...], edge: int) -> list[dict]:
    keys, places, sizes = chosen
    around = _around(codes, places, edge) if len(places) else []
    return [
        {"key": k, "place": p, "size": s, "around": w} for k, p, s, w in zip(keys.view(np.int64).tolist(), places.tolist(), sizes.tolist(), around)
    ]


def item_fingerprints(items: DataFrame) -> DataFrame:
    """key, size, words around and ids of the items for every distinct fingerprint."""

    def read(batches):
        for batch in batches:
            hits = []
            for text in batch.column("text").to_pylist():
                codes = word_codes(text)
                chosen = fingerprints(codes, [len(codes)] if 0 < len(codes) < SPAN else [])
                hits.append(_hits(codes, chosen, 1))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(hits, _ARROW_HITS)], ["item_id", "hits"])

    rows = items.select("item_id", "text")
    kind = rows.schema["item_id"].dataType.simpleString()
    found = rows.mapInArrow(read, f"item_id {kind}, hits array<{HIT}>").select("item_id", F.explode("hits").alias("hit")).select("item_id", "hit.*")
    return found.groupBy("key", "size", "around").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


_ARROW_HITS = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int32()), ("size", pa.int32()), ("around", pa.list_(pa.int64()))]))


def key_bitmap(known: DataFrame) -> np.ndarray:
    """One bit per slot of the keys, as bytes; the size does not depend on their number."""
    # Spark's bitmap functions number values from one.
    slot = F.pmod("key", F.lit(BITS)) + 1
    rows = known.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros(BITS // 8, np.uint8)
    for r in rows:
        part = np.frombuffer(r.bits, np.uint8)
        bitmap[(r.bucket - 1) * len(part) :][: len(part)] = part
    return bitmap


def _same(side: Column) -> Column:
    """Number of leading matches in an array of booleans."""
    first = F.array_position(side, False)
    return F.when(first == 0, F.size(side)).otherwise(first - 1).cast("int")


def find(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns, n_words, spans (start and end word of each hit, disjoint and in order) and items (ids as text, sorted) per document."""
    known = _stored(item_fingerprints(items), "fingerprints")
    short = sorted(-r.size for r in known.where("size < 0").select("size").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(known))

    def read(batches):
        from pyspark import TaskContext

        number, bits = TaskContext.get().partitionId() << 40, bitmap.value
        for batch in batches:
            sizes, hits = [], []
            for text in batch.column("text").to_pylist():
                codes = word_codes(text)
                keys, places, lengths = fingerprints(codes, short)
                slots = (keys % np.uint64(BITS)).astype(np.int64)
                near = bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
                sizes.append(len(codes))
                hits.append(_hits(codes, (keys[near], places[near], lengths[near]), 0))
            rows = pa.array(np.arange(number, number + len(sizes)))
            number += len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("kept"), rows, pa.array(sizes, pa.int64()), pa.array(hits, _ARROW_HITS)], ["kept", "row", "n_words", "hits"])

    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    kind = rows.schema["kept"].dataType.simpleString()
    seen = _stored(rows.mapInArrow(read, f"kept {kind}, row long, n_words long, hits array<{HIT}>"), "read")

    met = seen.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(known.withColumnRenamed("around", "others"), ["key", "size"])
    equal = F.zip_with("around", "others", lambda a, b: a == b)
    before, behind = _same(F.reverse(F.slice(equal, 1, REACH))), _same(F.slice(equal, REACH + 1, GRAM + REACH))
    whole = F.col("size") < 0
    span = F.struct(
        F.when(whole, F.col("place")).otherwise(F.col("place") - before).alias("start"),
        F.when(whole, F.col("place") - F.col("size")).otherwise(F.col("place") + behind).alias("end"),
    )
    long_enough = F.when(whole, behind >= -F.col("size")).otherwise((behind >= GRAM) & (before + behind >= SPAN))
    found = met.where(long_enough).select("row", span.alias("span"), "items").groupBy("row").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    return seen.select("row", "kept", "n_words").join(found, "row", "left").select(
        "kept.*", "n_words", _joined(F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _joined(spans: Column) -> Column:
    """Spans that touch or overlap made one; `spans` is in order of start."""
    reach = scanned(F.transform(spans, lambda s: s["end"]), F.greatest)
    places = F.transform(spans, lambda s, i: i)
    first = F.filter(places, lambda i: (i == 0) | (F.get(spans, i)["start"] > F.get(reach, F.greatest(i - 1, F.lit(0)))))
    last = lambda k: F.coalesce(F.get(first, k + 1), F.size(spans)) - 1
    return F.transform(first, lambda i, k: F.struct(F.get(spans, i)["start"].alias("start"), F.get(reach, last(k)).alias("end")))
