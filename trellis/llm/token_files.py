"""Token-id files with random access: directly addressable codes.

Ids are cut into bytes. Level 0 holds the lowest byte of every token; a bitmap
says which tokens go on, and level 1 holds the next byte of only those, and so
on. A rank directory counts the set bits before every block of the bitmap, so the
place of a token's next byte is one lookup and a few bits, and any token can be
read without decoding the ones before it. Frequent small ids take one byte.

Documents are stored in ascending doc_id order, in segments: a Parquet row with
the doc_ids, their lengths and the levels. A small second table holds the position
of each segment's first token. Spark writes and reads both, so the files can lie
in any store it reaches, and lost tasks are written again.

NULL and empty texts hold the end id only. Rows with equal doc_ids follow each
other, ordered by text; NULL doc_ids come first. An empty table gives empty files.
"""

from __future__ import annotations

import json
import re
import string
import struct
import sys
import types

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A segment is closed once it holds this many tokens.
SEGMENT_TOKENS = 1 << 20
#: Bits of the bitmap per entry of the rank directory.
RANK_BITS = 512
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_500_000
#: Rules under which a run of letters is one unit in lower case, whatever stands beside it.
LETTER_RUNS = {
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
#: Latin letters; a capital I with a dot is left out, as it becomes a letter and a mark in lower case.
LATIN = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and c != "\u0130")
MARKS = re.escape(string.punctuation)
SEGMENTS = (
    "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<bytes:binary,more:binary,ranks:binary>>"
)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else np.empty(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(blocks, dtype=np.uint32)[:-1]]).astype("<u4") if len(blocks) else blocks
        levels.append({"bytes": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(levels[0]["bytes"], np.uint8).astype("<u4")
    places = np.arange(len(ids))
    for depth, level in enumerate(levels[1:], 1):
        more = np.unpackbits(np.frombuffer(levels[depth - 1]["more"], np.uint8), count=len(places), bitorder="little")
        places = places[more.view(bool)]
        ids[places] |= np.frombuffer(level["bytes"], np.uint8).astype("<u4") << np.uint32(8 * depth)
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id, by following its continuation bits."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["bytes"][place] << 8 * depth
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["more"][block * RANK_BITS // 8 : place // 8 + 1], "little") & (1 << place - block * RANK_BITS) - 1
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return token


class _WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, encoded when first asked for.

    The tokenizer must drop white space and treat each word alone, so a text's ids are its
    words' ids in order. New words are encoded many at a time, parted by a special token.
    Under LETTER_RUNS, Latin words go straight to the model, with any marks after them apart:
    cutting and normalizing each word anew takes the library longer than the model itself.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.library = Tokenizer.from_str(tokenizer)
        self.model = self.library.model
        added = self.library.get_added_tokens_decoder()
        special = [(i, t.content) for i, t in added.items() if not t.normalized]
        self.mark_id, self.mark = special[0] if special else (None, None)
        rules = json.loads(tokenizer)
        steps = {k: (rules.get(part) or {}).get(k) for part, k in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))}
        inside = re.compile(f"[{LATIN}]*[{MARKS}]*")
        self.latin = None
        if steps == LETTER_RUNS and not any(inside.fullmatch(t.content) for t in added.values()):
            self.latin = re.compile(f"([{LATIN}]+)([{MARKS}]*)")
            cut, lower = self.library.pre_tokenizer.pre_tokenize_str, self.library.normalizer.normalize_str
            self.spelling = {ord(c): cut(lower(c))[0][0] for c in LATIN}

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def _run_ids(self, letters: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(letters.translate(self.spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, words: set[str]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        new = [w for w in words if w not in self]
        if self.latin:
            rest = []
            for w in new:
                if found := self.latin.fullmatch(w):
                    letters, marks = found.groups()
                    ids = self.get(letters.lower())
                    self[w] = (self._run_ids(letters) if ids is None else ids) + self[marks]
                else:
                    rest.append(w)
            new = rest
        plain = [w for w in new if self.mark not in w] if self.mark else []
        for start in range(0, len(plain), 500):
            part = plain[start : start + 500]
            ids = np.array(self.library.encode(self.mark.join(part), add_special_tokens=False).ids, np.int64)
            cuts = np.flatnonzero(ids == self.mark_id).tolist()
            data = ids.astype("<u4").tobytes()
            self.update(zip(part, (data[4 * a : 4 * b] for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, len(ids)]))))


def _word_ids(tokenizer: str) -> _WordIds:
    """This worker's memory of words; it outlives a task because the worker's module table does."""
    held = sys.modules.setdefault("_trellis_word_ids", types.ModuleType("_trellis_word_ids"))
    if getattr(held, "tokenizer", None) != tokenizer:
        held.tokenizer, held.words = tokenizer, _WordIds(tokenizer)
    return held.words


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode `text` with a tokenizers file and write the ids, `end_id` after each document, under `path`."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        from pyspark import TaskContext

        part, segment = TaskContext.get().partitionId(), 0
        ids, data, held = [], [], 0

        def closed():
            packed = pack(np.frombuffer(b"".join(data), "<u4"))
            row = {"part": part, "segment": segment, "n_tokens": held, "doc_ids": ids, "lengths": [len(d) // 4 for d in data], "levels": packed}
            return pa.RecordBatch.from_pylist([row], schema)

        words = _word_ids(tokenizer.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start in range(0, len(texts), 500):
                split = [(t or "").replace("\n", " ").split(" ") for t in texts[start : start + 500]]
                words.learn(set().union(*split))
                for doc_id, own in zip(batch.column("doc_id")[start : start + 500].to_pylist(), split):
                    ids.append(doc_id)
                    data.append(b"".join(map(words.__getitem__, own)) + end)
                    held += len(data[-1]) // 4
                    if held >= SEGMENT_TOKENS:
                        yield closed()
                        segment, ids, data, held = segment + 1, [], [], 0
        if ids:
            yield closed()

    binary = pa.struct([("bytes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(binary))])
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(f"{path}/segments")

    sizes = spark.read.schema(SEGMENTS).parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per range partition; then the segments of each partition by themselves.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(Window.orderBy("part")).alias("base"))
    within = sizes.withColumn("inner", before(Window.partitionBy("part").orderBy("segment")))
    within.join(parts, "part").select("part", "segment", "n_tokens", (F.col("base") + F.col("inner")).alias("start")).write.parquet(f"{path}/starts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    starts = spark.read.schema("part int, segment int, n_tokens long, start long").parquet(f"{path}/starts").drop("n_tokens")
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments").join(starts, ["part", "segment"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids (little-endian unsigned 32-bit) per document."""

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["levels"]).tobytes()
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begins), pa.array(row["lengths"], pa.int64()),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    segments = _segments(spark, path).select("start", "doc_ids", "lengths", "levels")
    return segments.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """(position, token) for positions in the whole file, each read from its segment without decoding it."""
    wanted = F.filter(F.lit(positions).cast("array<bigint>"), lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))

    def pick(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = [token_at(row["levels"], p - row["start"]) for p in row["wanted"]]
                yield pa.RecordBatch.from_arrays([pa.array(row["wanted"], pa.int64()), pa.array(found, pa.int64())], ["position", "token"])

    hit = _segments(spark, path).withColumn("wanted", wanted).where(F.size("wanted") > 0)
    return hit.select("start", "wanted", "levels").mapInArrow(pick, "position long, token long")
