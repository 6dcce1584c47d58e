"""SentencePiece encoding and decoding as a relational lattice.

A text is cut into units wherever no piece holds the two characters side by side.
For each distinct unit, every substring up to the longest piece with its first characters is
exploded and joined to the piece table; the matches of a unit are the edges of
its lattice, and a fold over them (a higher-order `aggregate`) picks the path:

* Unigram models: Viterbi, left to right, keeping the best score to each place.
* BPE models: edges in merge order, each taken when both its ends are still
  boundaries. Their scores are merge ranks, not probabilities, so the best-scoring
  path is not their encoding, while this fold gives it exactly.

Characters without a piece become byte pieces, so decoding returns the text
unchanged. Each distinct unit is encoded once and sent to the chunks of documents that
hold it. A long unit (text without white space) of a BPE model is encoded in overlapping windows,
so its cost grows with its length; Viterbi reads it whole and takes time with its square.

NULL texts have NULL ids, empty texts none, and an empty table gives no rows. Repeated
rows and ids are encoded row by row. Columns that `keep` does not name are dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Text bytes of the documents that look their units up together.
CHUNK_BYTES = 16 << 20
#: Documents of a chunk that are sent and encoded at a time.
BLOCK_ROWS = 1000
#: Documents whose ids are held at a time before they are handed back.
RESULT_ROWS = 100
#: Rows that Spark hands to Python at a time; its default of 10,000 long texts fills both sides' memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: First characters of a substring that tell how long a piece can start there.
FIRST = 3
#: Size of the table of character pairs.
SLOTS = np.uint32(1 << 20)
#: Characters from one window of a long unit to the next, and how far windows overlap.
#: Repeated patterns start anew in every window; most pattern lengths divide the step, so their pieces still meet.
STEP, OVERLAP = 240, 64
#: Units that every task holds, at most, and how many each task counts to find them.
FREQUENT = 1 << 17
FIRST_UNITS = 300_000


@dataclass(frozen=True)
class PieceTable:
    """Pieces with ids and scores; `bytes_from` is the id of the piece for byte 0."""

    pieces: list[str]
    scores: list[float]
    normal: list[bool]
    bytes_from: int
    kind: str

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Read a SentencePiece model file. Merge ranks as scores (0, -1, -2, ...) mark a BPE model."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        scores = [model.get_score(i) for i in ids]
        normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        kind = "bpe" if all(float(s).is_integer() for s in scores) else "unigram"
        pieces = [model.id_to_piece(i) for i in ids]
        return cls(pieces, scores, normal, model.piece_to_id("<0x00>"), kind)

    @cached_property
    def ranks(self) -> dict[float, int]:
        """Position of each score, from the highest down."""
        return {s: i for i, s in enumerate(sorted({s for s, ok in zip(self.scores, self.normal) if ok}, reverse=True))}

    @cached_property
    def pairs(self) -> np.ndarray:
        """Marks at the slots of all two characters that stand side by side in a piece."""
        found = np.zeros(SLOTS, bool)
        for piece, ok in zip(self.pieces, self.normal):
            if ok:
                found[_pair_slots(piece)] = True
        return found

    def units(self, text: str | None) -> list[str]:
        """A text, cut wherever no piece can cross."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        # Pairs that share a slot with one of a piece stay together, which only makes a unit longer.
        cuts = (np.flatnonzero(~self.pairs[_pair_slots(text)]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def windows(self, unit: str) -> list[str]:
        """Overlapping parts of a long unit, from left to right; any other is its own part."""
        if len(unit) <= STEP + OVERLAP or self.kind != "bpe":
            return [unit]
        return [unit[i : i + STEP + OVERLAP] for i in range(0, len(unit) - OVERLAP, STEP)]

    def lookups(self, units: Iterable[str]) -> set[str]:
        """What has to be encoded for some units; single characters are left out, as nothing can be merged there."""
        return {w for unit in units if len(unit) > 1 for w in self.windows(unit)}


def _pair_slots(text: str) -> np.ndarray:
    """A slot for each two neighbouring characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (codes[:-1] * np.uint32(40503) + codes[1:]) % SLOTS


def _merged(edges: Column, size: Column) -> Column:
    """Boundaries left by taking edges in their order, which is that of merges."""
    take = lambda cuts, e: F.when(
        F.array_contains(cuts, e["start"]) & F.array_contains(cuts, e["end"]),
        F.filter(cuts, lambda c: (c <= e["start"]) | (c >= e["end"])),
    ).otherwise(cuts)
    return F.aggregate(edges, F.sequence(F.lit(0), size), take)


def _best_path(edges: Column, size: Column, unknown: float) -> Column:
    """Boundaries of the path with the highest total score (Viterbi).

    `best[i]` is the best path to place i: its score and boundaries. A character
    without a piece can be crossed at the score of an unknown one.
    """
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("cuts")))

    def step(best: Column, end: Column) -> Column:
        arriving = F.transform(
            F.filter(edges, lambda e: e["end"] == end),
            lambda e: F.struct((F.get(best, e["start"])["score"] + e["score"]).alias("score"),
                               F.concat(F.get(best, e["start"])["cuts"], F.array(end)).alias("cuts")),
        )
        single = F.exists(edges, lambda e: (e["end"] == end) & (e["start"] == end - 1))
        crossing = F.when(single, F.lit(None)).otherwise(
            F.struct((F.get(best, end - 1)["score"] + unknown).alias("score"), F.concat(F.get(best, end - 1)["cuts"], F.array(end)).alias("cuts"))
        )
        return F.concat(best, F.array(F.array_max(F.concat(arriving, F.array(crossing)))))

    return F.element_at(F.aggregate(F.sequence(F.lit(1), size), start, step), -1)["cuts"]


def encode_units(units: DataFrame, table: PieceTable) -> DataFrame:
    """Adds `pieces`, joined by spaces (which no unit holds), to distinct rows with a `unit` column; other columns are kept.

    A unit without a piece to its characters is cut into single ones.
    """
    spark, size = units.sparkSession, F.length("unit")
    others = [c for c in units.columns if c != "unit"]
    # Merging starts from single characters, so only longer pieces are edges there.
    least = 2 if table.kind == "bpe" else 1
    known = [(p, s) for p, s, ok in zip(table.pieces, table.scores, table.normal) if ok and len(p) >= least]
    # An edge is one number, as those group and sort fastest: rank (from bit 42), start (from bit 10), length.
    codes = spark.createDataFrame([(p, (table.ranks[s] << 42) + len(p)) for p, s in known], "piece string, code long")
    reach: dict[str, int] = {}
    for p, _ in known:
        if len(p) >= FIRST:
            reach[p[:FIRST]] = max(len(p), reach.get(p[:FIRST], 0))
    reaches = spark.createDataFrame(list(reach.items()), "first string, reach int")

    # Both tables have the size of a vocabulary, so every task can hold them.
    starts = units.select("*", F.explode(F.sequence(F.lit(0), F.greatest(size - least, F.lit(0)))).alias("start"))
    bounded = starts.withColumn("first", F.substr("unit", F.col("start") + 1, F.lit(FIRST))).join(F.broadcast(reaches), "first", "left")
    # The first character of a unit is kept even without a piece, and carries the other columns.
    shortest = F.when(F.col("start") == 0, 1).otherwise(least)
    longest = F.greatest(shortest, F.least(F.coalesce("reach", F.lit(FIRST - 1)), size - F.col("start")))
    own = F.when(F.col("start") == 0, F.struct(*others) if others else F.struct(F.lit(True)))
    spans = bounded.select("unit", "start", own.alias("own"), F.explode(F.sequence(shortest, longest)).alias("length"))
    spans = spans.withColumn("own", F.when(F.col("length") == 1, F.col("own"))).withColumn("piece", F.substr("unit", F.col("start") + 1, "length"))
    found = spans.join(F.broadcast(codes), "piece", "left").where(F.col("code").isNotNull() | F.col("own").isNotNull())
    edge = F.col("code") + F.col("start").cast("bigint") * 1024
    lattice = found.groupBy("unit").agg(F.collect_list(edge).alias("edges"), F.first("own", ignorenulls=True).alias("own"))

    def opened(e: Column) -> Column:
        start = F.shiftright(e, 10).bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        place = [start.alias("start"), (start + e.bitwiseAND(F.lit(1023)).cast("int")).alias("end")]
        return F.struct(*place) if table.kind == "bpe" else F.struct(*place, F.get(scores, F.shiftright(e, 42).cast("int")).alias("score"))

    scores = F.split(F.lit(",".join(map(repr, table.ranks))), ",").cast("array<double>")
    edges = F.transform(F.sort_array("edges"), opened)
    path = _merged(edges, size) if table.kind == "bpe" else _best_path(edges, size, min(table.ranks, default=0.0) - 10)
    cuts = lattice.select("unit", "own", path.alias("cuts"))
    pieces = F.zip_with(
        F.slice("cuts", 1, F.size("cuts") - 1), F.slice("cuts", 2, F.size("cuts") - 1), lambda a, b: F.substring(F.col("unit"), a + 1, b - a)
    )
    return cuts.select("unit", *[F.col("own")[c].alias(c) for c in others], F.array_join(pieces, " ").alias("pieces"))


class _PieceIds(dict):
    """Ids of pieces as bytes. Text without a piece is spelled byte by byte."""

    def __init__(self, table: PieceTable):
        super().__init__({p: np.array([i], "<i4").tobytes() for i, (p, ok) in enumerate(zip(table.pieces, table.normal)) if ok})
        self.bytes_from = table.bytes_from

    def __missing__(self, piece: str) -> bytes:
        return (np.frombuffer(piece.encode(), np.uint8).astype("<i4") + self.bytes_from).tobytes()


class _Speller(dict):
    """Ids of units as bytes, each held once: those of `frequent` and those of the learnt ones."""

    def __init__(self, table: PieceTable, frequent: dict[str, bytes] | None = None, ids: _PieceIds | None = None):
        super().__init__(frequent or {})
        self.table, self.ids, self.parts = table, ids or _PieceIds(table), {}

    def learn(self, pieces: str) -> None:
        """Take the pieces of a unit, or of a window of one, joined by spaces."""
        unit = pieces.replace(" ", "")
        # Every window is longer than the overlap; its pieces are still to be stitched.
        if len(unit) > OVERLAP:
            self.parts[unit] = pieces
        else:
            self[unit] = self.spell(pieces.split(" "))

    def spell(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.ids.__getitem__, pieces))

    def __missing__(self, unit: str) -> bytes:
        self[unit] = found = self.spell([unit] if len(unit) == 1 else self.long(unit))
        return found

    def long(self, unit: str) -> list[str]:
        windows = self.table.windows(unit)
        found = [self.parts[w].split(" ") for w in windows if w in self.parts]
        if len(found) < len(windows):
            raise KeyError(f"The texts changed between two reads; store them first. New word: {unit[:50]!r}")
        return stitched(found) or self.merged(unit)

    def merged(self, unit: str) -> list[str]:
        """Merge a unit whose windows never agree. It repeats a pattern, so few rounds over it are enough."""
        scores = {p: s for p, s, ok in zip(self.table.pieces, self.table.scores, self.table.normal) if ok}
        parts = list(unit)
        while True:
            pairs = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs, default=-np.inf)
            if best == -np.inf:
                return parts
            merged, i = [], 0
            while i < len(parts):
                take = i < len(pairs) and pairs[i] == best
                merged.append(parts[i] + parts[i + 1] if take else parts[i])
                i += 1 + take
            parts = merged


def stitched(windows: list[list[str]]) -> list[str] | None:
    """The pieces of a long unit from those of its overlapping windows; None if two of them hold no common piece.

    Whether two neighbouring pieces stay apart does not depend on the text around them. So
    where two windows hold the same piece at the same place, the pieces of one up to there and
    those of the other from there on are the encoding.
    """
    done, last = [], {}
    for k, pieces in enumerate(windows):
        places = [(start, p) for start, p in zip(accumulate(map(len, pieces), initial=k * STEP), pieces)]
        if k:
            shared = next((i for i, place in enumerate(places) if place in last), None)
            if shared is None:
                return None
            del done[last[places[shared]] :]
            places = places[shared:]
        last = {place: len(done) + i for i, place in enumerate(places)}
        done += [p for _, p in places]
    return done


def _chunked(batches):
    """(chunk, rows) for the rows of a task, where every chunk holds about `CHUNK_BYTES` of text."""
    before = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        first = batch.column("part")[0].as_py() << 32
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        chunks = (before + np.cumsum(sizes)) // CHUNK_BYTES
        before += int(sizes.sum())
        for chunk in np.unique(chunks).tolist():
            start, end = np.searchsorted(chunks, [chunk, chunk + 1]).tolist()
            yield first + chunk, batch.slice(start, end - start)


def frequent_units(docs: DataFrame, table: PieceTable) -> dict[str, bytes]:
    """Ids, as bytes, of up to `FREQUENT` units that are common in the first texts of every task.

    Every task of the encoding holds them, so that fewer units are sent around. Any choice gives the same ids.
    """

    def count(batches):
        counts, size = Counter(), 0
        for text in (text for batch in batches for text in batch.column("text")):
            found = table.units(text.as_py())
            counts.update(found)
            size += len(found)
            if size > FIRST_UNITS:
                break
        total = Counter({u: n for u, n in counts.items() if 1 < len(u) <= OVERLAP})
        common = total.most_common(FREQUENT // 4)
        yield pa.RecordBatch.from_arrays([pa.array([u for u, _ in common], pa.string()), pa.array([n for _, n in common], pa.int64())], ["unit", "n"])

    counts = docs.select("text").mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "unit").limit(FREQUENT).select("unit")
    found = encode_units(common.repartition("unit"), table).toPandas()
    spelled = _Speller(table)
    for pieces in found["pieces"]:
        spelled.learn(pieces)
    return dict(spelled)


def encode(docs: DataFrame, table: PieceTable, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns, the text and `ids`, the piece ids of each text.

    `docs` is read twice and must give its rows in the same order both times, as stored
    tables do; a difference ends the run with an error. The session's Arrow batches are
    lowered to `BLOCK_ROWS` rows if they are larger, which changes no result.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BLOCK_ROWS:
        conf.set(BATCH_SETTING, BLOCK_ROWS)
    # The number of a row's partition in `docs`, whatever the plan around it.
    read = docs.select(F.spark_partition_id().alias("part"), F.struct(*keep).alias("row"), "text")
    shared = docs.sparkSession.sparkContext.broadcast((table, frequent_units(docs, table)))

    def list_units(batches):
        table, frequent = shared.value

        def rows(chunk, seen):
            units = list(table.lookups(seen) - frequent.keys())
            for i in range(0, len(units), 50_000):
                part = units[i : i + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(part)), pa.array(part)], ["chunk", "unit"])

        last, seen = None, set()
        for chunk, own in _chunked(batches):
            if chunk != last:
                yield from rows(last, seen)
                last, seen = chunk, set()
            for text in own.column("text").to_pylist():
                seen.update(table.units(text))
        yield from rows(last, seen)

    def pack(batches):
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
        for chunk, own in _chunked(batches):
            for i in range(0, own.num_rows, BLOCK_ROWS):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, own.schema, options=options) as out:
                    out.write_table(pa.Table.from_batches([own.slice(i, BLOCK_ROWS)]), max_chunksize=RESULT_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([sink.getvalue().to_pybytes()])], ["chunk", "block"])

    wanted = read.select("part", "text").mapInArrow(list_units, "chunk long, unit string").repartition("unit")
    # A unit has one entry per chunk that holds it, however often it stands there.
    encoded = encode_units(wanted.groupBy("unit").agg(F.collect_list("chunk").alias("chunks")), table)
    answers = encoded.select(F.explode("chunks").alias("chunk"), "pieces", F.lit(None).cast("binary").alias("block"))
    blocks = read.mapInArrow(pack, "chunk long, block binary").select("chunk", F.lit(None).cast("string").alias("pieces"), "block")

    def look_up(batches):
        """Reads the units of a chunk and then its texts, block by block."""
        table, frequent = shared.value
        ids_of, last, spelled = _PieceIds(table), None, None
        for batch in batches:
            for chunk, pieces, block in zip(batch.column("chunk").to_pylist(), batch.column("pieces").to_pylist(), batch.column("block")):
                if chunk != last:
                    # The last chunk's units go before the next ones come.
                    spelled = None
                    last, spelled = chunk, _Speller(table, frequent, ids_of)
                if pieces is not None:
                    spelled.learn(pieces)
                    continue
                for own in pa.ipc.open_stream(block.as_buffer()):
                    ids = [None if t is None else np.frombuffer(b"".join(map(spelled.__getitem__, table.units(t))), "<i4") for t in own.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays([own.column("row"), own.column("text"), pa.array(ids, pa.list_(pa.int32()))], ["row", "text", "ids"])

    kind = read.schema["row"].dataType.simpleString()
    together = answers.unionByName(blocks).repartition("chunk").sortWithinPartitions("chunk", F.col("block").isNotNull())
    return together.mapInArrow(look_up, f"row {kind}, text string, ids array<int>").select("row.*", "text", "ids")


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """Adds `decoded`, the text that `ids` spell. Bytes that are no UTF-8 become replacement characters."""
    first = table.bytes_from
    spelled = [bytes([i - first]) if first <= i < first + 256 else p.replace(SPACE, " ").encode() for i, p in enumerate(table.pieces)]
    # One literal for all pieces, in hexadecimal digits, since single bytes are no text.
    digits = F.split(F.lit(",".join(b.hex() for b in spelled)), ",")
    data = F.unhex(F.array_join(F.transform("ids", lambda i: F.get(digits, i)), ""))
    # The first piece starts with a space that the text does not have.
    return encoded.withColumn("decoded", F.make_valid_utf8(F.substring(data, 2, (1 << 31) - 1).cast("string")))
