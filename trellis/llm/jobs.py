"""The operators applied to the tables of a location.

Each job takes (spark, location) and returns a DataFrame over a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm import decontaminate, filter_audit, language, licences, mixing, neighbours, ngram_join, pieces, pii, quality, sharding, token_files, whitening
from trellis.workspace import new_run_folder

SHARDS = 8
END_OF_TEXT = 2


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 5 nearest vectors to every fiftieth one, by cosine."""
    vectors = _table(spark, location, "embeddings").select("vec_id", "embedding")
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def licence_notices(spark: SparkSession, location: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.scan(_table(spark, location, "documents"))


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = pii.find_spans(_table(spark, location, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.BASE_KINDS), F.sha2(pii.listed(base).cast("binary"), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans")
    )


def piece_ids(spark: SparkSession, location: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    table = pieces.PieceTable.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.decode(pieces.encode(_table(spark, location, "documents"), table), table)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def mixture_rates(spark: SparkSession, location: str) -> DataFrame:
    """Domain probabilities of every document and the rate at which it enters the mixture."""
    return mixing.mix(_table(spark, location, "documents"), _table(spark, location, "labels"))


def token_file(spark: SparkSession, location: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a file, read it back, and report each document's place and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, location, "documents"), folder, tokenizer_file, END_OF_TEXT)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return ngram_join.link(_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang")
    rows = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    return language.predict(rows, language.train(rows.where(~F.col("held_out"))), ("doc_id", "held_out"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality.judge(_table(spark, location, "documents"))
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """The shard and slot of every document along a curve through source, language, size and id."""
    placed = sharding.assign(_table(spark, location, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What each of five filters removes at every step of every order, per language."""
    return filter_audit.audit(filter_audit.judge(_table(spark, location, "documents")), _table(spark, location, "labels"))


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document stand in a benchmark passage, and a digest of the items concerned."""
    found = decontaminate.find(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 8 leading whitened components of every embedding, one row each."""
    found = whitening.whiten(_table(spark, location, "embeddings"), 8)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "part")
    return found.select("vec_id", parts, "n", "deviation", "identity_error").select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
