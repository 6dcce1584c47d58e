"""Prepare a corpus for training: filter, deduplicate, redact, mix and encode its documents.

`STAGES` lists the steps in order. Each takes (spark, docs, location) and returns
a DataFrame that is written before the next step reads it, so a lost executor
costs one step's tasks at most. All but the last return the columns of the
`documents` table; `location` gives the steps the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm import mixing, ngram_join, pieces, pii, quality
from trellis.workspace import new_run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.redact(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat and thin out documents until each domain has its share of the tokens."""
    return mixing.remix(docs, spark.read.parquet(f"{location}/labels.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """doc_id and SentencePiece ids of each document, and whether they decode to its text."""
    table = pieces.PieceTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.decode(pieces.encode(docs, table), table)
    return found.select("doc_id", "ids", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("domain mixture", mix_domains),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a location, each written to the shared folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
