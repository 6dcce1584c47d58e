"""Reading the stored tables with their declared schemas.

A location is a folder holding one Parquet table per name (`<location>/<name>.parquet`).
Columns are selected by name and cast to the declared type, so a table with
extra columns, or with a wider physical type, reads the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.sources import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, keeping only the declared columns.

    Only the declared columns reach the scan's read schema, so column pruning
    and filter pushdown work as for any Parquet scan.
    """
    return conform(spark.read.parquet(path), schema)


def read_named(spark: SparkSession, location: str, name: str) -> DataFrame:
    schema = {**schemas.SOURCES, **schemas.EXTRACTS, **schemas.TARGETS}[name]
    return read_table(spark, table_path(location, name), schema)


@dataclass(frozen=True)
class Sources:
    """The four curriculum sources of one reading."""

    espace: DataFrame
    objet_maquette: DataFrame
    contexte: DataFrame
    formats_enseignement: DataFrame


def read_sources(spark: SparkSession, location: str) -> Sources:
    return Sources(**{name: read_named(spark, location, name) for name in schemas.SOURCES})


@dataclass(frozen=True)
class Targets:
    """The five downstream tables a load updates."""

    logiciel_source: DataFrame
    cible_activite: DataFrame
    cible_action: DataFrame
    cible_enseignement: DataFrame
    cible_action_enseignement: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.TARGETS}


def read_targets(spark: SparkSession, location: str) -> Targets:
    return Targets(**{name: read_named(spark, location, name) for name in schemas.TARGETS})


def read_extracts(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The enrolment-point and teaching text extracts, as the loaders receive them."""
    return read_named(spark, location, "pia_csv"), read_named(spark, location, "enseignement_csv")
