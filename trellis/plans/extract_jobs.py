"""Extract queries as jobs over a location of stored source tables.

Each job takes a session and the folder holding the source tables and
returns a lazy DataFrame with the query's columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trellis.operators import hierarchy, periods
from trellis.plans import extracts
from trellis.settings import DEFAULT_AS_OF
from trellis.sources.tables import read_named, read_sources


def build_periode(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return periods.build_periode(read_named(spark, location, "espace"), as_of)


def current_period(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return periods.current_period(read_named(spark, location, "espace"), as_of)


def scope_current_period(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return periods.scope_current_period(
        read_named(spark, location, "objet_maquette"), read_named(spark, location, "espace"), as_of
    )


def build_formation(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return extracts.build_formation(read_sources(spark, location), as_of)


def build_pia(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return extracts.build_pia(read_sources(spark, location), as_of)


def resolve_path_roots(spark: SparkSession, location: str) -> DataFrame:
    return hierarchy.resolve_path_roots(
        read_named(spark, location, "contexte"), read_named(spark, location, "objet_maquette")
    )


def teaching_hours(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return extracts.current_teaching_plan(read_sources(spark, location), as_of).teaching_hours()


def unit_enrolment_points(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    plan = extracts.current_teaching_plan(read_sources(spark, location), as_of)
    return extracts.unit_enrolment_points(plan)


def build_enseignement(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    plan = extracts.current_teaching_plan(read_sources(spark, location), as_of)
    return extracts.build_enseignement(plan)
