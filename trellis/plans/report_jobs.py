"""Report queries as jobs over a location of stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trellis.plans import extracts, reports
from trellis.settings import DEFAULT_AS_OF
from trellis.sources.tables import read_named, read_sources


def validate_sources(spark: SparkSession, location: str) -> DataFrame:
    return reports.validate_sources(read_sources(spark, location))


def dangling_paths(spark: SparkSession, location: str) -> DataFrame:
    return reports.dangling_paths(read_sources(spark, location))


def enrolment_flag_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return reports.enrolment_flag_mismatch(read_named(spark, location, "contexte"))


def teaching_key_year_collisions(spark: SparkSession, location: str, suffix: str = "-2024") -> DataFrame:
    return reports.teaching_key_year_collisions(read_sources(spark, location), suffix)


def catalogue_period_diff(
    spark: SparkSession, location: str, from_period: str = "2024-2025", to_period: str = "2025-2026"
) -> DataFrame:
    return reports.catalogue_period_diff(read_sources(spark, location), from_period, to_period)


def long_codes_report(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.long_codes_report(read_sources(spark, location), as_of)


def objects_without_placement(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.objects_without_placement(read_sources(spark, location), as_of)


def shared_units(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.shared_units(read_sources(spark, location), as_of)


def hierarchy_depth_profile(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.hierarchy_depth_profile(read_sources(spark, location), as_of)


def units_without_hours(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    src = read_sources(spark, location)
    return reports.units_without_hours(src, extracts.current_teaching_plan(src, as_of))


def multiply_placed_units(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    src = read_sources(spark, location)
    return reports.multiply_placed_units(src, extracts.current_teaching_plan(src, as_of))


def hours_by_type(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    src = read_sources(spark, location)
    return reports.hours_by_type(src, extracts.current_teaching_plan(src, as_of))


def cross_programme_teachings(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    src = read_sources(spark, location)
    return reports.cross_programme_teachings(extracts.current_teaching_plan(src, as_of))


def enrolment_points_without_teaching(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    src = read_sources(spark, location)
    return reports.enrolment_points_without_teaching(src, as_of, extracts.current_teaching_plan(src, as_of))


def programme_catalogue_summary(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    src = read_sources(spark, location)
    return reports.programme_catalogue_summary(src, as_of, extracts.current_teaching_plan(src, as_of))


def duplicate_extract_codes(spark: SparkSession, location: str) -> DataFrame:
    return reports.duplicate_extract_codes(read_named(spark, location, "pia_csv"))


def broken_target_links(spark: SparkSession, location: str) -> DataFrame:
    return reports.broken_target_links(
        read_named(spark, location, "cible_action"),
        read_named(spark, location, "cible_enseignement"),
        read_named(spark, location, "cible_action_enseignement"),
    )


def units_per_enrolment_point(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.units_per_enrolment_point(extracts.current_teaching_plan(read_sources(spark, location), as_of))


def programme_credit_totals(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.programme_credit_totals(read_sources(spark, location), as_of)
