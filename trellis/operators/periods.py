"""Academic periods: validity at an instant and the current-period mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.columns import within_validity


def active_periods(espace: DataFrame) -> DataFrame:
    """Spaces that are periods (type exactly 'P') and whose active flag is true."""
    return espace.where(F.col("temoin_active").eqNullSafe(True) & (F.col("type_espace") == "P"))


def marked_periods(espace: DataFrame, as_of: datetime) -> DataFrame:
    """Active periods with `tem_dates` (valid at `as_of`) and `courante`.

    The current code is the smallest code, in binary order, among the valid
    periods; every active period bearing that code is marked, even one out of
    date. The single-row aggregate is attached with an equi-join on the code,
    so no cartesian product is planned. The period dates are kept.
    """
    periods = active_periods(espace).select(
        "id", "code", "date_debut_validite", "date_fin_validite",
        within_validity(F.col("date_debut_validite"), F.col("date_fin_validite"), as_of)
        .alias("tem_dates"),
    )
    current_code = periods.where(F.col("tem_dates")).agg(F.min("code").alias("_current_code"))
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    return periods.join(
        F.broadcast(current_code), periods["code"] == current_code["_current_code"], "left"
    ).select(
        "id", "code", "tem_dates", F.col("_current_code").isNotNull().alias("courante"),
        "date_debut_validite", "date_fin_validite",
    )


def build_periode(espace: DataFrame, as_of: datetime) -> DataFrame:
    """The period table: id, code, tem_dates, courante."""
    return marked_periods(espace, as_of).select("id", "code", "tem_dates", "courante")


def current_period(espace: DataFrame, as_of: datetime) -> DataFrame:
    """Period rows marked current, with their validity dates (possibly none)."""
    return marked_periods(espace, as_of).where("courante").select(
        "id", "code", "date_debut_validite", "date_fin_validite"
    )


def periods_by_code(espace: DataFrame) -> DataFrame:
    """Every active period, each standing as 'current' for its own code.

    Used to compute an extract for all periods at once, as if each period code
    in turn were the current one.
    """
    return active_periods(espace).select("id", "code", "date_debut_validite", "date_fin_validite")


def scope_objects(objets: DataFrame, periods: DataFrame) -> DataFrame:
    """Curriculum objects of the given periods, with period code and dates.

    The period side comes from the small, fixed-size space table; Spark's size
    estimate from the Parquet footer decides whether it is broadcast.
    """
    p = periods.select(
        F.col("id").alias("_period_id"),
        F.col("code").alias("code_periode"),
        F.col("date_debut_validite").alias("debut_periode"),
        F.col("date_fin_validite").alias("fin_periode"),
    )
    return objets.join(p, objets["id_espace"] == p["_period_id"], "inner").drop("_period_id")


def scope_current_period(objets: DataFrame, espace: DataFrame, as_of: datetime) -> DataFrame:
    return scope_objects(objets, current_period(espace, as_of)).select(
        "id", "code", "code_type_objet_formation", "libelle_court", "libelle_long",
        "code_periode", "debut_periode", "fin_periode",
    )
