"""The extract job: periods, programmes, enrolment points and teaching units.

Each function takes the sources of one reading and the instant the extracts
are computed for, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.columns import duration_days, path_root
from trellis.operators import hierarchy, periods
from trellis.sources import schemas
from trellis.sources.tables import Sources


def _catalogue_columns(with_programme: bool) -> list:
    """Extract columns of a scoped object and one of its placements, in extract order."""
    by_name = {
        "code": F.col("code"),
        "code_formation": F.col("code_formation"),
        "code_periode": F.col("code_periode"),
        "libelle_court": F.col("libelle_court"),
        "libelle_long": F.col("libelle_long"),
        "debut_periode": F.col("debut_periode"),
        "fin_periode": F.col("fin_periode"),
        "duree_formation_jour": duration_days(F.col("debut_periode"), F.col("fin_periode")),
        "code_domaine_formation": F.col("code_domaine_formation"),
        "nb_credit_ects": F.col("credit_ects").cast("decimal(10,2)"),
        "code_niveau_diplome": F.col("code_niveau_diplome"),
        **{c: F.lit("") for c in schemas.PLACEHOLDER_COLUMNS},
    }
    names = schemas.PIA_COLUMNS if with_programme else schemas.FORMATION_COLUMNS
    return [by_name[n].alias(n) for n in names]


def build_formation(src: Sources, as_of: datetime) -> DataFrame:
    return build_formation_for(src, periods.current_period(src.espace, as_of))


def build_formation_for(src: Sources, current: DataFrame) -> DataFrame:
    """One row per programme of the given periods and placement of it.

    A programme without placement keeps one row with NULL credits. The
    placements meet the programmes in an inner join, whose skewed partitions
    adaptive execution can split on either side (an object with very many
    placements never waits in one task); the programmes left without a
    placement are then found among the programmes themselves.
    """
    programmes = periods.scope_objects(src.objet_maquette, current).where(
        F.col("code_type_objet_formation") == hierarchy.PROGRAMME_TYPE
    )
    placements = src.contexte.select(
        F.col("id_objet_maquette").alias("_placed_id"), "credit_ects"
    )
    placed = programmes.join(placements, programmes["id"] == placements["_placed_id"], "inner").drop(
        "_placed_id"
    )
    placed_ids = placed.select(F.col("id").alias("_placed_id")).distinct()
    unplaced = programmes.join(
        placed_ids, programmes["id"] == placed_ids["_placed_id"], "left_anti"
    ).withColumn("credit_ects", F.lit(None).cast(schemas.CONTEXTE["credit_ects"].dataType))
    return placed.unionByName(unplaced).select(*_catalogue_columns(with_programme=False))


def build_pia(src: Sources, as_of: datetime) -> DataFrame:
    return build_pia_for(src, periods.current_period(src.espace, as_of))


def build_pia_for(src: Sources, current: DataFrame, placement_column: str | None = None) -> DataFrame:
    """Open enrolment placements of the given periods' objects, with the root programme.

    Only placements whose open-enrolment flag is true and whose path starts
    with a known object are kept; no deduplication. `placement_column`, when
    given, keeps the placement's id, which tells equal rows apart.
    """
    scoped = periods.scope_objects(src.objet_maquette, current)
    placements = src.contexte.where(
        F.col("temoin_inscription_administrative_active").eqNullSafe(True)
        & (F.size("chemin") > 0)
    ).select(
        F.col("id").alias("_placement_id"),
        F.col("id_objet_maquette").alias("_placed_id"),
        path_root(F.col("chemin")).alias("_root_id"),
        "credit_ects",
    )
    roots = src.objet_maquette.select(
        F.col("id").alias("_root_id"), F.col("code").alias("code_formation")
    )
    joined = placements.join(
        scoped, placements["_placed_id"] == scoped["id"], "inner"
    ).join(roots, "_root_id", "inner")
    extra = [F.col("_placement_id").alias(placement_column)] if placement_column else []
    return joined.select(*_catalogue_columns(with_programme=True), *extra)


@dataclass(frozen=True)
class TeachingPlan:
    """Intermediate results of the teaching extract, built once and shared."""

    hours: DataFrame          # teaching hours rows, with `placements`
    elements: DataFrame       # path elements counted per (unit, root, element)
    enrolment: DataFrame      # the ancestor walk, counted

    def teaching_hours(self) -> DataFrame:
        return self.hours.select(*schemas.TEACHING_HOURS_COLUMNS)


def teaching_plan(src: Sources, period_rows: DataFrame, only_units: DataFrame | None = None) -> TeachingPlan:
    """Plan the teaching extract for the units of the given period rows.

    Only the placements of those units are walked, and the enrolment-point lookup
    is built only for the elements of their paths; other periods' placements are
    dropped before any path is exploded. `only_units` (a one-column DataFrame of object
    ids) restricts the plan further.
    """
    units = periods.scope_objects(src.objet_maquette, period_rows).where(
        F.col("code_type_objet_formation").isin(*hierarchy.UNIT_TYPES)
    )
    if only_units is not None:
        ids = only_units.select(F.col(only_units.columns[0]).alias("id")).distinct()
        units = units.join(ids, "id", "left_semi")
    placed = units.select(F.col("id").alias("id_objet_maquette"))
    contexte = src.contexte.join(placed, "id_objet_maquette", "left_semi")
    elements = hierarchy.path_elements(contexte)
    wanted = elements.select(F.col("element").alias("id_objet_maquette")).distinct()
    lookup_contexte = src.contexte.join(wanted, "id_objet_maquette", "left_semi")
    placements = hierarchy.root_placement_counts(contexte)
    hours = hierarchy.teaching_hours(units, src.objet_maquette, placements, src.formats_enseignement)
    flagged = hierarchy.flagged_first_contexts(lookup_contexte, src.objet_maquette)
    enrolment = hierarchy.enrolment_point_counts(hours, elements, flagged)
    return TeachingPlan(hours=hours, elements=elements, enrolment=enrolment)


def current_teaching_plan(src: Sources, as_of: datetime) -> TeachingPlan:
    return teaching_plan(src, periods.current_period(src.espace, as_of))


def unit_enrolment_points(plan: TeachingPlan) -> DataFrame:
    """The walk as a bag of (code_objet, code_pia, code_formation) rows."""
    counted = plan.enrolment.groupBy("code_objet_maquette", "code_pia", "code_formation").agg(
        F.sum("emitted").alias("_n")
    )
    return hierarchy.repeat_rows(
        counted.select(
            F.col("code_objet_maquette").alias("code_objet"), "code_pia", "code_formation", "_n"
        ),
        "_n",
    )


def build_enseignement(plan: TeachingPlan, copy_column: str | None = None) -> DataFrame:
    """Each hours row paired with every enrolment point found for its codes.

    The pairing is on unit code, programme code and period code, as text:
    equal codes of different objects cross-match and multiplicities
    multiply. The walk is pre-counted per code triple, joined once, then
    expanded, so the shuffle carries counts rather than repeated rows.
    `copy_column`, when given, keeps each copy's index, which tells
    identical rows apart (they all come from one counted row).
    """
    keys = ["code_objet_maquette", "code_formation", "code_periode"]
    counted = plan.enrolment.groupBy(*keys, "code_pia").agg(F.sum("emitted").alias("_n"))
    joined = plan.teaching_hours().join(counted, keys, "inner")
    kept = [*schemas.ENSEIGNEMENT_COLUMNS, *([copy_column] if copy_column else [])]
    return hierarchy.repeat_rows(joined, "_n", copy_column=copy_column).select(*kept)


def sort_for_export(df: DataFrame, first: str, tie: list[str] | None = None) -> DataFrame:
    """Sorted on one column, then every other column, ascending with NULLs last.

    `tie` names columns that make every row distinct (a placement id, a copy
    index); they sort last and are dropped. With them, many identical rows can
    fall into several sort ranges instead of one task, and each row's range is
    decided by its data alone, so a recomputed task sends every row where it
    went before.
    """
    tie = list(tie or [])
    others = [c for c in df.columns if c != first and c not in tie]
    order = [F.col(c).asc_nulls_last() for c in [first, *others, *tie]]
    return df.orderBy(*order).drop(*tie)
