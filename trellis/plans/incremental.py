"""Incremental refresh of the teaching extract.

The teaching extract pairs hours rows and enrolment points by unit code and
programme code, so a change can reach every row sharing those codes. The
refresh therefore works in code groups: it finds the groups a change can
reach, drops them from the previous result, recomputes only them, and keeps
every other row as it was.

Objects carry a modification time; placements and formats do not, so they
are taken to change together with an object they refer to, by id or along
their path. A unit is reached when it changed, when one of its paths contains a
changed object, or when one contains an object whose own placements changed: the
first placement of an ancestor under a programme decides whether it is an
enrolment point, so a new placement of the ancestor reaches every unit below it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators import periods
from trellis.plans import extracts
from trellis.settings import as_utc
from trellis.sources import schemas
from trellis.sources.tables import Sources
from trellis.workspace import new_run_folder

GROUP = ["code_objet_maquette", "code_formation"]


def changed_objects(src: Sources, since: datetime) -> DataFrame:
    """Ids of objects modified after `since`."""
    return src.objet_maquette.where(F.col("date_modification") > F.lit(as_utc(since))).select(
        F.col("id").alias("_changed")
    )


def _passing_through(src: Sources, ids: DataFrame) -> DataFrame:
    """Objects with a path that contains one of `ids` (a one-column DataFrame) besides the object itself."""
    return (
        src.contexte.select("id_objet_maquette", F.explode("chemin").alias("_element"))
        .where(F.col("_element") != F.col("id_objet_maquette"))
        .join(ids.toDF("_id"), F.col("_element") == F.col("_id"), "left_semi")
        .select(F.col("id_objet_maquette").alias("id"))
        .distinct()
    )


def reached_units(src: Sources, changed: DataFrame) -> DataFrame:
    """Objects that changed or have a changed placement, and those whose paths pass through one."""
    touched = changed.toDF("id").unionByName(_passing_through(src, changed)).distinct()
    return touched.unionByName(_passing_through(src, touched)).distinct()


def _stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the shared folder and read back, so that a plan using it often computes it once."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_enseignement(previous: DataFrame, src: Sources, as_of: datetime, since: datetime) -> DataFrame:
    """The teaching extract at `as_of`, from a previous result and the changes since `since`.

    The reached units and code groups, a few ids and codes each, are stored on the way: the paths
    are searched for changes once, and not again for every part of the plan that asks for them.
    """
    current = periods.current_period(src.espace, as_of)
    changed = changed_objects(src, since)

    units = _stored(reached_units(src, changed), "reached-units")
    reached = extracts.teaching_plan(src, current, only_units=units)
    new_groups = reached.hours.select(*GROUP)
    # Rows whose unit was reached or whose programme changed, as two equi-joins rather than one
    # join on a disjunction, which could only be planned as a nested loop.
    old_groups = previous.join(units, F.col("id_objet") == F.col("id"), "left_semi").select(
        *GROUP
    ).unionByName(
        previous.join(changed, F.col("id_formation") == F.col("_changed"), "left_semi").select(*GROUP)
    )
    groups = _stored(new_groups.unionByName(old_groups).distinct(), "reached-groups")

    # Every unit bearing a reached code takes part in the recomputed groups.
    scoped_units = periods.scope_objects(src.objet_maquette, current).select(
        "id", F.col("code").alias("code_objet_maquette")
    )
    group_units = _stored(
        scoped_units.join(groups.select("code_objet_maquette").distinct(), "code_objet_maquette", "left_semi").select("id"),
        "group-units",
    )
    plan = extracts.teaching_plan(src, current, only_units=group_units)
    recomputed = extracts.build_enseignement(plan).join(groups, GROUP, "left_semi")

    kept = previous.join(groups, GROUP, "left_anti")
    return kept.select(*schemas.ENSEIGNEMENT_COLUMNS).unionByName(
        recomputed.select(*schemas.ENSEIGNEMENT_COLUMNS)
    )
