"""The curriculum hierarchy: placements, path roots and the ancestor walk.

A placement (`contexte` row) puts an object in the hierarchy; its `chemin`
lists object ids from the root programme down to the object. An object can
have many placements, and one shared object may hold a large share of all
placements. Every operator here therefore aggregates placements on
(object, root) or (object, root, element) before any shuffle-heavy join:
map-side partial aggregation collapses the hot object's rows, and the
aggregated keys spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.columns import path_root

UNIT_TYPES = ("EC", "ENS", "UE")
PROGRAMME_TYPE = "FORMATION"


def resolve_path_roots(contexte: DataFrame, objets: DataFrame) -> DataFrame:
    """Placements whose path starts with a known object, with that root.

    Columns: id, id_objet_maquette, root_id, root_code, root_type, depth.
    NULL, empty and unknown-root paths are dropped; the root's type and
    period are not checked.
    """
    placed = contexte.where(F.size("chemin") > 0).select(
        "id", "id_objet_maquette", path_root(F.col("chemin")).alias("root_id"),
        F.size("chemin").alias("depth"),
    )
    roots = objets.select(
        F.col("id").alias("root_id"),
        F.col("code").alias("root_code"),
        F.col("code_type_objet_formation").alias("root_type"),
    )
    return placed.join(roots, "root_id", "inner").select(
        "id", "id_objet_maquette", "root_id", "root_code", "root_type", "depth"
    )


def _with_path(contexte: DataFrame) -> DataFrame:
    """Placements whose path has elements; one condition for all, so that Spark moves the paths once for several uses."""
    return contexte.where(F.col("chemin").isNotNull() & (F.size("chemin") > 0))


def path_elements(contexte: DataFrame) -> DataFrame:
    """Every element of every non-NULL path, counted per (object, path root, element).

    Columns: id_objet, path_root, element, occurrences (how many times the
    element occurs in the object's paths with that root).
    """
    exploded = _with_path(contexte).select(
        F.col("id_objet_maquette").alias("id_objet"),
        path_root(F.col("chemin")).alias("path_root"),
        F.explode("chemin").alias("element"),
    )
    return exploded.groupBy("id_objet", "path_root", "element").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def root_placement_counts(contexte: DataFrame) -> DataFrame:
    """Number of placements of each object per path root (id_objet, path_root, placements).

    Counted on the placements themselves, without exploding their paths;
    NULL and empty paths have no root and are not counted.
    """
    return (
        _with_path(contexte)
        .groupBy(
            F.col("id_objet_maquette").alias("id_objet"), path_root(F.col("chemin")).alias("path_root")
        )
        .agg(F.count(F.lit(1)).alias("placements"))
    )


def flagged_first_contexts(contexte: DataFrame, objets: DataFrame) -> DataFrame:
    """Objects whose first placement under a root is an enrolment point.

    For each (object, root) the first placement is the one with the smallest
    path (element-wise text order, a prefix first), then the enrolment flag
    true before false before NULL. Kept when that placement's
    `temoin_inscription_administrative` is true and the object exists.
    Columns: element, root, code_pia.
    """
    flag_rank = (
        F.when(F.col("temoin_inscription_administrative"), F.lit(0))
        .when(~F.col("temoin_inscription_administrative"), F.lit(1))
        .otherwise(F.lit(2))
    )
    firsts = (
        contexte.where(F.size("chemin") > 0)
        .select(
            F.col("id_objet_maquette").alias("element"),
            path_root(F.col("chemin")).alias("root"),
            F.struct(F.col("chemin"), flag_rank.alias("rank")).alias("ordering"),
        )
        .groupBy("element", "root")
        .agg(F.min("ordering").alias("first"))
        .where(F.col("first.rank") == 0)
        .select("element", "root")
    )
    codes = objets.select(F.col("id").alias("element"), F.col("code").alias("code_pia"))
    return firsts.join(codes, "element", "inner")


def teaching_hours(
    units: DataFrame, objets: DataFrame, placements: DataFrame, formats: DataFrame
) -> DataFrame:
    """Hours of each unit per root programme, with the placement multiplier.

    `units` are scoped objects (with period columns) of the teaching types;
    `placements` are the root_placement_counts of the placements. For a unit
    placed n times under a root, hours are floor(n * s / 3600) where s is
    the sum of its non-NULL format volumes; NULL without volumes.
    """
    roots = objets.select(
        F.col("id").alias("id_formation"),
        F.col("code").alias("code_formation"),
        F.col("libelle_court").alias("libelle_formation"),
    )
    seconds = formats.groupBy(F.col("id_objet_maquette").alias("id_objet")).agg(
        F.sum(F.col("volume_horaire").cast("decimal(38,0)")).alias("seconds")
    )
    u = units.select(
        F.col("id").alias("id_objet"),
        F.col("code").alias("code_objet_maquette"),
        "code_type_objet_formation", "libelle_court", "libelle_long",
        "code_periode", "debut_periode", "fin_periode",
    )
    return (
        placements.join(u, "id_objet", "inner")
        .join(roots, placements["path_root"] == roots["id_formation"], "inner")
        .join(seconds, "id_objet", "left")
        .select(
            "id_objet", "code_objet_maquette", "id_formation", "code_formation",
            "libelle_formation", "code_type_objet_formation", "libelle_court", "libelle_long",
            "code_periode", "debut_periode", "fin_periode",
            F.floor(F.col("placements") * F.col("seconds") / F.lit(3600))
            .cast("bigint").alias("nb_heure"),
            "placements",
        )
    )


def enrolment_point_counts(
    hours: DataFrame, elements: DataFrame, flagged: DataFrame
) -> DataFrame:
    """The ancestor walk, as counts.

    For each hours row (unit, programme), each element of each path of the
    unit under any root, emit the element's code when its first placement
    under the programme is an enrolment point. Rows are counted, not
    repeated: (id_objet, id_formation, code_objet_maquette, code_formation,
    code_periode, element, code_pia, emitted).

    Occurrences are summed over the paths' roots first, so a unit placed
    under many roots contributes one row per element, not one per root; the
    elements then meet the enrolment-point lookup (on the element), which
    keeps only candidate (unit, element, programme) triples, and joining to
    the hours rows on (unit, programme) filters them. The other order would
    pair every element of a widely shared unit with every programme of that
    unit.
    """
    per_element = elements.groupBy("id_objet", "element").agg(
        F.sum("occurrences").alias("occurrences")
    )
    candidates = per_element.join(flagged, "element", "inner")
    pairs = hours.select(
        "id_objet", F.col("id_formation").alias("root"), "code_objet_maquette",
        "code_formation", "code_periode",
    )
    return candidates.join(pairs, ["id_objet", "root"], "inner").select(
        "id_objet", F.col("root").alias("id_formation"), "code_objet_maquette",
        "code_formation", "code_periode", "element", "code_pia",
        F.col("occurrences").alias("emitted"),
    )


# Copies that one task makes of a row at a time.
REPEAT_CHUNK = 1 << 16


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int | None = None, copy_column: str | None = None
) -> DataFrame:
    """Each row repeated `count_col` times (bag semantics restored), that column dropped.

    `copy_column`, when given, keeps each copy's index (1 to the count), which
    tells identical copies apart by their data.

    Every row is cut into numbered chunks of at most `chunk` (default REPEAT_CHUNK) copies.
    The chunk rows, mostly one per row, are spread over the session's shuffle
    partitions and expanded there, so no task makes all copies of a hot row.
    """
    chunk = REPEAT_CHUNK if chunk is None else chunk
    n = F.col(count_col).cast("long")
    columns = [c for c in df.columns if c != count_col]
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - F.lit(1)) / F.lit(chunk))))
    )
    # A fixed number of partitions: merging small ones would bring the chunks of a hot row together again.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = chunks.repartition(tasks, "_chunk", *columns).withColumn(
        "_copy",
        F.explode(F.sequence(
            F.col("_chunk") * F.lit(chunk) + F.lit(1),
            F.least(n, (F.col("_chunk") + F.lit(1)) * F.lit(chunk)),
        )),
    )
    return copies.select(*columns, *([F.col("_copy").alias(copy_column)] if copy_column else []))
