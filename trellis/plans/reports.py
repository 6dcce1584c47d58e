"""Data-quality and catalogue reports over the sources, extracts and targets.

These answer the questions a catalogue team asks before and after a load:
which rows the extracts silently drop, which codes collide, which units are
counted several times, and where the targets disagree with themselves.
Grouped counts are computed on pre-aggregated keys, so a hot object never
sends all its rows through one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.columns import path_root
from trellis.operators import hierarchy, periods
from trellis.plans import extracts
from trellis.sources.tables import Sources


def _ids(objets: DataFrame, name: str) -> DataFrame:
    return objets.select(F.col("id").alias(name)).withColumn("_known", F.lit(True))


# ---------------------------------------------------------------- sources


def validate_sources(src: Sources) -> DataFrame:
    """One count of offending rows per reference check, zero included."""
    om, ctx, fmt, esp = src.objet_maquette, src.contexte, src.formats_enseignement, src.espace

    espace_ids = esp.select(F.col("id").alias("id_espace")).distinct().withColumn("_known", F.lit(True))
    objects = om.join(espace_ids, "id_espace", "left").agg(
        F.count_if(F.col("_known").isNull()).alias("object_unknown_period"),
        F.count_if(F.length("code") > 30).alias("object_code_over_30"),
    )
    placed = (
        ctx.groupBy(F.col("id_objet_maquette").alias("_obj")).agg(F.count(F.lit(1)).alias("_n"))
        .join(_ids(om, "_obj"), "_obj", "left")
        .agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0))
             .alias("placement_unknown_object"))
    )
    paths = ctx.agg(
        F.count_if(F.col("chemin").isNull()).alias("path_null"),
        F.count_if(F.size("chemin") == 0).alias("path_empty"),
        F.count_if(
            (F.size("chemin") > 0)
            & ~F.element_at("chemin", -1).eqNullSafe(F.col("id_objet_maquette"))
        ).alias("path_not_ending_in_object"),
    )
    roots = (
        ctx.where(F.size("chemin") > 0)
        .groupBy(path_root(F.col("chemin")).alias("_root")).agg(F.count(F.lit(1)).alias("_n"))
        .join(_ids(om, "_root"), "_root", "left")
        .agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0))
             .alias("path_unknown_root"))
    )
    formats = (
        fmt.groupBy(F.col("id_objet_maquette").alias("_obj")).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(F.col("volume_horaire").isNull()).alias("_nulls")
        )
        .join(_ids(om, "_obj"), "_obj", "left")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0))
            .alias("format_unknown_object"),
            F.coalesce(F.sum("_nulls"), F.lit(0)).alias("format_null_volume"),
        )
    )
    checks = [
        ("objet_maquette", "object_unknown_period", objects),
        ("objet_maquette", "object_code_over_30", objects),
        ("contexte", "placement_unknown_object", placed),
        ("contexte", "path_null", paths),
        ("contexte", "path_empty", paths),
        ("contexte", "path_unknown_root", roots),
        ("contexte", "path_not_ending_in_object", paths),
        ("formats_enseignement", "format_unknown_object", formats),
        ("formats_enseignement", "format_null_volume", formats),
    ]
    parts = [
        df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                  F.col(check).cast("bigint").alias("bad_rows"))
        for table, check, df in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_paths(src: Sources) -> DataFrame:
    """Placements the extracts drop because their path has no resolvable root."""
    ctx = src.contexte.select(
        "id", "id_objet_maquette", "chemin", path_root(F.col("chemin")).alias("_root")
    )
    joined = ctx.join(_ids(src.objet_maquette, "_root"), "_root", "left")
    reason = (
        F.when(F.col("chemin").isNull(), F.lit("null"))
        .when(F.size("chemin") == 0, F.lit("empty"))
        .when(F.col("_known").isNull(), F.lit("unknown_root"))
    )
    return joined.select("id", "id_objet_maquette", reason.alias("reason")).where(F.col("reason").isNotNull())


def enrolment_flag_mismatch(contexte: DataFrame) -> DataFrame:
    a, b = "temoin_inscription_administrative", "temoin_inscription_administrative_active"
    return contexte.where(~F.col(a).eqNullSafe(F.col(b))).select("id", "id_objet_maquette", a, b)


def teaching_key_year_collisions(src: Sources, suffix: str = "-2024") -> DataFrame:
    """Unit codes found in several active periods, whose fixed-suffix key collides."""
    units = periods.scope_objects(
        src.objet_maquette, periods.periods_by_code(src.espace)
    ).where(F.col("code_type_objet_formation").isin(*hierarchy.UNIT_TYPES))
    # The set holds at most one entry per period code, and the period table
    # has a fixed size, so it stays small however many objects share a code.
    grouped = units.groupBy("code").agg(
        F.count_distinct("code_periode").alias("periods"),
        F.array_sort(F.collect_set("code_periode")).alias("period_codes"),
        F.count(F.lit(1)).alias("objects"),
    )
    return grouped.where(F.col("periods") >= 2).select(
        F.concat(F.col("code"), F.lit(suffix)).alias("cod_ref_com_ens"),
        "periods", "period_codes", "objects",
    )


def catalogue_period_diff(src: Sources, from_period: str, to_period: str) -> DataFrame:
    """Unit codes that appear or disappear between two period codes."""
    def unit_codes(period_code: str) -> DataFrame:
        ids = src.espace.where(F.col("code") == period_code).select(F.col("id").alias("id_espace"))
        return (
            src.objet_maquette.where(F.col("code_type_objet_formation").isin(*hierarchy.UNIT_TYPES))
            .join(ids, "id_espace", "left_semi")
            .select("code").distinct()
        )

    before = unit_codes(from_period).withColumn("_before", F.lit(True))
    after = unit_codes(to_period).withColumn("_after", F.lit(True))
    both = before.join(after, "code", "full_outer")
    status = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_after").isNull(), F.lit("removed"))
    )
    return both.select("code", status.alias("status")).where(F.col("status").isNotNull())


# ---------------------------------------------------------------- current period


def long_codes_report(src: Sources, as_of: datetime, limit: int = 30) -> DataFrame:
    scoped = periods.scope_current_period(src.objet_maquette, src.espace, as_of)
    return scoped.where(F.length("code") > limit).select(
        "id", "code", "code_type_objet_formation", F.length("code").alias("code_length")
    )


def objects_without_placement(src: Sources, as_of: datetime) -> DataFrame:
    scoped = periods.scope_current_period(src.objet_maquette, src.espace, as_of)
    placed = src.contexte.select(F.col("id_objet_maquette").alias("id")).distinct()
    return scoped.join(placed, "id", "left_anti").select("id", "code", "code_type_objet_formation")


def shared_units(src: Sources, as_of: datetime) -> DataFrame:
    """Current-period units whose placements resolve to two or more roots."""
    units = periods.scope_current_period(src.objet_maquette, src.espace, as_of).where(
        F.col("code_type_objet_formation").isin(*hierarchy.UNIT_TYPES)
    )
    # Placements are counted per (object, root) first; the join with the known
    # roots then sees one row per pair, however often an object is placed.
    known_roots = src.objet_maquette.select(F.col("id").alias("path_root"))
    per_root = hierarchy.root_placement_counts(src.contexte).join(known_roots, "path_root", "left_semi")
    per_unit = per_root.groupBy(F.col("id_objet").alias("id")).agg(
        F.count(F.lit(1)).alias("programmes"), F.sum("placements").alias("placements")
    )
    return units.join(per_unit, "id", "inner").where(F.col("programmes") >= 2).select(
        "id", "code", "programmes", "placements"
    )


def hierarchy_depth_profile(src: Sources, as_of: datetime) -> DataFrame:
    programmes = periods.scope_current_period(src.objet_maquette, src.espace, as_of).where(
        F.col("code_type_objet_formation") == hierarchy.PROGRAMME_TYPE
    ).select(F.col("id").alias("root_id"), F.col("code").alias("code_formation"))
    # Counted per (root, depth) before the join with the programmes, which
    # also drops unknown roots.
    depths = (
        src.contexte.where(F.size("chemin") > 0)
        .groupBy(path_root(F.col("chemin")).alias("root_id"), F.size("chemin").alias("depth"))
        .agg(F.count(F.lit(1)).alias("placements"))
    )
    return depths.join(programmes, "root_id", "inner").select(
        F.col("root_id").alias("id_formation"), "code_formation", "depth", "placements"
    )


def units_without_hours(src: Sources, plan: extracts.TeachingPlan) -> DataFrame:
    formats = src.formats_enseignement.groupBy(F.col("id_objet_maquette").alias("id_objet")).agg(
        F.count(F.lit(1)).alias("_formats")
    )
    missing = plan.hours.where(F.col("nb_heure").isNull()).join(formats, "id_objet", "left")
    reason = F.when(F.col("_formats").isNull(), F.lit("no_format")).otherwise(F.lit("null_volumes"))
    return missing.select("id_objet", "code_objet_maquette", "id_formation", reason.alias("reason"))


def multiply_placed_units(src: Sources, plan: extracts.TeachingPlan) -> DataFrame:
    seconds = src.formats_enseignement.groupBy(F.col("id_objet_maquette").alias("id_objet")).agg(
        F.sum(F.col("volume_horaire").cast("decimal(38,0)")).alias("_seconds")
    )
    multi = plan.hours.where(F.col("placements") >= 2).join(seconds, "id_objet", "left")
    return multi.select(
        "id_objet", "id_formation", "code_objet_maquette",
        F.col("placements").cast("bigint").alias("placements"), "nb_heure",
        F.floor(F.col("_seconds") / F.lit(3600)).cast("bigint").alias("nb_heure_once"),
    )


def hours_by_type(src: Sources, plan: extracts.TeachingPlan) -> DataFrame:
    """Teaching hours per unit, root programme and hour type (CM, TD, TP, ...).

    The hours rows sum every format of a unit into one figure; this splits it
    by the formats' hour type, keeping the placement multiplier and the
    truncation to whole hours per row, so the parts of a row may sum to less
    than the row. A NULL hour type is a group of its own; units without any
    format have no row here (see units_without_hours).
    """
    by_type = src.formats_enseignement.groupBy(
        F.col("id_objet_maquette").alias("id_objet"), "code_type_heure"
    ).agg(
        F.count(F.lit(1)).alias("formats"),
        F.sum(F.col("volume_horaire").cast("decimal(38,0)")).alias("_seconds"),
    )
    rows = plan.hours.select(
        "id_objet", "code_objet_maquette", "id_formation", "code_formation", "code_periode", "placements"
    ).join(by_type, "id_objet", "inner")
    return rows.select(
        "id_objet", "code_objet_maquette", "id_formation", "code_formation", "code_periode",
        "code_type_heure", "formats",
        F.floor(F.col("placements") * F.col("_seconds") / F.lit(3600)).cast("bigint").alias("nb_heure"),
    )


def cross_programme_teachings(plan: extracts.TeachingPlan) -> DataFrame:
    """Walk results credited under a programme only through other programmes' paths.

    An emitted element is "own" when it also occurs in one of the unit's
    paths rooted at that programme; the per-root occurrences are looked up
    with an equi-join on (unit, programme, element).
    """
    own = plan.elements.select(
        "id_objet", F.col("path_root").alias("id_formation"), "element",
        F.col("occurrences").alias("_own"),
    )
    grouped = (
        plan.enrolment.join(own, ["id_objet", "id_formation", "element"], "left")
        .groupBy("code_objet_maquette", "code_pia", "code_formation")
        .agg(F.sum("emitted").alias("rows"), F.sum(F.coalesce("_own", F.lit(0))).alias("_own"))
    )
    return grouped.where(F.col("_own") == 0).select(
        F.col("code_objet_maquette").alias("code_objet"), "code_pia", "code_formation",
        F.col("rows").cast("bigint").alias("rows"),
    )


def _teaching_counts(plan: extracts.TeachingPlan) -> DataFrame:
    """The teaching extract as (hours row, code_pia, count): rows not yet repeated."""
    keys = ["code_objet_maquette", "code_formation", "code_periode"]
    counted = plan.enrolment.groupBy(*keys, "code_pia").agg(F.sum("emitted").alias("_n"))
    return plan.hours.join(counted, keys, "inner")


def enrolment_points_without_teaching(src: Sources, as_of: datetime, plan: extracts.TeachingPlan) -> DataFrame:
    pia = extracts.build_pia(src, as_of).select("code", "code_formation").distinct()
    taught = _teaching_counts(plan).select(
        F.col("code_pia").alias("code"), "code_formation"
    ).distinct()
    return pia.join(taught, ["code", "code_formation"], "left_anti")


def programme_catalogue_summary(src: Sources, as_of: datetime, plan: extracts.TeachingPlan) -> DataFrame:
    programmes = periods.scope_current_period(src.objet_maquette, src.espace, as_of).where(
        F.col("code_type_objet_formation") == hierarchy.PROGRAMME_TYPE
    ).select(F.col("code").alias("code_formation")).distinct()
    points = extracts.build_pia(src, as_of).groupBy("code_formation").agg(
        F.count_distinct("code").alias("enrolment_points")
    )
    units = plan.hours.groupBy("code_formation").agg(
        F.count_distinct("code_objet_maquette").alias("units"),
        F.sum("nb_heure").alias("total_hours"),
    )
    rows = _teaching_counts(plan).groupBy("code_formation").agg(F.sum("_n").alias("teaching_rows"))
    return (
        programmes.join(points, "code_formation", "left")
        .join(units, "code_formation", "left")
        .join(rows, "code_formation", "left")
        .select(
            "code_formation",
            F.coalesce("enrolment_points", F.lit(0)).cast("bigint").alias("enrolment_points"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            F.col("total_hours").cast("bigint").alias("total_hours"),
            F.coalesce("teaching_rows", F.lit(0)).cast("bigint").alias("teaching_rows"),
        )
    )


def units_per_enrolment_point(plan: extracts.TeachingPlan) -> DataFrame:
    """Distinct units and total hours of each enrolment point and programme.

    Hours count once per unit and programme, however often the walk finds the enrolment point.
    """
    per_unit = _teaching_counts(plan).groupBy("code_pia", "code_formation", "id_objet", "id_formation").agg(
        F.min("code_objet_maquette").alias("code"), F.max("nb_heure").alias("nb_heure")
    )
    return per_unit.groupBy("code_pia", "code_formation").agg(
        F.count_distinct("code").alias("units"), F.sum("nb_heure").cast("bigint").alias("total_hours")
    )


def programme_credit_totals(src: Sources, as_of: datetime) -> DataFrame:
    """Credits of each programme's placements per path depth, beside the credits it promises.

    A placement written several times (same object, same path) counts once, with its largest credits.
    """
    programmes = periods.scope_current_period(src.objet_maquette, src.espace, as_of).where(
        F.col("code_type_objet_formation") == hierarchy.PROGRAMME_TYPE
    ).select(F.col("id").alias("id_formation"), F.col("code").alias("code_formation"))
    below = src.contexte.where(F.size("chemin") > 0).select(
        path_root(F.col("chemin")).alias("id_formation"), "id_objet_maquette", "chemin", "credit_ects"
    ).join(programmes.select("id_formation").distinct(), "id_formation", "left_semi")
    placements = below.groupBy("id_formation", "id_objet_maquette", "chemin").agg(F.max("credit_ects").alias("credits"))
    levels = placements.groupBy("id_formation", F.size("chemin").alias("depth")).agg(
        F.count(F.lit(1)).alias("placements"), F.sum("credits").cast("decimal(20,2)").alias("credits")
    )
    promised = src.contexte.groupBy(F.col("id_objet_maquette").alias("id_formation")).agg(
        F.max("credit_ects").cast("decimal(10,2)").alias("promised_credits")
    )
    return levels.join(programmes, "id_formation").join(promised, "id_formation", "left").select(
        "id_formation", "code_formation", "depth", "placements", "credits", "promised_credits"
    )


# ---------------------------------------------------------------- extracts and targets


def duplicate_extract_codes(pia: DataFrame) -> DataFrame:
    """Enrolment-point codes on several extract rows, where first-wins and last-wins differ."""
    labels = F.struct("libelle_court", "libelle_long")
    grouped = pia.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(labels).alias("label_variants"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min_by(labels, "line_no").alias("_first"),
        F.max_by(labels, "line_no").alias("_last"),
    )
    differ = ~(
        F.col("_first.libelle_court").eqNullSafe(F.col("_last.libelle_court"))
        & F.col("_first.libelle_long").eqNullSafe(F.col("_last.libelle_long"))
    )
    return grouped.where(F.col("rows") >= 2).select(
        "code", "rows", "label_variants", "first_line_no", "last_line_no",
        differ.alias("first_last_differ"),
    )


def broken_target_links(actions: DataFrame, teachings: DataFrame, links: DataFrame) -> DataFrame:
    """Bridge rows pointing at nothing, or whose stored keys disagree with their rows."""
    a = actions.groupBy(F.col("id").alias("cod_acn")).agg(F.min("cod_ref_com_acn").alias("_acn_key"))
    t = teachings.groupBy("cod_ens").agg(F.min("cod_ref_com_ens").alias("_ens_key"))
    a = a.withColumn("_acn_found", F.lit(True))
    t = t.withColumn("_ens_found", F.lit(True))
    joined = links.join(a, "cod_acn", "left").join(t, "cod_ens", "left")
    problem = (
        F.when(F.col("cod_acn").isNull() | F.col("cod_ens").isNull(), F.lit("null_id"))
        .when(F.col("_acn_found").isNull(), F.lit("unknown_action"))
        .when(F.col("_ens_found").isNull(), F.lit("unknown_teaching"))
        .when(~F.col("cod_ref_com_acn").eqNullSafe(F.col("_acn_key")), F.lit("action_key_mismatch"))
        .when(~F.col("cod_ref_com_ens").eqNullSafe(F.col("_ens_key")), F.lit("teaching_key_mismatch"))
    )
    return joined.select(
        "cod_acn", "cod_ens", "cod_ref_com_acn", "cod_ref_com_ens", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def trace_units(units: DataFrame, contexte: DataFrame, hours: DataFrame, links: DataFrame) -> DataFrame:
    """How far each unit (id, code) gets on its way to the links: id, code, outcome, links, links_ok.

    `hours` has an id_objet per unit with a programme; `links` has one row per extract row of a unit (id_objet) with its
    link keys and their status, all NULL if the loader refuses the row. Every stage is first reduced to one row
    per unit, so a unit that is placed very often costs no more than others.
    """
    stage = lambda df, column, name: df.select(F.col(column).alias("id")).distinct().withColumn(name, F.lit(True))
    key = F.when(F.col("status").isNotNull(), F.struct("cod_ref_com_acn", "cod_ref_com_ens"))
    counted = links.groupBy(F.col("id_objet").alias("id")).agg(
        F.count_distinct(key).alias("links"), F.count_distinct(F.when(F.col("status") == "ok", key)).alias("links_ok")
    )
    outcome = (
        F.when(F.col("_placed").isNull(), "no_placement")
        .when(F.col("_taught").isNull(), "no_programme")
        .when(F.col("links").isNull(), "no_enrolment_point")
        .when(F.col("links") == 0, "rejected")
        .when(F.col("links_ok") == 0, "unlinked")
        .when(F.col("links_ok") < F.col("links"), "partly_linked")
        .otherwise("linked")
    )
    found = units.join(stage(contexte, "id_objet_maquette", "_placed"), "id", "left").join(stage(hours, "id_objet", "_taught"), "id", "left")
    return found.join(counted, "id", "left").select(
        "id", "code", outcome.alias("outcome"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("links", "links_ok")]
    )
