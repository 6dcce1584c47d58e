"""The load job's DataFrame plans: staging, merges and link resolution.

Inputs are the two text extracts (every value text, with a `line_no` giving
file order) and the five targets. Nothing here writes; `plans.sync` runs the
steps in order and publishes the results.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions import columns as fc
from trellis.operators import validation
from trellis.operators.merge import MergeSpec, merge
from trellis.operators.ordinal import keep_first, keep_last
from trellis.settings import LoadParams, as_utc
from trellis.sources import schemas

# The loader's own source-system row, added once to the source-system table.
SEED_SOURCE_SYSTEM = {"id": 9999, "lib_log_src": "PEGASE", "cod_log_src": "PEGA", "tem_ref_principal": 0}


def _names(schema) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields)


# ---------------------------------------------------------------- staging


def stage_activities(pia: DataFrame, params: LoadParams) -> DataFrame:
    """One activity source row per key; the row with the smallest line_no wins."""
    rows = validation.accepted(pia, validation.activity_reject_reason()).select(
        fc.activity_key(F.col("code"), params.prefix).alias("cod_ref_com_acv"),
        fc.empty_to_null(F.col("libelle_long")).alias("lib_acv"),
        fc.empty_to_null(F.col("libelle_court")).alias("lic_acv"),
        "line_no",
    )
    return keep_first(rows, ["cod_ref_com_acv"], "line_no", ["lib_acv", "lic_acv"])


def action_rows(pia: DataFrame, params: LoadParams) -> DataFrame:
    """Accepted rows as actions, one per line."""
    return validation.accepted(pia, validation.action_reject_reason()).select(
        fc.action_key(F.col("code"), F.col("code_periode"), params.prefix).alias("cod_ref_com_acn"),
        fc.activity_key(F.col("code"), params.prefix).alias("cod_ref_com_acv"),
        fc.empty_to_null(F.col("libelle_long")).alias("lib_acn"),
        fc.empty_to_null(F.col("libelle_long")).alias("lic_acn"),
        fc.academic_year(F.col("code_periode")).alias("cod_anu_acn"),
        fc.parse_date_text(F.col("debut_periode")).alias("dat_deb_val_acn"),
        fc.parse_date_text(F.col("fin_periode")).alias("dat_fin_val_acn"),
        "line_no",
    )


def stage_actions(pia: DataFrame, params: LoadParams) -> DataFrame:
    """One action source row per (action key, activity key); the last row wins."""
    return keep_last(
        action_rows(pia, params), ["cod_ref_com_acn", "cod_ref_com_acv"], "line_no",
        ["lib_acn", "lic_acn", "cod_anu_acn", "dat_deb_val_acn", "dat_fin_val_acn"],
        "first_line_no",
    )


def teaching_rows(enseignement: DataFrame, params: LoadParams) -> DataFrame:
    """Accepted rows as teachings, one per line."""
    return validation.accepted(enseignement, validation.teaching_reject_reason()).select(
        fc.teaching_key(F.col("code_objet_maquette"), params.teaching_suffix).alias("cod_ref_com_ens"),
        fc.empty_to_null(F.col("libelle_court")).alias("lic_ens"),
        fc.empty_to_null(F.col("libelle_long")).alias("lib_ens"),
        fc.parse_date_text(F.col("debut_periode")).alias("dat_deb_ens"),
        fc.parse_date_text(F.col("fin_periode")).alias("dat_fin_ens"),
        "line_no",
    )


def stage_teachings(enseignement: DataFrame, params: LoadParams) -> DataFrame:
    """One teaching source row per teaching key; the last row wins."""
    return keep_last(
        teaching_rows(enseignement, params), ["cod_ref_com_ens"], "line_no",
        ["lic_ens", "lib_ens", "dat_deb_ens", "dat_fin_ens"], "first_line_no",
    )


# ---------------------------------------------------------------- sources as target rows


def activity_source(pia: DataFrame, params: LoadParams) -> DataFrame:
    """Staged activities with every column the load sets on a match."""
    return stage_activities(pia, params).select(
        "cod_ref_com_acv", "lib_acv", "lic_acv",
        F.lit(params.cod_log_src).alias("cod_log_src"),
        F.lit(params.cod_per_cre_acv).alias("cod_per_cre_acv"),
        F.lit(params.tem_en_sve_acv).alias("tem_en_sve_acv"),
        F.lit(params.cod_rol_cre_acv).alias("cod_rol_cre_acv"),
        F.lit(params.tem_stat_acv).alias("tem_stat_acv"),
        F.lit(params.cod_typ_acv).alias("cod_typ_acv"),
        "line_no",
    )


def action_source(pia: DataFrame, params: LoadParams) -> DataFrame:
    return action_values(stage_actions(pia, params), params)


def action_values(staged: DataFrame, params: LoadParams) -> DataFrame:
    """Staged action rows with every column the load sets on a match."""
    return staged.select(
        "cod_ref_com_acn", "cod_ref_com_acv", "lib_acn", "lic_acn",
        F.lit(params.cod_log_src).alias("cod_log_src"),
        F.lit(params.cod_rol_cre_acv).alias("cod_rol_cre_acn"),
        F.lit(params.cod_per_cre_acv).alias("cod_per_cre_acn"),
        "cod_anu_acn", "dat_deb_val_acn", "dat_fin_val_acn",
        F.lit(1).alias("tem_en_sve_acn"), F.lit(1).alias("tem_stat_acn"), F.lit(1).alias("tem_ema_acn"),
        "first_line_no",
    )


def teaching_source(enseignement: DataFrame, params: LoadParams) -> DataFrame:
    return teaching_values(stage_teachings(enseignement, params), params)


def teaching_values(staged: DataFrame, params: LoadParams) -> DataFrame:
    """Staged teaching rows with every column the load sets on a match."""
    return staged.select(
        "cod_ref_com_ens", "lic_ens", "lib_ens",
        F.lit(params.cod_log_src).alias("cod_log_src"),
        F.lit(params.cod_per_cre_acv).alias("cod_per_cre_ens"),
        F.lit(params.cod_rol_cre_acv).alias("cod_rol_cre_ens"),
        F.lit(8).alias("cod_typ_ens"),
        "dat_deb_ens", "dat_fin_ens",
        F.lit(1).alias("tem_ens_conventionnable"), F.lit(1).alias("tem_ens_facturable"),
        F.lit(1).alias("tem_uti_grp"), F.lit("D").alias("typ_ema_ens"), F.lit(1).alias("tem_ema_ens"),
        "first_line_no",
    )


# ---------------------------------------------------------------- merge specs


def activity_spec(load_ts: datetime) -> MergeSpec:
    return MergeSpec(
        keys=("cod_ref_com_acv",),
        updates=("lib_acv", "lic_acv", "cod_log_src", "cod_per_cre_acv", "tem_en_sve_acv",
                 "cod_rol_cre_acv", "tem_stat_acv", "cod_typ_acv"),
        columns=_names(schemas.CIBLE_ACTIVITE),
        id_column="id",
        order_column="line_no",
        insert_only={"dat_cre_acv": F.lit(as_utc(load_ts)), "cod_uti_mod": F.lit(None)},
    )


def action_spec(load_ts: datetime) -> MergeSpec:
    return MergeSpec(
        keys=("cod_ref_com_acn", "cod_ref_com_acv"),
        updates=("lib_acn", "lic_acn", "cod_log_src", "cod_rol_cre_acn", "cod_per_cre_acn",
                 "cod_anu_acn", "dat_deb_val_acn", "dat_fin_val_acn", "tem_en_sve_acn",
                 "tem_stat_acn", "tem_ema_acn"),
        columns=_names(schemas.CIBLE_ACTION),
        id_column="id",
        order_column="first_line_no",
        insert_only={"dat_cre_acn": F.lit(as_utc(load_ts))},
    )


def teaching_spec(load_ts: datetime) -> MergeSpec:
    return MergeSpec(
        keys=("cod_ref_com_ens",),
        updates=("lic_ens", "lib_ens", "cod_log_src", "cod_per_cre_ens", "cod_rol_cre_ens",
                 "cod_typ_ens", "dat_deb_ens", "dat_fin_ens", "tem_ens_conventionnable",
                 "tem_ens_facturable", "tem_uti_grp", "typ_ema_ens", "tem_ema_ens"),
        columns=_names(schemas.CIBLE_ENSEIGNEMENT),
        id_column="cod_ens",
        order_column="first_line_no",
        insert_only={"tem_en_sve_ens": F.lit(1), "dat_cre_ens": F.lit(as_utc(load_ts))},
    )


LINK_SPEC = MergeSpec(
    keys=("cod_acn", "cod_ens"),
    updates=("cod_ref_com_acn", "cod_ref_com_ens"),
    columns=_names(schemas.CIBLE_ACTION_ENSEIGNEMENT),
)

SOURCE_SYSTEM_SPEC = MergeSpec(
    keys=("cod_log_src",), updates=(), columns=_names(schemas.LOGICIEL_SOURCE)
)


# ---------------------------------------------------------------- loads


def seed_row(spark: SparkSession) -> DataFrame:
    """The loader's own source system."""
    return spark.range(1).select(
        *[F.lit(v).cast(t.dataType).alias(k) for (k, v), t in
          zip(SEED_SOURCE_SYSTEM.items(), schemas.LOGICIEL_SOURCE.fields)]
    )


def seed_logiciel_source(logiciel_source: DataFrame) -> DataFrame:
    """The source-system table with the loader's own row added when absent."""
    return merge(logiciel_source, seed_row(logiciel_source.sparkSession), SOURCE_SYSTEM_SPEC)


def load_activite(target: DataFrame, pia: DataFrame, params: LoadParams, load_ts: datetime) -> DataFrame:
    return merge(target, activity_source(pia, params), activity_spec(load_ts))


def load_action(target: DataFrame, pia: DataFrame, params: LoadParams, load_ts: datetime) -> DataFrame:
    return merge(target, action_source(pia, params), action_spec(load_ts))


def load_enseignement(
    target: DataFrame, enseignement: DataFrame, params: LoadParams, load_ts: datetime
) -> DataFrame:
    return merge(target, teaching_source(enseignement, params), teaching_spec(load_ts))


def _link_rows(enseignement: DataFrame, params: LoadParams) -> DataFrame:
    """The (action key, teaching key) of each accepted teaching row, with its line."""
    return validation.accepted(enseignement, validation.teaching_reject_reason()).select(
        fc.action_key(F.col("code_pia"), F.col("code_periode"), params.prefix).alias("cod_ref_com_acn"),
        fc.teaching_key(F.col("code_objet_maquette"), params.teaching_suffix).alias("cod_ref_com_ens"),
        "line_no",
    )


def unit_links(enseignement: DataFrame, params: LoadParams) -> DataFrame:
    """id_objet and link keys of every teaching row; the keys are NULL if the loader refuses the row."""
    usable = validation.teaching_reject_reason().isNull()
    return enseignement.select(
        "id_objet",
        F.when(usable, fc.action_key(F.col("code_pia"), F.col("code_periode"), params.prefix)).alias("cod_ref_com_acn"),
        F.when(usable, fc.teaching_key(F.col("code_objet_maquette"), params.teaching_suffix)).alias("cod_ref_com_ens"),
    )


def link_keys(enseignement: DataFrame, params: LoadParams) -> DataFrame:
    """Each distinct (action key, teaching key) of the accepted teaching rows."""
    return _link_rows(enseignement, params).select("cod_ref_com_acn", "cod_ref_com_ens").distinct()


def resolve_keys(links: DataFrame, actions: DataFrame, teachings: DataFrame) -> DataFrame:
    """Link keys with their target ids, the number of rows each key matches, and a status.

    The targets are first reduced to one row per business key (count and
    smallest id), so the lookup joins carry one row per key however often a
    key repeats.
    """
    action_ids = actions.groupBy("cod_ref_com_acn").agg(
        F.count(F.lit(1)).alias("n_acn"), F.min("id").alias("_acn")
    )
    teaching_ids = teachings.groupBy("cod_ref_com_ens").agg(
        F.count(F.lit(1)).alias("n_ens"), F.min("cod_ens").alias("_ens")
    )
    n_acn = F.coalesce(F.col("n_acn"), F.lit(0))
    n_ens = F.coalesce(F.col("n_ens"), F.lit(0))
    status = (
        F.when(n_acn == 0, F.lit("unresolved_action"))
        .when(n_acn > 1, F.lit("ambiguous_action"))
        .when(n_ens == 0, F.lit("unresolved_teaching"))
        .when(n_ens > 1, F.lit("ambiguous_teaching"))
        .otherwise(F.lit("ok"))
    )
    return (
        links.join(action_ids, "cod_ref_com_acn", "left")
        .join(teaching_ids, "cod_ref_com_ens", "left")
        .select(
            "cod_ref_com_acn", "cod_ref_com_ens",
            F.when(n_acn == 1, F.col("_acn")).alias("cod_acn"),
            F.when(n_ens == 1, F.col("_ens")).alias("cod_ens"),
            n_acn.alias("n_acn"), n_ens.alias("n_ens"), status.alias("status"),
        )
    )


def resolve_link_ids(
    enseignement: DataFrame, actions: DataFrame, teachings: DataFrame, params: LoadParams
) -> DataFrame:
    """Each distinct link of the teaching rows, resolved against the targets."""
    return resolve_keys(link_keys(enseignement, params), actions, teachings)


def link_reject_report(rejected: DataFrame, enseignement: DataFrame, params: LoadParams) -> DataFrame:
    """Refused links with the teaching rows that carry them.

    `rejected` holds resolved links whose status is not 'ok', as a load
    writes them. Adds how many accepted teaching rows carry each link and the
    first and last of their lines, so a refused link can be traced back to the
    extract and followed up between loads. The rows are counted per link
    before the join, so a link carried by many rows adds one row here.
    """
    keys = ["cod_ref_com_acn", "cod_ref_com_ens"]
    carried = _link_rows(enseignement, params).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("teaching_rows"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return rejected.join(carried, keys, "left").select(
        *keys, "status", "n_acn", "n_ens",
        F.coalesce("teaching_rows", F.lit(0)).cast("bigint").alias("teaching_rows"),
        "first_line_no", "last_line_no",
    )


def load_action_enseignement(target: DataFrame, resolved: DataFrame) -> DataFrame:
    """Upsert the bridge from the resolved links; only status 'ok' links are loaded."""
    ok = resolved.where(F.col("status") == "ok").select(
        "cod_acn", "cod_ens", "cod_ref_com_acn", "cod_ref_com_ens"
    )
    return merge(target, ok, LINK_SPEC)


def _found_ends(links: DataFrame, rows: DataFrame, id_column: str, key: str, link_id: str, end: str) -> DataFrame:
    """Adds `<end>_id` and `<end>_key` of the target row a link means: the one with its id, else the only one with its key."""
    by_id = rows.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias(link_id)).agg(
        F.struct(F.first(id_column).alias("id"), F.min(key).alias("key")).alias("_by_id")
    )
    by_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.struct(F.min(id_column).alias("id"), F.min(key).alias("key")).alias("_by_key")
    ).where("_n = 1").drop("_n")
    end_row = F.coalesce("_by_id", "_by_key")
    return links.join(by_id, link_id, "left").join(by_key, key, "left").select(
        *links.columns, end_row["id"].alias(f"{end}_id"), end_row["key"].alias(f"{end}_key")
    )


def find_link_ends(links: DataFrame, actions: DataFrame, teachings: DataFrame) -> DataFrame:
    """Bridge rows with the id and the present key of the action and the teaching they mean, NULL if not found."""
    found = _found_ends(links, actions, "id", "cod_ref_com_acn", "cod_acn", "acn")
    return _found_ends(found, teachings, "cod_ens", "cod_ref_com_ens", "cod_ens", "ens")


def broken_links(found: DataFrame) -> DataFrame:
    """The bridge rows whose action or teaching was not found, as they are."""
    return found.where(F.col("acn_id").isNull() | F.col("ens_id").isNull()).select(*LINK_SPEC.columns)


def repaired_links(found: DataFrame) -> DataFrame:
    """One row per pair of an action and a teaching that were found, with their present keys, and the broken links."""
    whole = found.where(F.col("acn_id").isNotNull() & F.col("ens_id").isNotNull()).select(
        F.col("acn_id").alias("cod_acn"), F.col("ens_id").alias("cod_ens"),
        F.col("acn_key").alias("cod_ref_com_acn"), F.col("ens_key").alias("cod_ref_com_ens"),
    )
    return whole.distinct().unionByName(broken_links(found))


# ---------------------------------------------------------------- previews and reports


def merge_preview(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Per source key: 'insert', 'update' (a matched row differs) or 'unchanged'.

    Matched rows are compared in an inner join, which adaptive execution can
    split when a key repeats in the target; the comparison is reduced to one
    row per key before the source keys are attached, so the outer join sees
    unique keys on both sides.
    """
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in spec.updates]
    differs = ~reduce(lambda a, b: a & b, same) if same else F.lit(False)
    keys = list(spec.keys)
    t = target.select(*keys, *spec.updates).alias("t")
    s = source.select(*keys, *spec.updates).alias("s")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    matched = s.join(t, cond, "inner").groupBy(*[F.col(f"s.{k}").alias(k) for k in keys]).agg(
        F.max(differs.cast("int")).alias("_differs")
    )
    per_key = source.select(*keys).join(matched, keys, "left")
    action = (
        F.when(F.col("_differs").isNull(), F.lit("insert"))
        .when(F.col("_differs") == 1, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return per_key.select(*keys, action.alias("action"))


def stale_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key no source row has (NULL keys never match)."""
    return target.join(source.select(*keys), keys, "left_anti")


def orphan_rows(
    activities: DataFrame, actions: DataFrame, teachings: DataFrame, links: DataFrame,
    pia: DataFrame, enseignement: DataFrame, resolved: DataFrame, params: LoadParams,
) -> DataFrame:
    """Rows of the four keyed targets that a load leaves unmatched.

    An activity, action or teaching whose business key no staged row carries,
    and a bridge row whose id pair no resolved link gives ('null_id' when an
    id is missing). These rows are never updated again by later loads of the
    same extracts, so they are the candidates for clean-up. Columns:
    table_name, business_key (parts joined by '|'), row_id, created, reason.
    """
    def tagged(df: DataFrame, table: str, key: Column, row_id: str, created: Column, reason: Column) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), key.alias("business_key"),
            F.col(row_id).cast("bigint").alias("row_id"), created.cast("timestamp").alias("created"),
            reason.alias("reason"),
        )

    gone = F.lit("not_in_extract")
    ok = resolved.where(F.col("status") == "ok").select("cod_acn", "cod_ens")
    parts = [
        tagged(stale_rows(activities, stage_activities(pia, params), ["cod_ref_com_acv"]),
               "cible_activite", F.col("cod_ref_com_acv"), "id", F.col("dat_cre_acv"), gone),
        tagged(stale_rows(actions, stage_actions(pia, params), ["cod_ref_com_acn", "cod_ref_com_acv"]),
               "cible_action", F.concat_ws("|", "cod_ref_com_acn", "cod_ref_com_acv"), "id",
               F.col("dat_cre_acn"), gone),
        tagged(stale_rows(teachings, stage_teachings(enseignement, params), ["cod_ref_com_ens"]),
               "cible_enseignement", F.col("cod_ref_com_ens"), "cod_ens", F.col("dat_cre_ens"), gone),
        tagged(stale_rows(links, ok, ["cod_acn", "cod_ens"]),
               "cible_action_enseignement", F.concat_ws("|", "cod_ref_com_acn", "cod_ref_com_ens"), "cod_acn",
               F.lit(None),
               F.when(F.col("cod_acn").isNull() | F.col("cod_ens").isNull(), F.lit("null_id")).otherwise(gone)),
    ]
    return reduce(DataFrame.unionByName, parts)
