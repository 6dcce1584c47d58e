"""Load queries as jobs over a location holding the extracts and the targets.

Jobs that write put their snapshots in a fresh folder under the session's
shared checkpoint folder, and return DataFrames read back from what they
wrote.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import validation
from trellis.plans import loads
from trellis.plans.sync import STEPS, CatalogSync, SyncInputs
from trellis.settings import DEFAULT_LOAD_TS, LoadParams
from trellis.sources import csv_files, schemas
from trellis.sources.store import StopRequested, TableStore
from trellis.sources.tables import Targets, conform, read_extracts, read_named, read_targets
from trellis.workspace import new_run_folder


def sync_inputs(spark: SparkSession, location: str, store: TableStore | None = None) -> SyncInputs:
    """The extracts of a location, and its targets or those that earlier loads published in `store`."""
    pia, enseignement = read_extracts(spark, location)
    return SyncInputs(pia=pia, enseignement=enseignement, targets=current_targets(spark, location, store))


def current_targets(spark: SparkSession, location: str, store: TableStore | None = None) -> Targets:
    """The targets of a location, or those that earlier loads published in `store`."""
    published = store.published() if store else {}
    current = {
        name: conform(spark.read.parquet(published[name]), schemas.TARGETS[name]) for name in STEPS if name in published
    }
    return replace(read_targets(spark, location), **current)


def _run(spark: SparkSession, location: str, steps: tuple[str, ...], label: str) -> CatalogSync:
    store = TableStore(spark, new_run_folder(spark, label))
    sync = CatalogSync(spark, store, run_id="run", load_ts=DEFAULT_LOAD_TS)
    sync.run(sync_inputs(spark, location), steps=steps)
    return sync


# ---------------------------------------------------------------- staging and checks


def quarantine_pia_rows(spark: SparkSession, location: str) -> DataFrame:
    return validation.quarantine_pia_rows(read_named(spark, location, "pia_csv"))


def quarantine_enseignement_rows(spark: SparkSession, location: str) -> DataFrame:
    return validation.quarantine_enseignement_rows(read_named(spark, location, "enseignement_csv"))


def stage_activities(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    return loads.stage_activities(read_named(spark, location, "pia_csv"), params)


def stage_actions(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    return loads.stage_actions(read_named(spark, location, "pia_csv"), params)


def stage_teachings(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    return loads.stage_teachings(read_named(spark, location, "enseignement_csv"), params)


# ---------------------------------------------------------------- loads


def seed_logiciel_source(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("logiciel_source",), "seed").target("logiciel_source")


def load_activite(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("logiciel_source", "cible_activite"), "activite").target(
        "cible_activite"
    )


def load_action(spark: SparkSession, location: str) -> DataFrame:
    steps = ("logiciel_source", "cible_activite", "cible_action")
    return _run(spark, location, steps, "action").target("cible_action")


def load_enseignement(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, ("cible_enseignement",), "enseignement").target("cible_enseignement")


def resolve_link_ids(spark: SparkSession, location: str) -> DataFrame:
    steps = ("logiciel_source", "cible_activite", "cible_action", "cible_enseignement")
    sync = _run(spark, location, steps, "links")
    inputs = sync_inputs(spark, location)
    return sync.resolve_links(inputs)


def load_action_enseignement(spark: SparkSession, location: str) -> DataFrame:
    return _run(spark, location, STEPS, "link-load").target("cible_action_enseignement")


def load_link_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Run the whole load and list the links it refused, traced to the teaching rows."""
    store = TableStore(spark, new_run_folder(spark, "link-rejects"))
    sync = CatalogSync(spark, store, run_id="run", load_ts=DEFAULT_LOAD_TS)
    inputs = sync_inputs(spark, location)
    result = sync.run(inputs)
    rejected = spark.read.parquet(result.rejects["cible_action_enseignement"])
    return loads.link_reject_report(rejected, inputs.enseignement, sync.params)


def orphan_targets_after_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the whole load and list the rows of the keyed targets it left unmatched."""
    store = TableStore(spark, new_run_folder(spark, "orphans"))
    sync = CatalogSync(spark, store, run_id="run", load_ts=DEFAULT_LOAD_TS)
    inputs = sync_inputs(spark, location)
    sync.run(inputs)
    return loads.orphan_rows(
        sync.target("cible_activite"), sync.target("cible_action"), sync.target("cible_enseignement"),
        sync.target("cible_action_enseignement"), inputs.pia, inputs.enseignement,
        sync.resolve_links(inputs), sync.params,
    )


def _load_store(spark: SparkSession, output: str | None, run_id: str | None) -> tuple[TableStore, str]:
    """Where a load writes, and its run id.

    Calling again with the id of a finished run would return its old report and load
    nothing, so that is refused.
    """
    if output is None:
        return TableStore(spark, new_run_folder(spark, "sync")), run_id or "run"
    if run_id is None:
        raise ValueError("a load into a lasting folder needs a run_id of its own")
    store = TableStore(spark, output)
    if store.commit_of(run_id) is not None:
        raise ValueError(f"run {run_id!r} is already published in {output}; give the next load its own run_id")
    return store, run_id


def sync_catalog(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    run_id: str | None = None,
    params: LoadParams = LoadParams(),
    load_ts: datetime = DEFAULT_LOAD_TS,
    stop_after: str | None = None,
) -> DataFrame:
    """The whole load; one row per target with its outcome counts.

    With an `output` folder, each run starts from the targets the last one
    published there. Give every load its own `run_id`; calling again with the id
    of a run that stopped finishes that run.
    """
    store, run_id = _load_store(spark, output, run_id)
    sync = CatalogSync(spark, store, run_id, params, load_ts)
    return sync.run(sync_inputs(spark, location, store), stop_after=stop_after).report(spark)


def sync_csv_files(
    spark: SparkSession,
    pia_files: str,
    enseignement_files: str,
    targets: str,
    output: str | None = None,
    run_id: str | None = None,
    params: LoadParams = LoadParams(),
    load_ts: datetime = DEFAULT_LOAD_TS,
    stop_after: str | None = None,
) -> DataFrame:
    """The whole load from the two delivered CSV extracts; one row per target with its outcome counts.

    `targets` is the location of the five target tables; `output` and `run_id` work as in
    `sync_catalog`. The files are parsed once per run. A record that ends before a required
    field is set aside as 'missing_field'.
    """
    store, run_id = _load_store(spark, output, run_id)
    sync = CatalogSync(spark, store, run_id, params, load_ts)
    received = {}
    for table, files in (("pia_csv", pia_files), ("enseignement_csv", enseignement_files)):
        schema = schemas.EXTRACTS[table]
        done = sync.log.finished(f"_{table}")
        if done is None:
            records = csv_files.read_records(spark, files, [c for c in schema.names if c != "line_no"])
            done = {"path": f"{sync.folder}/received/{table}"}
            records.withColumnRenamed("ordinal", "line_no").write.mode("overwrite").parquet(done["path"])
            sync.log.finish(f"_{table}", done)
        received[table] = conform(spark.read.parquet(done["path"]), schema)
    inputs = SyncInputs(received["pia_csv"], received["enseignement_csv"], current_targets(spark, targets, store))
    return sync.run(inputs, stop_after=stop_after).report(spark)


def repair_target_links(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The action-teaching bridge with missing ids found again and repeated links merged.

    The new bridge is published in `output`; links that cannot be repaired are written beside it.
    """
    store = TableStore(spark, output or new_run_folder(spark, "repair-links"))
    targets = current_targets(spark, location, store)
    version = f"repair-{store.last_commit() + 1}"
    found = store.write_snapshot(
        loads.find_link_ends(targets.cible_action_enseignement, targets.cible_action, targets.cible_enseignement), "link_ends", version
    )
    found = spark.read.parquet(found)
    store.write_snapshot(loads.broken_links(found), "unrepaired_links", version)
    path = store.write_snapshot(loads.repaired_links(found), "cible_action_enseignement", version)
    store.publish({"cible_action_enseignement": path}, version)
    return conform(spark.read.parquet(path), schemas.CIBLE_ACTION_ENSEIGNEMENT)


def resume_sync_after_stop(spark: SparkSession, location: str, stop_after: str = "cible_action") -> DataFrame:
    """Stop a load after one step, restart it, and count the rows of each final target."""
    store = TableStore(spark, new_run_folder(spark, "resume-sync"))
    inputs = sync_inputs(spark, location)
    try:
        CatalogSync(spark, store, run_id="run", load_ts=DEFAULT_LOAD_TS).run(inputs, stop_after=stop_after)
    except StopRequested:
        pass
    # The restart passes another load time; the run keeps the one it recorded.
    resumed = CatalogSync(spark, store, run_id="run", load_ts=datetime(2030, 1, 1))
    result = resumed.run(inputs)
    counts = [
        spark.read.parquet(result.paths[name]).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        ).groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
        for name in STEPS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _as_json(rows: DataFrame, table: str, side: str) -> DataFrame:
    whole = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return rows.select(F.lit(table).alias("table_name"), F.lit(side).alias("side"), whole.alias("row_json"))


def rerun_sync_unchanged(spark: SparkSession, location: str) -> DataFrame:
    """Load twice (the second time on the first run's targets); rows that differ."""
    store = TableStore(spark, new_run_folder(spark, "rerun"))
    first_inputs = sync_inputs(spark, location)
    first = CatalogSync(spark, store, run_id="first", load_ts=DEFAULT_LOAD_TS)
    first.run(first_inputs)
    again = SyncInputs(
        pia=first_inputs.pia,
        enseignement=first_inputs.enseignement,
        targets=Targets(**{name: first.target(name) for name in STEPS}),
    )
    second = CatalogSync(spark, store, run_id="second", load_ts=datetime(2025, 10, 2, 12, 0, 0))
    second.run(again)
    out = None
    for name in STEPS:
        a, b = first.target(name), second.target(name)
        diff = _as_json(a.exceptAll(b), name, "first").unionByName(_as_json(b.exceptAll(a), name, "second"))
        out = diff if out is None else out.unionByName(diff)
    return out


# ---------------------------------------------------------------- previews and reports


def merge_preview_activities(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    src = loads.activity_source(read_named(spark, location, "pia_csv"), params)
    return loads.merge_preview(read_named(spark, location, "cible_activite"), src,
                               loads.activity_spec(DEFAULT_LOAD_TS))


def merge_preview_actions(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    src = loads.action_source(read_named(spark, location, "pia_csv"), params)
    return loads.merge_preview(read_named(spark, location, "cible_action"), src,
                               loads.action_spec(DEFAULT_LOAD_TS))


def merge_preview_teachings(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    src = loads.teaching_source(read_named(spark, location, "enseignement_csv"), params)
    return loads.merge_preview(read_named(spark, location, "cible_enseignement"), src,
                               loads.teaching_spec(DEFAULT_LOAD_TS))


def stale_target_activities(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = loads.stage_activities(read_named(spark, location, "pia_csv"), params)
    return loads.stale_rows(read_named(spark, location, "cible_activite"), staged, ["cod_ref_com_acv"]).select(
        "id", "cod_ref_com_acv", "dat_cre_acv"
    )


def stale_target_actions(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = loads.stage_actions(read_named(spark, location, "pia_csv"), params)
    return loads.stale_rows(
        read_named(spark, location, "cible_action"), staged, ["cod_ref_com_acn", "cod_ref_com_acv"]
    ).select("id", "cod_ref_com_acn", "cod_ref_com_acv", "cod_anu_acn")


def stale_target_teachings(spark: SparkSession, location: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = loads.stage_teachings(read_named(spark, location, "enseignement_csv"), params)
    return loads.stale_rows(read_named(spark, location, "cible_enseignement"), staged, ["cod_ref_com_ens"]).select(
        "cod_ens", "cod_ref_com_ens", "tem_en_sve_ens"
    )
