"""Refresh, export and backfill queries as jobs over a location of source tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import hierarchy, periods
from trellis.operators.ordinal import stored_positions
from trellis.plans import extracts, loads, reports
from trellis.plans.refresh import ExtractRefresh, export_csv, extract_as_text, lines_as_text, row_counts
from trellis.plans.sync import STEPS, CatalogSync, SyncInputs
from trellis.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TS, LoadParams
from trellis.sources import schemas
from trellis.sources.store import RunLog, StopRequested, TableStore
from trellis.sources.tables import Targets, read_sources, read_targets
from trellis.workspace import new_run_folder


def refresh_extracts(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the four extract tables; one row per table with its row count."""
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    paths = ExtractRefresh(spark, store, "refresh", as_of).run(read_sources(spark, location))
    return row_counts(spark, paths)


def resume_extract_refresh(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF, stop_after: str = "pia"
) -> DataFrame:
    """Stop a refresh after one table, restart it, and count the published tables."""
    store = TableStore(spark, new_run_folder(spark, "resume-refresh"))
    src = read_sources(spark, location)
    try:
        ExtractRefresh(spark, store, "refresh", as_of).run(src, stop_after=stop_after)
    except StopRequested:
        pass
    ExtractRefresh(spark, store, "refresh", as_of).run(src)
    return row_counts(spark, store.published())


def export_extract_csv(spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write formation, pia and enseignement as CSV files with a header."""
    folder = new_run_folder(spark, "export")
    store = TableStore(spark, folder)
    refresh = ExtractRefresh(spark, store, "refresh", as_of)
    refresh.run(read_sources(spark, location))
    return export_csv(spark, refresh, f"{folder}/csv")


def enseignement_all_periods(spark: SparkSession, location: str) -> DataFrame:
    """The teaching extract for every active period code, written one partition per code."""
    src = read_sources(spark, location)
    plan = extracts.teaching_plan(src, periods.periods_by_code(src.espace))
    table = extracts.build_enseignement(plan)
    store = TableStore(spark, new_run_folder(spark, "all-periods"))
    path = store.write_snapshot(table, "enseignement", "all-periods", partition_by=["code_periode"])
    schema = table.schema
    return spark.read.schema(schema).parquet(path).select(*schemas.ENSEIGNEMENT_COLUMNS)


def refresh_and_sync(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Rebuild the extracts, then load them as text into the five targets."""
    store = TableStore(spark, new_run_folder(spark, "refresh-sync"))
    refresh = ExtractRefresh(spark, store, "refresh", as_of)
    refresh.run(read_sources(spark, location))
    pia = extract_as_text(refresh.table("pia"), "code", schemas.PIA_COLUMNS, schemas.PIA_CSV)
    ens = extract_as_text(
        refresh.table("enseignement"), "code_objet_maquette", schemas.ENSEIGNEMENT_COLUMNS, schemas.ENSEIGNEMENT_CSV
    )
    inputs = SyncInputs(pia=pia, enseignement=ens, targets=read_targets(spark, location))
    sync = CatalogSync(spark, store, run_id="sync", load_ts=load_ts)
    return sync.run(inputs).report(spark)


def trace_unit_loading(
    spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF, params: LoadParams = LoadParams()
) -> DataFrame:
    """Where each current teaching unit gets lost between the catalogue and the downstream links.

    The extracts are rebuilt and merged in a folder of their own; nothing is published.
    """
    store = TableStore(spark, new_run_folder(spark, "trace"))
    src = read_sources(spark, location)
    refresh = ExtractRefresh(spark, store, "refresh", as_of)
    refresh.run(src)
    pia = extract_as_text(refresh.table("pia"), "code", schemas.PIA_COLUMNS, schemas.PIA_CSV)
    ens = extract_as_text(
        refresh.table("enseignement"), "code_objet_maquette", schemas.ENSEIGNEMENT_COLUMNS, schemas.ENSEIGNEMENT_CSV
    )
    inputs = SyncInputs(pia=pia, enseignement=ens, targets=read_targets(spark, location))
    sync = CatalogSync(spark, store, "trace", params)
    sync.run(inputs, steps=("cible_action", "cible_enseignement"), publish=False)
    keys = ["cod_ref_com_acn", "cod_ref_com_ens"]
    links = loads.unit_links(ens, params).join(sync.resolve_links(inputs).select(*keys, "status"), keys, "left")
    units = periods.scope_current_period(src.objet_maquette, src.espace, as_of).where(
        F.col("code_type_objet_formation").isin(*hierarchy.UNIT_TYPES)
    ).select("id", "code")
    hours = extracts.current_teaching_plan(src, as_of).hours.select("id_objet")
    return reports.trace_units(units, src.contexte, hours, links)


def sync_all_periods(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    params: LoadParams = LoadParams(),
    load_ts: datetime = DEFAULT_LOAD_TS,
    stop_after: str | None = None,
) -> DataFrame:
    """Load every active period in turn, each on the targets the one before published; one row per period and target.

    Teaching keys of a period end in its year. The extracts of all periods are computed together and written once.
    Called again with the `output` folder of a chain that stopped, it goes on with the first period that is not published.
    `stop_after` names a period to stop after.
    """
    store = TableStore(spark, output or new_run_folder(spark, "periods"))
    src = read_sources(spark, location)
    log = RunLog(spark, f"{store.root}/runs/extracts")
    all_periods = periods.periods_by_code(src.espace)
    tables = {
        "pia": (extracts.build_pia_for(src, all_periods, placement_column="_tie"), "code", schemas.PIA_COLUMNS),
        "enseignement": (
            extracts.build_enseignement(extracts.teaching_plan(src, all_periods), copy_column="_tie"),
            "code_objet_maquette", schemas.ENSEIGNEMENT_COLUMNS,
        ),
    }
    if (written := log.finished("extracts")) is None:
        codes = [r.code for r in all_periods.select("code").distinct().orderBy("code").collect()]
        written = {"codes": codes}
        for name, (df, first, columns) in tables.items():
            # By period, then in the order of a single period's extract.
            rows = df.select(F.col("code_periode").alias("_period"), first, *[c for c in columns if c != first], "_tie")
            written[name] = store.write_snapshot(extracts.sort_for_export(rows, "_period", tie=["_tie"]), name, "all")
        log.finish("extracts", written)
    targets, report = read_targets(spark, location), None
    lines, earlier = {}, {}
    for name in tables:
        stored = spark.read.parquet(written[name])
        lines[name] = stored_positions(stored, "line_no")
        counts = {r["_period"]: r["count"] for r in stored.groupBy("_period").count().collect()}
        earlier[name] = {code: sum(counts.get(c, 0) for c in written["codes"][:i]) for i, code in enumerate(written["codes"])}

    def own(name: str, code: str, schema) -> DataFrame:
        """One period's extract as text, its lines counted from 1."""
        rows = lines[name].where(F.col("_period") == code).withColumn("line_no", F.col("line_no") - earlier[name][code])
        return lines_as_text(rows, tables[name][2], schema)

    for code in written["codes"]:
        sync = CatalogSync(spark, store, f"period-{code}", replace(params, teaching_suffix=f"-{code[:4]}"), load_ts)
        if store.commit_of(sync.run_id) is None:
            inputs = SyncInputs(
                pia=own("pia", code, schemas.PIA_CSV),
                enseignement=own("enseignement", code, schemas.ENSEIGNEMENT_CSV),
                targets=targets,
            )
            sync.run(inputs)
        rows = sync.recorded().report(spark).select(F.lit(code).alias("code_periode"), "*")
        report = rows if report is None else report.unionByName(rows)
        targets = Targets(**{name: sync.target(name) for name in STEPS})
        if stop_after == code:
            raise StopRequested(f"stopped after {code}")
    return report
