"""Whole jobs as registered: the extract-then-load run, restarts and reruns."""

from collections import Counter
from datetime import date

import pytest

from trellis.plans import extracts, load_jobs, refresh_jobs
from trellis.plans.refresh import ExtractRefresh, extract_as_text
from trellis.plans.sync import CatalogSync, SyncInputs
from trellis.settings import DEFAULT_AS_OF, DEFAULT_LOAD_TS, LoadParams
from trellis.sources import schemas
from trellis.sources.store import StopRequested, TableStore
from trellis.sources.tables import read_sources, read_targets
from trellis.workspace import new_run_folder


def _text(value):
    if value is None:
        return ""
    if isinstance(value, date):
        return value.strftime("%Y-%m-%d")
    return str(value)


def text_extract_model(spark, df, first, columns, schema):
    """The extract as loaders receive it, built in plain Python: sorted on `first`,
    then the other columns, ascending with NULLs last; values as text; line_no
    the position in that order."""
    order = [first, *[c for c in columns if c != first]]
    rows = sorted(
        df.collect(), key=lambda r: tuple((r[c] is None, 0 if r[c] is None else r[c]) for c in order)
    )
    data = [(i + 1, *[_text(r[c]) for c in columns]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_extract_then_load_numbers_lines_in_sort_order_and_loads_them(spark, sf001):
    src = read_sources(spark, sf001)
    pia = text_extract_model(
        spark, extracts.build_pia(src, DEFAULT_AS_OF), "code", schemas.PIA_COLUMNS, schemas.PIA_CSV
    )
    ens = text_extract_model(
        spark, extracts.build_enseignement(extracts.current_teaching_plan(src, DEFAULT_AS_OF)),
        "code_objet_maquette", schemas.ENSEIGNEMENT_COLUMNS, schemas.ENSEIGNEMENT_CSV,
    )
    refresh = ExtractRefresh(spark, TableStore(spark, new_run_folder(spark, "test-text")), "r", DEFAULT_AS_OF)
    refresh.run(src)
    assert _bag(extract_as_text(refresh.table("pia"), "code", schemas.PIA_COLUMNS, schemas.PIA_CSV)) == _bag(pia)
    assert _bag(extract_as_text(
        refresh.table("enseignement"), "code_objet_maquette", schemas.ENSEIGNEMENT_COLUMNS,
        schemas.ENSEIGNEMENT_CSV,
    )) == _bag(ens)

    store = TableStore(spark, new_run_folder(spark, "test-text-load"))
    sync = CatalogSync(spark, store, "model", load_ts=DEFAULT_LOAD_TS)
    want = sync.run(SyncInputs(pia=pia, enseignement=ens, targets=read_targets(spark, sf001))).report(spark)
    assert _bag(refresh_jobs.refresh_and_sync(spark, sf001)) == _bag(want)


def test_resumed_refresh_publishes_the_same_tables(spark, sf001):
    assert _bag(refresh_jobs.resume_extract_refresh(spark, sf001, stop_after="periode")) == _bag(
        refresh_jobs.refresh_extracts(spark, sf001)
    )


def test_resumed_load_ends_with_the_uninterrupted_row_counts(spark, sf001):
    report = {r.table_name: r for r in load_jobs.sync_catalog(spark, sf001).collect()}
    want = Counter({n: r.inserted + r.updated + r.unchanged for n, r in report.items()})
    for stop_after in ("logiciel_source", "cible_enseignement"):
        got = load_jobs.resume_sync_after_stop(spark, sf001, stop_after=stop_after)
        assert Counter({r.table_name: r.row_count for r in got.collect()}) == want, stop_after


def test_second_load_of_the_same_extracts_differs_in_no_row(spark, sf001):
    assert load_jobs.rerun_sync_unchanged(spark, sf001).count() == 0


def test_loads_into_one_folder_build_on_each_other_and_restart(spark, sf001, tmp_path):
    folder = str(tmp_path / "targets")
    with pytest.raises(StopRequested):
        load_jobs.sync_catalog(spark, sf001, folder, "monday", stop_after="cible_activite")
    assert TableStore(spark, folder).published() == {}
    first = {r.table_name: r for r in load_jobs.sync_catalog(spark, sf001, folder, "monday").collect()}
    assert first["cible_action"].inserted > 0
    assert TableStore(spark, folder).last_commit() == 1

    again = load_jobs.sync_catalog(spark, sf001, folder, "tuesday").collect()
    assert [r.inserted for r in again] == [0] * 5

    # Another year's suffix gives every teaching a new key.
    suffixed = LoadParams(teaching_suffix="-2025")
    later = {r.table_name: r for r in load_jobs.sync_catalog(spark, sf001, folder, "next-year", suffixed).collect()}
    assert later["cible_enseignement"].inserted > 0 and later["cible_action"].inserted == 0
