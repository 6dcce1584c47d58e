"""Loads: staging winners, set-based merges against a row-at-a-time model, ids, reruns."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from trellis.operators import validation
from trellis.plans import loads
from trellis.plans.sync import STEPS, CatalogSync, SyncInputs
from trellis.settings import LoadParams
from trellis.sources import schemas
from trellis.sources.store import StopRequested, TableStore
from trellis.sources.tables import Targets
from trellis.workspace import new_run_folder

LOAD_TS = datetime(2025, 10, 1, 12, tzinfo=timezone.utc)


def pia_rows(spark, rows):
    """Enrolment-point text rows: (line_no, code, libelle_court, libelle_long, code_periode, debut, fin)."""
    full = []
    for line_no, code, short, long_, period, start, end in rows:
        values = {c: "" for c in schemas.PIA_COLUMNS}
        values.update(code=code, libelle_court=short, libelle_long=long_, code_periode=period,
                      debut_periode=start, fin_periode=end)
        full.append((line_no, *[values[c] for c in schemas.PIA_COLUMNS]))
    return spark.createDataFrame(full, schemas.PIA_CSV)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_first_row_wins_for_activities_and_last_for_actions(spark):
    # Made-up extract: one code twice with labels a then b.
    pia = pia_rows(spark, [
        (1, "K", "a", "a", "2024-2025", "2024-09-01", "2025-08-31"),
        (2, "K", "b", "b", "2024-2025", "2024-9-1", "2025-08-31"),
    ])
    params = LoadParams()
    acts = loads.stage_activities(pia, params).collect()
    assert [(r.cod_ref_com_acv, r.lib_acv, r.line_no) for r in acts] == [("K", "a", 1)]
    actions = loads.stage_actions(pia, params).collect()
    assert [(r.cod_ref_com_acn, r.lib_acn, r.line_no, r.first_line_no) for r in actions] == [("K-2024", "b", 2, 1)]


def test_quarantine_reasons_and_date_forms(spark):
    # Made-up rows: a short row (NULL label), then dates in accepted and refused forms.
    pia = pia_rows(spark, [
        (1, "A", None, "x", "2024-2025", "2024-09-01", "2025-08-31"),
        (2, "B", "b", "b", "2024-2025", "2024-9-1", ""),
        (3, "C", "c", "c", "2024-2025", "2024-02-30", "2025-08-31"),
        (4, "D", "d", "d", "2024-2025", "01/09/2024", "2025-08-31"),
    ])
    got = sorted((r.line_no, r.loader, r.reason) for r in validation.quarantine_pia_rows(pia).collect())
    assert got == [(1, "activite", "missing_field"), (3, "action", "bad_date"), (4, "action", "bad_date")]


def sequential_upsert(target, source, keys, updates, id_col, order_col, insert_values):
    """Row-at-a-time model: apply one MERGE per source row in order."""
    rows = [dict(r) for r in target]
    next_id = max([r[id_col] for r in rows if r[id_col] is not None], default=0) + 1
    for s in sorted(source, key=lambda r: r[order_col]):
        matched = [r for r in rows if all(r[k] is not None and r[k] == s[k] for k in keys)]
        for r in matched:
            for c in updates:
                r[c] = s[c]
        if not matched:
            new = {c: s.get(c) for c in rows[0]} if rows else dict(s)
            new.update({c: s[c] for c in keys + updates}, **insert_values)
            new[id_col] = next_id
            next_id += 1
            rows.append(new)
    return rows


def test_activity_merge_equals_sequential_merges(spark):
    target = spark.createDataFrame([
        (5, "K1", "old", "o", 1, 1, 0, 1, 1, 1, LOAD_TS.replace(year=2020), "someone"),
        (7, "K9", "keep", "k", 1, 1, 1, 1, 1, 1, LOAD_TS.replace(year=2020), None),
        (8, "K1", "dup", "d", 1, 1, 1, 1, 1, 1, LOAD_TS.replace(year=2021), None),
    ], schemas.CIBLE_ACTIVITE)
    pia = pia_rows(spark, [
        (3, "K2", "s2", "l2", "2024-2025", "", ""),
        (1, "K1", "", "l1", "2024-2025", "", ""),
        (9, "K3", "s3", "l3", "2024-2025", "", ""),
    ])
    params = LoadParams()
    merged = loads.load_activite(target, pia, params, LOAD_TS).drop("_merge")
    source = [r.asDict() for r in loads.activity_source(pia, params).collect()]
    want = sequential_upsert(
        [r.asDict() for r in target.collect()], source, ["cod_ref_com_acv"],
        ["lib_acv", "lic_acv", "cod_log_src", "cod_per_cre_acv", "tem_en_sve_acv", "cod_rol_cre_acv",
         "tem_stat_acv", "cod_typ_acv"],
        "id", "line_no", {"dat_cre_acv": LOAD_TS.replace(tzinfo=None), "cod_uti_mod": None},
    )

    def key(r):
        return tuple(str(r[c]) for c in merged.columns)

    got = sorted((r.asDict() for r in merged.collect()), key=key)
    want = sorted(({c: r.get(c) for c in merged.columns} for r in want), key=key)
    assert [key(r) for r in got] == [key(r) for r in want]
    new_ids = sorted(r["id"] for r in got if r["cod_ref_com_acv"] in ("K2", "K3"))
    assert new_ids == [9, 10]


def test_link_merge_with_null_ids_and_repeated_pairs_equals_sequential_merges(spark):
    # Bridge rows as earlier loads leave them: NULL ids, a repeated pair.
    target = spark.createDataFrame([
        (None, 2, "A-old", "T2"), (1, None, "A1", "T-old"), (None, None, "A-x", "T-x"),
        (1, 2, "A1-old", "T2-old"), (1, 2, "A1-dup", "T2-dup"), (3, 4, "A3", "T4"),
    ], schemas.CIBLE_ACTION_ENSEIGNEMENT)
    resolved = spark.createDataFrame([
        ("A1", "T2", 1, 2, 1, 1, "ok"), ("A5", "T6", 5, 6, 1, 1, "ok"),
        ("A7", "T8", None, None, 0, 1, "unresolved_action"),
    ], "cod_ref_com_acn string, cod_ref_com_ens string, cod_acn long, cod_ens long, "
       "n_acn long, n_ens long, status string")
    merged = loads.load_action_enseignement(target, resolved).drop("_merge")
    ok = [r.asDict() for r in resolved.where(F.col("status") == "ok").collect()]
    rows = [dict(r.asDict()) for r in target.collect()]
    for s in ok:
        matched = [r for r in rows if r["cod_acn"] is not None and r["cod_ens"] is not None
                   and r["cod_acn"] == s["cod_acn"] and r["cod_ens"] == s["cod_ens"]]
        for r in matched:
            r["cod_ref_com_acn"], r["cod_ref_com_ens"] = s["cod_ref_com_acn"], s["cod_ref_com_ens"]
        if not matched:
            rows.append({c: s[c] for c in ("cod_acn", "cod_ens", "cod_ref_com_acn", "cod_ref_com_ens")})

    def key(r):
        return tuple(str(r[c]) for c in merged.columns)

    assert sorted(key(r.asDict()) for r in merged.collect()) == sorted(key(r) for r in rows)


def test_insert_only_flag_kept_and_new_ids_above_existing(spark):
    target = spark.createDataFrame([
        (40, "U-2024", "s", "l", 1, 1, 10, 8, None, None, 1, 1, 1, "D", 1, 0, LOAD_TS.replace(year=2020)),
    ], schemas.CIBLE_ENSEIGNEMENT)
    rows = []
    for line, code in [(1, "U"), (2, "V"), (3, "U")]:
        values = {c: "x" for c in schemas.ENSEIGNEMENT_COLUMNS}
        values.update(code_objet_maquette=code, debut_periode="2024-09-01", fin_periode="2025-08-31",
                      code_periode="2024-2025", libelle_court=f"s{line}")
        rows.append((line, *[values[c] for c in schemas.ENSEIGNEMENT_COLUMNS]))
    ens = spark.createDataFrame(rows, schemas.ENSEIGNEMENT_CSV)
    merged = {r.cod_ref_com_ens: r for r in loads.load_enseignement(target, ens, LoadParams(), LOAD_TS).collect()}
    assert merged["U-2024"].tem_en_sve_ens == 0 and merged["U-2024"].cod_ens == 40
    assert merged["U-2024"].lic_ens == "s3"
    assert merged["V-2024"].cod_ens == 41 and merged["V-2024"].tem_en_sve_ens == 1


def test_ambiguous_action_key_is_not_linked(spark):
    actions = spark.createDataFrame([
        (1, "P-2024", "P", None, None, 1, 1, 1, "2024", None, None, 1, 1, 1, LOAD_TS),
        (2, "P-2024", "Q", None, None, 1, 1, 1, "2024", None, None, 1, 1, 1, LOAD_TS),
    ], schemas.CIBLE_ACTION)
    teachings = spark.createDataFrame([
        (7, "U-2024", None, None, 1, 1, 10, 8, None, None, 1, 1, 1, "D", 1, 1, LOAD_TS),
    ], schemas.CIBLE_ENSEIGNEMENT)
    links = spark.createDataFrame([("P-2024", "U-2024")], "cod_ref_com_acn string, cod_ref_com_ens string")
    got = loads.resolve_keys(links, actions, teachings).collect()
    assert [(r.status, r.cod_acn, r.cod_ens, r.n_acn) for r in got] == [("ambiguous_action", None, 7, 2)]


@pytest.fixture(scope="module")
def sync_inputs_sf(spark, sf001):
    from trellis.plans.load_jobs import sync_inputs

    return sync_inputs(spark, sf001)


def _targets_of(sync):
    return {name: sorted(map(tuple, sync.target(name).collect()), key=str) for name in STEPS}


def test_second_load_changes_nothing(spark, sync_inputs_sf):
    store = TableStore(spark, new_run_folder(spark, "test-rerun"))
    first = CatalogSync(spark, store, "first", load_ts=LOAD_TS)
    first.run(sync_inputs_sf)
    again = SyncInputs(sync_inputs_sf.pia, sync_inputs_sf.enseignement,
                       Targets(**{n: first.target(n) for n in STEPS}))
    second = CatalogSync(spark, store, "second", load_ts=LOAD_TS.replace(day=2))
    report = {r.table_name: r for r in second.run(again).report(spark).collect()}
    assert all(report[n].inserted == 0 for n in STEPS)
    assert _targets_of(first) == _targets_of(second)


def test_restart_after_stop_equals_uninterrupted_load(spark, sync_inputs_sf):
    whole = CatalogSync(spark, TableStore(spark, new_run_folder(spark, "test-whole")), "run", load_ts=LOAD_TS)
    whole.run(sync_inputs_sf)
    store = TableStore(spark, new_run_folder(spark, "test-stop"))
    with pytest.raises(StopRequested):
        CatalogSync(spark, store, "run", load_ts=LOAD_TS).run(sync_inputs_sf, stop_after="cible_action")
    assert store.published() == {}
    resumed = CatalogSync(spark, store, "run", load_ts=datetime(2031, 1, 1, tzinfo=timezone.utc))
    resumed.run(sync_inputs_sf)
    assert _targets_of(resumed) == _targets_of(whole)
    assert set(store.published()) == set(STEPS)


def test_new_ids_are_unique_and_follow_first_line(spark, sync_inputs_sf):
    sync = CatalogSync(spark, TableStore(spark, new_run_folder(spark, "test-ids")), "run", load_ts=LOAD_TS)
    sync.run(sync_inputs_sf, steps=("cible_action",))
    before = sync_inputs_sf.targets.cible_action.agg(F.max("id")).first()[0]
    merged = sync.target("cible_action")
    assert merged.count() == merged.select("id").distinct().count()
    staged = loads.stage_actions(sync_inputs_sf.pia, LoadParams())
    new = merged.where(F.col("id") > before).join(staged, ["cod_ref_com_acn", "cod_ref_com_acv"])
    order = [r.id for r in new.orderBy("first_line_no").collect()]
    assert order == list(range(before + 1, before + 1 + len(order)))
