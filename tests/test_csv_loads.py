"""Loads from CSV files, lasting folders and bridge repairs, on small hand-made rows."""

import pytest

from trellis.plans import load_jobs, loads
from trellis.settings import LoadParams
from trellis.sources import csv_files, schemas
from trellis.sources.store import TableStore


def test_short_records_are_told_from_empty_fields(spark, tmp_path):
    text = 'a,b,c,d\n1,,3,\n1,,3\n"x,""y""\nz"," s ",\n\n,,,w\nlast\n"q,,q"\n'
    (tmp_path / "f.csv").write_text(text, newline="")
    got = csv_files.read_records(spark, str(tmp_path), ["d", "c", "b", "a"]).orderBy("ordinal").collect()
    assert [tuple(r) for r in got] == [
        (1, "", "3", "", "1"), (2, None, "3", "", "1"), (3, None, "", " s ", 'x,"y"\nz'), (4, "w", "", "", ""),
        (5, None, None, None, "last"), (6, None, None, None, "q,,q"),
    ]
    with pytest.raises(ValueError, match="lacks required columns"):
        csv_files.read_records(spark, str(tmp_path), ["a", "e"])


def _files(folder, name, columns, rows):
    path = folder / name
    path.mkdir()
    (path / "part.csv").write_text("\n".join([",".join(columns), *rows]) + "\n")
    return str(path)


def test_files_load_into_a_lasting_folder_once_per_run(spark, sf001, tmp_path):
    # Made-up enrolment points: the second record ends early, so both loaders refuse it.
    row = lambda code: f"{code},F,2024-2025,Short,Long,2024-09-01,2025-08-31,,,364,,,,,,,"
    pia = _files(tmp_path, "pia", schemas.PIA_COLUMNS, [row("NEW-1"), "NEW-2,F,2024-2025"])
    more = _files(tmp_path, "more", schemas.PIA_COLUMNS, [row("NEW-1"), row("NEW-2")])
    units = _files(tmp_path, "units", schemas.ENSEIGNEMENT_COLUMNS, [])
    out = str(tmp_path / "targets")
    load = lambda files, run_id, **more: {
        r.table_name: tuple(r)[1:] for r in load_jobs.sync_csv_files(spark, files, units, sf001, out, run_id, **more).collect()
    }
    first = load(pia, "monday")
    assert (first["cible_activite"][0], first["cible_activite"][3]) == (1, 1) and first["cible_action"][::3] == (1, 1)
    reasons = spark.read.parquet(f"{out}/runs/monday/rejects/pia").collect()
    assert {(r.line_no, r.code, r.reason) for r in reasons} == {(2, "NEW-2", "missing_field")}
    with pytest.raises(ValueError, match="already published"):
        load(more, "monday")
    with pytest.raises(ValueError, match="needs a run_id"):
        load_jobs.sync_catalog(spark, sf001, out)
    second = load(more, "tuesday")
    assert second["cible_activite"][:2] == (1, 1) and second["cible_activite"][3] == 0


def test_a_stopped_run_refuses_other_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "targets")
    with pytest.raises(load_jobs.StopRequested):
        load_jobs.sync_catalog(spark, sf001, out, "monday", stop_after="logiciel_source")
    with pytest.raises(ValueError, match="other parameters"):
        load_jobs.sync_catalog(spark, sf001, out, "monday", LoadParams(teaching_suffix="-2025"))
    assert TableStore(spark, out).published() == {}


def test_repaired_links_follow_ids_then_keys_and_stay(spark):
    actions = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "C"), (5, None)], "id long, cod_ref_com_acn string")
    teachings = spark.createDataFrame([(7, "U"), (8, "V")], "cod_ens long, cod_ref_com_ens string")
    rows = [
        (1, 7, "A", "U"), (None, 7, "A", "U"), (1, None, "old", "U"),  # one link, written three times
        (2, 8, "A", "V"),  # the id wins over the key
        (None, 8, "C", "V"), (None, 8, "C", "V"),  # two actions bear that key
        (99, 99, "B", "V"), (None, None, None, None), (5, 7, None, "U"),
    ]
    links = spark.createDataFrame(rows, schemas.CIBLE_ACTION_ENSEIGNEMENT)
    repair = lambda df: loads.repaired_links(loads.find_link_ends(df, actions, teachings))
    once = sorted(map(tuple, repair(links).collect()), key=str)
    assert once == sorted([
        (1, 7, "A", "U"), (2, 8, "B", "V"), (None, 8, "C", "V"), (None, 8, "C", "V"), (None, None, None, None), (5, 7, None, "U"),
    ], key=str)
    assert sorted(map(tuple, repair(repair(links)).collect()), key=str) == once
