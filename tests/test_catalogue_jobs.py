"""Jobs over the whole catalogue: periods in turn, scripts that grow, and the way of each unit. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tests.fixture_tables import sources
from trellis.plans import refresh_jobs, reports, script_jobs
from trellis.sources import schemas
from trellis.sources.store import StopRequested, TableStore


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    """The hand-built sources with two periods, and empty targets."""
    folder, src = tmp_path_factory.mktemp("catalogue"), sources(spark)
    tables = {name: getattr(src, name) for name in schemas.SOURCES} | {n: spark.createDataFrame([], s) for n, s in schemas.TARGETS.items()}
    tables["espace"] = src.espace.where("code in ('2024-2025', '2025-2026') or type_espace = 'B'")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_periods_load_on_top_of_each_other_and_restart(spark, catalogue, tmp_path):
    out = str(tmp_path / "chain")
    with pytest.raises(StopRequested):
        refresh_jobs.sync_all_periods(spark, catalogue, out, stop_after="2024-2025")
    assert TableStore(spark, out).last_commit() == 1
    rows = {(r.code_periode, r.table_name): r for r in refresh_jobs.sync_all_periods(spark, catalogue, out).collect()}
    assert TableStore(spark, out).last_commit() == 2 and len(rows) == 10
    # Two of the three units have an enrolment point above them.
    keys = spark.read.parquet(TableStore(spark, out).published()["cible_enseignement"]).select("cod_ref_com_ens").collect()
    assert {k[0] for k in keys} == {"UE1-2024", "EC1-2024"}
    for table in schemas.TARGETS:
        first, second = rows["2024-2025", table], rows["2025-2026", table]
        assert second.updated + second.unchanged == first.inserted + first.updated + first.unchanged


def test_scripts_go_on_where_the_last_run_ended(spark, tmp_path):
    row = lambda n, code, end="2025-08-31": (n, code, "F", "2024-2025", "It's", "Long & wide", "2024-09-01", end, *[""] * 10)
    pia = [row(1, "P1"), row(2, "P2", "31/08/2025"), row(3, "P1"), row(4, None)]
    units = [(1, "P1", "U", "UE1", "F1", "F", "Lic", "UE", "R&D", "L'atelier", "2024-2025", "2024-09-01", "2025-08-31", "3")]
    spark.createDataFrame(pia, schemas.PIA_CSV).write.parquet(f"{tmp_path}/pia_csv.parquet")
    spark.createDataFrame(units, schemas.ENSEIGNEMENT_CSV).write.parquet(f"{tmp_path}/enseignement_csv.parquet")
    out = f"{tmp_path}/out"
    script_jobs.write_load_scripts(spark, str(tmp_path), out)
    found = sorted(map(tuple, script_jobs.write_load_scripts(spark, str(tmp_path), out).collect()))
    action, unit = ("cible_action", "P1-2024", "P1"), [("cible_enseignement", "UE1-2024", None), ("cible_action_enseignement", "P1-2024", "UE1-2024")]
    assert found == [
        *[("output_actions.sql", n, *action) for n in (1, 2, 3, 4)],
        ("output_activite.sql", 1, "logiciel_source", "PEGA", None), ("output_activite.sql", 2, "cible_activite", "P1", None),
        ("output_activite.sql", 3, "cible_activite", "P2", None),
        *[("output_enseignement.sql", n + 1, *x) for n, x in enumerate(unit * 2)],
    ]
    lines = [r.value for r in spark.read.text(f"{out}/scripts/run-000002/output_actions.sql").collect()]
    assert lines.count("-- Actions") == 2 and sum("refused by the action load: bad_date" in x for x in lines) == 2
    activities = spark.read.text(f"{out}/scripts/run-000002/output_activite.sql").where(F.col("value").contains("refused")).collect()
    assert [r.value for r in activities] == ["-- line 4 refused by the activity load: missing_field"]
    text = "\n".join(r.value for r in spark.read.text(f"{out}/scripts/run-000002/output_enseignement.sql").collect())
    assert "L''atelier" in text and "R&&D" in text


def test_scripts_take_little_more_room_than_their_values(spark, tmp_path):
    row = lambda n: (n, f"P{n}", "F", "2024-2025", "Short", "Long", "2024-09-01", "2025-08-31", *[""] * 10)
    spark.createDataFrame(map(row, range(2000)), schemas.PIA_CSV).write.parquet(f"{tmp_path}/pia_csv.parquet")
    spark.createDataFrame([], schemas.ENSEIGNEMENT_CSV).write.parquet(f"{tmp_path}/enseignement_csv.parquet")
    script_jobs.write_load_scripts(spark, str(tmp_path), f"{tmp_path}/out")
    folder = tmp_path / "out/scripts/run-000001/output_actions.sql"
    text = "\n".join(r.value for r in spark.read.text(str(folder)).collect())
    assert text.count("MERGE INTO ZFCA_ACTION ") == 2000
    assert sum(f.stat().st_size for f in folder.glob("part-*")) < len(text) / 10


def test_every_outcome_of_a_unit(spark):
    names = ("no_placement", "no_programme", "no_enrolment_point", "rejected", "unlinked", "partly_linked", "linked")
    units = spark.createDataFrame([(n, "same code") for n in names], "id string, code string")
    contexte = spark.createDataFrame([(n,) for n in names[1:] * 2], "id_objet_maquette string")
    hours = spark.createDataFrame([(n,) for n in names[2:] * 2], "id_objet string")
    links = [
        ("rejected", None, None, None), ("unlinked", "A", "U", "unresolved_action"), ("partly_linked", "A", "U", "ok"), ("partly_linked", "B", "U", "ambiguous_action"),
        ("linked", "A", "U", "ok"), ("linked", "A", "U", "ok"), ("linked", None, None, None),
    ]
    links = spark.createDataFrame(links, "id_objet string, cod_ref_com_acn string, cod_ref_com_ens string, status string")
    got = {r.id: (r.outcome, r.links, r.links_ok) for r in reports.trace_units(units, contexte, hours, links).collect()}
    counts = dict(zip(names[4:], [(1, 0), (2, 1), (1, 1)]))
    assert got == {n: (n, *counts.get(n, (0, 0))) for n in names}
