"""CSV interchange files and rendered load scripts."""

import re

import pytest
from pyspark.sql import functions as F

from trellis.plans import scripts
from trellis.sources import csv_files, schemas
from trellis.workspace import new_run_folder


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values with quotes, commas, newlines, backslashes, accents and outer spaces.
    values = ['say "hi", then', "two\nlines", "back\\slash", "  padded  ", "école", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string")
    path = f"{new_run_folder(spark, 'test-csv')}/file"
    csv_files.write_csv(df.orderBy("n").select(df.n.cast("string").alias("n"), "v"), path, single_file=True)
    back = csv_files.read_csv(spark, path, ["n", "v"]).orderBy("ordinal").collect()
    assert [r.v for r in back] == [v if v is not None else "" for v in values]
    assert [r.ordinal for r in back] == list(range(1, len(values) + 1))


def test_split_read_of_one_large_file_keeps_file_order(spark):
    df = spark.range(20000).selectExpr("cast(id as string) as n", "repeat('v', 20) as v")
    path = f"{new_run_folder(spark, 'test-csv-split')}/file"
    csv_files.write_csv(df.orderBy("id"), path, single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = csv_files.read_csv(spark, path, ["n", "v"], multi_line=False)
        tasks = back.select(F.spark_partition_id()).distinct().count()
        got = [(r.ordinal, r.n) for r in back.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks > 1
    assert sorted(got) == [(i + 1, str(i)) for i in range(20000)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_tasks_share_a_large_file_with_line_breaks_in_fields(spark, tmp_path, monkeypatch, line_end):
    # Made-up records with every kind of line break, quote and blank line; the last ones end early.
    records = [f'{i},"a ""quoted"" {i}{line_end}{line_end}"", second",x"y' if i % 3 else f'{i}," , ",' for i in range(400)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes((line_end * 2).join(["n,v,w", *records, '7,"z"', "8"]).encode() + line_end.encode())
    read = (lambda: csv_files.read_csv(spark, str(tmp_path), ["w", "n", "v"]), lambda: csv_files.read_records(spark, str(tmp_path), ["w", "n", "v"]))
    want = [sorted(map(tuple, r().collect())) for r in read]
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_files, "RUN_BITS", 2)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = [sorted(map(tuple, r().collect())) for r in read]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want and len(got[0]) == 804 and got[1][-1] == (804, None, "8", None)


@pytest.mark.parametrize("whole_file_bytes", [1 << 30, 1000])
def test_no_task_gets_a_whole_file_in_a_shuffle(spark, tmp_path, monkeypatch, whole_file_bytes):
    (tmp_path / "one.csv").write_text("n,v\n" + "".join(f"{i},x\n" for i in range(40_000)))
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        read = csv_files.read_records(spark, str(tmp_path), ["n", "v"])
        rows = read.select("ordinal", "n", F.spark_partition_id().alias("task")).collect()
        keys = re.findall(r"hashpartitioning\(([^)]*)\)", read._jdf.queryExecution().executedPlan().toString())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.ordinal, r.n) for r in rows) == [(i + 1, str(i)) for i in range(40_000)]
    assert len({r.task for r in rows}) > 1
    # Lines are dealt out by more than the part of the file that they stand in.
    assert keys and not [k for k in keys if "_block" in k and "_run" not in k]


def test_missing_header_fails(spark):
    df = spark.createDataFrame([("a",)], "code string")
    path = f"{new_run_folder(spark, 'test-csv-missing')}/file"
    csv_files.write_csv(df, path, single_file=True)
    with pytest.raises(ValueError):
        csv_files.read_csv(spark, path, ["code", "libelle_long"])


def test_teaching_script_doubles_quotes_and_ampersands(spark):
    values = {c: "x" for c in schemas.ENSEIGNEMENT_COLUMNS}
    values.update(code_objet_maquette="UE1", libelle_court="R&D", libelle_long="L'atelier R&D",
                  debut_periode="2024-9-1", fin_periode="2025-08-31", code_periode="2024-2025", code_pia="L1")
    ens = spark.createDataFrame([(1, *[values[c] for c in schemas.ENSEIGNEMENT_COLUMNS])], schemas.ENSEIGNEMENT_CSV)
    text = "\n".join(r.statement for r in scripts.render_enseignement_script(ens).orderBy("seq").collect())
    assert "L''atelier R&&D" in text and "TO_DATE('01-09-2024', 'DD-MM-YYYY')" in text
    assert "'L1-2024'" in text and "'UE1-2024'" in text


def test_activity_script_escapes_without_doubling_ampersands(spark):
    values = {c: "" for c in schemas.PIA_COLUMNS}
    values.update(code="L1", libelle_court="An 1", libelle_long="L'atelier R&D", code_periode="2024-2025")
    pia = spark.createDataFrame([(1, *[values[c] for c in schemas.PIA_COLUMNS])], schemas.PIA_CSV)
    text = "\n".join(r.statement for r in scripts.render_activite_script(pia).orderBy("seq").collect())
    assert "L''atelier R&D" in text and "R&&D" not in text
    assert text.index("LOGICIEL_SOURCE") < text.index("ZFCA_ACTIVITE")


def test_action_script_writes_one_merge_per_line_and_a_comment_per_refusal(spark, tmp_path):
    values = {c: "" for c in schemas.PIA_COLUMNS}
    values.update(code="L1", libelle_long="An 1", code_periode="2024-2025", debut_periode="2024-09-01", fin_periode="2025-08-31")
    row = [values[c] for c in schemas.PIA_COLUMNS]
    refused = [None if c == "code" else values[c] for c in schemas.PIA_COLUMNS]
    script = scripts.render_action_script(spark.createDataFrame([(1, *row), (2, *refused), (3, *row)], schemas.PIA_CSV))
    lines = [r.statement for r in script.orderBy("seq").collect()]
    assert len(lines) == 4 and lines[0] == "-- Actions" and lines[2].startswith("-- line 2 refused")
    assert lines[1] == lines[3]
    source, condition, update, insert = lines[1].split("\n")
    assert source.startswith("MERGE INTO ZFCA_ACTION t USING (SELECT ") and "'An 1' AS LIB_ACN" in source
    assert "TO_DATE('01-09-2024', 'DD-MM-YYYY') AS DAT_DEB_VAL_ACN" in source
    assert condition == "ON (t.COD_REF_COM_ACN = s.COD_REF_COM_ACN AND t.COD_REF_COM_ACV = s.COD_REF_COM_ACV)"
    assert "t.LIB_ACN = s.LIB_ACN" in update and "action_id_seq.NEXTVAL" in insert and insert.endswith(");")
    path = str(tmp_path / "script")
    scripts.write_script(script, path)
    scripts.write_script(script, path, append=True)
    assert spark.read.text(path).where("value like 'MERGE%'").count() == 4
