from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixture_tables import AS_OF, sources
from trellis.operators import periods
from trellis.plans import extracts, reports


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_periods_validity_and_current_mark(spark):
    src = sources(spark)
    got = rows(periods.build_periode(src.espace, AS_OF), "id", "tem_dates", "courante")
    assert got == [
        ("E1", True, True), ("E2", True, False), ("E3", False, False),
        ("E6", None, False), ("E7", False, True),
    ]


def test_period_ending_at_midnight_of_as_of_is_still_valid(spark):
    src = sources(spark)
    midnight = datetime(2024, 10, 1, tzinfo=timezone.utc)
    got = dict(rows(periods.build_periode(src.espace, midnight), "id", "tem_dates"))
    assert got["E3"] is True


def test_no_valid_period_gives_empty_extracts_with_columns(spark):
    src = sources(spark)
    long_ago = datetime(1990, 1, 1, tzinfo=timezone.utc)
    assert not any(r["courante"] for r in periods.build_periode(src.espace, long_ago).collect())
    pia = extracts.build_pia(src, long_ago)
    assert pia.count() == 0 and len(pia.columns) == 17
    ens = extracts.build_enseignement(extracts.current_teaching_plan(src, long_ago))
    assert ens.count() == 0 and len(ens.columns) == 13


def test_programmes_keep_unplaced_ones(spark):
    src = sources(spark)
    got = rows(extracts.build_formation(src, AS_OF), "code", "nb_credit_ects", "duree_formation_jour")
    assert got == [("DU", None, 364), ("LIC", Decimal("180.00"), 364), ("MAS", Decimal("120.00"), 364)]


def test_enrolment_points_use_the_open_flag_and_drop_empty_paths(spark):
    src = sources(spark)
    got = rows(extracts.build_pia(src, AS_OF), "code", "code_formation", "nb_credit_ects")
    assert got == [("L1", "LIC", Decimal("60.00")), ("L1", "MAS", Decimal("30.00")), ("M1", "MAS", Decimal("60.00"))]
    placeholders = extracts.build_pia(src, AS_OF).select("diplomes", "numero_rncp").distinct().collect()
    assert [tuple(r) for r in placeholders] == [("", "")]


def test_hours_keep_the_placement_multiplier_and_truncate(spark):
    src = sources(spark)
    plan = extracts.current_teaching_plan(src, AS_OF)
    got = rows(plan.teaching_hours(), "code_objet_maquette", "code_formation", "nb_heure")
    assert got == [("EC1", "LIC", None), ("ENS1", "LIC", 2), ("UE1", "LIC", 3), ("UE1", "MAS", 1)]


def test_teaching_extract_walks_every_path_of_the_unit(spark):
    src = sources(spark)
    plan = extracts.current_teaching_plan(src, AS_OF)
    got = rows(extracts.build_enseignement(plan), "code_pia", "code_objet_maquette", "code_formation", "nb_heure")
    assert got == sorted([
        ("L1", "EC1", "LIC", None), ("L1", "UE1", "LIC", 3), ("L2", "UE1", "LIC", 3),
        ("L1", "UE1", "MAS", 1), ("M1", "UE1", "MAS", 1),
    ], key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_cross_programme_credit_is_reported(spark):
    src = sources(spark)
    plan = extracts.current_teaching_plan(src, AS_OF)
    got = rows(reports.cross_programme_teachings(plan), "code_objet", "code_pia", "code_formation", "rows")
    assert got == [("UE1", "L1", "MAS", 1)]


def test_first_context_decides_when_flags_differ(spark):
    src = sources(spark)
    # Made-up second placement of A1 under F1 with a larger path and the flag off:
    # the smaller path (flag on) still decides.
    extra = spark.createDataFrame(
        [("PX", "A1", ["F1", "A1", "ZZ"], Decimal(1), False, False)], src.contexte.schema
    )
    changed = type(src)(src.espace, src.objet_maquette, src.contexte.unionByName(extra), src.formats_enseignement)
    plan = extracts.current_teaching_plan(changed, AS_OF)
    got = rows(extracts.build_enseignement(plan).where(F.col("code_objet_maquette") == "EC1"), "code_pia")
    assert got == [("L1",)]


def test_repeated_codes_cross_match(spark):
    src = sources(spark)
    # A made-up second unit reusing the code EC1 under the same programme.
    twin = spark.createDataFrame(
        [("C2", "E1", "EC1", "EC", "Algo bis", "Algorithmique bis", None, None, AS_OF)], src.objet_maquette.schema
    )
    place = spark.createDataFrame(
        [("PY", "C2", ["F1", "A1", "C2"], Decimal(3), False, False)], src.contexte.schema
    )
    changed = type(src)(
        src.espace, src.objet_maquette.unionByName(twin), src.contexte.unionByName(place), src.formats_enseignement
    )
    ens = extracts.build_enseignement(extracts.current_teaching_plan(changed, AS_OF))
    # Two hours rows (C1, C2) times two walk rows (one per unit): four rows.
    assert ens.where(F.col("code_objet_maquette") == "EC1").count() == 4
