"""Refreshes after changes: incremental equals full, and instants never share outputs."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from trellis.plans import extracts, incremental
from trellis.plans.refresh import ExtractRefresh
from trellis.sources import schemas
from trellis.sources.store import TableStore
from trellis.sources.tables import Sources
from trellis.workspace import new_run_folder

from tests.test_walk_model import AS_OF, random_catalogue

SINCE = AS_OF - timedelta(days=10)


def sources(spark, espace, objets, contexte, formats):
    return Sources(
        espace=spark.createDataFrame(espace, schemas.ESPACE),
        objet_maquette=spark.createDataFrame(objets, schemas.OBJET_MAQUETTE),
        contexte=spark.createDataFrame(contexte, schemas.CONTEXTE),
        formats_enseignement=spark.createDataFrame(formats, schemas.FORMATS_ENSEIGNEMENT),
    )


def check(spark, espace, objets, contexte, formats, new):
    """Refresh from the tables without the `new` objects and compare with a full build."""
    dated = [(*o[:-1], AS_OF if o[0] in new else SINCE - timedelta(days=1)) for o in objets]
    before = sources(
        spark, espace, [o for o in dated if o[0] not in new],
        [c for c in contexte if c[1] not in new and not new & set(c[2] or [])], [f for f in formats if f[1] not in new],
    )
    after = sources(spark, espace, dated, contexte, formats)
    build = lambda s: extracts.build_enseignement(extracts.current_teaching_plan(s, AS_OF))
    folder = new_run_folder(spark, "refresh")
    build(before).write.parquet(f"{folder}/previous")
    incremental.refresh_enseignement(spark.read.parquet(f"{folder}/previous"), after, AS_OF, SINCE).write.parquet(f"{folder}/refreshed")
    got = spark.read.parquet(f"{folder}/refreshed")
    want = build(after).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_new_placement_of_an_ancestor_reaches_the_units_below(spark):
    espace = random_catalogue(1)[0]
    obj = lambda i, kind: (i, "E1", i, kind, i, i, None, None, AS_OF)
    objets = [obj("F1", "FORMATION"), obj("Z", "ANNEE"), obj("C", "ANNEE"), obj("A", "ANNEE"), obj("U", "UE")]
    place = lambda n, i, path, flag: (n, i, path, Decimal(1), flag, flag)
    contexte = [
        place("1", "F1", ["F1"], False), place("2", "A", ["F1", "Z", "A"], True), place("3", "U", ["F1", "A", "U"], False),
        place("4", "A", ["F1", "C", "A"], False),  # sorts first and is no enrolment point
    ]
    check(spark, espace, objets, contexte, [("H", "U", "CM", 7200)], {"C"})


@pytest.mark.parametrize("seed", [5])
def test_incremental_equals_full_on_random_changes(spark, seed):
    espace, objets, contexte, formats = random_catalogue(seed)
    check(spark, espace, objets, contexte, formats, set(random.Random(seed).sample([o[0] for o in objets], 5)))


def test_two_instants_never_share_a_run(spark):
    store = TableStore(spark, new_run_folder(spark, "instants"))
    first = ExtractRefresh(spark, store, "run", AS_OF)
    second = ExtractRefresh(spark, store, "run", AS_OF + timedelta(milliseconds=500))
    assert first.version != second.version
