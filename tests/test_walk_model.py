"""The teaching extract against a row-at-a-time model of the catalogue's cursor loop.

Random small catalogues (made up for the test) with repeated codes, years
shared by programmes, a unit placed under every programme and flagged under
most of them, empty, NULL, unknown-root and truncated paths, NULL flags and
NULL or zero volumes. The model follows the original procedure literally: an
hours row per (unit, root programme) with the placement multiplier, then for
every placement of the unit and every element of its path the element's first
placement under the programme, emitted when flagged, then the pairing on codes.
"""

import random
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from trellis.operators import hierarchy
from trellis.plans import extracts, reports
from trellis.sources import schemas
from trellis.sources.tables import Sources

AS_OF = datetime(2024, 10, 1, 12, 0, 0, tzinfo=timezone.utc)
UNIT_TYPES = ("EC", "ENS", "UE")


def random_catalogue(seed):
    rnd = random.Random(seed)

    def flag():
        return rnd.choice([True, True, False, None])

    espace = [
        ("E1", "2024-2025", "P", True, date(2024, 9, 1), date(2025, 8, 31)),
        ("E2", "2025-2026", "P", True, date(2025, 9, 1), date(2026, 8, 31)),
    ]
    objets, contexte, formats = [], [], []

    def obj(oid, period, code, kind):
        objets.append((oid, period, code, kind, f"s-{oid}", f"l-{oid}", None, None, AS_OF))

    def place(oid, path, f1=None, f2=None):
        contexte.append((f"C{len(contexte)}", oid, path, Decimal(1), f1, f2))

    programmes = [f"F{i}" for i in range(6)]
    for i, f in enumerate(programmes):
        obj(f, "E1", f"P{i % 4}", "FORMATION")  # programme codes repeat
        place(f, [f], False, False)
    obj("FX", "E2", "P0", "FORMATION")  # a copy in another period
    place("FX", ["FX"], True, True)
    years = [f"Y{i}" for i in range(8)]
    for y in years:
        obj(y, "E1", f"Y{rnd.randrange(5)}", "ANNEE")
        for f in rnd.sample(programmes, rnd.choice([1, 1, 2])):  # some years are shared
            place(y, [f, y], flag(), flag())
    units = [f"U{i}" for i in range(10)]
    for u in units:
        obj(u, rnd.choice(["E1", "E1", "E1", "E2"]), f"K{rnd.randrange(6)}",
            rnd.choice(["UE", "EC", "ENS", "STAGE"]))
        for _ in range(rnd.randrange(1, 4)):
            f = rnd.choice(programmes)
            shape = rnd.randrange(6)
            if shape == 0:
                place(u, [f, u], flag(), flag())
            elif shape == 1:
                place(u, [f, rnd.choice(years), u], flag(), flag())
            elif shape == 2:
                place(u, [f, rnd.choice(years)], flag(), flag())  # lacks its last element
            elif shape == 3:
                place(u, rnd.choice([[], None, ["UNKNOWN", u]]), flag(), flag())
            else:
                y = rnd.choice(years)
                place(u, [f, y, u], flag(), flag())
                place(u, [f, y, u], flag(), flag())  # repeated under another id
    obj("H", "E1", "SHARED", "EC")  # one unit placed under every programme
    for f in programmes:
        place("H", [f, "H"], rnd.choice([True, True, True, None]), None)
        place("H", [f, rnd.choice(years), "H"], flag(), None)
    for u in [*units, "H"]:
        for k in range(rnd.randrange(0, 3)):
            formats.append((f"T{len(formats)}", u, "CM", rnd.choice([None, 0, 1800, 3600, 5400, 7000])))
    return espace, objets, contexte, formats


def model_enseignement(objets, contexte, formats):
    """The original procedure, row by row, with period E1 current."""
    by_id = {o[0]: o for o in objets}
    units = [o for o in objets if o[1] == "E1" and o[3] in UNIT_TYPES]
    placements = Counter()
    for u in units:
        for c in contexte:
            if c[1] == u[0] and c[2] and c[2][0] in by_id:
                placements[(u[0], c[2][0])] += 1
    volumes = {}
    for f in formats:
        if f[3] is not None:
            volumes[f[1]] = volumes.get(f[1], 0) + f[3]
    hours = [
        (u, r, None if volumes.get(u) is None else (n * volumes[u]) // 3600)
        for (u, r), n in placements.items()
    ]

    def rank(c):
        return (c[2], {True: 0, False: 1, None: 2}[c[4]])

    first = {}
    for c in sorted((c for c in contexte if c[2]), key=rank):
        first.setdefault((c[1], c[2][0]), c[4])
    walk = Counter()
    for u, r, _ in hours:
        for c in contexte:
            if c[1] != u or c[2] is None:
                continue
            for e in c[2]:
                if first.get((e, r)) is True and e in by_id:
                    walk[(by_id[u][2], by_id[e][2], by_id[r][2])] += 1
    result = Counter()
    for u, r, n in hours:
        for (code_u, code_pia, code_r), times in walk.items():
            if code_u == by_id[u][2] and code_r == by_id[r][2]:
                result[(code_pia, u, r, by_id[u][2], by_id[r][2], n)] += times
    return result


@pytest.mark.parametrize("seed,chunk", [(1, None), (2, None), (3, None), (4, 2)])
def test_teaching_extract_equals_the_row_at_a_time_walk(spark, monkeypatch, seed, chunk):
    if chunk is not None:
        # Tiny chunks send the rows with several copies through the spread expansion.
        monkeypatch.setattr(hierarchy, "REPEAT_CHUNK", chunk)
    espace, objets, contexte, formats = random_catalogue(seed)
    src = Sources(
        espace=spark.createDataFrame(espace, schemas.ESPACE),
        objet_maquette=spark.createDataFrame(objets, schemas.OBJET_MAQUETTE),
        contexte=spark.createDataFrame(contexte, schemas.CONTEXTE),
        formats_enseignement=spark.createDataFrame(formats, schemas.FORMATS_ENSEIGNEMENT),
    )
    plan = extracts.current_teaching_plan(src, AS_OF)
    got = Counter(
        (r["code_pia"], r["id_objet"], r["id_formation"], r["code_objet_maquette"],
         r["code_formation"], r["nb_heure"])
        for r in extracts.build_enseignement(plan).collect()
    )
    expected = model_enseignement(objets, contexte, formats)
    assert sum(expected.values()) > 0
    assert got == expected
    # Cross-programme credits are a subset of the walk, each with its full count.
    walk = Counter()
    for r in extracts.unit_enrolment_points(plan).collect():
        walk[(r["code_objet"], r["code_pia"], r["code_formation"])] += 1
    for r in reports.cross_programme_teachings(plan).collect():
        assert walk[(r["code_objet"], r["code_pia"], r["code_formation"])] == r["rows"]
