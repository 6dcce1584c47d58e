"""A small hand-built catalogue whose expected extracts are worked out by hand.

Periods overlap, one ends on the day of the reference instant, one is open
ended and one repeats another's code; a unit sits twice under one programme
and once under another; a year is shared by two programmes; flags disagree
and some are NULL; one path is empty. All rows are made up for the tests.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

from trellis.sources import schemas
from trellis.sources.tables import Sources

AS_OF = datetime(2024, 10, 1, 12, 0, 0, tzinfo=timezone.utc)
MODIFIED = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _d(text):
    return None if text is None else date.fromisoformat(text)


def sources(spark) -> Sources:
    espace = spark.createDataFrame(
        [
            ("E1", "2024-2025", "P", True, _d("2024-09-01"), _d("2025-08-31")),
            ("E2", "2025-2026", "P", True, _d("2024-09-15"), _d("2026-08-31")),
            ("E3", "2023-2024", "P", True, _d("2023-09-01"), _d("2024-10-01")),
            ("E4", "2020-OFF", "P", False, _d("2020-01-01"), _d("2030-01-01")),
            ("E5", "2019-LIB", "B", True, _d("2019-01-01"), _d("2030-01-01")),
            ("E6", "2021-OPEN", "P", True, _d("2021-09-01"), None),
            ("E7", "2024-2025", "P", True, _d("2010-09-01"), _d("2011-08-31")),
        ],
        schemas.ESPACE,
    )
    objets = spark.createDataFrame(
        [
            (i, e, c, t, s, lo, None, None, MODIFIED)
            for i, e, c, t, s, lo in [
                ("F1", "E1", "LIC", "FORMATION", "Lic", "Licence"),
                ("F2", "E1", "MAS", "FORMATION", "Mas", "Master"),
                ("F3", "E1", "DU", "FORMATION", "DU", "Diplôme d'université"),
                ("F4", "E2", "NEXT", "FORMATION", "Next", "Licence suivante"),
                ("A1", "E1", "L1", "ANNEE", "An 1", "Année d'entrée"),
                ("A2", "E1", "L2", "ANNEE", "An 2", "Deuxième année"),
                ("A3", "E1", "M1", "ANNEE", "M 1", "Master 1"),
                ("U1", "E1", "UE1", "UE", "R&D", "L'atelier R&D, niveau 1"),
                ("C1", "E1", "EC1", "EC", "Algo", "Algorithmique"),
                ("N1", "E1", "ENS1", "ENS", "Libre", "Cours libre"),
            ]
        ],
        schemas.OBJET_MAQUETTE,
    )
    placements = [
        ("F1", ["F1"], 180, False, False),
        ("F2", ["F2"], 120, False, False),
        ("F4", ["F4"], 60, False, False),
        ("A1", ["F1", "A1"], 60, True, True),
        ("A1", ["F2", "A1"], 30, True, True),
        ("A2", ["F1", "A2"], 60, True, False),
        ("A3", ["F2", "A3"], 60, True, True),
        ("U1", ["F1", "A1", "U1"], 6, False, False),
        ("U1", ["F1", "A2", "U1"], 6, False, False),
        ("U1", ["F2", "A3", "U1"], 6, False, False),
        ("C1", ["F1", "A1", "C1"], 3, None, None),
        ("N1", ["F1", "N1"], 2, False, False),
        ("N1", [], 2, True, True),
    ]
    contexte = spark.createDataFrame(
        [(f"P{n}", o, p, Decimal(c), a, b) for n, (o, p, c, a, b) in enumerate(placements)],
        schemas.CONTEXTE,
    )
    formats = spark.createDataFrame(
        [("T1", "U1", "CM", 3600), ("T2", "U1", "TD", 1800), ("T3", "N1", "CM", 7200)],
        schemas.FORMATS_ENSEIGNEMENT,
    )
    return Sources(espace=espace, objet_maquette=objets, contexte=contexte, formats_enseignement=formats)
