"""Declared schemas of the sources, the text extracts and the load targets.

Sources are read with these types and resolved by column name, so extra
columns in the stored tables are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
D = T.DateType()
INT = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()
CREDITS = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ESPACE = _schema(
    ("id", S), ("code", S), ("type_espace", S), ("temoin_active", B),
    ("date_debut_validite", D), ("date_fin_validite", D),
)

OBJET_MAQUETTE = _schema(
    ("id", S), ("id_espace", S), ("code", S), ("code_type_objet_formation", S),
    ("libelle_court", S), ("libelle_long", S), ("code_domaine_formation", S),
    ("code_niveau_diplome", S), ("date_modification", TS),
)

CONTEXTE = _schema(
    ("id", S), ("id_objet_maquette", S), ("chemin", T.ArrayType(S, True)),
    ("credit_ects", CREDITS), ("temoin_inscription_administrative", B),
    ("temoin_inscription_administrative_active", B),
)

FORMATS_ENSEIGNEMENT = _schema(
    ("id", S), ("id_objet_maquette", S), ("code_type_heure", S), ("volume_horaire", L),
)

SOURCES = {
    "espace": ESPACE,
    "objet_maquette": OBJET_MAQUETTE,
    "contexte": CONTEXTE,
    "formats_enseignement": FORMATS_ENSEIGNEMENT,
}

# Column order of the extracts: the interchange format the loaders expect.
PERIODE_COLUMNS = ("id", "code", "tem_dates", "courante")

FORMATION_COLUMNS = (
    "code", "code_periode", "libelle_court", "libelle_long", "debut_periode", "fin_periode",
    "debut_accreditation", "fin_accreditation", "duree_formation_jour", "code_domaine_formation",
    "nb_credit_ects", "code_niveau_diplome", "niveau_entree", "niveau_sortie", "diplomes",
    "numero_rncp",
)

PIA_COLUMNS = FORMATION_COLUMNS[:1] + ("code_formation",) + FORMATION_COLUMNS[1:]

TEACHING_HOURS_COLUMNS = (
    "id_objet", "code_objet_maquette", "id_formation", "code_formation", "libelle_formation",
    "code_type_objet_formation", "libelle_court", "libelle_long", "code_periode",
    "debut_periode", "fin_periode", "nb_heure",
)

ENSEIGNEMENT_COLUMNS = ("code_pia",) + TEACHING_HOURS_COLUMNS

# The placeholders the extracts carry for data the catalogue does not hold.
PLACEHOLDER_COLUMNS = (
    "debut_accreditation", "fin_accreditation", "niveau_entree", "niveau_sortie", "diplomes",
    "numero_rncp",
)

# Text extracts as the loaders receive them: every value is text.
PIA_CSV = _schema(("line_no", L), *[(c, S) for c in PIA_COLUMNS])
ENSEIGNEMENT_CSV = _schema(("line_no", L), *[(c, S) for c in ENSEIGNEMENT_COLUMNS])

LOGICIEL_SOURCE = _schema(
    ("id", L), ("lib_log_src", S), ("cod_log_src", S), ("tem_ref_principal", INT),
)

CIBLE_ACTIVITE = _schema(
    ("id", L), ("cod_ref_com_acv", S), ("lib_acv", S), ("lic_acv", S), ("cod_log_src", INT),
    ("cod_per_cre_acv", INT), ("tem_en_sve_acv", INT), ("cod_rol_cre_acv", INT), ("tem_stat_acv", INT),
    ("cod_typ_acv", INT), ("dat_cre_acv", TS), ("cod_uti_mod", S),
)

CIBLE_ACTION = _schema(
    ("id", L), ("cod_ref_com_acn", S), ("cod_ref_com_acv", S), ("lib_acn", S), ("lic_acn", S),
    ("cod_log_src", INT), ("cod_rol_cre_acn", INT), ("cod_per_cre_acn", INT), ("cod_anu_acn", S),
    ("dat_deb_val_acn", D), ("dat_fin_val_acn", D), ("tem_en_sve_acn", INT), ("tem_stat_acn", INT),
    ("tem_ema_acn", INT), ("dat_cre_acn", TS),
)

CIBLE_ENSEIGNEMENT = _schema(
    ("cod_ens", L), ("cod_ref_com_ens", S), ("lic_ens", S), ("lib_ens", S), ("cod_log_src", INT),
    ("cod_per_cre_ens", INT), ("cod_rol_cre_ens", INT), ("cod_typ_ens", INT), ("dat_deb_ens", D),
    ("dat_fin_ens", D), ("tem_ens_conventionnable", INT), ("tem_ens_facturable", INT),
    ("tem_uti_grp", INT), ("typ_ema_ens", S), ("tem_ema_ens", INT), ("tem_en_sve_ens", INT),
    ("dat_cre_ens", TS),
)

CIBLE_ACTION_ENSEIGNEMENT = _schema(
    ("cod_acn", L), ("cod_ens", L), ("cod_ref_com_acn", S), ("cod_ref_com_ens", S),
)

TARGETS = {
    "logiciel_source": LOGICIEL_SOURCE,
    "cible_activite": CIBLE_ACTIVITE,
    "cible_action": CIBLE_ACTION,
    "cible_enseignement": CIBLE_ENSEIGNEMENT,
    "cible_action_enseignement": CIBLE_ACTION_ENSEIGNEMENT,
}

EXTRACTS = {"pia_csv": PIA_CSV, "enseignement_csv": ENSEIGNEMENT_CSV}
