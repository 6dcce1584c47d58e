"""Load scripts: the merges rendered as SQL text for a target database's client.

Some target databases are loaded by running statements in their own client
rather than by writing tables. These jobs render one statement per row as a
Spark job, written out from the merge specifications of the loads, ordered by the extract's
line numbers, and write them as text. Every literal is escaped (quotes
doubled); teaching labels also double `&`, which some clients treat as a
substitution marker. Rows a loader refuses become comment lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions import columns as fc
from trellis.operators import validation
from trellis.operators.merge import MergeSpec
from trellis.plans import loads
from trellis.settings import DEFAULT_LOAD_TS, LoadParams

SCRIPT_COLUMNS = ("seq", "statement")
#: Every statement repeats its table's column lists, so script text takes about a thirtieth of its size when compressed.
COMPRESSION = "gzip"
#: What a merge statement loads: the target table and the business keys of its row.
TARGET_COLUMNS = ("target", "business_key", "second_key")


def _seq(line_no: Column, step: int) -> Column:
    """Statement order: by line number, then by step within a line."""
    return (line_no * F.lit(4) + F.lit(step)).cast("bigint")


def _header(spark, seq: int, text: str) -> DataFrame:
    return spark.range(1).select(F.lit(seq).cast("bigint").alias("seq"), F.lit(text).alias("statement"))


#: Sequences that number new rows in the target database.
ID_SEQUENCES = {
    "ZFCA_ACTIVITE": "activite_id_seq",
    "ZFCA_ACTION": "action_id_seq",
    "ZFCA_ENSEIGNEMENT": "ZFCA_ENSEIGNEMENT_ID_SEQ",
}


def _literal(name: str, kind: str) -> Column:
    """A column's value as SQL text."""
    value = F.col(name)
    if kind == "string":
        text = F.concat(F.lit("'"), fc.sql_string(value), F.lit("'"))
    elif kind == "date":
        text = F.concat(F.lit("TO_DATE('"), fc.dmy_text(value), F.lit("', 'DD-MM-YYYY')"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def merge_statement(rows: DataFrame, table: str, spec: MergeSpec, values: dict[str, Column] | None = None) -> Column:
    """The merge of each row into `table`, written out from its merge specification.

    The row's values form the source of the statement; `values` replaces some of
    them with other SQL text, such as a lookup. New rows also get an id from the
    table's sequence, the time of the run and the other insert-only columns.
    """
    kinds = dict(rows.dtypes)
    given = [c for c in spec.columns if c in kinds or c in (values or {})]
    source = [F.concat((values or {}).get(c, _literal(c, kinds.get(c, ""))), F.lit(f" AS {c.upper()}")) for c in given]
    inserted = {c: f"s.{c.upper()}" for c in given}
    if spec.id_column:
        inserted[spec.id_column] = f"{ID_SEQUENCES[table]}.NEXTVAL"
    inserted |= {c: "SYSDATE" if c.startswith("dat_cre") else "1" for c in spec.insert_only if c.startswith(("dat_cre", "tem_"))}
    clauses = [" AND ".join(f"t.{k.upper()} = s.{k.upper()}" for k in spec.keys).join(("ON (", ")"))]
    if spec.updates:
        clauses.append("WHEN MATCHED THEN UPDATE SET " + ", ".join(f"t.{c.upper()} = s.{c.upper()}" for c in spec.updates))
    clauses.append(f"WHEN NOT MATCHED THEN INSERT ({', '.join(map(str.upper, inserted))}) VALUES ({', '.join(inserted.values())});")
    return F.concat(F.lit(f"MERGE INTO {table} t USING (SELECT "), F.concat_ws(", ", *source), F.lit(" FROM DUAL) s\n" + "\n".join(clauses)))


def _rejects(rows: DataFrame, reason: Column, what: str) -> DataFrame:
    return rows.where(reason.isNotNull()).select(
        _seq(F.col("line_no"), 0).alias("seq"),
        F.format_string(f"-- line %d refused by the {what} load: %s", F.col("line_no"), reason).alias("statement"),
    )


def activity_statements(pia: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """The seed statement, then one activity merge per key (first row of a key wins)."""
    spark = pia.sparkSession
    seed = loads.seed_row(spark)
    rows = loads.activity_source(pia, params)
    return _script(
        seed.select(F.lit(-1).cast("bigint").alias("seq"), merge_statement(seed, "LOGICIEL_SOURCE", loads.SOURCE_SYSTEM_SPEC).alias("statement"),
                    *_loaded("logiciel_source", "cod_log_src")),
        _header(spark, -2, "-- Source system"),
        _header(spark, 0, "-- Activities"),
        _rejects(pia, validation.activity_reject_reason(), "activity"),
        _merges(rows, "line_no", 1, merge_statement(rows, "ZFCA_ACTIVITE", loads.activity_spec(DEFAULT_LOAD_TS)), "cible_activite", "cod_ref_com_acv"),
    )


def render_activite_script(pia: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    return activity_statements(pia, params).select(*SCRIPT_COLUMNS)


def _merges(rows: DataFrame, line_no: str, step: int, statement: Column, target: str, *keys: str) -> DataFrame:
    """One merge statement per row, with what it loads."""
    return rows.select(_seq(F.col(line_no), step).alias("seq"), statement.alias("statement"), *_loaded(target, *keys))


def _loaded(target: str, key: str, second: str | None = None) -> list[Column]:
    values = (F.lit(target), F.col(key), F.col(second) if second else F.lit(None).cast("string"))
    return [v.alias(name) for name, v in zip(TARGET_COLUMNS, values)]


def _script(*parts: DataFrame) -> DataFrame:
    """Merge statements, and comments that load nothing."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def action_statements(pia: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """One action merge per accepted enrolment-point row, after a comment header."""
    rows = loads.action_values(loads.action_rows(pia, params).withColumnRenamed("line_no", "first_line_no"), params)
    merges = merge_statement(rows, "ZFCA_ACTION", loads.action_spec(DEFAULT_LOAD_TS))
    return _script(
        _merges(rows, "first_line_no", 1, merges, "cible_action", "cod_ref_com_acn", "cod_ref_com_acv"),
        _header(pia.sparkSession, 0, "-- Actions"),
        _rejects(pia, validation.action_reject_reason(), "action"),
    )


def render_action_script(pia: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    return action_statements(pia, params).select(*SCRIPT_COLUMNS)


def teaching_statements(enseignement: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    """Per accepted teaching row: the teaching merge, then the link merge with id lookups."""
    reason = validation.teaching_reject_reason()
    staged = loads.teaching_rows(enseignement, params).withColumnRenamed("line_no", "first_line_no")
    labels = {c: fc.double_ampersands(F.col(c)) for c in ("lic_ens", "lib_ens")}
    rows = loads.teaching_values(staged.withColumns(labels), params)
    links = validation.accepted(enseignement, reason).select(
        "line_no",
        fc.action_key(F.col("code_pia"), F.col("code_periode"), params.prefix).alias("cod_ref_com_acn"),
        fc.teaching_key(F.col("code_objet_maquette"), params.teaching_suffix).alias("cod_ref_com_ens"),
    )
    found = lambda id_column, table, key: F.concat(
        F.lit(f"(SELECT {id_column} FROM {table} WHERE {key.upper()} = "), _literal(key, "string"), F.lit(")")
    )
    ids = {
        "cod_acn": found("ID", "ZFCA_ACTION", "cod_ref_com_acn"),
        "cod_ens": found("COD_ENS", "ZFCA_ENSEIGNEMENT", "cod_ref_com_ens"),
    }
    teachings = merge_statement(rows, "ZFCA_ENSEIGNEMENT", loads.teaching_spec(DEFAULT_LOAD_TS))
    return _script(
        _merges(rows, "first_line_no", 1, teachings, "cible_enseignement", "cod_ref_com_ens"),
        _merges(links, "line_no", 2, merge_statement(links, "ZFCA_ACTION_ENSEIGNEMENT", loads.LINK_SPEC, ids),
                "cible_action_enseignement", "cod_ref_com_acn", "cod_ref_com_ens"),
        _header(enseignement.sparkSession, 0, "-- Teachings and their links to actions"),
        _rejects(enseignement, reason, "teaching"),
    )


def render_enseignement_script(enseignement: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    return teaching_statements(enseignement, params).select(*SCRIPT_COLUMNS)


def write_script(script: DataFrame, path: str, append: bool = False) -> None:
    """Write the statements in order as text files (part files in statement order), after earlier ones if asked."""
    script.orderBy("seq").select("statement").write.mode("append" if append else "overwrite").text(path, compression=COMPRESSION)
