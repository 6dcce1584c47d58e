"""Row checks of the text extracts, and the rejects they produce.

A loader sets aside the rows it cannot use, with a reason, and the load goes
on with the others. A missing field (NULL: the record was short) is told apart
from an empty one ('').
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions.columns import is_date_text

ACTIVITY_REQUIRED = ("code", "libelle_long", "libelle_court")
ACTION_REQUIRED = ("code", "libelle_long", "code_periode", "debut_periode", "fin_periode")
TEACHING_REQUIRED = (
    "code_objet_maquette", "libelle_court", "libelle_long", "code_periode", "code_pia",
    "debut_periode", "fin_periode",
)


def _any_missing(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _bad_optional_date(c: str) -> Column:
    """A non-empty text that is not a valid date; an empty text passes."""
    return (F.col(c) != "") & ~is_date_text(F.col(c))


def activity_reject_reason() -> Column:
    """Why the activity loader refuses a row, or NULL when it accepts it."""
    return F.when(_any_missing(ACTIVITY_REQUIRED), F.lit("missing_field"))


def action_reject_reason() -> Column:
    """Why the action loader refuses a row: missing field first, then a bad date."""
    return F.when(_any_missing(ACTION_REQUIRED), F.lit("missing_field")).when(
        _bad_optional_date("debut_periode") | _bad_optional_date("fin_periode"), F.lit("bad_date")
    )


def teaching_reject_reason() -> Column:
    """Why the teaching loader refuses a row; its dates must be present and valid."""
    bad_date = ~is_date_text(F.col("debut_periode")) | ~is_date_text(F.col("fin_periode"))
    return F.when(_any_missing(TEACHING_REQUIRED), F.lit("missing_field")).when(
        bad_date, F.lit("bad_date")
    )


def quarantine_pia_rows(pia: DataFrame) -> DataFrame:
    """One row per (enrolment-point row, loader) the loader refuses.

    Both loaders are judged in one pass over the extract.
    Columns: line_no, code, loader, reason.
    """
    verdicts = F.array(
        F.struct(F.lit("activite").alias("loader"), activity_reject_reason().alias("reason")),
        F.struct(F.lit("action").alias("loader"), action_reject_reason().alias("reason")),
    )
    return (
        pia.select("line_no", "code", F.explode(verdicts).alias("v"))
        .where(F.col("v.reason").isNotNull())
        .select("line_no", "code", F.col("v.loader").alias("loader"), F.col("v.reason").alias("reason"))
    )


def quarantine_enseignement_rows(enseignement: DataFrame) -> DataFrame:
    """One row per teaching row the teaching and link loader refuses."""
    return enseignement.select(
        "line_no", "code_objet_maquette", teaching_reject_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def accepted(df: DataFrame, reason: Column) -> DataFrame:
    """The rows a loader keeps."""
    return df.where(reason.isNull())
