"""Run parameters shared by the extract and load jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The instant the extracts are computed for, and the creation time stamped
# on inserted target rows, unless a job is given others.
DEFAULT_AS_OF = datetime(2025, 10, 1, 12, 0, 0, tzinfo=timezone.utc)
DEFAULT_LOAD_TS = datetime(2025, 10, 1, 12, 0, 0, tzinfo=timezone.utc)


def as_utc(instant: datetime) -> datetime:
    """Return the instant in UTC; a naive value is taken to be UTC already."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


@dataclass(frozen=True)
class LoadParams:
    """Constants the loaders stamp on target rows.

    The defaults are the values of the shipped loader configuration: an empty
    business-key prefix, the source-system code 9999 and a fixed teaching-key
    suffix that does not follow the period.
    """

    cod_log_src: int = 9999
    cod_per_cre_acv: int = 1
    tem_en_sve_acv: int = 1
    tem_stat_acv: int = 1
    cod_rol_cre_acv: int = 10
    cod_typ_acv: int = 1
    prefix: str = ""
    teaching_suffix: str = "-2024"
