"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named for the query whose result it states. A `{{name}}` marker
inlines another file of this folder as a subquery. Tests compare the Spark
queries with these statements over the same tables.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_text(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: sql_text(m.group(1)), text)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
