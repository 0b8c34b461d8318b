"""Reference SQL for the named queries, for checking results with DuckDB.

Each ``sql/<query>.sql`` file states in plain SQL what one query returns,
over views named after the raw tables. ``medallion_layers.sql`` defines
the silver tables, the star schema and the customer dimension as common
table expressions; ``reference_sql`` puts them in front of a query's own
text, which is either a ``SELECT`` or further ``name AS (...)`` definitions
followed by a ``SELECT``. A query text that starts with ``RECURSIVE`` makes
the whole definition list recursive.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
LAYERS_FILE = "medallion_layers.sql"


@cache
def _read(name: str) -> str:
    return (SQL_DIR / name).read_text(encoding="utf-8").strip()


def reference_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != LAYERS_FILE)


def reference_sql(name: str) -> str:
    """Full SQL text of query ``name``, with the layer definitions in front."""
    layers = _read(LAYERS_FILE)
    body = _read(f"{name}.sql")
    keyword = "WITH"
    if body.startswith("RECURSIVE"):
        keyword, body = "WITH RECURSIVE", body[len("RECURSIVE") :].lstrip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"{keyword}\n{layers}{joiner}{body}\n"
