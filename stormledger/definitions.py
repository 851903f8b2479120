"""Reference SQL definitions of the job and report outputs.

A ``<name>.sql`` file next to a query's code expresses the same logic in straightforward DuckDB SQL, not
optimized for scale. The tests compare every query with its definition. Within a file, ``{{other}}`` expands to
``other.sql`` in parentheses, and ``COLUMNS`` selects the six weather measures by the units in their names.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with includes expanded. It reads from views named after the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
