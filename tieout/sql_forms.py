"""Reference SQL implementations of the queries, run in DuckDB against the same tables.

Each ``.sql`` file sits next to the code it describes and is written for clarity, not speed. The
tests compare the two implementations. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path
from textwrap import indent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_file(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_sql_query(name: str) -> str:
    """Build a single query for the named SQL file, with its dependencies as CTEs."""
    ctes = (
        f"{dep} AS (\n{indent(_read_sql_file(dep), '  ')})"
        for dep in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the deduplicated transitive dependencies in topological order, then ``name``."""
    uses_match = _USES_PATTERN.search(_read_sql_file(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
