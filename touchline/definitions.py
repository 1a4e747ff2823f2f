"""Reference SQL definitions of the queries.

A `<query>.sql` file next to a query's code defines its expected result for the default clock,
favoring clarity over performance. The files use the DuckDB dialect so that an independent engine
can validate the Spark jobs. `${name}` expands to the statement in `<name>.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load SQL statements by name from the package and `extra_dirs`, expanding includes."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    paths = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def expand(name: str) -> str:
        sql = paths[name].read_text(encoding="utf-8")
        return _INCLUDE_PATTERN.sub(lambda match: f"(\n{expand(match[1])})", sql)

    return {name: expand(name) for name in sorted(paths)}
