"""Reference definitions of the exact queries, written in plain DuckDB SQL.

Each definition lives in ``sql/NAME.sql`` next to the query's code. Definitions are not written to scale,
so they are short enough to serve as documentation, and tests compare the Spark results against them.
An optional first line ``-- uses: a, b`` declares other definitions that the query reads as tables.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def get_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over a data directory's tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def is_defined(name: str) -> bool:
    return name in _read_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
