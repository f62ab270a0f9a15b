"""Reference SQL queries for cross-checking the results of the built-in jobs with DuckDB.

Each query is stored in the `sql` directory of its job's package and references source tables by name. A
leading `-- uses: a, b` directive lists the files it depends on, which are included as CTEs.
`<a with table = b>` expands to query `a` with `b` substituted for that source table.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_TABLE_OVERRIDE_PATTERN = re.compile(r"<(\w+) with (\w+) = (\w+)>")


def cross_check_sql(name: str) -> str:
    """Build the full SQL statement for the named job or shared step, with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_sql(dep)}\n)"
        for dep in _resolve_dependencies(name)
    ]
    if not ctes:
        return _load_sql(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_load_sql(name)}\n)"


def override_table(statement: str, table: str, replacement_sql: str) -> str:
    """Wrap `statement` so that references to the source `table` read the result of `replacement_sql`."""
    wrapped_sql = f"WITH {table} AS (FROM replacement) FROM (\n{statement}\n)"
    return (
        f"WITH replacement AS MATERIALIZED (\n{replacement_sql}\n) FROM ({wrapped_sql})"
    )


def has_cross_check(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return name in _files()


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE.findall(_load_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            step for dep in direct_deps for step in (*_resolve_dependencies(dep), dep)
        )
    )


def _load_sql(name: str) -> str:
    def expand_override(match: re.Match) -> str:
        step, table, replacement = match.groups()
        return (
            f"({override_table(cross_check_sql(step), table, f'FROM {replacement}')})"
        )

    return _TABLE_OVERRIDE_PATTERN.sub(
        expand_override, _files()[name].read_text(encoding="utf-8").strip()
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
