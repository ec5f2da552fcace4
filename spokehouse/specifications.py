"""Independent reference queries in plain DuckDB SQL that define the expected results.

Each package keeps these statements in its ``sql`` directory. They are written for clarity rather than
speed, and the tests compare the Spark jobs against them. A statement declares its dependencies in a
comment: ``-- uses: fct_trips, dim_station``. A ``<fct_trips>`` placeholder instead inlines that
statement as a subquery, so names such as ``raw_trips`` resolve in the enclosing scope.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>")


def load_specification(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query over the input tables."""
    return inline_dependencies(_read_statement(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _collect_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _collect_dependencies(statement: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_statement(name)
            dependencies |= _collect_dependencies(sql) | {name: sql}
    return dependencies


def _read_statement(name: str) -> str:
    for file in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"(\n{load_specification(match[1])})",
            file.read_text(encoding="utf-8"),
        )
    raise LookupError(f"There is no specification named {name}")
