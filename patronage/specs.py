"""Reference SQL specifications of the named queries, written for DuckDB.

Each lives in a ``sql`` directory next to the query's implementation and shares none of its logic;
the tests compare the two. A statement references archive tables and other statements by name. To
reference another statement with different inputs, use ``{statement: input=substitute, ...}``.
"""

import re
from collections.abc import Mapping
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_VARIANT_PATTERN = re.compile(r"\{(\w+):([^{}]*=[^{}]*)\}")


def load_specification(name: str) -> str:
    """Load the named statement with its dependencies inlined, ready to run on the archive tables."""
    return inline_dependencies(STATEMENT_FILES[name].read_text())


def inline_dependencies(
    statement: str, substitutions: Mapping[str, str] | None = None
) -> str:
    """Prepend a statement's dependencies as common table expressions (CTEs)."""
    ctes = {
        name: f"SELECT * FROM {replacement}"
        for name, replacement in (substitutions or {}).items()
    }

    def resolve_references(sql: str) -> str:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in STATEMENT_FILES and name not in ctes:
                ctes[name] = resolve_references(STATEMENT_FILES[name].read_text())
        return _VARIANT_PATTERN.sub(_expand_variant, sql)

    body = resolve_references(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)" if cte_sql else body


def _expand_variant(match: re.Match) -> str:
    substitutions = dict(re.findall(r"(\w+)=(\w+)", match[2]))
    return (
        f"({inline_dependencies(STATEMENT_FILES[match[1]].read_text(), substitutions)})"
    )
