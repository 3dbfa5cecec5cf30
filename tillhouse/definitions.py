"""Reference implementations of each job in plain DuckDB SQL.

The queries live in each package's ``sql`` folder. They are written for clarity, not for scale, and
the tests compare job output against them. Each file defines the relation it is named after. It may
read the input tables and other such relations, and ``relation(staged => other)`` evaluates one
with ``other`` substituted for the staged rows. The files in ``functions/sql`` are expression macros
over ``$column``, called as in ``date_of(sale_date)``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent
_RELATION_READ = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_RELATION_CALL = re.compile(r"\b(\w+)\(staged => (\w+)\)")
_EXPRESSION_CALL = re.compile(r"\b(\w+_of)\(([\w.]+)\)")


def exists(name: str) -> bool:
    """Return whether a relation with this name is defined."""
    return name in _load_sql_definitions()


def statement(name: str, staged: str = "staged") -> str:
    """Build a self-contained query for a relation, over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if exists(relation) and relation not in ctes:
            sql = _load_sql_definitions()[staged if relation == "staged" else relation]
            for dependency in _RELATION_READ.findall(_RELATION_CALL.sub("()", sql)):
                add_cte(dependency)
            ctes[relation] = _expand_macros(sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    sql = _EXPRESSION_CALL.sub(
        lambda m: f"({_load_sql_definitions()[m[1]].replace('$column', m[2])})", sql
    )
    return _RELATION_CALL.sub(lambda m: f"({statement(m[1], staged=m[2])})", sql)


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = _PACKAGE.glob("*/sql/*.sql")
    return {
        file.stem: re.sub(r"(?m)^\s*--.*\n", "", file.read_text("utf-8"))
        for file in files
    }
