"""Reference SQL definitions of the queries, in DuckDB's dialect, over views named after the input tables.

A query's `.sql` file may select from the shared CTEs in `terms/` and call the macros in
`macros/`. This module inlines both to produce one self-contained statement per query.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def _load_sql_files(folder: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8").strip()
        for file in sorted(folder.glob("*.sql"))
    }


def expand_sql(query: str) -> str:
    """Prepend the common table expressions that the query depends on and expand its macros."""
    shared_ctes = _load_sql_files(_PLANS_DIR / "terms")
    required_ctes = {}

    def resolve_dependencies(sql: str, current_cte: str = "") -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if (
                name in shared_ctes
                and name != current_cte
                and name not in required_ctes
            ):
                resolve_dependencies(shared_ctes[name], name)
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]}\n)"

    resolve_dependencies(query)
    cte_sql = ",\n".join([*required_ctes.values(), f"answer AS (\n{query}\n)"])
    statement = f"WITH RECURSIVE\n{cte_sql}\nSELECT * FROM answer"
    for name, body in _load_sql_files(_PLANS_DIR / "macros").items():
        statement = re.sub(
            rf"\b{name}\(([\w.]+)\)",
            lambda match, body=body: f"(\n{body.replace('$value', match[1])}\n)",
            statement,
        )
    return statement


def get_sql_definitions() -> dict[str, str]:
    """Return the expanded SQL of every query that has a definition, keyed by query name."""
    query_dirs = sorted(module.parent for module in _PLANS_DIR.glob("*/queries.py"))
    return {
        name: expand_sql(query)
        for query_dir in query_dirs
        for name, query in _load_sql_files(query_dir).items()
    }
