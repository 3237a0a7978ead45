"""DuckDB SQL reference implementations of the queries, run against views named after the tables.

A file may begin with ``-- with: first, second as other``. Each entry names another file, which is
prepended as a common table expression (CTE). If a name is repeated, its first definition is used.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(name: str, *override_dirs: Path) -> str:
    """Return the self-contained SQL for a query. Files in ``override_dirs`` take precedence."""
    search_dirs = (*override_dirs, _SQL_DIR, _SQL_DIR / "shared")
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        file_name, _, alias = entry.partition(" as ")
        path = next(
            path
            for directory in search_dirs
            if (path := directory / f"{file_name}.sql").exists()
        )
        sql = path.read_text(encoding="utf-8")
        if header := re.match("-- with: (.+)", sql):
            for dependency in header[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or file_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
