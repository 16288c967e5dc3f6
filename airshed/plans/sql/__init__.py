"""Reference implementations of the named queries in DuckDB SQL over the source tables.

These implementations favour easily verified correctness over performance, and share no code with
the Spark queries. A SQL file may reference the CTEs in ``shared`` as if they were tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a named query's SQL, including the shared CTEs it depends on."""
    return prepend_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, directly or transitively."""
    entries = (_SQL_DIR / "shared").iterdir()
    shared_sql = {
        entry.name.removesuffix(".sql"): entry.read_text() for entry in entries
    }
    ctes: dict[str, str] = {}

    def add_referenced_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_sql and name not in ctes:
                add_referenced_ctes(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    add_referenced_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )
