"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED_CTES_PATH = _SQL_DIR / "_stored_answers.sql"


def load_sql_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Load the SQL statements, keyed by query name.

    Statements read views named after the library's tables and may use the CTEs defined in
    `_stored_answers.sql`.
    """
    shared_ctes = _SHARED_CTES_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(folder.glob("[!_]*.sql"))
    }
