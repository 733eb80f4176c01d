"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor simplicity over scalability, and the tests compare each query against its reference.
They read the input tables by name and may use the CTEs defined in `_layers.sql`.
"""

from importlib import resources

_SQL_FILES = resources.files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_names = (file.name for file in _SQL_FILES.iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and name[0] != "_"
    )


def prepend_layer_ctes(select_sql: str) -> str:
    """Build a complete statement by wrapping `select_sql` in a subquery and prepending the layer CTEs."""
    return f"{(_SQL_FILES / '_layers.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def statement(query_name: str) -> str:
    """Return the complete reference SQL for a query with its default parameters."""
    return prepend_layer_ctes(
        (_SQL_FILES / f"{query_name}.sql").read_text(encoding="utf-8")
    )
