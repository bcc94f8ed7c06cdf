"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's query is stored next to it in ``sql/<job name>.sql`` and assumes its default options. The queries are
independent of the Spark code, so tests can compare the two. They read from views named after the input tables.
"""

from collections.abc import Callable
from importlib.resources import files


def get_specification(job: Callable) -> str | None:
    """Return the job's reference query prefixed with the shared CTEs, or None if it has no exact expected result."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    return f"{shared_definitions()}SELECT * FROM (\n{sql_file.read_text()})"


def shared_definitions() -> str:
    """Return the WITH clause that defines the cleaned detail table, its postings and the paired terminal totals."""
    return (files("marginbook.plans") / "sql" / "shared_definitions.sql").read_text()
