"""SQL identifiers and literals for expressions over hundreds of columns.

Wide expressions are built as SQL strings, because building them column by column costs thousands of JVM calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots and accents."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_sql(elements: Iterable[str], element_type: str) -> str:
    """Build the SQL for an array of same-typed expressions, preserving the element type when it is empty."""
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal ``array<string>`` column."""
    return expr(array_sql(map(sql_text, values), "string"))
