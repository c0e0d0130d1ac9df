"""SQL quoting and escaping for identifiers and literals that come from files or settings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as nested field access."""
    return F.col(quoted(name))


def schema_to_ddl(schema: StructType) -> str:
    """Format ``schema`` as a DDL column list for ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal_array(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL array of string literals."""
    return f"array({', '.join(map(literal, values))})"
