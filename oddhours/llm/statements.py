"""DuckDB SQL equivalents of the corpus query results that can be expressed in SQL."""

from importlib import resources


def statement(name: str) -> str:
    """Load the SQL statement from `sql/<name>.sql`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
