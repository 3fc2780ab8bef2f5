"""Single-node reference SQL (DuckDB dialect) defining the expected output of some corpus jobs.

Each statement is named after its job, reads the input tables by name and is not designed to scale.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def statement(name: str) -> str:
    """Load the SQL statement with the given name."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
