"""Single-node reference SQL (DuckDB dialect) that defines each job's expected output.

The statements live in ``sql`` directories next to the job code, read the input tables by name and
are not designed to scale. The tests compare each job with its statement. A ``-- uses: a, b`` line
lets a statement read others as tables, and ``-- leaves out: c`` names a job output column whose
values are arbitrary, such as a fact's ID.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("forecourt.plans", "forecourt.streaming")


def statement(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in dict.fromkeys(_parts(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_statements())


def get_omitted_columns(name: str) -> list[str]:
    """Return the job's output columns that its reference statement omits."""
    return _parse_labeled_list(name, "leaves out")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_files = (
        file for package in _SQL_PACKAGES for file in (files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _parse_labeled_list(name: str, label: str) -> list[str]:
    match = re.search(
        rf"^-- {label}: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    return match[1].split(", ") if match else []


def _parts(name: str) -> list[str]:
    """Return the names of a statement's transitive dependencies, followed by its own name."""
    return [
        *(
            cte
            for dependency in _parse_labeled_list(name, "uses")
            for cte in _parts(dependency)
        ),
        name,
    ]
