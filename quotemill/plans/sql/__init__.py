"""Reference implementations of the queries in DuckDB SQL. The tests compare each query with its reference statement.

The statements favour clarity over speed and share no code with the queries. Each file is a single ``SELECT`` over
the input tables. A ``-- uses: a, b`` directive on the first line lets it reference other files' results by name.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{alias}.sql")
            .read_text(encoding="utf-8")
        )
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(alias, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
