"""Reference DuckDB SQL statements that the tests use to verify query results.

The statements favour clear correctness over performance. A file whose first line is
`-- uses: a, b` can reference the results of `a.sql` and `b.sql` as CTEs with those names. An entry
`a as b` substitutes the result of `a.sql` for the table `b` in everything listed after it.
"""

from __future__ import annotations

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those only used as dependencies."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the statement `name` with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        sql = (files(__name__) / f"{source}.sql").read_text()
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                tokens = dependency.split()
                add_cte(tokens[0], tokens[-1])
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
