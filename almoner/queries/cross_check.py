"""DuckDB SQL reference implementations of the entry points, used to cross-check their results.

`sql/<name>.sql` is a single SELECT over the input tables. It can read another file's result as a table of the
same name by declaring the dependency on its first line, e.g. `-- uses: cleaned_grants, tagged_grants`.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named query as a single statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
