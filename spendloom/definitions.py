"""Reference definitions of each query in plain DuckDB SQL.

The statements are in the ``sql`` directory next to each query's code. They favor readability
over speed, and the tests validate the Spark jobs against them. A ``-- uses: a, b`` directive
declares dependencies on other statements, which are included as CTEs.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def load_statement(statement_name: str) -> None:
        if statement_name in statements:
            return
        (path,) = _PACKAGE_DIR.glob(f"*/sql/{statement_name}.sql")
        sql = path.read_text()
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    load_statement(dependency.strip())
        statements[statement_name] = sql

    load_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
