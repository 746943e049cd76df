"""Reference SQL implementations of the queries, written for DuckDB.

The definitions favour clarity over speed and share no code with the Spark jobs, so they validate
the results independently. A `${name}` placeholder expands to `name.sql` as a subquery. Files that
are not named after a query contain subqueries shared by several definitions.
"""

import re
from importlib import resources


def names() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def load_sql_definition(name: str) -> str:
    """Load a SQL definition as a single statement, recursively expanding its placeholders."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
