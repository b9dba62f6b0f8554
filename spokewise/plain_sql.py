"""Reference DuckDB SQL for each job, independent of the Spark implementation.

The statements are stored in `.sql` files next to the jobs and read the input tables by name. They
favour readability over speed; the tests compare every job's output with its reference query. Within
a file, `{name}` is a placeholder for the statement of that name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    packages = [entry for entry in files(__package__).iterdir() if entry.is_dir()]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in packages
        for entry in package.iterdir()
        if entry.name.endswith(".sql")
    }


def has_reference_sql(name: str) -> bool:
    return name in _load_statements()


def get_reference_sql(name: str) -> str:
    """Return the named statement with its placeholders recursively expanded into subqueries."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{get_reference_sql(match[1])})",
        _load_statements()[name],
    )
