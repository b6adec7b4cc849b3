"""Reference implementations of the plans in DuckDB SQL, over views named after the exported tables.

These queries use the most direct formulation regardless of performance and share no logic with the
Spark code. The tests compare the two. A `{{name}}` placeholder expands to another query from this
package or `shared`.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load the SQL for plan `name`, recursively expanding placeholders into subqueries."""
    sql_dir = files(__name__) if name in names() else files(__name__).joinpath("shared")
    template = sql_dir.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({statement(match[1])})", template)


def names() -> list[str]:
    """List the plans that have an exact SQL reference implementation."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
