"""Reference SQL (DuckDB dialect) defining each query's result over the data directory's tables.

The statements favour clarity and correctness over performance. A ``${name}`` placeholder in a
file expands to the statement with that name.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists. Estimates and predictions have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the statements it references as subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
