"""DuckDB reference implementations of the queries, which the tests compare the Spark jobs against.

Each package keeps them in its `sql` folder, one per file. `{{name}}` includes another statement as a subquery.
"""

import re
from pathlib import Path


def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def reference_sql(name: str) -> str:
    """Load the statement called `name` with its includes expanded, ready to run against views of the input tables."""
    return expand_includes(statement_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{reference_sql(match[1])})", sql)
