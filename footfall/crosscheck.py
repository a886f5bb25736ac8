"""DuckDB reference SQL that defines each query's expected result independently of its Spark implementation.

Each package keeps these statements in its ``sql`` folder. They read an extract's tables through
views of the same names, and a ``{{name}}`` placeholder inlines another statement as a subquery.
The tests run both implementations and compare the results.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_crosscheck_sql(query_name: str) -> str:
    """Return the SQL for ``query_name`` with its subquery placeholders expanded recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_crosscheck_sql(match[1])})",
        _SQL_FILES[query_name].read_text(),
    )
