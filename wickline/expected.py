"""Load the DuckDB reference queries that define expected job results from the ``.sql`` files next to the jobs.

The queries favor clarity over scalability and read the input tables as views of the same names. Within a file,
``${name}`` expands to another file as a subquery, and ``NUMBER(text)`` parses a string as a finite decimal number.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PARSE_NUMBER_SQL = (
    r"CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')"
    " AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END"
)


@cache
def stated_jobs() -> dict[str, Path]:
    """Return the path of each reference query, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expected_sql(name: str) -> str:
    """Return the named reference query as a self-contained SELECT statement with all macros expanded."""
    sql = re.sub(
        r"NUMBER\(([^()]*)\)",
        lambda match: _PARSE_NUMBER_SQL.format(match[1]),
        stated_jobs()[name].read_text("utf-8"),
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", sql)
