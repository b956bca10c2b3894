"""DuckDB reference SQL for independently validating the results of the Spark queries.

``sql/<query>.sql`` reads the input tables as views with the same names. A ``${name}`` placeholder
expands to the contents of ``sql/<name>.sql`` or ``sql/parts/<name>.sql``. The SQL favors being easy
to verify over performance.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_check_sql(query_name: str) -> bool:
    """Check whether a query has reference SQL. Approximate and model-based queries do not."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def load_check_sql(name: str) -> str:
    """Load the named SQL file and recursively expand its ``${name}`` includes."""
    directory = _SQL_DIR if has_check_sql(name) else _SQL_DIR / "parts"
    template = (directory / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_check_sql(match[1]), template)
