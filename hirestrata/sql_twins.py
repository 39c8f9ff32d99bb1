"""Reference SQL for validating query results on an independent engine (DuckDB).

Each package stores its statements in `sql/`. A `{{name}}` placeholder expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql_template(template: str) -> str:
    """Replace each `{{name}}` placeholder in `template` with the SQL statement of that name."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)


def load_sql(name: str) -> str:
    """Load the SQL statement `name` and recursively expand its placeholders."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_twin(name: str) -> bool:
    """Return whether a reference SQL statement exists for `name`."""
    return name in _SQL_FILES
