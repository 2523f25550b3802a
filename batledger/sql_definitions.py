"""Reference SQL definitions of the queries.

Most queries have a `.sql` file of the same name next to their code. These files target DuckDB and
favor clarity over scalability; the tests compare Spark results against them. A file can include
another with `{{ name }}`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Approximate and model-based queries do not."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return the named SQL statement with its includes expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match[1]), sql)
