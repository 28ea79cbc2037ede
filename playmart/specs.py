"""Reference SQL, in DuckDB's dialect, that defines the expected query results.

Each package stores its specs in its ``sql`` directory. They favour clarity over performance, and
the tests validate the Spark jobs against them. In a spec, ``${name}`` expands to the named file in
parentheses, and ``${name(a, b)}`` also substitutes ``a`` and ``b`` for ``$1`` and ``$2``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)(?:\(([\w., ]+)\))?\}")


def has_spec(name: str) -> bool:
    """Return whether a query has a spec. Estimates and fitted models cannot be expressed in SQL."""
    return name in _find_spec_files()


@cache
def spec_sql(name: str, *arguments: str) -> str:
    """Return a spec's fully expanded SQL, which reads views named after the source tables."""
    sql = _find_spec_files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], sql)
    return _INCLUDE.sub(_expand_include, sql)


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _expand_include(match: re.Match) -> str:
    arguments = match[2].split(", ") if match[2] else ()
    return f"(\n{spec_sql(match[1], *arguments)})"
