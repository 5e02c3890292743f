"""DuckDB reference queries that the tests use to verify job results.

Each query is named after its job and favours readability over speed. It may reference the queries
in ``shared/`` as tables and apply the macros in ``_SQL_MACROS`` to a column.
"""

import re
from importlib.resources import files

from wardlake.functions.text import WHITE_SPACE

_SQL_DIR = files(__name__)
_WHITESPACE_PATTERN = (
    "[" + "".join(rf"\x{{{ord(character):x}}}" for character in WHITE_SPACE) + "]+"
)
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}"
_DATE_FORMATS = "['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']"

# "@" is the column placeholder. Macros expand in order, so each may use those defined below it.
_SQL_MACROS = {
    "as_number": f"CASE WHEN regexp_full_match(stripped(@), '{_NUMBER_PATTERN}')"
    " AND isfinite(try_cast(stripped(@) AS DOUBLE)) THEN try_cast(stripped(@) AS DOUBLE) END",
    "as_day": "CAST(as_time(@) AS DATE)",
    "as_time": f"CASE WHEN regexp_full_match(stripped(@), '{_DATE_PATTERN}') AND NOT contains(@, '0000')"
    f" THEN try_strptime(stripped(@), {_DATE_FORMATS}) END",
    "category_of": "nullif(regexp_extract(upper(stripped(@)), '^[A-Z][0-9][0-9A-Z]'), '')",
    "meaningful": "nullif(nullif(folded(@), ''), 'unknown')",
    "folded": "lower(stripped(@))",
    "stripped": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "filled": "coalesce(@, 'unknown')",
}


def list_query_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name[:-4] for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )


def render_query(name: str) -> str:
    """Render a job's query as self-contained SQL, adding shared CTEs and expanding macros."""
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    if shared_queries := _resolve_shared_queries(sql):
        ctes = ",\n".join(
            f"{table} AS (\n{query})" for table, query in shared_queries.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    for macro, template in _SQL_MACROS.items():
        replacement = template.replace("\\", "\\\\").replace("@", r"\g<column>")
        sql = re.sub(rf"\b{macro}\((?P<column>[\w.]+)\)", replacement, sql)
    return sql


def _resolve_shared_queries(sql: str) -> dict[str, str]:
    """Recursively collect the shared queries that ``sql`` references, in dependency order."""
    dependencies = {}
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        file = _SQL_DIR / "shared" / f"{table}.sql"
        if file.is_file():
            dependencies |= _resolve_shared_queries(file.read_text()) | {
                table: file.read_text()
            }
    return dependencies
