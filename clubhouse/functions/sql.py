"""SQL twins of the column helpers, for the reference queries written in DuckDB SQL.

Each report that can be stated in plain SQL carries that statement beside its
DataFrame code; the tests run it in DuckDB over the same Parquet files and
compare. These functions produce the shared SQL fragments.
"""

from __future__ import annotations

import datetime as dt
from string import Template


def mkey(expr: str) -> str:
    """Member id as compared across tables."""
    return f"upper(trim({expr}))"


def club_date(expr: str) -> str:
    """Typed date text (MM-dd-yyyy or yyyy-MM-dd) to a date, null unless a real day."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%m-%d-%Y') AS DATE) "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


def code(expr: str) -> str:
    """Coded value ignoring case and surrounding spaces."""
    return f"lower(trim({expr}))"


def text(expr: str) -> str:
    """Text ignoring case and trailing spaces."""
    return f"lower(rtrim({expr}))"


def month_start(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def month_index(expr: str) -> str:
    return f"(year({expr}) * 12 + month({expr}) - 1)"


def topic_spelling(expr: str) -> str:
    return f"regexp_replace(trim({expr}), ' +', ' ', 'g')"


def literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, (tuple, list)):
        return "(" + ", ".join(literal(v) for v in value) + ")"
    return str(value)


def render(template: str, **params) -> str:
    """Fill `$name` placeholders with SQL literals."""
    return Template(template).substitute({k: literal(v) for k, v in params.items()})
