"""Fragments for the DuckDB SQL statements kept beside the jobs.

Several jobs carry a DuckDB statement over the same tables that states what
the job returns; the tests run it and compare. These helpers spell the shared
rules once: strict date parsing, and rounding half away from zero of the
decimal form of a double (Spark's ``round`` rounds the shortest decimal
representation, so ``round(1.005, 2)`` is 1.01).
"""

from __future__ import annotations


def duck_date(col: str = "date") -> str:
    """Strict yyyy-MM-dd text to DATE, anything else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def duck_round(expr: str, scale: int) -> str:
    """Round half away from zero on the decimal text of a double; NaN kept."""
    return (
        f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN ({expr}) "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DOUBLE) + 0.0 END)"
    )


def duck_return(open_col: str = "open", close_col: str = "close") -> str:
    """Open-to-close return in percent to four places; NULL for a zero open."""
    raw = f"(CASE WHEN {open_col} = 0 THEN NULL ELSE ({close_col} - {open_col}) / {open_col} * 100 END)"
    return duck_round(raw, 4)


def typed_bars_sql(table: str = "daily_bars") -> str:
    """The bar feed with its date parsed, as a subquery."""
    return (
        f"(SELECT {duck_date('date')} AS date, ticker, open, high, low, close, volume FROM {table})"
    )
