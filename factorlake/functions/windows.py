"""Window frames of the factor jobs.

All frames count rows, not days, include the current row and have no
minimum length, so a symbol's early bars use a partial frame.  They share
one partitioning (symbol) and one ordering (trade_date), so Spark plans one
exchange and one sort for all of them.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def by_symbol(key: str = "symbol", order: str = "trade_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing_rows(n: int, key: str = "symbol", order: str = "trade_date") -> WindowSpec:
    """The current row and up to ``n - 1`` preceding rows."""
    return by_symbol(key, order).rowsBetween(-(n - 1), Window.currentRow)


def sql_trailing_rows(n: int) -> str:
    return f"(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
