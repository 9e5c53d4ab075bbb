"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Window


def series_window(key: str | list[str] = "cell_id", order: str | list[str] = "date") -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)
