"""Reference SQL that states what a job returns, for DuckDB over the raw
tables registered as views under their own names.

Each ``sql/<job>.sql`` file is self-contained except for ``@include(name)@``
markers, which pull in the shared common-table expressions of
``sql/_<name>.sql`` (the label table, the event days, the stand-in scores).
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@include\((\w+)\)@")


@lru_cache(maxsize=None)
def load_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for _ in range(10):
        expanded = _INCLUDE.sub(lambda m: (SQL_DIR / f"_{m.group(1)}.sql").read_text().strip(), text)
        if expanded == text:
            break
        text = expanded
    return text


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
