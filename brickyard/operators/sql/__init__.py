"""Expected results written as SQL in DuckDB's dialect, one statement per report.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare the Spark jobs with them. A file may include a
shared fragment by writing ``{{name}}``; fragments live in files whose names
start with an underscore (``_clean.sql`` defines the clean sales lines).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def load(name: str) -> str:
    """The SQL text of ``name``, with its fragments expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(f"_{m.group(1)}").strip(), text)


def names() -> list[str]:
    """Names of all statements, fragments excluded."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
