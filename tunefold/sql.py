"""Reference SQL statements kept beside the jobs they state.

Each ``.sql`` file states, in plain SQL over the stored tables registered as
views under their names, what one job returns with its default parameters.
The test-suite runs them on DuckDB and compares the results with the Spark jobs.
Statements over the landed responses select from common table expressions that
they share: a line ``-- from: NAME`` puts those of ``shared/NAME.sql`` before them.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIRS = [Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "operators" / "sql"]
_SHARED = Path(__file__).parent / "operators" / "sql" / "shared"
_FROM = re.compile(r"^-- from: (\w+)$", re.MULTILINE)


def statement(name: str) -> str:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return _FROM.sub(lambda m: (_SHARED / f"{m[1]}.sql").read_text().rstrip(), p.read_text())
    raise KeyError(name)
