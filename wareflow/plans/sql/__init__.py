"""DuckDB SQL stating what each job returns, over the landed tables.

Each ``<name>.sql`` file states in plain SQL what the job of the same name
returns, with the tables registered as views under their own names.  The
tests run the Spark job and the SQL on the same data and compare results.
``{name}`` in a file stands for the SQL of another job.
"""

from __future__ import annotations

import re
from importlib import resources


def job_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return {name: re.sub(r"\{([a-z]\w+)\}", lambda m: f"({out[m[1]]})", sql) for name, sql in sorted(out.items())}
