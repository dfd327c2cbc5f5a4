"""Reference SQL kept beside each job as an independent statement of its result.

Each ``<name>.sql`` file next to the code that computes ``name`` is DuckDB SQL
over the landed tables registered as views under their table names. Tests
compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Map job name to its reference SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
