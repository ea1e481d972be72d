"""Reference SQL kept beside the jobs: one ``<query>.sql`` file per query that SQL can state.

Each file is DuckDB SQL over the source tables registered as views under
their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


def oracle_queries() -> dict[str, str]:
    """Map query name -> reference SQL text."""
    found = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path.read_text(encoding="utf-8")
    return found
