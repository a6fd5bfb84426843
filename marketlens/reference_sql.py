"""Reference SQL for the reports, as independent cross-checks.

Each ``<report>.sql`` file beside the operators states, in plain SQL over
the stored tables, what one report returns with its default parameters.
The test suite runs them on an embedded engine and compares the results
with the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent
SQL_FOLDERS = ("operators", "plans", "sources")


def load_all() -> dict[str, str]:
    """Report name -> SQL text for every reference query in the package."""
    found = {}
    for folder in SQL_FOLDERS:
        for path in sorted((PACKAGE_DIR / folder).glob("*.sql")):
            found[path.stem] = path.read_text(encoding="utf-8")
    return found
