"""Reference SQL for the jobs, one ``.sql`` file per job beside its module.

Each file is a plain SQL statement over the landed tables registered as views
under their own names (``landed_bars``, ``text_bars``, ``stored_prices``,
``symbols``).  It states what the job returns in the simplest terms, without
regard to scale, and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _PACKAGE.glob("*/sql/*.sql"))


def reference_sql(name: str) -> str:
    matches = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()
