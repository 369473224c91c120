"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

``_prelude.sql`` defines the shared steps as common table expressions over the raw
tables ``movie_rows``, ``rating_rows`` and ``lookup_replies``; each ``<job>.sql``
file is the final part of one job's statement.  ``reference_sql`` joins the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    prelude = (_HERE / "_prelude.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"
