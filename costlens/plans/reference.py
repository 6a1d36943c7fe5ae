"""Reference SQL of the queries, used to check the Spark plans.

Each ``sql/<query>.sql`` file states in DuckDB SQL what the query returns,
over the feed tables registered as views under their own names. The shared
definitions in ``sql/_base.sql`` (normalised reports, governed cells,
statements, KPIs, benchmarks) are placed in front of every query as common
table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Full SQL text of one query: shared definitions followed by the query."""
    base = _strip_comments((SQL_DIR / "_base.sql").read_text()).strip()
    query = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    head = query.split(None, 1)[0].upper() if query else ""
    joiner = "\n" if head == "SELECT" else ",\n"
    return f"WITH {base}{joiner}{query}"


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
