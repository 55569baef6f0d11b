"""DuckDB SQL that states the result of a query, read from ``reference_sql/``.

Each ``<query>.sql`` file computes one query's answer straight from the landed
source tables, registered as views under their own names.  A first line
``-- uses: a, b`` pulls in shared fragments (``a.sql``, ``b.sql``: lists of
common table expressions such as the syslog table or the alert records).
Tests run the Spark job and the statement and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("reference_sql")

# Files that hold shared common table expressions, not whole queries.
FRAGMENTS = ("syslog_table", "threat_intel_tables", "alert_records", "feed_tables")


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def compose(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [line for i, line in enumerate(text.splitlines()) if i == 0 or not line.startswith("--")]
    uses: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        lines = lines[1:]
    body = "\n".join(lines).strip()
    parts = [_fragment(u) for u in uses]
    starts_with_select = body.upper().startswith("SELECT")
    if not parts:
        return body if starts_with_select else "WITH " + body
    head = "WITH " + ",\n".join(parts)
    return head + ("\n" + body if starts_with_select else ",\n" + body)


def oracle_sql() -> dict[str, str]:
    """Statement per query name, for every query that has one."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
    return {n: compose(n) for n in names}


ORACLE_SQL = oracle_sql()
