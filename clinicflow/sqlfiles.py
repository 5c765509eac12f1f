"""Reference SQL kept beside the queries it states.

Some reports have a plain-SQL statement of what they return, written for an
embedded engine over the same tables (registered as views under their table
names).  The tests run both and compare; these files are test oracles, not
part of any Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "plans" / "sql", _ROOT / "functions" / "sql", _ROOT / "sources" / "sql",
            _ROOT / "streaming" / "sql"]


# The checks of one kind of constraint are a part of the whole report.
_CONSTRAINT_CHECKS = {"check_primary_key": "primary_key", "check_unique": "unique", "check_not_null": "not_null",
                      "check_foreign_key": "foreign_key", "check_allowed_values": "allowed_values",
                      "check_date_order": "date_order", "check_value_bounds": "length"}


def reference_sql_all() -> dict[str, str]:
    """All kept SQL texts by query name."""
    out = {path.stem: path.read_text() for folder in _FOLDERS for path in sorted(folder.glob("*.sql"))}
    report = out["integrity_report"].strip().rstrip(";")
    return out | {name: f"SELECT * FROM ({report}\n) AS v WHERE restriccion = '{rule}'"
                  for name, rule in _CONSTRAINT_CHECKS.items()}


def reference_sql(name: str) -> str | None:
    """SQL text stating what query ``name`` returns, if one is kept."""
    return reference_sql_all().get(name)
