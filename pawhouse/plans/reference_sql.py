"""Reference SQL of the queries whose result can be stated in plain SQL.

Each ``sql/<name>.sql`` file states, over the input tables registered as
views of the same names, what the job of that name returns. The tests run
it in an independent SQL engine and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text()
