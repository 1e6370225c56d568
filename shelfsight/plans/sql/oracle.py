"""Expected-result SQL for the queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file beside this module is a DuckDB query over the
input tables registered as views under their own names. Files may start
with ``{fact}``-style placeholders naming shared CTE files, which are
expanded here so every query is a single self-contained statement.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
SHARED = {"fact": "_fact.sql", "recs": "_recs.sql", "behavior": "_behavior.sql"}


def sql_text(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    ctes = []
    for placeholder, file in SHARED.items():
        token = "{" + placeholder + "}"
        if token in text:
            ctes.append((HERE / file).read_text().strip())
            text = text.replace(token, "")
    body = text.strip().lstrip(",").strip()
    while body.startswith(","):
        body = body.lstrip(",").strip()
    if ctes:
        prefix = "WITH " + ",\n".join(ctes)
        if re.match(r"^WITH\s", body, re.I):
            body = prefix + ",\n" + body[4:].lstrip()
        elif re.match(r"^\w+\s+AS\s*\(", body, re.I):
            body = prefix + ",\n" + body
        else:
            body = prefix + "\n" + body
    return body


def all_sql() -> dict[str, str]:
    return {p.stem: sql_text(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
