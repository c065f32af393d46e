"""Reference statements in DuckDB SQL for testing the jobs.

Each ``<name>.sql`` file beside this module states, independently of the
Spark code, what the job of the same name returns, over views named after
the input tables (``raw_transactions``, ``customer_master``,
``product_sales``, ``fraud_cases``).  Statements may refer to shared relations, which are
prepended as common table expressions when used:

* ``bronze`` (``_bronze.sql``) and ``typed`` (``_typed.sql``): flattened and
  typed raw rows;
* ``silver`` (``refine_silver.sql``): the refined, risk-scored rows;
* ``fact``, ``dim_users``, ``dim_date``, ``dim_status``: the gold tables.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

# Shared relations in dependency order; each may use the ones before it.
SHARED = {
    "bronze": "_bronze.sql",
    "typed": "_typed.sql",
    "silver": "refine_silver.sql",
    "fact": "build_fact_transactions.sql",
    "dim_users": "build_dim_users.sql",
    "dim_date": "build_dim_date.sql",
    "dim_status": "build_dim_status.sql",
}


def _text(file: str) -> str:
    lines = [line for line in (HERE / file).read_text().splitlines()
             if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str, relation: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{relation}\b", text, re.IGNORECASE) is not None


def statement(name: str) -> str:
    """The complete statement for job ``name``, shared relations included."""
    file = f"{name}.sql"
    own = next((k for k, f in SHARED.items() if f == file), None)
    return complete(_text(file), own)


def complete(body: str, before: str | None = None) -> str:
    """``body`` with the shared relations it uses, of those defined ``before`` one if given."""
    order = list(SHARED)
    limit = order.index(before) if before else len(order)
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for rel in order[:limit]:
            if rel not in needed and _uses(text, rel):
                needed.add(rel)
                pending.append(_text(SHARED[rel]))
    if not needed:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_text(SHARED[rel])}\n)" for rel in order if rel in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
