"""DuckDB reference SQL of the jobs, one file per job, used to check the Spark plans.

A file may name another file's query as ``{name}``, which is substituted
as a parenthesised subquery, or use a fragment file ``_frag.sql`` as
``{frag:expression}``, which is substituted with ``{arg}`` in the fragment
replaced by the expression. The SQL reads the input
tables as views named ``traffic_events``, ``report_pages`` and
``analytics_properties``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?::([^{}]+))?\}")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(_expand, text)


def _expand(m: re.Match) -> str:
    name, arg = m.group(1), m.group(2)
    if arg is None:
        return "(" + reference_sql(name) + ")"
    fragment = (HERE / f"_{name}.sql").read_text().strip()
    return "(" + _PLACEHOLDER.sub(_expand, fragment.replace("{arg}", arg)) + ")"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
