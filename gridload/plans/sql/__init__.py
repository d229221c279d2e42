"""Reference SQL (DuckDB dialect) stating what some queries return, over the
input tables registered as views under their own names. Tests compare the
Spark jobs with these. `{{name}}` inside a file includes another file's query."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
