"""Reference SQL of the queries, for checking them with an independent engine.

Each ``<query>.sql`` states in plain SQL what the query returns, over views named after
the back-office tables. Files starting with ``_`` are shared fragments; ``{name}`` in a
file is replaced by fragment ``_name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")
# A comma-separated run of placeholders, such as "{verdicts}, {atp}".
_RUN = re.compile(r"\{[a-z_]+\}(?:\s*,\s*\{[a-z_]+\})*")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _fragment(name: str) -> tuple[list[str], str]:
    """Dependencies (its leading placeholders) and own CTE text of fragment ``_name.sql``."""
    text = _read("_" + name).strip()
    deps: list[str] = []
    run = _RUN.match(text)
    if run:
        deps = _PLACEHOLDER.findall(run.group(0))
        text = re.sub(r"^\s*,\s*", "", text[run.end():])
    return deps, text.strip()


def _collect(names: list[str], seen: set[str], out: list[str]) -> None:
    for name in names:
        if name in seen:
            continue
        seen.add(name)
        deps, body = _fragment(name)
        _collect(deps, seen, out)
        out.append(body)


@cache
def reference_sql(query: str) -> str:
    """The reference SQL of one query with its fragments expanded, each once, in order."""
    text = _read(query)
    run = _RUN.search(text)
    if run:
        parts: list[str] = []
        _collect(_PLACEHOLDER.findall(run.group(0)), set(), parts)
        text = text[: run.start()] + ",\n".join(parts) + text[run.end():]
    return text.strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if not n.startswith("_"))
