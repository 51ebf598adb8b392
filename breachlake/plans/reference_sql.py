"""Reference SQL (DuckDB dialect) stating what several queries return, kept beside the plans.

``reference.sql`` holds a shared ``-- ctes`` section (Silver tables and rule counts written
in plain SQL over the raw feed views) and one ``-- query: NAME`` section per query.
"""

from __future__ import annotations

import os

_PATH = os.path.join(os.path.dirname(os.path.abspath(__file__)), "reference.sql")


def _sections() -> tuple[str, dict[str, str]]:
    with open(_PATH, encoding="utf-8") as f:
        text = f.read()
    return _split(text)


def shared_ctes() -> str:
    """The shared common table expressions (Silver tables, the split, rule counts)."""
    return _sections()[0]


def reference_queries() -> dict[str, str]:
    """Query name -> complete SQL (``WITH <ctes> <query>``)."""
    ctes, queries = _sections()
    out = {}
    for k, v in queries.items():
        body = v.lstrip()
        # A query with its own WITH list extends the shared one.
        out[k] = f"WITH {ctes},\n{body[5:]}" if body.upper().startswith("WITH ") else f"WITH {ctes}\n{body}"
    return out


def _split(text: str) -> tuple[str, dict[str, str]]:
    ctes, queries, name, buf = None, {}, None, []
    for line in text.splitlines():
        if line.startswith("-- ctes"):
            name, buf = "__ctes__", []
            continue
        if line.startswith("-- query: "):
            if name == "__ctes__":
                ctes = "\n".join(buf)
            elif name:
                queries[name] = "\n".join(buf)
            name, buf = line[len("-- query: "):].strip(), []
            continue
        if name:
            buf.append(line)
    if name and name != "__ctes__":
        queries[name] = "\n".join(buf)
    return ctes, queries
