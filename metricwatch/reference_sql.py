"""Reference SQL of the tables, for checking the Spark plans against a second engine.

Each ``operators/sql/<table>.sql`` file states in plain (DuckDB) SQL what one
table holds, reading the raw input tables by name and other tables by their
own names. :func:`statement` inlines those dependencies as common table
expressions, so every statement runs on its own over the raw tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
RAW_TABLES = ("invoice_lines", "products", "stock_snapshots", "web_sessions", "return_lines", "events")

_COMMENT = re.compile(r"--[^\n]*")
_LITERAL = re.compile(r"'(?:[^']|'')*'")


@cache
def _files() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def names() -> list[str]:
    return list(_files())


def _direct_deps(name: str) -> list[str]:
    body = _LITERAL.sub("''", _COMMENT.sub("", _files()[name]))
    return [other for other in _files() if other != name and re.search(rf"\b{other}\b", body)]


def _ordered_deps(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic table references: {' -> '.join((*path, n))}")
        for d in _direct_deps(n):
            visit(d, (*path, n))
            if d not in order:
                order.append(d)

    visit(name, ())
    return order


def statement(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    body = _files()[name].strip().rstrip(";")
    deps = _ordered_deps(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_files()[d].strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
