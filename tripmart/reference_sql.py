"""Reference SQL of the queries, for cross-checking against a second engine.

Each ``<name>.sql`` file in the package states one query in plain SQL over the
delivered tables (``yellow_tripdata``, ``green_tripdata``, ``file_deliveries``,
``taxi_zones``).  A first line ``-- uses: a, b`` names the queries it builds
on; ``reference_sql(name)`` returns a self-contained statement with those
queries as common table expressions, in dependency order.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(_files())


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """A self-contained SQL statement for ``name``."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _parse(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parse(n)[1]}\n)" for n in order[:-1]]
    body = _parse(name)[1]
    return (f"WITH {',\n'.join(ctes)}\n" if ctes else "") + body
