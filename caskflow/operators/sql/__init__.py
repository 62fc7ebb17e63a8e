"""DuckDB SQL stating what each job returns, over the raw tables registered as views
under their own names. The tests compare the Spark jobs with these statements.

Each ``<job>.sql`` file holds one statement; a first line ``-- uses: a, b`` names shared
CTE fragments (``cleaned``, ``names``, ``parts``, ``orders``) that are put in front of it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).resolve().parent
FRAGMENTS = ("cleaned", "names", "parts", "orders")


def _read(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body_lines = []
    for line in text.splitlines():
        m = re.match(r"^--\s*uses:\s*(.*)$", line)
        if m and not body_lines:
            uses = [u.strip() for u in m.group(1).split(",") if u.strip()]
            continue
        body_lines.append(line)
    return uses, "\n".join(body_lines).strip()


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        uses, _ = _read(n)
        _fragments(uses, seen)
        seen.append(n)
    return seen


@lru_cache(maxsize=None)
def reference_sql(job: str) -> str:
    """The complete DuckDB statement for one job."""
    uses, body = _read(job)
    return compose(tuple(uses), body)


def compose(uses: tuple[str, ...], body: str) -> str:
    """Put the named fragments (and the ones they use) in front of a statement."""
    uses = list(uses)
    frags = _fragments(uses, [])
    ctes = [_read(f)[1] for f in frags]
    stripped = "\n".join(ln for ln in body.splitlines() if not ln.lstrip().startswith("--"))
    stripped = stripped.strip()
    head = "WITH "
    if stripped[:14].upper() == "WITH RECURSIVE":
        head, stripped = "WITH RECURSIVE ", "WITH" + stripped[14:]
    if stripped[:4].upper() == "WITH":
        ctes.append(stripped[4:].strip().split("\nSELECT", 1)[0].rstrip().rstrip(","))
        tail = "SELECT" + stripped[4:].strip().split("\nSELECT", 1)[1]
    else:
        tail = stripped
    if not ctes:
        return tail
    return head + ",\n".join(ctes) + "\n" + tail


def reference_sql_all() -> dict[str, str]:
    """Every job that has a statement, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql"))
            if p.stem not in FRAGMENTS}
