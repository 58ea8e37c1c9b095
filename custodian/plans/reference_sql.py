"""Reference SQL for the bundled jobs, for checking them against another engine.

Each ``sql/<name>.sql`` file states in plain SQL what the job of the same
name returns over tables registered under their own names. A file may build
on other files: a ``-- requires: a, b`` line makes the named queries
available as common table expressions.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGE = "custodian.plans"


def available() -> list[str]:
    folder = resources.files(_PACKAGE) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


@cache
def _source(name: str) -> str:
    return (resources.files(_PACKAGE) / "sql" / f"{name}.sql").read_text()


def _requires(name: str) -> list[str]:
    needs: list[str] = []
    for line in _source(name).splitlines():
        if line.startswith("-- requires:"):
            needs += [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return needs


def _body(name: str) -> str:
    lines = [ln for ln in _source(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _requires(name):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Standalone SQL for ``name`` with its required queries inlined as CTEs."""
    deps = _ordered_dependencies(name, [])
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    body = _body(name)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
