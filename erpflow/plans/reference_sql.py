"""Reference SQL for queries whose result SQL can state exactly.

Each `<query>.sql` file beside this module is a DuckDB query over the source tables,
registered as views under their own names. Files starting with '_' are shared
building blocks rather than queries. A file may start with a line
``-- uses: a, b`` naming other reference queries it reads as views; they are put in
front of it as common table expressions. The tests compare each job with its SQL.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGE = "erpflow.plans"


def _raw(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_raw(name)):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def _body(name: str) -> str:
    lines = [ln for ln in _raw(name).strip().splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


@cache
def reference_sql(name: str) -> str:
    """The self-contained SQL text for query `name`."""
    deps = _ordered_dependencies(name, [])
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql_texts() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
