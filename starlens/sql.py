"""Reference SQL kept beside the query plans, used to check them with another engine."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL over the stored tables (CamelCase columns), one view per table."""
    out = {}
    for entry in resources.files("starlens.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
