"""Reference SQL for the named queries, one file per query, written for a
plain SQL engine over the landed tables registered as views under their own
names. Tests run each file and compare its rows with the Spark query."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
