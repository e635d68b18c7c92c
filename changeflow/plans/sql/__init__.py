"""Plain SQL stating the result of the jobs that SQL states simply.

One file per job, named after it, written for DuckDB over the input tables
registered as views under their table names. They serve as independent
checks of the DataFrame jobs.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name to SQL text, for every SQL file here."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
