"""Reference SQL of the jobs, for checking them against an independent engine.

Each file in ``sql/`` states, in plain SQL over the export tables (registered
as views under their own names), what the job of the same name returns.
Streaming jobs share the SQL of the batch report their final table equals.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has reference SQL."""
    folder = resources.files("catchlens.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
