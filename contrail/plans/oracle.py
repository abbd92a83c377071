"""SQL statements of what the jobs compute, kept beside them as ``sql/<job>.sql``.

Each file is a DuckDB query over views named after the input tables; the
test suite runs it and compares the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load_oracle_sql() -> dict[str, str]:
    folder = resources.files("contrail.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
