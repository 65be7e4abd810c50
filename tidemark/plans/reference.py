"""Reference SQL texts kept beside the jobs they describe.

Each ``<name>.sql`` file in this folder states, in plain SQL over the raw
tables (one view per table name), what the job of the same name returns. The
test suite runs them in DuckDB and compares with the Spark job. Indicator
files build on the gold summary's SQL (see ``OVER``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


# A file whose first line is this marker followed by job names (comma-separated)
# reads those jobs' results as views of the same names; their SQL texts are
# included as CTEs.
OVER = "-- over: "


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith(OVER):
        return text
    bases = [b.strip() for b in first[len(OVER):].split(",") if b.strip()]
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).lstrip()
    tail = ", " + body[len("WITH "):] if body.upper().startswith("WITH ") else body
    ctes = ",\n".join(f"{b} AS (\n{reference_sql(b)}\n)" for b in bases)
    return f"WITH {ctes}\n{tail}"


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
