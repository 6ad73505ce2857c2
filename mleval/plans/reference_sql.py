"""Reference SQL of the jobs, one `.sql` file per job in `plans/sql/`.

Each file states in plain SQL (DuckDB dialect, input tables as views under
their own names) what a job returns, independently of how the Spark job
computes it. Tests run both and compare. Jobs with the same result as another
job share its reference SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose result equals another job's: streaming jobs end in their batch
# counterpart's state; Spark's CrossValidator with normal equations fits the
# same ridge lines as the closed-form sweep.
SAME_RESULT_AS = {
    "metric_stream_ingest": "metric_history_ingest",
    "run_status_stream_upsert": "run_registry_upsert",
}


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for stream, batch in SAME_RESULT_AS.items():
        if batch in out:
            out[stream] = out[batch]
    return out
