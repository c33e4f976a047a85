"""Expected-result SQL, one file per job, stating in DuckDB's dialect what the
job returns over the same tables registered as views under their own names.
Tests compare each job with its statement."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    """The statement of one job."""
    return (HERE / f"{name}.sql").read_text()
