"""Reference DuckDB queries for the jobs that can be expressed in SQL, used to validate a run on a small sample."""

from importlib.resources import files


def definition(job: str) -> str:
    """Return a job's reference SQL, with default parameters. Each input table must exist as a view of the same name."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text()
