"""Reference DuckDB queries for validating job results on a sample that fits on one machine.

The queries live in each package's ``sql/`` directory, are named after the jobs and assume default job parameters.
They favour readability over performance. Each input table must be registered as a view with the same name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

# Maps each package with reference queries to the packages whose shared CTEs (``terms.sql``) it depends on.
SHARED_SQL_DEPENDENCIES = {
    "store": ("store",),
    "graph": ("graph",),
    "streaming": ("store", "graph"),
}

_NUMERIC_CAST_TEMPLATE = r"CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]{{1,18}}(\.[0-9]+)? *') THEN try_cast({1}) END"
_CAST_EXPRESSIONS = {
    "INT": "split_part({0}, '.', 1) AS BIGINT",
    "FLOAT": "{0} AS DOUBLE",
}


def load_job_queries(*packages: str) -> dict[str, str]:
    """Load the reference queries from the given packages (all by default), keyed by job name."""
    return {
        job_name: with_shared_ctes(path.read_text(), *SHARED_SQL_DEPENDENCIES[package])
        for package in packages or SHARED_SQL_DEPENDENCIES
        for path in _get_sql_dir(package).iterdir()
        if (job_name := path.name.removesuffix(".sql")) != "terms"
    }


def with_shared_ctes(query: str, *packages: str) -> str:
    """Build a standalone query by prepending the packages' shared CTEs and expanding the INT and FLOAT macros."""
    ctes = ",\n".join(
        (_get_sql_dir(package) / "terms.sql").read_text() for package in packages
    )
    return re.sub(
        r"\b(INT|FLOAT)\((\w+)\)",
        lambda match: _NUMERIC_CAST_TEMPLATE.format(
            match[2], _CAST_EXPRESSIONS[match[1]].format(match[2])
        ),
        f"WITH RECURSIVE\n{ctes}SELECT * FROM (\n{query})",
    )


def _get_sql_dir(package: str) -> Traversable:
    return files(f"reelyard.{package}") / "sql"
