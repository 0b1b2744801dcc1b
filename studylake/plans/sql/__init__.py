"""DuckDB SQL reference implementations of the ready-to-run jobs.

The queries share no code with the Spark jobs and are not designed to scale: they use plain window
functions and self-joins. The tests compare each job's output with its reference query, which runs
over views named after the tables.
"""

import re
from importlib.resources import files

# Columns with implementation-defined values, which the reference queries therefore omit.
NONDETERMINISTIC_COLUMNS = {
    "ingest_run_ledger": ("run_id", "error_message"),
    "merge_conditions": ("condition_id",),
    "merge_countries": ("country_id",),
    "merge_sponsors": ("sponsor_id",),
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def get_job_sql(job: str) -> str:
    """Return the job's reference query, including the shared CTEs it depends on."""
    return with_shared_ctes(files(__name__).joinpath(f"{job}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend a ``WITH`` clause containing the ``shared/`` CTEs listed in ``-- uses:`` lines."""
    ctes = _resolve_shared_ctes(query)
    if not ctes:
        return query
    return "WITH RECURSIVE\n" + ",\n".join(ctes.values()) + f"SELECT * FROM (\n{query})"


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            cte_sql = files(__name__).joinpath("shared", f"{name}.sql").read_text()
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
