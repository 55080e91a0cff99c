"""Reference SQL queries for validating job output with DuckDB.

Each query is stored next to its job as ``<job>.sql`` and favors clarity over scalability.
A ``-- uses: a, b`` line prepends the named queries as common table expressions (CTEs).
"""

import re
from datetime import datetime
from pathlib import Path
from string import Template

from nightledger.model import OPEN_END
from nightledger.storage import calendar

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEFAULT_PARAMS = {
    "run_time": calendar.RUN_TIME_ENV_VAR,
    "watermark": calendar.WATERMARK_ENV_VAR,
    "comparison_time": calendar.COMPARISON_TIME_ENV_VAR,
    "cutoff": calendar.RETENTION_CUTOFF_ENV_VAR,
}


def find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_job_sql(
    name: str, run_time: datetime | None = None, watermark: datetime | None = None
) -> str:
    """Build the full reference query for a job, using the table names in ``SCHEMAS``."""
    files = find_definition_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    with_clause = "WITH RECURSIVE " + ",\n".join(
        f"{n} AS (\n{sql})" for n, sql in ctes.items()
    )
    template = Template(f"{with_clause}\nSELECT * FROM {name}")
    overrides = {"run_time": run_time, "watermark": watermark, "open_end": OPEN_END}
    timestamps = {
        p: overrides.get(p) or calendar.get_env_timestamp(_DEFAULT_PARAMS[p])
        for p in template.get_identifiers()
    }
    return template.substitute({p: f"TIMESTAMP '{ts}'" for p, ts in timestamps.items()})
