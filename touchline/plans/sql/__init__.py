"""Reference implementations of the predefined jobs in plain DuckDB SQL.

The tests compare each job with its query. ``<job>.sql`` reads the input tables by name, and may
declare dependencies on other jobs and ``steps/`` in its first line, e.g. ``-- uses: games, sides``.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def _read(name: str) -> tuple[list[str], str]:
    job_path = files(__name__) / f"{name}.sql"
    step_path = files(__name__) / "steps" / f"{name}.sql"
    text = (job_path if job_path.is_file() else step_path).read_text(encoding="utf-8")
    if not text.startswith(_DEPENDENCY_PREFIX):
        return [], text
    first_line, body = text.split("\n", 1)
    return first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split(), body


def _resolve_steps(names: list[str]) -> dict[str, str]:
    """Return the SQL of the named steps and their transitive dependencies in topological order."""
    resolved: dict[str, str] = {}
    for name in names:
        dependencies, body = _read(name)
        resolved |= _resolve_steps(dependencies) | {name: body}
    return resolved


def list_sql_jobs() -> list[str]:
    """List the names of the jobs that have a reference query."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def statement(job: str) -> str:
    """Build a self-contained query for a job, with its dependencies as CTEs."""
    dependencies, body = _read(job)
    ctes = ",\n".join(
        f"{name} AS (\n{step})" for name, step in _resolve_steps(dependencies).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body
