"""Brute-force DuckDB SQL reference implementations that the tests compare the queries against.

Each file contains one statement over views named after the tables. A first-line header such as
``-- uses: fuzzy_dedupe, company_qualify`` declares dependencies on other files, whose results can
then be referenced by name.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def names() -> list[str]:
    """List the SQL file names, which cover most queries and a few shared intermediate steps."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    header = text(name).splitlines()[0]
    direct_deps = (
        header.removeprefix(_USES_PREFIX).split(", ")
        if header.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            step for dep in direct_deps for step in (*resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text(step)})"
        for step in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{text(name)})" if ctes else text(name)
