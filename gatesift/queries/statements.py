"""Load the reference SQL that defines the expected results of the named queries, independently of Spark.

The SQL for function ``f`` in module ``m`` is in ``sql/m/f.sql``, relative to that module. It references the input
tables by name. A header line such as ``-- with: requests, countries`` lists shared steps from ``sql/steps``, which
are prepended as common table expressions (CTEs).
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_STEPS = Path(__file__).parent / "sql" / "steps"
_HEADER = "-- with:"


def get_query_sql(query: Callable) -> str | None:
    """Return the complete DuckDB statement for a named query, or ``None`` if its result has no exact definition."""
    module_path = Path(inspect.getfile(query))
    sql_path = module_path.parent / "sql" / module_path.stem / f"{query.__name__}.sql"
    return (
        prepend_shared_steps(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_steps(sql: str) -> str:
    """Prepend the shared steps listed in the header of ``sql``, and their transitive dependencies, as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> str:
        header, _, body = statement.partition("\n")
        if not header.startswith(_HEADER):
            return statement
        for name in header.removeprefix(_HEADER).replace(",", " ").split():
            if name not in ctes:
                ctes[name] = resolve_dependencies(
                    (_STEPS / f"{name}.sql").read_text(encoding="utf-8")
                )
        return body

    main_query = resolve_dependencies(sql)
    if not ctes:
        return main_query
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{main_query}\n)"
