"""Independent DuckDB SQL reference implementations, used to verify job results.

Each file contains one query over the input tables. A query can reference another query's result by
file name, and can use the ``{space}`` placeholder in a regular expression for Unicode whitespace characters.
"""

import re
from importlib import resources

_WHITE_SPACE = r"\p{Z}\t-\r\x85"

_QUERIES = {
    file.name.removesuffix(".sql"): file.read_text("utf-8").replace(
        "{space}", _WHITE_SPACE
    )
    for file in resources.files(__name__).iterdir()
    if file.name.endswith(".sql")
}

QUERY_NAMES = tuple(sorted(_QUERIES))


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of query ``name`` in topological order, followed by ``name`` itself."""
    sources = [
        source
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", _QUERIES[name])
        if source in _QUERIES
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for source in sources
                    for dependency in _resolve_dependencies(source)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_QUERIES[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
