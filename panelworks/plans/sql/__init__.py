"""Reference implementations of the jobs, in plain DuckDB SQL over the input tables.

The queries are written for clarity, not for scale, and the tests compare job output against them.
Each file is named after its result and declares its dependencies in a ``-- uses: a, b`` line.
"""

import re
from importlib import resources


def definition(name: str) -> str:
    """Return a self-contained query for ``name``, with its dependencies inlined as CTEs.

    ``-- uses: a as b`` makes the result ``a`` available under the alias ``b``.
    """
    query = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    dependencies = [entry.split(" as ") for entry in uses_match[1].split(", ")]
    ctes = ",\n".join(f"{dep[-1]} AS (\n{definition(dep[0])})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
