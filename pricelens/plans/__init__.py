"""The jobs: comparison, history analytics, catalogue and price loads, discovery.

Several jobs ship a DuckDB statement of what they compute, as
``<name>.sql`` beside their module; ``reference_sql`` reads one.
"""

from __future__ import annotations

import re
from importlib import resources


_INCLUDE = re.compile(r"/\*include (\w+)\*/")


def reference_sql(name: str) -> str:
    """Text of the reference statement ``<name>.sql`` of this package.

    ``/*include other*/`` is replaced by the statement ``other.sql``, so one
    statement can use another as a subquery.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: _without_comments(reference_sql(m.group(1))), text)


def _without_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_names() -> list[str]:
    """Names of all reference statements shipped with the package."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
