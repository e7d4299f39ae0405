"""Reference SQL of the jobs whose results SQL can state.

Each ``<name>.sql`` file beside the job modules states, in DuckDB SQL over
the warehouse tables registered as views under their own names, what the
job of that name returns with its default parameters.  The tests run both
and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("strata.plans").joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("strata.plans").iterdir()
                  if p.name.endswith(".sql"))
