"""What the jobs compute, stated a second time in plain DuckDB SQL over the same tables.

The statements share no logic with the jobs, so the tests compare the two. `$name` in a statement stands for
the common table expressions in `shared/name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement_names() -> list[str]:
    """The jobs that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The complete SQL for the job `name`."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda include: statement(f"shared/{include[1]}"), text
    )
