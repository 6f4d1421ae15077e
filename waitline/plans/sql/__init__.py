"""DuckDB SQL stating what some queries return, used to test them.

Each ``NAME.sql`` file holds one statement over the tables registered as
views under their own names; ``{{OTHER}}`` in it is replaced by the
statement of ``OTHER.sql`` (used as a subquery).
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement of ``name``; ``{{other}}`` inside it stands for the
    statement of ``other``, so one query's SQL can select from another's."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)
