"""Expected SQL that states what a job returns, for checking the Spark plans.

Each ``sql/<name>.sql`` file is plain SQL over the source tables, registered as
views under their own names.  A file may embed another by writing
``{{other}}``; it is replaced by that file's text.  Shared pieces that are not
queries themselves live in ``sql/parts/``.
"""

from __future__ import annotations

import re
from importlib import resources

_TOKEN = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    folder = resources.files("loadwright.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _text(name: str) -> str:
    folder = resources.files("loadwright.plans") / "sql"
    path = folder / f"{name}.sql"
    if not path.is_file():
        path = folder / "parts" / f"{name}.sql"
    return path.read_text()


def expected_sql(name: str) -> str:
    text = _text(name)
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _TOKEN.sub(lambda m: expected_sql(m.group(1)), text).strip()
