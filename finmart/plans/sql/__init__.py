"""Reference SQL for the queries whose result can be stated exactly (DuckDB dialect).

A file may use another file's query as a subquery by writing its name between
``@`` signs, such as ``FROM (@fact_revenue@) r``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _expand(text: str, files: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    def sub(m):
        name = m.group(1)
        if name in seen:
            raise ValueError(f"circular reference to {name}")
        return _expand(files[name], files, seen + (name,))
    return re.sub(r"@([a-z_0-9]+)@", sub, text)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one per ``.sql`` file in this folder."""
    files = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    return {name: _expand(text, files, (name,)) for name, text in files.items()}
