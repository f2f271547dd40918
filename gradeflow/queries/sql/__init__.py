"""Reference implementations of the queries in DuckDB SQL, used as test oracles.

The statements favor clarity over speed and mostly use a different approach from the Spark
code. A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``name.sql`` from this package or ``extra_dirs``, expanding placeholders recursively."""
    for folder in (Path(__file__).parent, *extra_dirs):
        file = folder / f"{name}.sql"
        if file.exists():
            text = file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}", lambda match: load_sql(match[1], *extra_dirs), text
            )
    raise LookupError(f"there is no statement named {name}")
